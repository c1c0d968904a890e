"""Minimal Hadoop FileSystem wrappers for the store, usable on any file system Spark supports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagetide.schemas import WIDE_SEQ, record
from pagetide.session import new_folder

WIDE_SEQ_MARKER = "_wide_seq"


class Folder:
    """A directory on HDFS, an object store or a mounted disk. This class never deletes data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self, subpath: str = "") -> None:
        """Create the directory, or ``subpath`` under it, if missing, including any parents."""
        self._files.mkdirs(self._path(subpath))

    def exists(self, subpath: str = "") -> bool:
        """Return whether the directory, or ``subpath`` under it, exists."""
        return self._files.exists(self._path(subpath))

    def names(self, prefix: str, subpath: str = "") -> list[str]:
        """List entry names starting with ``prefix`` in the directory or its ``subpath``."""
        entries = (
            self._files.listStatus(self._path(subpath)) if self.exists(subpath) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def note_seq_of(self, df: DataFrame) -> None:
        """Create a marker for readers if ``seq`` is ``WIDE_SEQ``. Call before writing ``df``."""
        if "seq" in df.columns and df.schema["seq"].dataType == WIDE_SEQ:
            self.create(WIDE_SEQ_MARKER)

    def stored_schema(self, schema: StructType) -> StructType:
        """Widen ``seq`` in ``schema`` if the marker exists. Spark upcasts narrow values on read."""
        if "seq" not in schema.names or not self.exists(WIDE_SEQ_MARKER):
            return schema
        return record(
            **{field.name: field.dataType for field in schema} | {"seq": WIDE_SEQ}
        )

    def _path(self, subpath: str):
        return self._path_type(f"{self.location}/{subpath}")


class ScratchFolder(Folder):
    """A scratch directory created for the current run, containing only that run's output."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(spark, new_folder(spark, purpose))
        self.create()

    def discard(self, path: str) -> None:
        """Recursively delete a scratch subdirectory. Raise ``ValueError`` for any other path."""
        if not path.startswith(f"{self.location}/") or ".." in path.split("/"):
            raise ValueError(f"{path} was not made by this run")
        self._files.delete(self._path_type(path), True)
