"""Derive metadata and plain-text records from WARC response records.

    write_archives(derive_records(read_archives(spark, "/crawl/*.warc.gz")), "/derived")

Each response is converted in the task that reads it, so the job needs no shuffle.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, substr

from pagetide.llm import records
from pagetide.llm.markup import ParsedPage, parse_html
from pagetide.llm.records import RECORD_END, MalformedRecordError, Message
from pagetide.llm.tasks import (
    SLICE_BYTES,
    make_arrow_udf,
    map_batches,
    iter_text_slices,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")
DERIVED_RECORD_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, "
    "source_digest string, source_intact boolean, block_digest string, record binary, error string"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})", re.IGNORECASE | re.MULTILINE
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as one row per ``record``, with its ``file`` and ``number``.

    A task holds one compressed file at a time (typically 1 GB) and decompresses it record by
    record. If the rest of a file is unreadable, a final row with a null record marks the failure.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows, buffered_bytes = [], 0
                for index, record in enumerate(_split_archive(content.as_buffer())):
                    rows.append({"file": file_path, "number": index, "record": record})
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield rows
                        rows, buffered_bytes = [], 0
                yield rows

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(
        files_df, extract_records, "file string, number long, record binary"
    )


def derive_records(archive_df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Convert each response ``record`` into a "metadata" and a "conversion" record.

    The metadata is JSON with all of the source's WARC and HTTP headers, digests, title, links and
    meta tags. The conversion holds the visible text and is produced only for HTML and plain text.
    Both reference the source in ``WARC-Refers-To``, and the metadata references the conversion in
    ``WARC-Concurrent-To``. Their ids are derived from the source id, so retries are deterministic.

    Each output row has the new ``record``, its main headers, whether the source matched its digests
    (``source_intact``, null if it has none), and the passthrough columns in ``carry``, whose names
    must not collide with output columns. Other record types are skipped. A null or unreadable
    record or body yields a row with an ``error`` and no record. Input rows are not deduplicated.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for batch in iter_text_slices(batches, "record"):
            rows = batch.to_pylist()
            yield [
                row | derived
                for row in rows
                for derived in _iter_derived_records(row.pop("record") or b"")
            ]

    passthrough_ddl = archive_df.select(*carry).schema.toDDL()
    schema = (
        f"{passthrough_ddl}, {DERIVED_RECORD_SCHEMA}"
        if carry
        else DERIVED_RECORD_SCHEMA
    )
    return map_batches(
        archive_df.select(*carry, col("record").cast("binary")), convert_batches, schema
    )


def write_archives(
    derived_df: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write derived records as WARC files, partitioned by ``warc_type``.

    ``compression`` is "gzip" or "none". Each record is gzipped separately, as the standard advises,
    to allow random access by offset. Spark names the files ``part-*.txt`` either way.
    """
    if compression not in ("gzip", "none"):
        raise ValueError("The compression must be gzip or none")
    records_df = derived_df.filter("record IS NOT NULL").select("warc_type", "record")
    terminator = RECORD_END
    if compression == "gzip":
        gzip_udf = make_arrow_udf(derived_df.sparkSession, _gzip_members, "binary")
        records_df = records_df.withColumn("record", gzip_udf("record"))
        terminator = b"\0"
    # The text writer appends a separator to every row, so strip the terminator and use it as lineSep.
    stripped_record = substr("record", lit(1), octet_length("record") - len(terminator))
    output_df = records_df.select("warc_type", stripped_record.cast("string"))
    output_df.write.partitionBy("warc_type").text(
        output_dir, "none", lineSep=terminator.decode()
    )


def _gzip_members(plain: pa.Array) -> list[bytes]:
    """Gzip each record, ensuring that the output ends in a zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is
    nonzero for records of 16 MB or more, so an empty member is appended to those.
    """
    members = (
        gzip.compress(record.as_py(), compresslevel=6, mtime=0) for record in plain
    )
    return [
        member + gzip.compress(b"", mtime=0) if member[-1] else member
        for member in members
    ]


def _split_archive(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    header_lines = []
    try:
        while line := stream.readline():
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                header, header_lines = b"".join([*header_lines, line]), []
                if (
                    not (length_match := _CONTENT_LENGTH_PATTERN.search(header))
                    or int(length_match[1]) >= 2**31
                ):
                    yield None
                    return
                block = stream.read(int(length_match[1]))
                yield (
                    header + block + RECORD_END
                    if len(block) == int(length_match[1])
                    else None
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
    else:
        yield from [None] if header_lines else []


def _iter_derived_records(raw_record: bytes) -> Iterator[dict]:
    provenance = {}
    try:
        source = records.parse_record(raw_record)
        if source.get("WARC-Type", "").lower() != "response":
            return
        provenance = {
            "refers_to": source.get("WARC-Record-ID"),
            "target_uri": source.get("WARC-Target-URI"),
        }
        if not provenance["refers_to"]:
            raise MalformedRecordError("no record id")
        response = records.parse_message(source.body, "HTTP")
    except MalformedRecordError as error:
        yield provenance | {"error": str(error)}
        return

    declared_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        records.verify_digest(response.body, declared_digest),
        records.verify_digest(source.body, source.get("WARC-Block-Digest")),
    } - {None}
    provenance["source_digest"] = declared_digest or records.compute_digest(
        response.body
    )
    provenance["source_intact"] = all(digest_checks) if digest_checks else None
    try:
        page = _parse_response_page(response)
    except MalformedRecordError as error:
        page = None
        yield provenance | {"error": str(error)}

    conversion = {}
    if page is not None:
        text = page.text.encode(errors="replace")
        conversion = _build_derived_record(
            "conversion", source, "text/plain; charset=utf-8", text
        )
    metadata_json = json.dumps(
        _build_metadata(source, response, page, provenance)
    ).encode()
    metadata = _build_derived_record(
        "metadata",
        source,
        "application/json",
        metadata_json,
        conversion.get("record_id"),
    )
    yield from (provenance | derived for derived in (metadata, conversion) if derived)


def _parse_response_page(response: Message) -> ParsedPage | None:
    media_type = (
        response.get("Content-Type", HTML_TYPES[0]).partition(";")[0].strip().lower()
    )
    if media_type in HTML_TYPES:
        return parse_html(records.decode_response_body(response))
    return (
        ParsedPage(text=records.decode_response_body(response))
        if media_type == "text/plain"
        else None
    )


def _build_metadata(
    source: Message, response: Message, page: ParsedPage | None, provenance: dict
) -> dict:
    """Build the metadata payload. Headers are lists of pairs because names may repeat."""
    return {
        "warc_headers": source.fields,
        "http_status_line": response.first_line,
        "http_headers": response.fields,
        "payload_length": len(response.body),
        "payload_digest": provenance["source_digest"],
        "digests_match": provenance["source_intact"],
        **(
            {"title": page.title, "metas": page.metas, "links": page.links}
            if page
            else {}
        ),
    }


def _build_derived_record(
    warc_type: str,
    source: Message,
    content_type: str,
    block: bytes,
    concurrent_to: str | None = None,
) -> dict:
    source_id, uri, date = map(
        source.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"
    digest = records.compute_digest(block)
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Refers-To", source_id),
        ("WARC-Concurrent-To", concurrent_to),
        ("WARC-Block-Digest", digest),
        ("Content-Type", content_type),
    ]
    record = records.format_record(fields, block)
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": digest,
        "record": record,
    }
