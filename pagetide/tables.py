"""Keyed table specifications and the five serving tables, each keyed for its query pattern."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import StructType

from pagetide.schemas import BOOLEAN, LONG, TEXT, TIME, record


class MergeRule(Enum):
    """How a table merges multiple writes to the same key.

    ``HIGHEST_SEQ`` keeps the event with the highest ``seq``, regardless of write order.
    ``LATEST_WRITE`` keeps the most recent write, and ``SUM`` adds up the values. The last two
    require keys to be unique within each write.
    """

    HIGHEST_SEQ = auto()
    LATEST_WRITE = auto()
    SUM = auto()


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table with one row per ``key``.

    With ``by_day``, the table is partitioned by the date of its first key column, a timestamp.
    Otherwise it is hash-bucketed by the full key, or by the first ``looked_up_by`` key columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    rule: MergeRule = MergeRule.LATEST_WRITE
    by_day: bool = False
    looked_up_by: int | None = None

    def __post_init__(self) -> None:
        if self.by_day and self.schema[self.key[0]].dataType != TIME:
            raise ValueError(
                f"{self.name}: the key must begin with a time to split by day"
            )

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.schema.names if name not in self.key]


DOMAIN_TABLE = TableSpec(
    "domain_table",
    record(domain=TEXT, page_id=LONG),
    key=("domain", "page_id"),
    rule=MergeRule.HIGHEST_SEQ,
)
USER_TABLE = TableSpec(
    "user_table",
    record(user_id=LONG, page_id=LONG, page_title=TEXT),
    key=("user_id", "page_id"),
    rule=MergeRule.HIGHEST_SEQ,
)
# page_id is not in the key, so pages that one user creates at the same time collapse into one row.
USER_TIME_TABLE = TableSpec(
    "user_time_table",
    record(
        user_id=LONG, user_text=TEXT, page_id=LONG, rev_timestamp=TIME, page_title=TEXT
    ),
    key=("rev_timestamp", "user_id", "user_text"),
    rule=MergeRule.HIGHEST_SEQ,
    by_day=True,
)
# Page IDs are only unique per domain, so pages from different domains can overwrite each other.
PAGE_TABLE = TableSpec(
    "page_table",
    record(page_id=LONG, page_title=TEXT),
    key=("page_id",),
    rule=MergeRule.HIGHEST_SEQ,
)
PAGE_TIME_TABLE = TableSpec(
    "page_time_table",
    record(rev_timestamp=TIME, domain=TEXT, page_id=LONG, user_is_bot=BOOLEAN),
    key=("rev_timestamp", "page_id"),
    rule=MergeRule.HIGHEST_SEQ,
    by_day=True,
)
SERVING_TABLES = (
    DOMAIN_TABLE,
    USER_TABLE,
    USER_TIME_TABLE,
    PAGE_TABLE,
    PAGE_TIME_TABLE,
)

# Event columns stored in at least one serving table.
SERVED_COLUMNS = (
    "domain",
    "user_id",
    "user_text",
    "page_id",
    "rev_timestamp",
    "page_title",
    "user_is_bot",
)
