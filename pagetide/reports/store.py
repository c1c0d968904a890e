"""The three report tables, each with one nested row per ``start_hour`` that is upserted on rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, isnotnull, lit, posexplode, size
from pyspark.sql.types import ArrayType, StructType

from pagetide.functions.times import HOUR
from pagetide.operators.periods import Hours
from pagetide.operators.stacking import union_with_labels
from pagetide.operators.windows import WINDOW_COLUMNS
from pagetide.schemas import INT, LONG, TEXT, TIME, record
from pagetide.store.cassandra import Keyspace
from pagetide.store.serving import open_tables
from pagetide.tables import TableSpec

DOMAIN_STATS = "domain_stats"
DOMAIN_BOT_STATS = "domain_bot_stats"
USER_STATS = "user_stats"

# Window length of each report, in hours.
REPORT_HOURS = {DOMAIN_STATS: 1, DOMAIN_BOT_STATS: 6, USER_STATS: 6}

DOMAIN_ENTRY = record(domain=TEXT, created_pages=INT)
USER_ENTRY = record(
    user_name=TEXT, user_id=LONG, created_pages=INT, page_titles=ArrayType(TEXT)
)


def _report_table_spec(name: str, entry_schema: StructType) -> TableSpec:
    schema = record(
        start_hour=TIME, end_hour=TIME, statistics=ArrayType(entry_schema), run_id=LONG
    )
    return TableSpec(name, schema, key=("start_hour",), by_day=True)


REPORT_TABLES = (
    _report_table_spec(DOMAIN_STATS, DOMAIN_ENTRY),
    _report_table_spec(DOMAIN_BOT_STATS, DOMAIN_ENTRY),
    _report_table_spec(USER_STATS, USER_ENTRY),
)


class ReportStore:
    """The report tables, stored under ``location`` or in a Cassandra ``keyspace``."""

    def __init__(
        self, spark: SparkSession, location: str, keyspace: Keyspace | None = None
    ) -> None:
        self.spark = spark
        self.tables = open_tables(spark, location, REPORT_TABLES, keyspace)

    def create(self) -> ReportStore:
        """Create any tables that don't exist yet."""
        for table in self.tables.values():
            table.create()
        return self

    def save(self, report: str, df: DataFrame) -> None:
        """Upsert the reports in ``df`` by hour. A null ``statistics`` value soft-deletes a report."""
        table = self.tables[report]
        table.upsert(df.to(table.spec.schema))

    def read(self, report: str, start_hours: Hours | None = None) -> DataFrame:
        """Return all of a report's nested rows, or look them up by key if ``start_hours`` is given."""
        table = self.tables[report]
        df = table.read() if start_hours is None else table.read_at(start_hours)
        return df.filter(isnotnull("statistics"))

    def stored_ends(self, report: str) -> DataFrame:
        """Return the ``end_hour`` of each saved window, without reading the ``statistics`` arrays."""
        end_hour = col("start_hour") + lit(REPORT_HOURS[report] * HOUR)
        return self.tables[report].read().select(end_hour.alias("end_hour"))

    def entries(self, with_titles: bool = False) -> DataFrame:
        """Return one row per entry across all three reports, with nulls for missing columns."""
        entries_by_report = {
            report: explode_entries(self.read(report)) for report in self.tables
        }
        columns = ["report", *WINDOW_COLUMNS, "domain", "user_id", "created_pages"]
        if with_titles:
            columns += ["user_name", "page_titles"]
        return union_with_labels(entries_by_report, "report").select(*columns)

    def totals(self) -> DataFrame:
        """Return one row per stored report with its ``run_id``, entry count and total page count."""
        counts = col("statistics.created_pages")
        total = aggregate(counts, lit(0).cast(LONG), lambda acc, x: acc + x)
        metrics = [size(counts).alias("entries"), total.alias("created_pages")]
        totals_by_report = {
            name: self.read(name).select(*WINDOW_COLUMNS, "run_id", *metrics)
            for name in self.tables
        }
        return union_with_labels(totals_by_report, "report")


def explode_entries(reports: DataFrame) -> DataFrame:
    """Explode nested reports into one row per entry, with its window and 1-based ``place``."""
    exploded = reports.select(
        *WINDOW_COLUMNS, posexplode("statistics").alias("position", "entry")
    )
    return exploded.select(
        *WINDOW_COLUMNS, (col("position") + 1).alias("place"), "entry.*"
    )
