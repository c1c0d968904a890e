"""Batch jobs that populate the report store: hourly, scheduled, backfill, refresh and rebuild."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pagetide.functions.times import (
    TimestampLike,
    hour_as_of,
    hour_number_of,
    time_literal,
)
from pagetide.operators.windows import (
    WINDOW_COLUMNS,
    WindowEnds,
    get_window_ends,
    affected_windows,
)
from pagetide.reports import build
from pagetide.reports.schedule import missed_hours, reported_hours
from pagetide.reports.store import (
    DOMAIN_BOT_STATS,
    REPORT_HOURS,
    USER_STATS,
    ReportStore,
)
from pagetide.session import checkpoint, run_concurrently


@dataclass(frozen=True)
class ReportJob:
    """Builds ``reports`` and writes them to ``store``. ``read_table`` returns a serving table by name.

    Each method overwrites only the reports for the hours that it builds.
    The reports are built concurrently.
    """

    store: ReportStore
    read_table: Callable[[str], DataFrame]
    reports: Sequence[str] = tuple(REPORT_HOURS)

    def run_hourly(
        self, as_of: TimestampLike | None = None, run_id: int | None = None
    ) -> None:
        """Build the reports ending at the latest hour boundary as of ``as_of`` (default: now)."""
        window_ends = [hour_number_of(hour_as_of(as_of))]
        self._save_each(
            lambda report: self._build(report, window_ends).withColumn(
                "run_id", lit(run_id)
            )
        )

    def rebuild(self, as_of: TimestampLike | None = None) -> None:
        """Rebuild the reports for the full history, or for all windows completed by ``as_of``."""

        def build_history(report: str) -> DataFrame:
            df = self._build(report, None)
            return df if as_of is None else _filter_completed_windows(df, as_of)

        self._save_each(build_history)

    def run_schedule(self, runs: DataFrame) -> None:
        """Build the reports for all successful ``runs`` in one pass rather than one per run."""
        scheduled_hours = checkpoint(reported_hours(runs))
        window_ends = get_window_ends(scheduled_hours)
        self._save_each(
            lambda report: self._build(report, window_ends).join(
                scheduled_hours, "end_hour"
            )
        )

    def backfill(self, runs: DataFrame) -> None:
        """Build the reports for hours with skipped or failed ``runs``, unless already stored."""
        missed = checkpoint(missed_hours(runs))

        def build_missing(report: str) -> DataFrame | None:
            window_ends = get_window_ends(
                missed.join(self.store.stored_ends(report), "end_hour", "anti")
            )
            return self._build(report, window_ends) if window_ends else None

        self._save_each(build_missing)

    def refresh(
        self, late_events: DataFrame, as_of: TimestampLike | None = None
    ) -> None:
        """Rebuild the reports for windows completed by ``as_of`` that contain a late event.

        The events must already be in the serving tables. If an event leaves a window empty, for
        example by clearing the bot flag on its last bot page, the report is soft-deleted.
        """

        def get_affected_windows(report: str) -> DataFrame:
            windows = affected_windows(
                late_events, "rev_timestamp", REPORT_HOURS[report]
            )
            return _filter_completed_windows(windows, as_of)

        self.correct(get_affected_windows)

    def correct(self, get_windows: Callable[[str], DataFrame]) -> None:
        """Rebuild each report for the given distinct windows, soft-deleting it for empty ones."""

        def build_corrections(report: str) -> DataFrame | None:
            windows = checkpoint(get_windows(report))
            window_ends = get_window_ends(windows)
            return (
                windows.join(
                    self._build(report, window_ends), list(WINDOW_COLUMNS), "left"
                )
                if window_ends
                else None
            )

        self._save_each(build_corrections)

    def _save_each(self, build_report: Callable[[str], DataFrame | None]) -> None:
        def save(report: str) -> None:
            df = build_report(report)
            if df is not None:
                self.store.save(report, df)

        self.store.create()
        run_concurrently(
            self.store.spark, [partial(save, report) for report in self.reports]
        )

    def _build(self, report: str, window_ends: WindowEnds) -> DataFrame:
        if report == USER_STATS:
            activity = self.read_table("user_time_table")
            return build.user_statistics(activity, REPORT_HOURS[report], window_ends)
        pages = self.read_table("page_time_table")
        if report == DOMAIN_BOT_STATS:
            pages = pages.filter("user_is_bot")
        return build.domain_statistics(pages, REPORT_HOURS[report], window_ends)


def _filter_completed_windows(
    windows: DataFrame, as_of: TimestampLike | None
) -> DataFrame:
    return windows.filter(col("end_hour") <= time_literal(hour_as_of(as_of)))
