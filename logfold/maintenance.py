"""Declare, validate and refresh the views of multiple log families under one output directory."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.times import utc_date
from logfold.operators.filters import EVENT_DATE
from logfold.operators.rollup import WINDOW_START
from logfold.plans.families import FAMILIES, Family
from logfold.plans.views import DetailView, RollupView, View
from logfold.quality.intake import DEFAULT_MAX_LOSS_RATIO, Intake
from logfold.quality.profiles import require_time_field
from logfold.sinks.views import StoredView
from logfold.sources.catalog import LogTable, declare_log_table, derive_table_name
from logfold.streaming.refresh import (
    DEFAULT_INTERVAL,
    DETAIL_FILES_PER_BATCH,
    Refresh,
    start_refresh,
)


class LogSource(NamedTuple):
    """A directory containing the raw files of one log family."""

    family: Family
    folder: str


@dataclass(frozen=True)
class FamilyRefresh:
    """A log family's source table and the stored view built from it.

    A manual refresh is not published if its input loss ratio exceeds ``max_lost``.
    """

    family: Family
    table: LogTable
    stored: StoredView
    max_lost: float = DEFAULT_MAX_LOSS_RATIO

    @property
    def counts_events(self) -> bool:
        """Whether the view is a rollup with an event count, and so can be summarized."""
        view = self.stored.view
        return isinstance(view, RollupView) and any(
            m.aggregate == "count" for m in view.measures
        )

    def run(self, mode: str = "overwrite", compact: bool | None = None) -> None:
        """Run a manual refresh from the full source table."""
        monitor = Intake(self.table.name, self.max_lost)
        self.stored.refresh(
            self._records(self.table.text(), monitor), mode, compact, monitor.check
        )

    def start(
        self, every: str = DEFAULT_INTERVAL, max_files: int | None = None
    ) -> Refresh:
        """Start a streaming refresh from incoming files; see ``resolve_file_limit``."""
        raw_df = self.table.text(True, resolve_file_limit(self.stored.view, max_files))
        records = self._records(raw_df, Intake(self.table.name))
        return start_refresh(
            self.stored, records, checkpoint_folder(self.stored), every
        )

    def _records(self, raw_df: DataFrame, monitor: Intake) -> DataFrame:
        """Return the table's records, parsing only the fields the view needs."""
        view = self.stored.view
        parser = self.table.log_format.only(view.source_paths)
        return monitor.timed(monitor.parse(parser, raw_df), view.time)


def resolve_file_limit(view: View, max_files: int | None = None) -> int | None:
    """Return the per-batch file limit: ``max_files`` (0 means none) or the view type's default."""
    if max_files is None:
        return DETAIL_FILES_PER_BATCH if isinstance(view, DetailView) else None
    if max_files and not isinstance(view, DetailView):
        raise ValueError(
            "a rollup takes all waiting files at once, so that none is late"
        )
    return max_files or None


def get_stored_view(
    spark: SparkSession,
    output_dir: str,
    family: Family,
    view_name: str | None = None,
    custom_view: View | None = None,
) -> StoredView:
    """Return the view at ``<output_dir>/<family>/<view_name>``, by default the five-minute view.

    The name selects one of the family's built-in views unless ``custom_view`` is given.
    """
    name = view_name or family.main_view
    return StoredView(
        spark, custom_view or family.view(name), f"{output_dir}/{family.name}/{name}"
    )


def checkpoint_folder(stored_view: StoredView) -> str:
    """Return the streaming checkpoint directory, a sibling of the view's directory."""
    return f"{stored_view.path}_checkpoint"


def prepare_refreshes(
    spark: SparkSession,
    sources: Iterable[LogSource],
    output_dir: str,
    view_name: str | None = None,
    custom_view: View | None = None,
    max_lost: float = DEFAULT_MAX_LOSS_RATIO,
) -> list[FamilyRefresh]:
    """Declare and validate a table for each source.

    All sources are validated before any view is modified. Views come from ``get_stored_view``.
    """

    def prepare(source: LogSource) -> FamilyRefresh:
        family, folder = source
        stored_view = get_stored_view(spark, output_dir, family, view_name, custom_view)
        table_name = derive_table_name(spark, family.name, family.log_format, folder)
        table = declare_log_table(spark, table_name, family.log_format, folder)
        raw_df = table.text()
        time_field = stored_view.view.time
        time_field.require(table.log_format.schema)
        require_time_field(
            raw_df,
            table.log_format.only(time_field.paths).parse(raw_df),
            time_field,
            folder,
        )
        return FamilyRefresh(family, table, stored_view, max_lost)

    return run_concurrently(spark, prepare, sources)


def summarize_views(refreshes: Iterable[FamilyRefresh]) -> DataFrame:
    """Summarize rollups by family and date: event count, window count, first and last window."""
    family_dfs = [
        refresh.stored.read().select(
            F.lit(refresh.family.name).alias("family"),
            WINDOW_START,
            F.col(refresh.stored.view.count_column).alias("events"),
        )
        for refresh in refreshes
    ]
    by_window = reduce(DataFrame.union, family_dfs).groupBy("family", WINDOW_START)
    return (
        by_window.agg(F.sum("events").alias("events"))
        .groupBy("family", utc_date(F.col(WINDOW_START)).alias(EVENT_DATE))
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("window_count"),
            F.min(WINDOW_START).alias("first_window"),
            F.max(WINDOW_START).alias("last_window"),
        )
    )


def run_concurrently[Item, Result](
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run each item's Spark jobs concurrently so a small family does not leave the cluster idle."""
    with ThreadPoolExecutor(len(FAMILIES)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]
