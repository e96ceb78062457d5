"""A rollup that upserts each batch into the stored view, so late events update earlier windows.

Unlike a streaming rollup, it neither drops late data nor waits for windows to close. Each batch
rewrites only the date partitions it affects, into a new directory, and the view consists of the
latest version of each partition.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.names import quoted
from logfold.functions.times import utc_date
from logfold.operators.filters import EVENT_DATE
from logfold.operators.rollup import WINDOW_START
from logfold.plans.views import DistinctRollupView, Measure, RollupView
from logfold.sinks.batches import BatchStore
from logfold.sinks.views import StoredView
from logfold.sources.schemas import DELIVERED_AT
from logfold.streaming.refresh import (
    DEFAULT_INTERVAL,
    validate_checkpoint,
    start_stream,
)

_DELIVERY_DATE = "delivery_date"
_DELIVERY_RANGE_MEASURES = (
    Measure(
        "first_batch", _DELIVERY_DATE, "date", stored="first_batch", aggregate="min"
    ),
    Measure("last_batch", _DELIVERY_DATE, "date", stored="last_batch", aggregate="max"),
)


@dataclass(frozen=True)
class MergedView:
    """A stored rollup that also tracks the first and last delivery date of each row's events."""

    spark: SparkSession
    view: RollupView
    path: str

    def __post_init__(self) -> None:
        is_mergeable = all(measure.can_be_combined for measure in self.view.measures)
        if isinstance(self.view, DistinctRollupView) or not is_mergeable:
            raise ValueError(
                "averages and distinct counts cannot be merged batch by batch"
            )

    def merge(self, records: DataFrame, batch_id: int | str) -> bool:
        """Idempotently upsert a batch into the view; return False if it was already committed."""
        batch_store = BatchStore(self.spark, self.path)
        if batch_store.holds(batch_id):
            return False
        stored_view = self._stored()
        batch_df = records.withColumn(_DELIVERY_DATE, utc_date(F.col(DELIVERED_AT)))
        rollup_df = stored_view.view.build(batch_df)
        if affected_paths := self._touched_versions(records):
            group_keys = [WINDOW_START, *(quoted(key.name) for key in self.view.keys)]
            agg_exprs = (measure.combined() for measure in stored_view.view.measures)
            rollup_df = (
                rollup_df.unionByName(self._read(affected_paths))
                .groupBy(*group_keys)
                .agg(*agg_exprs)
            )
        batch_store.commit(
            batch_id, stored_view.in_stored_form(rollup_df), partition_by=[EVENT_DATE]
        )
        return True

    def start(
        self, records: DataFrame, checkpoint: str, every: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start a streaming query that upserts each micro-batch under its batch ID."""
        has_streamed_batches = BatchStore(self.spark, self.path).holds(0)
        validate_checkpoint(self.spark, checkpoint, self.path, has_streamed_batches)
        writer = records.writeStream.foreachBatch(self.merge)
        return start_stream(self.spark, writer, checkpoint, every)

    def read(self) -> DataFrame:
        """Read the view as of the last committed batch."""
        return self._read(list(self._versions().values()))

    def superseded(self) -> list[str]:
        """Return the paths of old partition versions, safe to delete once no reader uses them."""
        history = self._history()
        latest_paths = dict(history)
        return [path for day, path in history if path != latest_paths[day]]

    def _stored(self) -> StoredView:
        measures = (*self.view.measures, *_DELIVERY_RANGE_MEASURES)
        return StoredView(self.spark, replace(self.view, measures=measures), self.path)

    def _read(self, paths: list[str]) -> DataFrame:
        stored_view = self._stored()
        df = self.spark.read.schema(stored_view.schema).parquet(*paths)
        return stored_view.from_stored_form(df).drop(EVENT_DATE)

    def _versions(self) -> dict[date, str]:
        """Map each event date to the path of its latest partition version."""
        return dict(self._history())

    def _history(self) -> list[tuple[date, str]]:
        """Return the date and path of every committed partition version, oldest first."""
        partitions = BatchStore(self.spark, self.path).partitions(EVENT_DATE)
        return [(date.fromisoformat(day), path) for day, path in partitions]

    def _touched_versions(self, records: DataFrame) -> list[str]:
        """Return the current partition paths affected by ``records``.

        Collects at most one row per date to the driver.
        """
        latest_paths = self._versions()
        if not latest_paths:
            return []
        dates_df = records.select(
            utc_date(self.view.time.value(records.schema)).alias(EVENT_DATE)
        )
        affected_dates = (
            dates_df.where(F.col(EVENT_DATE).isin(*latest_paths)).distinct().collect()
        )
        return [latest_paths[row[EVENT_DATE]] for row in affected_dates]
