"""Per-refresh metrics for a streaming rollup: records counted, dropped as late or missing event time.

Spark's own dropped-rows metric counts groups after partial aggregation and is lost when the process
exits. This report counts records and is persisted. A single stream feeds both the view and the
report, so they use the same batches and watermark, even with a processing-time trigger.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.names import column
from logfold.functions.times import bucket_start, duration_seconds, utc_date
from logfold.operators.fields import Field, map_fields
from logfold.plans.views import DistinctRollupView, RollupView
from logfold.sinks.batches import BatchStore
from logfold.sinks.views import StoredView
from logfold.sources.schemas import DELIVERED_AT
from logfold.streaming.refresh import (
    DEFAULT_INTERVAL,
    validate_checkpoint,
    prepare_for_stream,
    start_stream,
)

_DELIVERED_AT_FIELD = Field(DELIVERED_AT, type="timestamp")

# To support chained aggregations, Spark filters late rows by the previous batch's watermark.
# Disabling that uses the current one: the max event time of all earlier batches minus the delay.
_CURRENT_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

_REPORT_SCHEMA = """
    refresh_id bigint, delivery_date date, watermark timestamp, input_rows bigint,
    untimed_rows bigint, dropped_rows bigint, dropped_bytes bigint, counted_rows bigint,
    newest_event_millis bigint
"""


@dataclass(frozen=True)
class LatenessReport:
    """Persisted late-data report for a rollup. ``volume`` is the field with a record's byte count."""

    spark: SparkSession
    view: RollupView
    volume: Field
    path: str

    @property
    def source_paths(self) -> list[str]:
        """The field paths required from the source."""
        return [*self.view.time.paths, *self.volume.paths, DELIVERED_AT]

    def start(
        self,
        records: DataFrame,
        checkpoint: str,
        every: str = DEFAULT_INTERVAL,
        view_path: str | None = None,
    ) -> StreamingQuery:
        """Start a stream that appends one report row per refresh.

        If ``view_path`` is given, the same stream also refreshes the view stored there.
        """
        has_rows = BatchStore(self.spark, self.path).latest() is not None
        validate_checkpoint(self.spark, checkpoint, self.path, has_rows)
        self.view.time.require(records.schema)
        events_df = map_fields(
            records, [self.view.time, self.volume, _DELIVERED_AT_FIELD]
        )
        if view_path is None:
            writer = events_df.writeStream.foreachBatch(self._account_for)
            return start_stream(self.spark, writer, checkpoint, every)
        if isinstance(self.view, DistinctRollupView):
            raise ValueError(
                "a view that merges copies does not count what the report counts"
            )

        stored_view = StoredView(self.spark, self.view, view_path)
        prepare_for_stream(stored_view, checkpoint)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                rollup_df = batch_df.where("closed IS NOT NULL").select("closed.*")
                stored_view.add_streamed(rollup_df, batch_id)
                self._account_for(batch_df.where("closed IS NULL"), batch_id)
            finally:
                batch_df.unpersist()

        closed_windows_df = self.view.build(records).select(
            F.struct("*").alias("closed")
        )
        combined_df = events_df.unionByName(closed_windows_df, allowMissingColumns=True)
        writer = combined_df.writeStream.foreachBatch(process_batch)
        return start_stream(
            self.spark, writer, checkpoint, every, _CURRENT_WATERMARK_CONF
        )

    def read(self) -> DataFrame:
        """Return one row per non-empty refresh, with its untimed, dropped and counted row totals.

        ``watermark`` is the watermark applied to that refresh, and ``delivery_date`` is the date
        of its latest delivery.
        """
        paths = BatchStore(self.spark, self.path).committed()
        report_df = self.spark.read.schema(_REPORT_SCHEMA).parquet(*paths)
        return report_df.where("input_rows > 0").drop("newest_event_millis")

    def _account_for(self, events_df: DataFrame, batch_id: int) -> None:
        batch_store = BatchStore(self.spark, self.path)
        if batch_store.holds(batch_id):
            return
        prev_max_millis = F.lit(self._newest_event_millis(batch_store)).cast("bigint")
        watermark = prev_max_millis - 1000 * duration_seconds(self.view.delay)

        event_time = column(self.view.time.name)
        window_start = F.unix_millis(bucket_start(event_time, self.view.width))
        is_late = window_start + 1000 * duration_seconds(self.view.width) <= watermark
        metrics_df = events_df.agg(
            F.lit(batch_id).cast("bigint").alias("refresh_id"),
            utc_date(F.max(DELIVERED_AT)).alias("delivery_date"),
            F.timestamp_millis(watermark).alias("watermark"),
            F.count("*").alias("input_rows"),
            F.count_if(event_time.isNull()).alias("untimed_rows"),
            F.count_if(is_late).alias("dropped_rows"),
            F.coalesce(
                F.sum(F.when(is_late, column(self.volume.name))), F.lit(0)
            ).alias("dropped_bytes"),
            (F.count(event_time) - F.count_if(is_late)).alias("counted_rows"),
            F.greatest(prev_max_millis, F.unix_millis(F.max(event_time))).alias(
                "newest_event_millis"
            ),
        )
        batch_store.commit(batch_id, metrics_df)

    def _newest_event_millis(self, batch_store: BatchStore) -> int | None:
        """Return the max event time so far. Every row stores it so the watermark survives restarts."""
        latest_path = batch_store.latest()
        if latest_path is None:
            return None
        return (
            self.spark.read.schema(_REPORT_SCHEMA)
            .parquet(latest_path)
            .first()
            .newest_event_millis
        )
