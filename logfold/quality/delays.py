"""Backtest watermark delays on historical data to estimate what a streaming rollup would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logfold.functions.names import column
from logfold.functions.times import bucket_start, duration_seconds
from logfold.operators.fields import Field, extract_timed_events
from logfold.operators.metrics import sum_measures
from logfold.operators.seeds import with_seed_rows
from logfold.plans.views import RollupView
from logfold.sources.schemas import DELIVERED_AT
from logfold.storage import truncate_lineage
from logfold.streaming.refresh import DEFAULT_INTERVAL

CANDIDATE_DELAYS = (1, 5, 15, 60, 360, 1440)


def evaluate_watermark_delays(
    records: DataFrame,
    view: RollupView,
    bytes_field: Field,
    delay_minutes: Sequence[int] = CANDIDATE_DELAYS,
    refresh_interval: str = DEFAULT_INTERVAL,
) -> DataFrame:
    """Count the events and bytes that the view would have dropped as late for each candidate delay.

    Records are assigned to refresh intervals by delivery time. A record is dropped if its window
    ends at or before the watermark: the maximum event time of all earlier refreshes, minus the delay.

    The input is scanned once and aggregated to one row per refresh and window, regardless of size.
    Only the running maximum uses a single partition, and it processes one row per refresh.
    """
    aggregated_df = truncate_lineage(
        _aggregate_by_refresh_and_window(records, view, bytes_field, refresh_interval)
    )
    prior_refreshes = Window.orderBy("refresh").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_max_df = (
        aggregated_df.groupBy("refresh")
        .agg(F.max("newest").alias("newest"))
        .select("refresh", F.max("newest").over(prior_refreshes).alias("newest_before"))
    )

    delays = F.explode(F.lit(sorted(set(delay_minutes)))).alias("delay_minutes")
    is_late = F.col("window_end") <= F.col("newest_before") - 60 * F.col(
        "delay_minutes"
    )
    windows_df = (
        aggregated_df.join(running_max_df, "refresh")
        .select("*", delays)
        .groupBy("delay_minutes", "window_end")
        .agg(
            F.sum("events").alias("total_events"),
            F.sum(F.when(is_late, F.col("events"))).alias("dropped_events"),
            F.max(F.when(is_late, 1)).alias("affected_windows"),
            F.sum(F.when(is_late, F.col("bytes"))).alias("dropped_bytes"),
        )
    )
    metric_cols = windows_df.drop("delay_minutes", "window_end").columns
    totals_df = (
        with_seed_rows(windows_df, delays)
        .groupBy("delay_minutes")
        .agg(*sum_measures(metric_cols))
    )
    dropped_ratio = F.coalesce(
        F.try_divide("dropped_events", "total_events"), F.lit(0.0)
    )
    return totals_df.withColumn("dropped_share", dropped_ratio)


def _aggregate_by_refresh_and_window(
    records: DataFrame, view: RollupView, bytes_field: Field, refresh_interval: str
) -> DataFrame:
    """Compute the event count, total bytes and max event time (epoch seconds) per refresh and window."""
    events_df = extract_timed_events(
        records, view.time, [bytes_field, Field(DELIVERED_AT, type="timestamp")]
    )
    event_time = column(view.time.name)
    window_end = F.unix_seconds(
        bucket_start(event_time, view.width)
    ) + duration_seconds(view.width)
    refresh_start = bucket_start(F.col(DELIVERED_AT), refresh_interval)
    return events_df.groupBy(
        refresh_start.alias("refresh"), window_end.alias("window_end")
    ).agg(
        F.count("*").alias("events"),
        F.sum(column(bytes_field.name)).alias("bytes"),
        F.max(F.unix_seconds(event_time)).alias("newest"),
    )
