"""Tumbling-window aggregation for both batch and streaming DataFrames.

Windows are epoch-aligned, with an inclusive start and an exclusive end. Events with a null
timestamp are dropped. Partial aggregation runs before the shuffle, so even a heavily skewed key
shuffles only one row per task and window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.lists import evaluate_once
from logfold.functions.names import column, quoted
from logfold.functions.times import bucket_start, duration_seconds

WINDOW_START = "start_time"
DEFAULT_WIDTH = "5 minutes"
DEFAULT_DELAY = "1 minute"

_TWO_THOUSAND_YEARS_SECONDS = 730_485 * 86_400


def window_rollup(
    events: DataFrame,
    time_col: str,
    keys: Sequence[str],
    measures: Sequence[Column],
    width: str = DEFAULT_WIDTH,
    watermark_delay: str = DEFAULT_DELAY,
) -> DataFrame:
    """Aggregate events by window and ``keys``, returning ``start_time``, keys and ``measures``.

    In streaming, a window closes once an event ``watermark_delay`` past its end has been seen. The
    window is then emitted once, and any late events for it are dropped.
    """
    events, window = _prepare_window_grouping(events, time_col, width, watermark_delay)
    return _with_window_start(
        events.groupBy(window, *map(quoted, keys)).agg(*measures), width
    )


def distinct_rollup(
    events: DataFrame,
    time_col: str,
    keys: Sequence[str],
    id_cols: Sequence[str] = (),
    count_col: str = "event_count",
    width: str = DEFAULT_WIDTH,
    watermark_delay: str = DEFAULT_DELAY,
) -> DataFrame:
    """Like ``window_rollup``, but count events deduplicated on timestamp, keys and ``id_cols``.

    An event with a null in any of ``id_cols`` is never treated as a duplicate.

    Deduplicates with an aggregation rather than ``dropDuplicates``. This merges duplicates before
    the shuffle and, in streaming, keeps an event's state for exactly as long as its window is open.
    """
    events = events.withColumn("_instant", F.unix_micros(column(time_col)))
    events, window = _prepare_window_grouping(events, time_col, width, watermark_delay)
    deduped = events.groupBy(window, "_instant", *map(quoted, [*keys, *id_cols])).agg(
        F.count("*").alias("_copies")
    )
    weight = F.lit(1)
    for name in id_cols:
        weight = F.when(column(name).isNull(), F.col("_copies")).otherwise(weight)
    counts = deduped.groupBy(WINDOW_START, *map(quoted, keys)).agg(
        F.sum(weight).alias(count_col)
    )
    return _with_window_start(counts, width)


def drop_null_timestamps(events: DataFrame, time_col: str) -> DataFrame:
    """Drop events where ``time_col`` is null, without parsing the timestamp twice."""
    return events.withColumn(time_col, evaluate_once(column(time_col))).where(
        column(time_col).isNotNull()
    )


def _prepare_window_grouping(
    events: DataFrame, time_col: str, width: str, watermark_delay: str
) -> tuple[DataFrame, Column]:
    """Return the events prepared for windowing and the window grouping expression.

    Only streaming needs Spark's window struct, to determine when a window closes. Batch queries
    group by the window start alone, which is faster to hash and shuffle.

    The initial watermark is the 1970 epoch, which would mark all earlier events as late. Streaming
    timestamps are therefore shifted forward by about 2,000 years, as seen in progress reports.
    """
    if events.isStreaming:
        window = F.window(column(time_col), f"{duration_seconds(width)} seconds")
        shifted = events.withColumn(
            time_col, _shift_timestamp(column(time_col), width, 1)
        )
        watermarked = shifted.withWatermark(
            quoted(time_col), f"{duration_seconds(watermark_delay)} seconds"
        )
        return watermarked, window.alias(WINDOW_START)
    return drop_null_timestamps(events, time_col), bucket_start(
        column(time_col), width
    ).alias(WINDOW_START)


def _with_window_start(rollup: DataFrame, width: str) -> DataFrame:
    if rollup.isStreaming:
        return rollup.withColumn(
            WINDOW_START, _shift_timestamp(F.col(WINDOW_START)["start"], width, -1)
        )
    return rollup


def _shift_timestamp(timestamp: Column, width: str, direction: int) -> Column:
    offset_seconds = (
        _TWO_THOUSAND_YEARS_SECONDS
        - _TWO_THOUSAND_YEARS_SECONDS % duration_seconds(width)
    )
    return F.timestamp_micros(
        F.unix_micros(timestamp) + direction * offset_seconds * 1_000_000
    )
