"""Build time series by aggregating a view's windows into coarser time buckets."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.functions.names import column, quoted
from logfold.functions.times import (
    CALENDAR_INTERVALS,
    as_utc,
    bucket_start,
    duration_seconds,
)
from logfold.operators.filters import Filters
from logfold.operators.metrics import sum_measures
from logfold.operators.rollup import DEFAULT_WIDTH, WINDOW_START
from logfold.storage import truncate_lineage

BUCKET_START = "bucket_start"

AUTO = "auto"
MAX_AUTO_BUCKETS = 100
AUTO_INTERVALS = (
    "5 minutes",
    "10 minutes",
    "30 minutes",
    "1 hour",
    "3 hours",
    "12 hours",
    "day",
    *CALENDAR_INTERVALS,
)
CALENDAR_GRAINS = ("hour", "day", *CALENDAR_INTERVALS)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def time_histogram(
    view: DataFrame,
    measures: Sequence[str],
    interval: str = AUTO,
    by: Sequence[str] = (),
    time_col: str = WINDOW_START,
    width: str = DEFAULT_WIDTH,
) -> DataFrame:
    """Sum ``measures``, grouped by ``bucket_start`` and the ``by`` columns.

    Empty buckets are omitted and partial buckets are kept. ``width`` is the view's window width;
    the interval must be a multiple of it. An automatic interval is chosen from per-window totals,
    which are then re-aggregated, so the view is scanned only once.
    """
    if interval == AUTO:
        view = truncate_lineage(
            time_histogram(view, measures, width, by, time_col, width)
        )
        time_col = BUCKET_START
    bucket = bucket_start(
        column(time_col), resolve_interval(view, interval, time_col, width)
    )
    non_null_df = view.where(column(time_col).isNotNull())
    return non_null_df.groupBy(bucket.alias(BUCKET_START), *map(quoted, by)).agg(
        *sum_measures(measures)
    )


def calendar_totals(
    view: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    time_col: str = WINDOW_START,
) -> DataFrame:
    """Sum ``measures``, grouped by ``grain`` (hour to year), ``bucket_start`` and ``by``.

    The view is scanned once; coarser grains are rolled up from the hourly totals.
    """
    hourly = time_histogram(view, measures, "hour", by, time_col)
    starts = [
        bucket_start(F.col(BUCKET_START), grain).alias(grain)
        for grain in CALENDAR_GRAINS
    ]
    unpivoted = hourly.unpivot(
        [*map(quoted, [*by, *measures])], starts, "grain", "period"
    )
    period_start = F.col("period").alias(BUCKET_START)
    return unpivoted.groupBy("grain", period_start, *map(quoted, by)).agg(
        *sum_measures(measures)
    )


def resolve_interval(
    view: DataFrame,
    interval: str = AUTO,
    time_col: str = WINDOW_START,
    width: str = DEFAULT_WIDTH,
) -> str:
    """Validate an explicit interval, or choose one from the range of the view's time column."""
    if interval != AUTO:
        check_interval(interval, width)
        return interval
    epoch_seconds = F.unix_seconds(column(time_col))
    start_epoch, end_epoch = view.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    return choose_interval(start_epoch or 0, end_epoch or 0, width)


def check_interval(interval: str, width: str) -> None:
    """Raise ``ValueError`` unless ``interval`` is a positive multiple of the window width."""
    if not _is_multiple_of_window(interval, width):
        raise ValueError(f"a bucket of {interval} is no multiple of the view's {width}")


def interval_label(interval: str) -> str:
    """Return the interval's short chart label, such as ``30m``, ``3h`` or ``week``."""
    amount, _, unit = interval.partition(" ")
    return amount + unit[:1]


def resolve_interval_from_filters(
    filters: Filters, interval: str = AUTO, width: str = DEFAULT_WIDTH
) -> str:
    """Resolve an automatic interval from the filters' time range if set; else return it as is."""
    if interval != AUTO or filters.start is None:
        return interval
    start_epoch, end_epoch = (
        math.floor(as_utc(bound).timestamp()) for bound in (filters.start, filters.end)
    )
    return choose_interval(start_epoch, end_epoch, width)


def choose_interval(
    start_epoch: int, end_epoch: int, width: str = DEFAULT_WIDTH
) -> str:
    """Return the finest interval with at most 100 buckets in an epoch-second range, else a year."""
    candidates = (
        interval
        for interval in AUTO_INTERVALS
        if _is_multiple_of_window(interval, width)
        and _bucket_number(end_epoch, interval) - _bucket_number(start_epoch, interval)
        < MAX_AUTO_BUCKETS
    )
    return next(candidates, AUTO_INTERVALS[-1])


def _is_multiple_of_window(interval: str, width: str) -> bool:
    seconds = duration_seconds("day" if interval in CALENDAR_INTERVALS else interval)
    return seconds > 0 and seconds % duration_seconds(width) == 0


def _bucket_number(epoch_second: int, interval: str) -> int:
    """Return the sequential index of the bucket containing ``epoch_second``."""
    timestamp = _EPOCH + timedelta(seconds=epoch_second)
    if interval == "year":
        return timestamp.year
    if interval == "month":
        return timestamp.year * 12 + timestamp.month
    if interval == "week":
        return (timestamp.toordinal() - timestamp.weekday()) // 7
    return epoch_second // duration_seconds(interval)
