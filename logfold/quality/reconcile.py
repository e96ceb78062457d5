"""Reconcile a rollup with its source to detect duplicated, not yet emitted and dropped data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.functions.names import column
from logfold.functions.times import bucket_start
from logfold.operators.fields import extract_timed_events
from logfold.operators.metrics import sum_measures
from logfold.operators.rollup import WINDOW_START
from logfold.plans.views import RollupView


def reconcile_view(
    records: DataFrame, view_df: DataFrame, view: RollupView
) -> DataFrame:
    """Compare source and view event counts, returning one row per window found in either.

    ``difference`` is the view count minus the source count. ``status`` is ``ok`` if they match,
    ``excess`` if the view has more, ``missing`` if it has none, and ``short`` otherwise. Neither
    input is modified, and they are combined with a union and one aggregation instead of a join.
    """
    source_counts_df = extract_timed_events(records, view.time).select(
        bucket_start(column(view.time.name), view.width).alias(WINDOW_START),
        F.lit(1).alias("source_count"),
    )
    view_counts_df = view_df.select(
        WINDOW_START, column(view.count_column).alias("view_count")
    )
    windows_df = (
        source_counts_df.unionByName(view_counts_df, allowMissingColumns=True)
        .groupBy(WINDOW_START)
        .agg(*sum_measures(["source_count", "view_count"]))
    )
    difference = F.col("view_count") - F.col("source_count")
    status = (
        F.when(difference == 0, "ok")
        .when(difference > 0, "excess")
        .when(F.col("view_count") == 0, "missing")
        .otherwise("short")
    )
    return windows_df.withColumns({"difference": difference, "status": status})


def summarize_by_status(windows_df: DataFrame) -> DataFrame:
    """Group ``reconcile_view`` output by ``status``, counting windows and summing their counts."""
    sum_exprs = sum_measures(["source_count", "view_count", "difference"])
    return windows_df.groupBy("status").agg(F.count("*").alias("windows"), *sum_exprs)
