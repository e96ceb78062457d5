"""Aggregate metrics over a view.

View operators take a ``measure``: an additive column, such as a rollup's event count. Sum it to
count events; counting a rollup's rows would count groups instead.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.names import column
from logfold.operators.filters import Condition, matches
from logfold.operators.sketches import estimate_distinct

VIEW_ROWS = "view_rows"


def sum_measures(measures: Iterable[str]) -> list[Column]:
    """Return a sum expression per measure, aliased to its name and coalesced to 0."""
    return [F.coalesce(F.sum(column(name)), F.lit(0)).alias(name) for name in measures]


def with_row_count(df: DataFrame, measure: str = VIEW_ROWS) -> DataFrame:
    """Add a constant measure of 1, so that summing it counts rows."""
    return df.withColumn(measure, F.lit(1).cast("bigint"))


def with_conditional_measures(
    view: DataFrame, measure: str, conditions: Mapping[str, Condition]
) -> DataFrame:
    """Add one column per named condition: ``measure`` for matching rows, otherwise null."""
    return view.withColumns(
        {
            name: F.when(matches(view, *cond), column(measure))
            for name, cond in conditions.items()
        }
    )


def metric_sum(view: DataFrame, *measures: str) -> DataFrame:
    """Return one row with the sum of each measure."""
    return view.agg(*sum_measures(measures))


def metric_row_count(view: DataFrame) -> DataFrame:
    """Return one row with ``view_rows``, the view's row count."""
    return view.agg(F.count("*").alias(VIEW_ROWS))


def metric_distinct(view: DataFrame, field: str, approx: bool = False) -> DataFrame:
    """Return one row with ``distinct_values``, the distinct count of non-null ``field`` values."""
    if approx:
        return estimate_distinct(view, field).select("distinct_values")
    return view.agg(F.count_distinct(column(field)).alias("distinct_values"))
