"""Exact top-k rankings.

Terms are ranked by total descending, with ties broken by term ascending. Null terms are excluded.
Terms are aggregated before ranking, and each task keeps only its local top k per group before the
shuffle, so no single task processes all the terms of a group.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logfold.functions.lists import distinct_values
from logfold.functions.names import column, quoted
from logfold.operators.histograms import AUTO, BUCKET_START, time_histogram
from logfold.operators.metrics import sum_measures
from logfold.operators.rollup import DEFAULT_WIDTH, WINDOW_START

RANK = "rank"
DEFAULT_SIZE = 10

# Top terms are broadcast only when the requested sizes guarantee at most this many rows.
MAX_BROADCAST_ROWS = 10_000


def top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    size: int,
    partition_by: Sequence[str] = (),
    rank_col: str = RANK,
) -> DataFrame:
    """Return the top ``size`` rows by ``order_by``, ranked from 1, overall or per partition."""
    if not partition_by:
        df = df.orderBy(*order_by).limit(size)
    row_num = F.row_number().over(
        Window.partitionBy(*map(quoted, partition_by)).orderBy(*order_by)
    )
    return df.select(row_num.alias(rank_col), "*").where(column(rank_col) <= size)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the upper bound ``max_rows`` is small; otherwise let Spark decide."""
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def preview(
    df: DataFrame, size: int = 10, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``size`` rows. The result is non-deterministic without ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(size)


def top_terms(
    view: DataFrame,
    fields: Sequence[str],
    measure: str,
    size: int = DEFAULT_SIZE,
    extra_measures: Sequence[str] = (),
) -> DataFrame:
    """Return the top combinations of ``fields`` by ``measure``, with their rank and totals.

    A row counts once for each distinct element of an array field. ``extra_measures`` are also
    summed, but do not affect the ranking.
    """
    for field in fields:
        view = _explode_terms(view, field).where(column(field).isNotNull())
    totals = view.groupBy(*map(quoted, fields)).agg(
        *sum_measures([measure, *extra_measures])
    )
    return top_n_rows(totals, _order_by_total(measure, *fields), size)


def top_terms_with_missing(
    view: DataFrame, field: str, measure: str, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the top terms, ranking nulls as a ``Missing`` bucket that sorts last on ties.

    ``bucket_kind`` distinguishes that bucket from an actual term named ``Missing``.
    """
    totals = (
        _explode_terms(view, field).groupBy(quoted(field)).agg(*sum_measures([measure]))
    )
    return top_n_rows(totals, _order_by_total(measure, field), size).select(
        RANK,
        F.when(column(field).isNull(), "missing")
        .otherwise("term")
        .alias("bucket_kind"),
        F.coalesce(column(field).cast("string"), F.lit("Missing")).alias("term"),
        quoted(measure),
    )


class RankingLevel(NamedTuple):
    """One level of a nested ranking: its field, rank and total column names, and top-k size."""

    field: str
    rank: str
    total: str
    size: int = DEFAULT_SIZE


def top_terms_nested(
    view: DataFrame, levels: Sequence[RankingLevel], measure: str
) -> DataFrame:
    """Return each level's top terms within their parent, with one row per complete path.

    A term is ranked on its full total, including rows whose deeper levels are null. It occupies
    its rank even if it has no complete path.
    """
    leaves = view.groupBy(*(quoted(level.field) for level in levels)).agg(
        *sum_measures([measure])
    )
    top_paths, parent_fields, max_paths = None, [], 1
    for level in levels:
        # Rank nulls last and use a null-safe join instead of filtering them first. This prevents
        # predicate pushdown into the leaf aggregation, so every level reuses the same shuffle.
        candidates, path_cols = leaves.alias("leaf"), []
        if top_paths is not None:
            join_condition = [
                _qualified_column("leaf", p).eqNullSafe(_qualified_column("path", p))
                for p in parent_fields
            ]
            parent_paths = broadcast_if_small(top_paths, max_paths).alias("path")
            candidates = candidates.join(parent_paths, join_condition)
            path_cols = [_qualified_column("path", name) for name in top_paths.columns]
        totals = candidates.groupBy(
            *path_cols, _qualified_column("leaf", level.field)
        ).agg(F.sum(_qualified_column("leaf", measure)).alias(level.total))
        order_by = [
            column(level.field).isNull(),
            *_order_by_total(level.total, level.field),
        ]
        ranked = top_n_rows(totals, order_by, level.size, parent_fields, level.rank)
        top_paths = ranked.where(column(level.field).isNotNull())
        parent_fields.append(level.field)
        max_paths *= level.size
    fields, ranks, totals, _ = zip(*levels, strict=True)
    return top_paths.select(*map(quoted, [*fields, *ranks, *totals]))


def top_series(
    view: DataFrame,
    field: str,
    measure: str,
    size: int = DEFAULT_SIZE,
    interval: str = AUTO,
    time_col: str = WINDOW_START,
    width: str = DEFAULT_WIDTH,
) -> DataFrame:
    """Return a time series for each of the overall top terms: term, bucket, rank and total."""
    series = _aggregate_time_series(view, field, measure, interval, time_col, width)
    term_ranks = top_terms(series, [field], measure, size).select(quoted(field), RANK)
    ranked_series = series.join(broadcast_if_small(term_ranks, size), field)
    return ranked_series.select(quoted(field), BUCKET_START, RANK, quoted(measure))


def top_per_bucket(
    view: DataFrame,
    field: str,
    measure: str,
    size: int = DEFAULT_SIZE,
    interval: str = AUTO,
    time_col: str = WINDOW_START,
    width: str = DEFAULT_WIDTH,
) -> DataFrame:
    """Return the top terms within each time bucket: bucket, rank, term and total."""
    series = _aggregate_time_series(view, field, measure, interval, time_col, width)
    ranked = top_n_rows(series, _order_by_total(measure, field), size, [BUCKET_START])
    return ranked.select(BUCKET_START, RANK, quoted(field), quoted(measure))


def _aggregate_time_series(
    view: DataFrame, field: str, measure: str, interval: str, time_col: str, width: str
) -> DataFrame:
    """Sum ``measure`` per bucket and non-null term. Null terms still affect the auto interval."""
    series = time_histogram(
        _explode_terms(view, field), [measure], interval, [field], time_col, width
    )
    return series.where(column(field).isNotNull())


def _explode_terms(view: DataFrame, field: str) -> DataFrame:
    """Explode ``field`` into one row per distinct element if it is an array column."""
    if isinstance(view.select(quoted(field)).schema[0].dataType, ArrayType):
        return view.withColumn(field, F.explode_outer(distinct_values(column(field))))
    return view


def _order_by_total(total_col: str, *term_cols: str) -> list[Column]:
    return [
        column(total_col).desc(),
        *(column(name).asc_nulls_last() for name in term_cols),
    ]


def _qualified_column(alias: str, name: str) -> Column:
    return F.col(f"{alias}.{quoted(name)}")
