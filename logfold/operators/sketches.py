"""Approximate aggregations for high-cardinality fields, using mergeable sketches.

Each task summarises its rows in a fixed-size sketch, and only sketches are shuffled. They are
merged in two stages, so that no single task has to read one sketch per input split.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from logfold.functions.names import column, quoted
from logfold.operators.seeds import with_seed_rows

# 2^14 HyperLogLog registers: a standard error of 0.8%, and close to exact for small counts.
HLL_PRECISION = 14

# Number of buckets that the first merge stage is parallelised over.
MERGE_FAN_IN = 256

# A frequent-items sketch's count error is less than this factor times total rows / capacity.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_distinct(df: DataFrame, field: str, by: Sequence[str] = ()) -> DataFrame:
    """Return exact ``filled_rows`` and approximate ``distinct_values`` of ``field`` per ``by``."""
    return (
        _build_distinct_sketches(df, field, by)
        .groupBy(*map(quoted, by))
        .agg(*_estimate_aggregates())
    )


def estimate_distinct_by_scope(
    df: DataFrame, field: str, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``estimate_distinct`` for several named grouping sets in a single pass.

    Coarser scopes merge the finest-grained sketches, so a value that occurs in several of the
    merged groups counts once. Columns outside a row's ``scope`` are null. A global scope (with no
    grouping columns) produces a row even if there are no values.
    """
    keys = list(dict.fromkeys(key for scope in scopes.values() for key in scope))
    sketches = _build_distinct_sketches(
        df.where(column(field).isNotNull()), field, keys
    )
    key_types = {key: sketches.schema[key].dataType for key in keys}
    scope_structs = [
        F.struct(
            F.lit(name).alias("scope"),
            *(
                (column(k) if k in scope else F.lit(None).cast(key_types[k])).alias(k)
                for k in keys
            ),
        )
        for name, scope in scopes.items()
    ]
    exploded = sketches.select(
        F.inline(F.array(*scope_structs)), "filled_rows", "sketch"
    )
    for name, scope in scopes.items():
        if not scope:
            exploded = with_seed_rows(exploded, F.lit(name).alias("scope"))
    return exploded.groupBy("scope", *map(quoted, keys)).agg(*_estimate_aggregates())


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return one row per column of ``df``: ``field``, ``filled_rows`` and ``distinct_values``."""
    partial_sketches = _group_by_merge_bucket(df).agg(
        *(F.struct(*_sketch_aggregates(name)).alias(name) for name in df.columns)
    )
    estimates = [
        F.struct(F.lit(name).alias("field"), *_estimate_aggregates(f"{quoted(name)}."))
        for name in df.columns
    ]
    return partial_sketches.agg(F.array(*estimates).alias("fields")).select(
        F.inline("fields")
    )


def heavy_hitters(
    df: DataFrame, fields: Sequence[str], share: float, tolerance: float
) -> DataFrame:
    """Find the combinations of ``fields`` that account for at least ``share`` of the rows.

    Returns the fields, ``estimated_rows`` and the exact ``total_rows``; rows with a null field are
    excluded. Regardless of input order, the Misra-Gries sketch never undercounts, and overcounts by
    at most ``tolerance * total_rows``. Every combination that reaches ``share`` is therefore
    reported, and none below ``share - tolerance``.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("share and tolerance must satisfy 0 < tolerance < share <= 1")
    max_results = math.ceil(1 / (share - tolerance))
    capacity = max(max_results, math.ceil(_FREQUENT_ITEMS_ERROR / tolerance))

    non_null_df = df.select(*map(quoted, fields))
    for field in fields:
        non_null_df = non_null_df.where(column(field).isNotNull())
    items = non_null_df.select(F.to_json(F.struct("*")).alias("item"))
    partial_sketches = _group_by_merge_bucket(items).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(item, {capacity})").alias("sketch"),
    )
    # Group by a constant so that empty input, which has no sketches to combine, returns no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
    )
    estimates = merged.selectExpr(
        "total_rows", f"inline(approx_top_k_estimate(sketch, {max_results}))"
    )
    frequent_items = estimates.where(F.col("count") / F.col("total_rows") >= share)
    return frequent_items.select(
        F.inline(F.array(F.from_json("item", non_null_df.schema))),
        F.col("count").alias("estimated_rows"),
        "total_rows",
    )


def _group_by_merge_bucket(df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group ``df`` by the ``by`` columns and a merge bucket derived from the partition ID."""
    bucketed = df.withColumn("_merger", F.spark_partition_id() % MERGE_FAN_IN)
    return bucketed.groupBy("_merger", *map(quoted, by))


def _build_distinct_sketches(df: DataFrame, field: str, by: Sequence[str]) -> DataFrame:
    return _group_by_merge_bucket(df.select(*map(quoted, [*by, field])), by).agg(
        *_sketch_aggregates(field)
    )


def _sketch_aggregates(field: str) -> list[Column]:
    # Hash values first because the sketch supports few data types and ignores empty strings.
    hashed = F.when(column(field).isNotNull(), F.xxhash64(column(field)))
    return [
        F.count(column(field)).alias("filled_rows"),
        F.hll_sketch_agg(hashed, HLL_PRECISION).alias("sketch"),
    ]


def _estimate_aggregates(prefix: str = "") -> list[Column]:
    merged = F.hll_union_agg(f"{prefix}sketch")
    return [
        F.coalesce(F.sum(f"{prefix}filled_rows"), F.lit(0)).alias("filled_rows"),
        F.hll_sketch_estimate(merged).alias("distinct_values"),
    ]
