"""Seed rows that make expected groups appear in a report even when they have no data."""

from pyspark.sql import Column, DataFrame


def with_seed_rows(df: DataFrame, *keys: Column) -> DataFrame:
    """Append a seed row with the constant ``keys``, or one row per element if they explode.

    All other columns are null in seed rows. Aggregates ignore nulls, so grouping by the keys leaves
    existing results unchanged and produces a row of zeros for an otherwise missing group.
    """
    seeds = df.sparkSession.range(0, 1, numPartitions=1).select(*keys)
    return df.unionByName(seeds, allowMissingColumns=True)
