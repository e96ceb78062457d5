"""Tests that sketch estimates stay within error bounds, even when sketch capacity is exceeded."""

import pytest
from pyspark.sql import functions as F

from logfold.operators import sketches
from tests.building import table
from tests.comparing import rows


def test_estimates_are_close_for_high_cardinality_and_exact_for_low(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "id AS `all.different`",
        "string(id % 40000) AS many",
        "IF(id % 3 = 0, NULL, id % 2 = 0) AS flag",
        "'' AS empty_text",
        "string(NULL) AS nothing",
    )
    estimates = {
        field: counts for field, *counts in rows(sketches.estimate_cardinalities(df))
    }
    assert estimates == {
        "all.different": [300_000, pytest.approx(300_000, rel=0.03)],
        "many": [300_000, pytest.approx(40_000, rel=0.03)],
        "flag": [200_000, 2],
        "empty_text": [300_000, 1],
        "nothing": [0, 0],
    }


def test_value_shared_across_groups_counts_once_in_global_scope(spark):
    scopes = {"all": [], "site": ["site"]}
    schema = "site string, client string"
    visits = table(spark, schema, ("a", "x"), ("a", "y"), (None, "x"), ("b", None))
    assert rows(sketches.estimate_distinct_by_scope(visits, "client", scopes)) == [
        ("all", None, 3, 2),
        ("site", None, 1, 1),
        ("site", "a", 2, 2),
    ]
    empty_input_result = sketches.estimate_distinct_by_scope(
        table(spark, schema), "client", scopes
    )
    assert rows(empty_input_result) == [("all", None, 0, 0)]


@pytest.mark.parametrize(
    ("position", "tasks"), [("id", 1), ("199999 - id", 5), ("id * 7919 % 200000", 300)]
)
def test_heavy_hitters_are_found_in_any_input_order_beyond_sketch_capacity(
    spark, position, tasks
):
    total, min_share, tolerance = 200_000, 0.01, 0.005
    pairs = (
        spark.range(total, numPartitions=tasks)
        .select(F.expr(position).alias("n"))
        .selectExpr(
            """CASE WHEN n < 66000 THEN 'hot' WHEN n < 68000 THEN 'just enough'
                    WHEN n < 68999 THEN 'too light' ELSE string(n) END AS source""",
            "IF(n < 68999, 443, int(n % 7)) AS port",
        )
    )
    actual = rows(
        sketches.heavy_hitters(pairs, ["source", "port"], min_share, tolerance)
    )
    assert [(source, port, row_count) for source, port, _, row_count in actual] == [
        ("hot", 443, total),
        ("just enough", 443, total),
    ]
    for (*_, estimate, _), true_count in zip(actual, (66_000, 2_000), strict=True):
        assert 0 <= estimate - true_count <= tolerance * total


def test_heavy_hitters_distinguish_composite_keys_and_skip_null_keys(spark):
    schema = "a string, b string"
    pairs = table(spark, schema, ("x,", "y"), ("x", ",y"), ('"', ""), ("x", None))
    assert rows(sketches.heavy_hitters(pairs, ["a", "b"], 0.2, 0.1)) == [
        ('"', "", 1, 3),
        ("x", ",y", 1, 3),
        ("x,", "y", 1, 3),
    ]
    assert (
        rows(sketches.heavy_hitters(table(spark, schema), ["a", "b"], 0.2, 0.1)) == []
    )
