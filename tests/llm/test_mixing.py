from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logfold.llm.mixing import (
    cyclic_weights,
    mix_documents,
    plan_mix,
    transfer_probability_mass,
)
from tests.comparing import rows
from tests.llm.corpus import documents, table

_CHANCES = st.floats(0.001, 0.999)
_SIZES = st.integers(1, 20_000)


def make_weights_df(spark, **source_weights):
    return table(spark, "source string, weight double", source_weights.items())


def corpus(spark):
    sources = ["big"] * 6 + ["middle"] * 3 + ["small"]
    return documents(
        spark, [(i, "w " * (1 + i * 7 % 23), sources[i % 10]) for i in range(900)]
    )


@settings(deadline=None, max_examples=50)
@given(_CHANCES, _SIZES, _CHANCES, _SIZES)
def test_transfer_rounds_one_probability_and_preserves_word_count_and_expectations(
    p, p_size, q, q_size
):
    uniform_draws = (np.arange(2000) + 0.5) / 2000
    outcomes = np.array(
        [transfer_probability_mass(p, p_size, q, q_size, u) for u in uniform_draws]
    )
    assert np.isin(outcomes, (0, 1)).any(axis=1).all()
    assert outcomes @ (p_size, q_size) == pytest.approx(p * p_size + q * q_size)
    assert outcomes.mean(axis=0) == pytest.approx((p, q), abs=1e-3)


def test_deep_tree_meets_targets_within_half_a_document_regardless_of_partitioning(
    spark,
):
    docs = corpus(spark)
    weights_df = make_weights_df(spark, big=1, middle=1, small=5)
    plan_df = plan_mix(docs, weights_df, budget=1.1, block_size=10)
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("size"), F.sum("taken")
    )
    (_, big_size, *_), (_, middle_size, *_), (_, small_size, *_) = actual = rows(
        totals_df
    )
    uncapped_target = (1.1 * (big_size + middle_size + small_size) - 2 * small_size) / 2

    assert [target for _, _, target, _, _ in actual] == pytest.approx(
        [uncapped_target, uncapped_target, 2 * small_size]
    )
    for _, source_size, target, total_size, sampled_size in actual:
        assert total_size == source_size and abs(sampled_size - target) <= 23 / 2
    assert set(rows(plan_df.select("source", "copies"))) == {
        *(("big", 0), ("big", 1), ("middle", 1), ("middle", 2), ("small", 2))
    }
    assert plan_df.count() == 900
    assert rows(
        plan_mix(docs.repartition(5), weights_df, budget=1.1, block_size=10)
    ) == rows(plan_df)


def test_different_seeds_sample_different_documents(spark):
    docs = corpus(spark)
    weights_df = make_weights_df(spark, big=1)
    first_plan, second_plan = (
        plan_mix(docs, weights_df, budget=0.3, seed=seed) for seed in (1, 2)
    )
    assert rows(first_plan) != rows(second_plan)
    assert rows(first_plan.where("taken > 0").select("source").distinct()) == [("big",)]


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    docs = documents(
        spark, [(1, "a", source) for source in (None, "é", "a", "B", "a", "")]
    )
    actual = rows(cyclic_weights(docs, (5, 2, 1)))
    assert actual == [(None, 2), ("", 5), ("B", 2), ("a", 1), ("é", 5)]


def test_upsamples_entire_rows_with_null_or_duplicate_ids_and_sources(spark):
    nonempty_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (1, "a b", "x"),
        (None, "w " * 50_000, "x"),
    ]
    docs = documents(spark, [*nonempty_rows, (3, None, "x"), (4, "", "only empty")])
    mixed_df = mix_documents(docs, cyclic_weights(docs, [1]), budget=5)
    assert mixed_df.columns == docs.columns
    assert Counter(rows(mixed_df)) == Counter(rows(documents(spark, nonempty_rows * 2)))


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_documents(docs, cyclic_weights(docs, [1])).count() == 0
