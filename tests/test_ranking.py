"""Tests for totals, time series and top-k rankings."""

import random
from collections import Counter

import pytest

from logfold.operators import metrics, ranking
from logfold.operators.countries import join_countries
from logfold.operators.histograms import time_histogram
from logfold.operators.panels import (
    Panel,
    query_panel,
    get_filter_options,
    rank_panels,
    rank_panels_with_other,
)
from logfold.operators.ranking import RankingLevel
from tests.building import at, aware_timestamp, table
from tests.comparing import rows


def terms(spark, *records):
    return table(spark, "`aws.term` string, `aws.count` long", *records)


def make_time_series_df(spark, *records):
    timestamped_rows = [
        (aware_timestamp(second), term, count) for second, term, count in records
    ]
    return table(spark, "start_time timestamp, term string, n long", *timestamped_rows)


def test_metrics_distinguish_events_from_rows_and_return_zero_for_empty_view(spark):
    for df, expected in [
        (terms(spark, ("a", 5), ("a", 2), ("", 1), (None, 1)), (9, 4, 2, 2)),
        (terms(spark), (0, 0, 0, 0)),
    ]:
        results = [
            metrics.metric_sum(df, "aws.count"),
            metrics.metric_row_count(df),
            metrics.metric_distinct(df, "aws.term"),
            metrics.metric_distinct(df, "aws.term", approx=True),
        ]
        assert [rows(result) for result in results] == [
            [(value,)] for value in expected
        ]


def test_histogram_omits_empty_buckets_and_rejects_misaligned_intervals(spark):
    df = make_time_series_df(spark, (0, "a", 1), (300, "b", 2), (1800, "a", 4))
    assert rows(time_histogram(df, ["n"], "10 minutes")) == [(at(0), 3), (at(1800), 4)]
    for interval in ("7 minutes", "1 minute", "0 minutes"):
        with pytest.raises(ValueError, match="no multiple"):
            time_histogram(df, ["n"], interval)


def test_top_terms_breaks_ties_by_byte_order_and_excludes_nulls(spark):
    df = terms(spark, (None, 9), ("é", 2), ("a", 1), ("a", 1), ("Z", 2), ("b", 3))
    top_df = ranking.top_terms(df, ["aws.term"], "aws.count", 3)
    assert rows(top_df) == [(1, "b", 3), (2, "Z", 2), (3, "a", 2)]


def test_top_terms_counts_row_once_per_distinct_array_element(spark):
    records = (["a", "a", None, "b"], 2), (["b"], 1), ([], 7), (None, 7)
    df = table(spark, "rules array<string>, n long", *records)
    assert rows(ranking.top_terms(df, ["rules"], "n")) == [(1, "b", 3), (2, "a", 2)]


def test_missing_bucket_ranks_last_in_ties_and_is_distinct_from_literal_term(spark):
    df = terms(spark, (None, 2), ("Missing", 2), ("z", 2), ("a", 1))
    assert rows(ranking.top_terms_with_missing(df, "aws.term", "aws.count", 3)) == [
        (1, "term", "Missing", 2),
        (2, "term", "z", 2),
        (3, "missing", "Missing", 2),
    ]


def test_other_bucket_sums_remaining_terms_only_when_truncated(spark):
    df = terms(spark, ("Other", 5), ("a", 4), ("b", 2), ("c", 0), (None, 9))
    panels = [Panel(f"top{size}", "aws.term", "aws.count", size) for size in (1, 3, 4)]
    result = rank_panels_with_other(df, panels)
    assert rows(result.where("term = 'Other'")) == [
        ("top1", 1, "term", "Other", 5),
        ("top1", 2, "other", "Other", 6),
        ("top3", 1, "term", "Other", 5),
        ("top3", 4, "other", "Other", 0),
        ("top4", 1, "term", "Other", 5),
    ]


def test_batched_panels_match_individual_queries(spark):
    df = table(
        spark,
        "source string, port int, action string, flows long, bytes long",
        ("a", 80, "ACCEPT", 5, None),
        ("b", 443, "REJECT", 2, 70),
        ("b", None, "ACCEPT", 2, 10),
        (None, 80, "REJECT", 1, 999),
    )
    panels = [
        Panel("by_flows", "source", "flows"),
        Panel("by_bytes", "source", "bytes", size=1),
        Panel("rejected", "port", "flows", where=("action", "REJECT")),
        Panel("typed", "port", "flows", prefix="4"),
    ]
    expected = [(p.name, *row) for p in panels for row in rows(query_panel(df, p))]
    assert rows(rank_panels(df, panels)) == sorted(expected)
    assert ("by_bytes", 1, "b", 80) in expected


def test_total_panel_returns_zero_for_empty_view(spark):
    panels = [Panel("total", None, "aws.count"), Panel("top", "aws.term", "aws.count")]
    assert rows(rank_panels(terms(spark), panels)) == [("total", 1, None, 0)]
    assert rows(rank_panels(terms(spark, (None, 3)), panels)) == [("total", 1, None, 3)]


def test_filter_options_count_view_rows_and_break_ties_lexicographically(spark):
    df = table(
        spark, "port int, n long", (9, 100), (10, 1), (443, 1), (443, 1), (None, 1)
    )
    options = get_filter_options(df, ["port"], size=2)
    assert rows(options) == [("port", 1, "443", 2), ("port", 2, "10", 1)]


def test_spike_appears_in_top_per_bucket_but_not_top_series(spark):
    df = make_time_series_df(
        spark, (0, "steady", 5), (300, "steady", 5), (300, "spike", 6), (300, None, 9)
    )
    assert rows(ranking.top_series(df, "term", "n", 1)) == [
        ("steady", at(0), 1, 5),
        ("steady", at(300), 1, 5),
    ]
    assert rows(ranking.top_per_bucket(df, "term", "n", 1)) == [
        (at(0), 1, "steady", 5),
        (at(300), 1, "spike", 6),
    ]


def test_auto_interval_accounts_for_rows_with_null_terms(spark):
    df = make_time_series_df(spark, (0, "a", 1), (300, "a", 1), (150 * 300, None, 1))
    assert rows(ranking.top_series(df, "term", "n")) == [("a", at(0), 1, 2)]


@pytest.mark.parametrize("seed", range(3))
def test_nested_rankings_match_brute_force_reference(spark, seed):
    rng = random.Random(seed)
    records = [
        (*(rng.choice(["a", "b", "c", "d", None]) for _ in range(3)), rng.randint(1, 3))
        for _ in range(60)
    ]

    def rank_recursively(group, depth=0, names=(), ranks=(), totals=()):
        if depth == 3:
            yield names + ranks + totals
            return
        counts = Counter()
        for record in group:
            if record[depth] is not None:
                counts[record[depth]] += record[3]
        for rank, term in enumerate(
            sorted(counts, key=lambda t: (-counts[t], t))[:2], start=1
        ):
            subgroup = [record for record in group if record[depth] == term]
            path = (*names, term), (*ranks, rank), (*totals, counts[term])
            yield from rank_recursively(subgroup, depth + 1, *path)

    df = table(spark, "`k.x` string, `k.y` string, `k.z` string, n long", *records)
    levels = [
        RankingLevel(f"k.{name}", f"{name}_rank", f"{name}_total", 2) for name in "xyz"
    ]
    assert rows(ranking.top_terms_nested(df, levels, "n")) == sorted(
        rank_recursively(records)
    )


def test_ordered_preview_is_deterministic(spark):
    df = table(spark, "n int", (3,), (1,), (2,))
    assert rows(ranking.preview(df, 2, ["n"])) == [(1,), (2,)]


def test_join_countries_keeps_unmatched_countries_and_is_case_sensitive(spark):
    countries = table(
        spark, "iso2 string, name string", ("XA", "Avalon"), ("XB", "Brel")
    )
    totals = table(spark, "country string, n long", ("XA", 3), ("xb", 2))
    assert rows(join_countries(totals, countries, "country")) == [
        ("XA", "Avalon", 3),
        ("XB", "Brel", None),
    ]
    matched_df = join_countries(totals, countries, "country", keep_all=False)
    assert rows(matched_df) == [("XA", "Avalon", 3)]
