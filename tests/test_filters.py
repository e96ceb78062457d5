"""Tests for time range and exact-match filters."""

import pytest

from logfold.operators.fields import MissingFieldError
from logfold.operators.filters import (
    Filters,
    filter_bool,
    filter_controls,
    filter_ingest_range,
    filter_phrase,
)
from logfold.plans import vpc, waf
from tests.building import (
    ORIGIN_SECONDS,
    at,
    flow,
    flows,
    aware_timestamp,
    make_waf_request,
    make_waf_df,
    table,
)
from tests.comparing import rows


@pytest.fixture
def events(spark):
    return table(
        spark,
        "id int, action string, who struct<kind:string>, rules array<string>",
        (1, "BLOCK", ("Root",), ["a", "b"]),
        (2, "block", ("User",), ["b", None]),
        (3, "ALLOW", None, []),
        (4, None, ("Root",), None),
    )


def ids(df):
    return [id_ for (id_,) in rows(df.select("id"))]


def test_phrase_filter_matches_exactly_and_keeps_nulls_when_negated(events):
    assert ids(filter_phrase(events, "action", "BLOCK")) == [1]
    assert ids(filter_phrase(events, "action", "BLOCK", negate=True)) == [2, 3, 4]
    assert ids(filter_phrase(events, "rules", "a", negate=True)) == [2, 3, 4]


def test_controls_use_or_within_field_and_intersect_across_fields(events):
    assert ids(filter_controls(events, {"action": ["BLOCK", "ALLOW"]})) == [1, 3]
    assert ids(filter_controls(events, {"rules": ["a", "b"]})) == [1, 2]
    assert ids(filter_controls(events, {"rules": ["b"], "who.kind": "Root"})) == [1]
    assert ids(filter_controls(events, {"action": []})) == [1, 2, 3, 4]


def test_control_values_are_cast_to_field_type(events):
    assert ids(filter_controls(events, {"id": ["2", "two"]})) == [2]
    assert ids(filter_controls(events, {"action": [6]})) == []


def test_bool_filter_applies_all_of_any_of_and_none_of(events):
    is_root = ("who.kind", "Root")
    is_blocked = ("action", "BLOCK")
    assert ids(filter_bool(events)) == [1, 2, 3, 4]
    assert ids(filter_bool(events, all_of=[is_root, is_blocked])) == [1]
    assert ids(filter_bool(events, any_of=[is_root, ("action", "ALLOW")])) == [1, 3, 4]
    assert ids(filter_bool(events, none_of=[is_root, is_blocked])) == [2, 3]
    assert ids(filter_bool(events, all_of=[is_root], none_of=[is_blocked])) == [4]


def test_unknown_field_raises_missing_field_error(events):
    with pytest.raises(MissingFieldError, match="who.knid"):
        filter_bool(events, none_of=[("who.knid", "Root")])


def test_time_range_filters_on_window_start(spark):
    view = table(
        spark,
        "start_time timestamp",
        *((aware_timestamp(s),) for s in (0, 300, 600, 900)),
    )
    assert rows(Filters(at(1), "2024-01-01 00:10").apply(view)) == [
        (at(300),),
        (at(600),),
    ]
    assert rows(Filters.last("5 minutes", now=at(900)).apply(view)) == [
        (at(600),),
        (at(900),),
    ]


def test_ingest_range_is_inclusive_and_end_defaults_to_now(spark):
    next_century = 100 * 365 * 86_400
    records = flows(
        spark, flow(9), flow(10), flow(20), flow(21), flow(None), flow(next_century)
    )

    def get_offsets_in_range(*bounds):
        filtered_df = filter_ingest_range(records, vpc.TIME, *bounds).select(
            "start_epoch"
        )
        return [start - ORIGIN_SECONDS for (start,) in rows(filtered_df)]

    assert get_offsets_in_range(at(10), at(20)) == [10, 20]
    assert get_offsets_in_range(at(9.5), at(20.5)) == [10, 20]
    assert get_offsets_in_range(at(20)) == [20, 21]


def test_ingest_range_supports_waf_timestamps(spark):
    records = make_waf_df(
        spark, make_waf_request(9), make_waf_request(10), make_waf_request(None)
    )
    assert filter_ingest_range(records, waf.TIME, at(10), at(20)).count() == 1
