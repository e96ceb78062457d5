"""Tests for declarative dashboard integrations."""

import pytest

from logfold.dashboards.declared import Integration
from logfold.jobs.integrations import APPLICATION_EVENTS, custom_integration_dashboard
from tests.building import deliver, aware_timestamp, table
from tests.comparing import rows


def declared(*panels):
    return Integration.declared({**APPLICATION_EVENTS, "panels": panels})


@pytest.mark.parametrize(
    ("panel", "complaint"),
    [
        ({"measure": "revenue"}, "needs revenue"),
        ({"selections": {"country": "XA"}}, "needs country"),
        ({"groupings": [{"field": "page"}]}, "needs page"),
        ({"groupings": [{"interval": "7 minutes"}]}, "no multiple"),
        ({"colour": "red"}, "not a valid declaration"),
    ],
)
def test_rejects_invalid_panel_config(panel, complaint):
    with pytest.raises(ValueError, match=complaint):
        declared({"name": "p", "measure": "event_count", **panel})


def test_missing_source_field_raises_before_writing(spark, tmp_path):
    deliver(
        table(spark, "ts timestamp, event_type string"), tmp_path / "events.parquet"
    )
    with pytest.raises(ValueError, match="no field user_id"):
        custom_integration_dashboard(spark, str(tmp_path), str(tmp_path / "work"))
    assert not (tmp_path / "work").exists()


def test_nested_groupings_are_ranked_within_parent_groups(spark):
    groupings = [{"field": "event_type", "size": 1}, {"field": "user_id", "size": 2}]
    integration = declared(
        {"name": "p", "measure": "value_sum", "groupings": groupings}
    )
    events = [
        ("a", 10, 1.0),
        ("a", 9, 1.0),
        ("a", 8, 0.5),
        ("a", None, 9.0),
        ("b", 1, 5.0),
    ]
    schema = "ts timestamp, event_type string, user_id long, value double"
    view = integration.view.build(
        table(spark, schema, *((aware_timestamp(0), *event) for event in events))
    )
    assert rows(integration.answer(view)) == [
        ("p", None, "a / 10", 2, 1),
        ("p", None, "a / 9", 1, 1),
    ]


def test_total_is_zero_for_empty_input(spark, tmp_path):
    schema = "ts timestamp, event_type string, user_id long, value double"
    deliver(table(spark, schema), tmp_path / "events.parquet")
    panels_df = custom_integration_dashboard(spark, str(tmp_path))
    assert rows(panels_df) == [("total", None, None, None, 0)]
