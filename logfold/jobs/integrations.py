"""Dashboards for custom log sources, configured declaratively with no additional code."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logfold.dashboards.declared import Integration
from logfold.jobs.steps import refresh_stored_view
from logfold.operators.filters import NO_FILTERS, Filters
from logfold.storage import Workspace

APPLICATION_EVENTS = {
    "source": "events",
    "view": {
        "namespace": "app.events",
        "time": {"source": "ts", "type": "timestamp"},
        "width": "5 minutes",
        "keys": [
            {"name": "event_type", "default": "UNKNOWN_TYPE"},
            {"name": "user_id", "type": "bigint"},
        ],
        "measures": [
            {"name": "event_count", "aggregate": "count"},
            {
                "name": "value_sum",
                "source": "value",
                "type": "double",
                "aggregate": "sum",
            },
            {
                "name": "values",
                "source": "value",
                "type": "double",
                "aggregate": "count_values",
            },
        ],
    },
    "panels": [
        {"name": "total", "measure": "event_count"},
        {
            "name": "mean_by_type",
            "groupings": [{"field": "event_type"}],
            "measure": "value_sum",
            "per": "values",
        },
        {
            "name": "purchases_over_time",
            "selections": {"event_type": "purchase"},
            "groupings": [{"interval": "1 hour"}],
            "measure": "value_sum",
        },
        {
            "name": "daily_error_users",
            "selections": {"event_type": "error"},
            "groupings": [{"interval": "day"}, {"field": "user_id", "size": 5}],
            "measure": "event_count",
        },
    ],
}


def custom_integration_dashboard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    declaration: Mapping[str, Any] = APPLICATION_EVENTS,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Materialize a declared view and compute its dashboard panels.

    The source schema, view and dashboard are first validated against each other.
    """
    integration = Integration.declared(declaration)
    records = spark.read.parquet(f"{data_dir}/{integration.source}.parquet")
    integration.check_source(records.schema)
    workspace = Workspace(spark, f"{integration.source}_dashboard", work_dir)
    return integration.answer(
        refresh_stored_view(workspace, integration.view, records).read(filters)
    )
