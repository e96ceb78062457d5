"""Jobs for the CloudTrail dashboard and its panels.

``data_dir`` is either an archive or the output directory of a refresh, in which case the stored
view is read. ``filters`` are applied to the view before a panel is computed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logfold.dashboards import cloudtrail as dashboard
from logfold.jobs.steps import refresh_view_from_files, rollup_rows, single_panel
from logfold.operators.fields import map_fields
from logfold.operators.filters import NO_FILTERS, Condition, Filters, filter_bool
from logfold.operators.histograms import AUTO, resolve_interval_from_filters
from logfold.plans import cloudtrail, families
from logfold.sources.archive import CLOUDTRAIL_EVENTS
from logfold.storage import Workspace

# Saved searches used as defaults by the jobs below.
RECENT_MANAGEMENT_CALLS = Filters.last(
    "24 hours",
    now="2025-04-01 14:12:30",
    selections={
        "awsregion": ["north-1", "east-1", "west-2"],
        "eventcategory": "Management",
    },
)
MANAGEMENT_API_CALL = (("eventCategory", "Management"), ("eventType", "AwsApiCall"))
CHANGE_REFUSAL_OR_ROOT = (
    ("readOnly", "false"),
    ("errorCode", "NotPermitted"),
    ("userIdentity.type", "Root"),
)
SERVICE_OR_MFA = (
    ("userIdentity.type", "AWSService"),
    ("userIdentity.sessionContext.attributes.mfaAuthenticated", "true"),
)

_SEARCH_RESULT = (
    *cloudtrail.leaves("eventid"),
    cloudtrail.TIME,
    *cloudtrail.leaves("identity_type", "identity_arn", "eventsource", "eventname"),
    *cloudtrail.leaves("awsregion", "sourceipaddress", "readonly", "errorcode"),
)

_load_view = partial(rollup_rows, families.CLOUDTRAIL)
_query_panel = partial(single_panel, families.CLOUDTRAIL)


def cloudtrail_dashboard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Refresh the five-minute view from raw CloudTrail files and return the total and rankings."""
    workspace = Workspace(spark, "cloudtrail_dashboard", work_dir)
    view = cloudtrail.ROLLUP_NULLABLE
    stored_view = refresh_view_from_files(
        workspace, view, data_dir, families.CLOUDTRAIL, streaming=False
    )
    return dashboard.overview(stored_view.read(filters))


def cloudtrail_dashboard_filtered(
    spark: SparkSession, data_dir: str, filters: Filters = RECENT_MANAGEMENT_CALLS
) -> DataFrame:
    """Return the filtered event total and top accounts, regions, APIs, services and source IPs."""
    return dashboard.overview(
        _load_view(spark, data_dir, filters), without=[dashboard.CATEGORIES]
    )


def cloudtrail_filter_options(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top five values for each filter control."""
    return dashboard.filter_options(_load_view(spark, data_dir, filters))


def cloudtrail_total_events(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the total number of API calls."""
    return _query_panel(spark, data_dir, filters, dashboard.TOTAL)


def cloudtrail_top_accounts(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top accounts by event count."""
    return _query_panel(spark, data_dir, filters, dashboard.ACCOUNTS)


def cloudtrail_top_categories(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top event categories by event count."""
    return _query_panel(spark, data_dir, filters, dashboard.CATEGORIES)


def cloudtrail_top_regions(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top regions by event count."""
    return _query_panel(spark, data_dir, filters, dashboard.REGIONS)


def cloudtrail_top_apis(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top APIs by event count."""
    return _query_panel(spark, data_dir, filters, dashboard.APIS)


def cloudtrail_top_services(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top services by event count."""
    return _query_panel(spark, data_dir, filters, dashboard.SERVICES)


def cloudtrail_top_source_ips(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top source IP addresses and calling services by event count."""
    return _query_panel(spark, data_dir, filters, dashboard.SOURCE_IPS)


def cloudtrail_events_over_time(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    interval: str = AUTO,
) -> DataFrame:
    """Count API calls per time bucket, sized by default from the filter or data time range."""
    view = _load_view(spark, data_dir, filters, keys=())
    return dashboard.events_over_time(
        view, resolve_interval_from_filters(filters, interval)
    )


def cloudtrail_top_users(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return a nested ranking by session issuer name, issuer ARN, account and issuer type."""
    keys = ("issuer_username", "issuer_arn", "identity_accountid", "issuer_type")
    return dashboard.top_users(_load_view(spark, data_dir, filters, keys))


def cloudtrail_read_write_series(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    interval: str = "1 hour",
) -> DataFrame:
    """Count total, read and write API calls per time bucket."""
    view = _load_view(spark, data_dir, filters, ["readonly"], "rollup_read_write")
    return dashboard.read_write_series(view, interval)


def cloudtrail_bool_search(
    spark: SparkSession,
    data_dir: str,
    all_of: Sequence[Condition] = MANAGEMENT_API_CALL,
    any_of: Sequence[Condition] = CHANGE_REFUSAL_OR_ROOT,
    none_of: Sequence[Condition] = SERVICE_OR_MFA,
) -> DataFrame:
    """Filter CloudTrail events by the ``all_of``, ``any_of`` and ``none_of`` conditions.

    The defaults match write, denied or root management calls by non-service identities without MFA.
    """
    events = filter_bool(
        CLOUDTRAIL_EVENTS.read(spark, data_dir), all_of, any_of, none_of
    )
    return map_fields(events, _SEARCH_RESULT)
