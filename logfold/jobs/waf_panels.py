"""Jobs for the WAF dashboard and its panels.

``data_dir`` is an archive or a refresh output directory, in which case its stored view is read.
``filters`` are applied to the view before a panel is computed.
"""

from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.dashboards import waf as dashboard
from logfold.dashboards import waf_requests
from logfold.functions.times import Instant
from logfold.jobs.steps import (
    refresh_stored_view,
    refresh_view_from_files,
    rollup_rows,
    single_panel,
)
from logfold.operators.filters import NO_FILTERS, Filters
from logfold.operators.histograms import AUTO, resolve_interval_from_filters
from logfold.operators.panels import Panel, get_panel_fields
from logfold.plans import families, waf
from logfold.sinks.views import StoredView
from logfold.sources.archive import COUNTRIES, WAF_REQUESTS
from logfold.storage import Workspace

# Default saved search for the filtered dashboard.
STOPPED_BY_RULE_GROUPS = Filters(
    start="2025-03-30 06:00",
    end="2025-04-01 20:00",
    selections={
        "country": ["XA", "XB", "XC"],
        "rule_group_ids": ["core-set", "bot-watch"],
    },
    exclusions={"action": waf.ALLOW},
)

# Time picker options, keyed by label.
TIME_RANGES = {"24h": "24 hours", "7d": "7 days", "15y": "15 years"}

_load_view = partial(rollup_rows, families.WAF)
_query_panel = partial(single_panel, families.WAF)


def waf_dashboard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Build the stored five-minute view from raw WAF logs and return the total and rankings."""
    work = Workspace(spark, "waf_dashboard", work_dir)
    view = waf.ROLLUP_NULLABLE
    stored = refresh_view_from_files(
        work, view, data_dir, families.WAF, streaming=False
    )
    return dashboard.overview(stored.read(filters))


def waf_dashboard_filtered(
    spark: SparkSession, data_dir: str, filters: Filters = STOPPED_BY_RULE_GROUPS
) -> DataFrame:
    """Return the total and top actions, ACLs, rules, clients and URIs for the filtered requests."""
    view = _load_view(spark, data_dir, filters)
    return dashboard.overview(view, without=[dashboard.SOURCES, dashboard.COUNTRIES])


def waf_stored_history_and_map(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    view_path: str | None = None,
    now: Instant = "2025-04-01 14:12:30",
    time_ranges: Mapping[str, str] = TIME_RANGES,
    selections: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return the request history and country map for each time range ending at ``now``.

    All ranges query the view at ``view_path``. If no path is given, a view is materialized first.
    """
    if view_path:
        stored = StoredView(spark, waf.ROLLUP_NULLABLE, view_path)
    else:
        work = Workspace(spark, "waf_stored_history_and_map", work_dir)
        stored = refresh_stored_view(
            work, waf.ROLLUP_NULLABLE, WAF_REQUESTS.read(spark, data_dir)
        )
    countries = COUNTRIES.read(spark, data_dir)

    def query_time_range(label: str) -> DataFrame:
        filters = Filters.last(time_ranges[label], now, selections=selections or {})
        panels = dashboard.history_and_map(
            stored.read(filters), countries, resolve_interval_from_filters(filters)
        )
        return panels.select(F.lit(label).alias("time_range"), "*")

    return reduce(DataFrame.union, map(query_time_range, time_ranges))


def waf_filter_options(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top five options for each filter control."""
    return dashboard.filter_options(_load_view(spark, data_dir, filters))


def waf_total_requests(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the total request count."""
    return _query_panel(spark, data_dir, filters, dashboard.TOTAL)


def waf_requests_by_action(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top actions by request count."""
    return _query_panel(spark, data_dir, filters, dashboard.ACTIONS)


def waf_top_acls(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top web ACLs by request count."""
    return _query_panel(spark, data_dir, filters, dashboard.ACLS)


def waf_top_rules(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top terminating rules by request count."""
    return _query_panel(spark, data_dir, filters, dashboard.RULES)


def waf_top_sources(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top protected resources by request count."""
    return _query_panel(spark, data_dir, filters, dashboard.SOURCES)


def waf_top_countries(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top origin countries by request count."""
    return _query_panel(spark, data_dir, filters, dashboard.COUNTRIES)


def waf_top_clients(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top client IPs by request count."""
    return _query_panel(spark, data_dir, filters, dashboard.CLIENTS)


def waf_top_uris(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top URIs by request count."""
    return _query_panel(spark, data_dir, filters, dashboard.URIS)


def waf_shares_with_other(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top five values and an "Other" bucket for each of the three pie charts."""
    return dashboard.shares(
        _load_view(spark, data_dir, filters, get_panel_fields(*dashboard.SHARES))
    )


def waf_rule_share(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return pie chart data for requests by terminating rule, across all actions."""
    return _query_pie_chart(spark, data_dir, filters, dashboard.RULE_SHARE)


def waf_blocked_by_rule(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return pie chart data for blocked requests by terminating rule."""
    return _query_pie_chart(spark, data_dir, filters, dashboard.BLOCKED_RULE_SHARE)


def waf_method_share(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return pie chart data for requests by HTTP method."""
    return _query_pie_chart(spark, data_dir, filters, dashboard.METHOD_SHARE)


def waf_blocked_requests(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the blocked request count, or an empty DataFrame if none were blocked."""
    return dashboard.blocked_requests(_load_view(spark, data_dir, filters, ["action"]))


def waf_action_totals(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return total, allowed and blocked request counts in a single row."""
    return dashboard.action_totals(_load_view(spark, data_dir, filters, ["action"]))


def waf_action_totals_over_time(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    interval: str = "10 minutes",
) -> DataFrame:
    """Return total, allowed and blocked request counts per time bucket."""
    return dashboard.action_totals_over_time(
        _load_view(spark, data_dir, filters, ["action"]), interval
    )


def waf_action_series(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    interval: str = AUTO,
) -> DataFrame:
    """Return a time series for each of the top five actions overall."""
    view = _load_view(spark, data_dir, filters, ["action"])
    return dashboard.action_series(
        view, resolve_interval_from_filters(filters, interval)
    )


def waf_actions_per_bucket(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = NO_FILTERS,
    interval: str = AUTO,
) -> DataFrame:
    """Return the top five actions within each time bucket."""
    view = _load_view(spark, data_dir, filters, ["action"])
    return dashboard.actions_per_bucket(
        view, resolve_interval_from_filters(filters, interval)
    )


def waf_top_sources_by_rows(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top request sources by view row count, along with their request counts."""
    return dashboard.top_sources_by_rows(_load_view(spark, data_dir, filters))


def waf_unique_clients(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the exact number of distinct client IPs."""
    return dashboard.unique_clients(_load_view(spark, data_dir, filters, ["clientip"]))


def waf_country_map(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return every country on the map, with the rank and request count for the top five."""
    view = _load_view(spark, data_dir, filters, ["country"])
    return dashboard.country_map(view, COUNTRIES.read(spark, data_dir))


def waf_countries_with_missing(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top countries, ranking requests with a null country as a "Missing" bucket."""
    return dashboard.countries_with_missing(
        _load_view(spark, data_dir, filters, ["country"])
    )


def waf_top_rule_groups(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top rule groups by request count."""
    return dashboard.top_rule_groups(
        _load_view(spark, data_dir, filters, ["rule_group_ids"])
    )


def waf_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top Host header values by request count."""
    return waf_requests.top_hosts(WAF_REQUESTS.read(spark, data_dir))


def waf_top_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top User-Agent header values by request count."""
    return waf_requests.top_user_agents(WAF_REQUESTS.read(spark, data_dir))


def waf_host_uri_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allowed and blocked request counts per host and URI."""
    return waf_requests.host_uri_actions(WAF_REQUESTS.read(spark, data_dir))


def waf_top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent combinations of rule label, host and URI."""
    return waf_requests.top_labels(WAF_REQUESTS.read(spark, data_dir))


def waf_matching_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts per matching rule and match type, including count-only rules."""
    return waf_requests.matching_rules(WAF_REQUESTS.read(spark, data_dir))


def waf_top_request_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent combinations of URI and query string."""
    return waf_requests.top_request_targets(WAF_REQUESTS.read(spark, data_dir))


def waf_unique_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client IPs overall, per web ACL, per day, and per web ACL and day."""
    return waf_requests.unique_clients_by_scope(WAF_REQUESTS.read(spark, data_dir))


def _query_pie_chart(
    spark: SparkSession, data_dir: str, filters: Filters, pie: Panel
) -> DataFrame:
    return dashboard.share(
        _load_view(spark, data_dir, filters, get_panel_fields(pie)), pie
    )
