"""WAF dashboard queries. ``view`` is a pre-filtered five-minute rollup of requests."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.operators import panels
from logfold.operators.countries import join_countries
from logfold.operators.filters import filter_phrase
from logfold.operators.histograms import (
    AUTO,
    BUCKET_START,
    interval_label,
    time_histogram,
)
from logfold.operators.metrics import (
    VIEW_ROWS,
    metric_distinct,
    metric_sum,
    sum_measures,
    with_row_count,
    with_conditional_measures,
)
from logfold.operators.panels import Panel, rank_panels, rank_panels_with_other
from logfold.operators.ranking import (
    DEFAULT_SIZE,
    RANK,
    top_per_bucket,
    top_series,
    top_terms,
    top_terms_with_missing,
)
from logfold.plans.waf import ALLOW, BLOCK

REQUEST_COUNT_COL = "event_count"

# Number of terms shown in a pie chart, map or multi-series line chart.
CHART_SIZE = 5

FILTER_CONTROLS = (
    *("webaclid", "terminatingruletype", "country"),
    *("clientip", "httpsourceid", "terminatingruleid"),
)

TOTAL = Panel("total_requests", None, REQUEST_COUNT_COL)
ACTIONS = Panel("actions", "action", REQUEST_COUNT_COL, CHART_SIZE)
ACLS = Panel("acls", "webaclid", REQUEST_COUNT_COL)
RULES = Panel("rules", "terminatingruleid", REQUEST_COUNT_COL)
SOURCES = Panel("sources", "httpsourceid", REQUEST_COUNT_COL, CHART_SIZE)
COUNTRIES = Panel("countries", "country", REQUEST_COUNT_COL)
CLIENTS = Panel("clients", "clientip", REQUEST_COUNT_COL)
URIS = Panel("uris", "uri", REQUEST_COUNT_COL)

RULE_SHARE = Panel("rules", "terminatingruleid", REQUEST_COUNT_COL, CHART_SIZE)
BLOCKED_RULE_SHARE = Panel(
    "blocked_rules",
    "terminatingruleid",
    REQUEST_COUNT_COL,
    CHART_SIZE,
    where=("action", BLOCK),
)
METHOD_SHARE = Panel("methods", "httpmethod", REQUEST_COUNT_COL, CHART_SIZE)
SHARES = (RULE_SHARE, BLOCKED_RULE_SHARE, METHOD_SHARE)

ACTION_FILTERS = {
    "allowed_requests": ("action", ALLOW),
    "blocked_requests": ("action", BLOCK),
}


def overview(view: DataFrame, without: Collection[Panel] = ()) -> DataFrame:
    """Return total requests and top actions, ACLs, rules, sources, countries, clients and URIs."""
    overview_panels = (TOTAL, ACTIONS, ACLS, RULES, SOURCES, COUNTRIES, CLIENTS, URIS)
    return rank_panels(
        view,
        [panel for panel in overview_panels if panel not in without],
        REQUEST_COUNT_COL,
    )


def filter_options(view: DataFrame) -> DataFrame:
    """Return the available values for each filter control."""
    return panels.get_filter_options(view, FILTER_CONTROLS)


def shares(view: DataFrame) -> DataFrame:
    """Return pie chart data for terminating rules, blocking rules and methods, with "other" slices."""
    return rank_panels_with_other(view, SHARES, REQUEST_COUNT_COL)


def share(view: DataFrame, panel: Panel) -> DataFrame:
    """Return pie chart data for a single panel."""
    return rank_panels_with_other(view, [panel], REQUEST_COUNT_COL).drop("panel")


def blocked_requests(view: DataFrame) -> DataFrame:
    """Return the blocked request count, or an empty DataFrame if nothing was blocked."""
    return (
        filter_phrase(view, "action", BLOCK)
        .groupBy("action")
        .agg(*sum_measures([REQUEST_COUNT_COL]))
    )


def action_totals(view: DataFrame) -> DataFrame:
    """Return total, allowed and blocked request counts in one row, each defaulting to 0."""
    totals_df = metric_sum(
        with_conditional_measures(view, REQUEST_COUNT_COL, ACTION_FILTERS),
        REQUEST_COUNT_COL,
        *ACTION_FILTERS
    )
    return totals_df.withColumnRenamed(REQUEST_COUNT_COL, "total_requests")


def action_totals_over_time(view: DataFrame, interval: str = AUTO) -> DataFrame:
    """Return total, allowed and blocked request counts per time bucket."""
    series_df = time_histogram(
        with_conditional_measures(view, REQUEST_COUNT_COL, ACTION_FILTERS),
        [REQUEST_COUNT_COL, *ACTION_FILTERS],
        interval,
    )
    return series_df.withColumnRenamed(REQUEST_COUNT_COL, "total_requests")


def action_series(view: DataFrame, interval: str = AUTO) -> DataFrame:
    """Return a time series for each of the top actions, ranked over the full time range."""
    series_df = top_series(view, "action", REQUEST_COUNT_COL, CHART_SIZE, interval)
    return series_df.withColumnRenamed(RANK, "action_rank")


def actions_per_bucket(view: DataFrame, interval: str = AUTO) -> DataFrame:
    """Return the top actions within each time bucket, so that brief spikes are visible."""
    return top_per_bucket(view, "action", REQUEST_COUNT_COL, CHART_SIZE, interval)


def top_sources_by_rows(view: DataFrame) -> DataFrame:
    """Return the top sources by view row count (a proxy for request variety), with request counts."""
    return top_terms(
        with_row_count(view),
        ["httpsourceid"],
        VIEW_ROWS,
        CHART_SIZE,
        [REQUEST_COUNT_COL],
    )


def unique_clients(view: DataFrame, approx: bool = False) -> DataFrame:
    """Count distinct client IP addresses."""
    return metric_distinct(view, "clientip", approx).toDF("unique_clients")


def country_map(view: DataFrame, countries: DataFrame | None = None) -> DataFrame:
    """Return every country on the map, with rank and request count for the top countries.

    Without a ``countries`` lookup table, return only the top countries, identified by ISO code.
    """
    top_countries_df = top_terms(view, ["country"], REQUEST_COUNT_COL, CHART_SIZE)
    if countries is None:
        return top_countries_df.withColumnRenamed("country", "iso2")
    return join_countries(top_countries_df, countries, "country")


def history_and_map(view: DataFrame, countries: DataFrame, interval: str) -> DataFrame:
    """Union ``action_series`` and ``country_map``, and add the ``interval`` label as a column."""
    history_df = action_series(view, interval).select(
        F.lit("history").alias("panel"),
        F.col("action").alias("term"),
        BUCKET_START,
        REQUEST_COUNT_COL,
    )
    map_df = country_map(view, countries).select(
        F.lit("map"), "iso2", F.lit(None), REQUEST_COUNT_COL
    )
    label_col = F.lit(interval_label(interval)).alias("bucket_size")
    return history_df.union(map_df).select(
        "panel", "term", BUCKET_START, label_col, REQUEST_COUNT_COL
    )


def countries_with_missing(view: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top countries, ranking requests with a missing country as a separate group."""
    return top_terms_with_missing(view, "country", REQUEST_COUNT_COL, size)


def top_rule_groups(view: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top rule groups by request count. The view must have a ``rule_group_ids`` array."""
    rule_groups_df = top_terms(view, ["rule_group_ids"], REQUEST_COUNT_COL, size)
    return rule_groups_df.withColumnRenamed("rule_group_ids", "ruleid")
