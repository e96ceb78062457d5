"""CloudTrail dashboard queries. ``view`` is a pre-filtered five-minute rollup of API calls."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from logfold.operators import panels
from logfold.operators.histograms import AUTO, time_histogram
from logfold.operators.metrics import with_conditional_measures
from logfold.operators.panels import Panel, rank_panels
from logfold.operators.ranking import DEFAULT_SIZE, RankingLevel, top_terms_nested

EVENT_COUNT_COL = "event_count"

# Maps each filter control's label to the column it filters.
FILTER_CONTROLS = {
    "accountid": "identity_accountid",
    "awsregion": "awsregion",
    "eventcategory": "eventcategory",
    "eventsource": "eventsource",
}

TOTAL = Panel("total_events", None, EVENT_COUNT_COL)
ACCOUNTS = Panel("accounts", "identity_accountid", EVENT_COUNT_COL)
CATEGORIES = Panel("categories", "eventcategory", EVENT_COUNT_COL, size=5)
REGIONS = Panel("regions", "awsregion", EVENT_COUNT_COL)
APIS = Panel("apis", "eventname", EVENT_COUNT_COL)
SERVICES = Panel("services", "eventsource", EVENT_COUNT_COL)
SOURCE_IPS = Panel("source_ips", "sourceipaddress", EVENT_COUNT_COL)


def overview(view: DataFrame, without: Collection[Panel] = ()) -> DataFrame:
    """Return the event count and top accounts, categories, regions, APIs, services and source IPs."""
    overview_panels = (TOTAL, ACCOUNTS, CATEGORIES, REGIONS, APIS, SERVICES, SOURCE_IPS)
    return rank_panels(
        view,
        [panel for panel in overview_panels if panel not in without],
        EVENT_COUNT_COL,
    )


def filter_options(view: DataFrame) -> DataFrame:
    """Return the available values for each filter control."""
    return panels.get_filter_options(
        view.select(*FILTER_CONTROLS.values()).toDF(*FILTER_CONTROLS),
        list(FILTER_CONTROLS),
    )


def events_over_time(view: DataFrame, interval: str = AUTO) -> DataFrame:
    """Return the event count per time bucket."""
    return time_histogram(view, [EVENT_COUNT_COL], interval)


def top_users(view: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the top session issuer names by event count, split by ARN, account and issuer type."""
    levels = [
        RankingLevel("issuer_username", "user_rank", "user_events", size),
        RankingLevel("issuer_arn", "arn_rank", "arn_events", size),
        RankingLevel("identity_accountid", "account_rank", "account_events", size),
        RankingLevel("issuer_type", "type_rank", "path_events", size),
    ]
    ranked_df = top_terms_nested(view, levels, EVENT_COUNT_COL).drop(
        *(level.total for level in levels[:-1])
    )
    return ranked_df.withColumnsRenamed(
        {"identity_accountid": "accountid", "path_events": EVENT_COUNT_COL}
    )


def read_write_series(view: DataFrame, interval: str = AUTO) -> DataFrame:
    """Count total, read and write events per time bucket. The view must have a ``readonly`` key."""
    conditions = {
        "read_events": ("readonly", "true"),
        "write_events": ("readonly", "false"),
    }
    series_df = time_histogram(
        with_conditional_measures(view, EVENT_COUNT_COL, conditions),
        [EVENT_COUNT_COL, *conditions],
        interval,
    )
    return series_df.withColumnRenamed(EVENT_COUNT_COL, "total_events")
