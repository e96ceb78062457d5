"""The network firewall dashboard.

``data_dir`` is either an archive or a refresh output directory, in which case the stored view is
read. ``filters`` are applied to the view before the panels are computed.
"""

from pyspark.sql import DataFrame, SparkSession

from logfold.dashboards import firewall as dashboard
from logfold.jobs.steps import rollup_rows
from logfold.operators.filters import NO_FILTERS, Filters
from logfold.operators.panels import get_panel_fields
from logfold.plans import families


def firewall_dashboard(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Rank top talkers, applications, signatures and blocked hostnames in the five-minute view."""
    keys = get_panel_fields(*dashboard.RANKINGS)
    return dashboard.overview(
        rollup_rows(families.FIREWALL, spark, data_dir, filters, keys)
    )
