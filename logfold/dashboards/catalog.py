"""Which panels make up each family's dashboard, and which of its views answers them."""

import inspect
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from logfold.dashboards import cloudtrail, firewall, vpc, waf

# Panels by the names of their log family and view.
PANELS = {
    ("vpc", "rollup_nullable"): (
        vpc.overview,
        vpc.filter_options,
        vpc.traffic_over_time,
        vpc.top_pairs,
        vpc.talker_matrix,
    ),
    ("vpc", "rollup"): (vpc.traffic_over_time, vpc.calendar),
    ("vpc", "rollup_port"): (vpc.filter_options, vpc.selection_summary, vpc.top_ports),
    ("cloudtrail", "rollup_nullable"): (
        cloudtrail.overview,
        cloudtrail.filter_options,
        cloudtrail.events_over_time,
        cloudtrail.top_users,
    ),
    ("cloudtrail", "rollup_read_write"): (cloudtrail.read_write_series,),
    ("waf", "rollup_nullable"): (
        waf.overview,
        waf.filter_options,
        waf.shares,
        waf.blocked_requests,
        waf.action_totals,
        waf.action_totals_over_time,
        waf.action_series,
        waf.actions_per_bucket,
        waf.top_sources_by_rows,
        waf.unique_clients,
        waf.country_map,
        waf.countries_with_missing,
        waf.top_rule_groups,
    ),
    ("firewall", "rollup"): (firewall.overview,),
}


def query_dashboard(
    family: str,
    view_name: str,
    view: DataFrame,
    only: Sequence[str] = (),
    **options: Any,
) -> dict[str, DataFrame]:
    """The panels over one view's rows, by name: all of them, or ``only`` those.

    Each of the ``options``, such as ``interval`` or ``countries``, goes to the panels that take it.
    """
    if (family, view_name) not in PANELS:
        views = ", ".join(name for owner, name in PANELS if owner == family)
        raise ValueError(f"{family} has no panels over {view_name}, only over {views}")
    panels = {panel.__name__: panel for panel in PANELS[family, view_name]}
    if unknown := [name for name in only if name not in panels]:
        raise ValueError(
            f"{view_name} has no panel {unknown[0]!r}, only {', '.join(panels)}"
        )

    def answer(name: str) -> DataFrame:
        taken = inspect.signature(panels[name]).parameters
        return panels[name](
            view, **{key: value for key, value in options.items() if key in taken}
        )

    return {name: answer(name) for name in only or panels}
