"""Compute multiple rankings of a view in a single pass.

A dashboard runs a dozen top-k queries against a view. Here they share one scan and one aggregation:
the ranked fields are unpivoted, and the partial aggregates are shuffled once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.functions.names import column, quoted
from logfold.operators.filters import Condition, matches
from logfold.operators.metrics import (
    VIEW_ROWS,
    metric_sum,
    sum_measures,
    with_row_count,
)
from logfold.operators.ranking import DEFAULT_SIZE, RANK, top_n_rows, top_terms
from logfold.operators.seeds import with_seed_rows

OPTIONS_PER_CONTROL = 5


@dataclass(frozen=True)
class Panel:
    """A dashboard panel showing either a top-k list or a single total.

    Attributes:
        name: Identifies the panel's rows in the result.
        field: The column whose values are ranked, cast to string. None gives a grand total.
        measure: The column to sum.
        size: The maximum number of terms to return.
        where: A filter condition applied to this panel's rows.
        prefix: The prefix that this panel's terms must start with.
    """

    name: str
    field: str | None
    measure: str
    size: int = DEFAULT_SIZE
    where: Condition | None = None
    prefix: str = ""

    def has_terms_of(self, other: "Panel") -> bool:
        """Return whether both panels use the same field, filter and prefix."""
        return (self.field, self.where, self.prefix) == (
            other.field,
            other.where,
            other.prefix,
        )

    def term(self, view: DataFrame) -> Column:
        """Return the panel's grouping expression, which is null for rows it excludes."""
        term = F.lit("") if self.field is None else column(self.field).cast("string")
        if self.prefix:
            term = F.when(term.startswith(self.prefix), term)
        return F.when(matches(view, *self.where), term) if self.where else term


def get_panel_fields(*panels: Panel) -> set[str]:
    """Return the columns that the panels group or filter by."""
    filter_fields = {panel.where[0] for panel in panels if panel.where}
    return filter_fields | {panel.field for panel in panels if panel.field}


def query_panel(view: DataFrame, panel: Panel) -> DataFrame:
    """Query one panel, returning ``rank``, ``term`` and its measure, or just the grand total."""
    terms = view.select(panel.term(view).alias("term"), quoted(panel.measure))
    if panel.field is None:
        return metric_sum(terms.where(F.col("term").isNotNull()), panel.measure)
    return top_terms(terms, ["term"], panel.measure, panel.size)


def rank_panels(
    view: DataFrame, panels: Sequence[Panel], total_col: str = "total"
) -> DataFrame:
    """Return each panel's top terms as ``panel``, ``rank``, ``term`` and ``total_col``.

    A panel without a field produces one row with a null term; its total is 0 if the view is empty.
    """
    max_size = max(panel.size for panel in panels)
    ranked = top_n_rows(
        _aggregate_panel_totals(view, panels),
        [F.col("total").desc(), "term"],
        max_size,
        ["panel"],
    )
    top_rows = ranked.where(F.col(RANK) <= F.col("size"))
    return top_rows.select("panel", RANK, "term", F.col("total").alias(total_col))


def rank_panels_with_other(
    view: DataFrame, panels: Sequence[Panel], total_col: str = "total"
) -> DataFrame:
    """Like ``rank_panels``, but add an ``Other`` row for each panel with terms outside its top k.

    ``bucket_kind`` distinguishes that row from an actual term named ``Other``.
    """
    # Grouping sets add a subtotal row with a null term to each panel. It is ranked first so that
    # the top-k limit keeps it. ``Other`` is that subtotal minus the sum of the top terms.
    keys = ["panel", "size", "term"]
    grouped = _aggregate_panel_totals(view, panels).groupingSets(
        [keys, keys[:-1]], *keys
    )
    totals = grouped.agg(F.sum("total").alias("total"), F.count("*").alias("terms"))
    is_term = F.col("term").isNotNull()
    max_size = max(panel.size for panel in panels)
    ranked = top_n_rows(
        totals, [is_term, F.col("total").desc(), "term"], max_size + 1, ["panel"]
    )

    term_total = F.when(is_term, F.col("total"))
    other_total = F.col("total") - F.sum(term_total).over(Window.partitionBy("panel"))
    is_top_term = is_term & (F.col(RANK) <= F.col("size") + 1)
    return ranked.where(is_top_term | (F.col("terms") > F.col("size"))).select(
        "panel",
        F.when(is_term, F.col(RANK) - 1).otherwise(F.col("size") + 1).alias(RANK),
        F.when(is_term, "term").otherwise("other").alias("bucket_kind"),
        F.coalesce("term", F.lit("Other")).alias("term"),
        term_total.otherwise(other_total).alias(total_col),
    )


def get_filter_options(
    view: DataFrame,
    fields: Sequence[str],
    size: int = OPTIONS_PER_CONTROL,
    typed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the options for each filter control: its field's top values by view row count.

    ``typed`` maps a field to the user's input, which is applied as a prefix filter before ranking.
    """
    typed = typed or {}
    panels = [
        Panel(name, name, VIEW_ROWS, size, prefix=typed.get(name, ""))
        for name in fields
    ]
    return rank_panels(with_row_count(view), panels, VIEW_ROWS).withColumnRenamed(
        "panel", "field"
    )


def _aggregate_panel_totals(view: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Return one row per panel and term: ``panel``, ``size``, ``term`` and ``total``."""
    # Panels with the same grouping expression reuse the groups of the first one, the base panel.
    base_by_name = {
        p.name: next(base for base in panels if base.has_terms_of(p)) for p in panels
    }
    base_panels = [panel for panel in panels if base_by_name[panel.name] is panel]
    measures = list(dict.fromkeys(panel.measure for panel in panels))

    term_cols = [panel.term(view).alias(panel.name) for panel in base_panels]
    unpivoted = view.unpivot([*map(quoted, measures)], term_cols, "_lead", "_term")
    unpivoted = unpivoted.where(F.col("_term").isNotNull())
    for panel in base_panels:
        if panel.field is None:
            seed_keys = F.lit(panel.name).alias("_lead"), F.lit("").alias("_term")
            unpivoted = with_seed_rows(unpivoted, *seed_keys)
    totals = unpivoted.groupBy("_lead", "_term").agg(*sum_measures(measures))

    entries = [
        F.when(
            F.col("_lead") == base_by_name[panel.name].name, _build_panel_entry(panel)
        )
        for panel in panels
    ]
    return totals.select(F.inline(F.array(*entries))).where(F.col("panel").isNotNull())


def _build_panel_entry(panel: Panel) -> Column:
    """Build the struct holding a panel's output row for one aggregated term."""
    return F.struct(
        F.lit(panel.name).alias("panel"),
        F.lit(panel.size).alias("size"),
        (F.col("_term") if panel.field else F.lit(None).cast("string")).alias("term"),
        column(panel.measure).alias("total"),
    )
