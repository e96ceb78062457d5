"""Declarative configuration for a custom log family: its source, view and dashboard panels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logfold.functions.names import column, quoted
from logfold.functions.times import bucket_start
from logfold.operators.filters import Filters
from logfold.operators.histograms import BUCKET_START, check_interval
from logfold.operators.ranking import RANK, top_n_rows
from logfold.operators.rollup import WINDOW_START
from logfold.plans.views import RollupView

METRIC_COL = "metric"


@dataclass(frozen=True)
class Grouping:
    """A group-by dimension: either time buckets of width ``interval`` or the key column ``field``.

    If ``size`` is set, only the top ``size`` values by metric are kept within each combination of
    the preceding groupings. Nulls are then excluded, and ties are broken by ascending value.
    """

    interval: str | None = None
    field: str | None = None
    size: int | None = None

    def __post_init__(self) -> None:
        if bool(self.interval) == bool(self.field) or (self.interval and self.size):
            raise ValueError(
                "a grouping has either an interval, or a field and perhaps a size"
            )

    @property
    def name(self) -> str:
        return self.field or BUCKET_START


@dataclass(frozen=True)
class PanelSpec:
    """A panel that aggregates ``measure``, optionally divided by ``per``, over ordered groupings.

    Both measures are aggregated across windows before dividing, so a sum divided by a count gives
    the per-event mean rather than a mean of means.
    """

    name: str
    measure: str
    per: str | None = None
    groupings: Sequence[Grouping] = ()
    selections: Mapping[str, Any] = field(default_factory=dict)
    exclusions: Mapping[str, Any] = field(default_factory=dict)

    def check(self, view: RollupView) -> None:
        """Validate this panel's fields, measures and groupings against ``view``."""
        keys = {key.name for key in view.keys}
        measures = {
            measure.name for measure in view.measures if measure.can_be_combined
        }
        required_fields = {
            *self.selections,
            *self.exclusions,
            *(grouping.field for grouping in self.groupings),
        }
        if missing_cols := (
            (required_fields - keys) | ({self.measure, self.per} - measures)
        ) - {None}:
            raise ValueError(
                f"panel {self.name} needs {min(missing_cols)}, which the view cannot give"
            )
        if len({grouping.name for grouping in self.groupings}) < len(self.groupings):
            raise ValueError(f"panel {self.name} has the same grouping twice")
        for interval in filter(
            None, (grouping.interval for grouping in self.groupings)
        ):
            check_interval(interval, view.width)

    def answer(self, view: RollupView, df: DataFrame) -> DataFrame:
        """Compute ``panel``, ``bucket_start``, ``term``, ``rank`` and ``metric`` from the view's rows.

        ``term`` is the slash-separated values of the grouping keys. ``rank`` comes from the last
        grouping that sets ``size``.
        """
        required_measures = [
            measure
            for measure in view.measures
            if measure.name in (self.measure, self.per)
        ]

        def aggregate_measures(
            input_df: DataFrame, group_cols: Sequence[str]
        ) -> DataFrame:
            grouped_df = input_df.groupBy(*map(quoted, group_cols)).agg(
                *(measure.combined() for measure in required_measures)
            )
            return grouped_df.withColumn("_metric", self._metric())

        df = Filters(selections=self.selections, exclusions=self.exclusions).apply(df)
        bucket_col = F.lit(None).cast("timestamp")
        rank_col = F.lit(None).cast("int")
        for interval in filter(None, (g.interval for g in self.groupings)):
            df = df.withColumn(
                BUCKET_START, bucket_start(F.col(WINDOW_START), interval)
            )
            bucket_col = F.col(BUCKET_START)

        group_cols = [g.name for g in self.groupings]
        aggregated_df = aggregate_measures(df, group_cols)
        for depth, grouping in enumerate(self.groupings):
            if grouping.size:
                level_cols = group_cols[: depth + 1]
                term_col = column(grouping.name)
                candidates_df = aggregate_measures(aggregated_df, level_cols).where(
                    term_col.isNotNull()
                )
                order_by = [F.col("_metric").desc(), term_col]
                ranked_df = top_n_rows(
                    candidates_df, order_by, grouping.size, level_cols[:-1], "_rank"
                )
                join_key = F.struct(*map(quoted, level_cols))
                top_keys_df = ranked_df.select(join_key.alias("_path"), "_rank")
                aggregated_df = (
                    aggregated_df.drop("_rank")
                    .join(top_keys_df, join_key == F.col("_path"))
                    .drop("_path")
                )
                rank_col = F.col("_rank")

        term_parts = [column(g.field).cast("string") for g in self.groupings if g.field]
        term_col = (
            F.concat_ws(" / ", *term_parts)
            if term_parts[1:]
            else F.coalesce(*term_parts, F.lit(None))
        )
        return aggregated_df.select(
            F.lit(self.name).alias("panel"),
            bucket_col.alias(BUCKET_START),
            term_col.cast("string").alias("term"),
            rank_col.alias(RANK),
            F.col("_metric").alias(METRIC_COL),
        )

    def _metric(self) -> Column:
        total = column(self.measure).cast("double")
        return F.try_divide(total, column(self.per)) if self.per else total


@dataclass(frozen=True)
class Integration:
    """A ``source`` table, its rollup view, and the panels that query that view."""

    source: str
    view: RollupView
    panels: Sequence[PanelSpec]

    def __post_init__(self) -> None:
        if not self.panels:
            raise ValueError("a dashboard needs at least one panel")
        for panel in self.panels:
            panel.check(self.view)

    @classmethod
    def declared(cls, config: Mapping[str, Any]) -> Self:
        """Build an integration from a config mapping, such as parsed JSON, keyed by field name."""

        def build_panel(groupings: Sequence[Mapping] = (), **kwargs: Any) -> PanelSpec:
            return PanelSpec(
                groupings=[
                    Grouping(**grouping_config) for grouping_config in groupings
                ],
                **kwargs,
            )

        try:
            panels = [build_panel(**panel_config) for panel_config in config["panels"]]
            return cls(config["source"], RollupView.declared(config["view"]), panels)
        except (KeyError, TypeError) as error:
            raise ValueError(f"not a valid declaration: {error!r}") from error

    def check_source(self, schema: StructType) -> None:
        """Raise if the source schema is missing any field that the view reads."""
        for input_field in self.view.inputs:
            input_field.require(schema)

    def answer(self, df: DataFrame) -> DataFrame:
        """Run every panel query on the view's rows and union the results."""
        return reduce(
            DataFrame.union, (panel.answer(self.view, df) for panel in self.panels)
        )
