"""View sizing: measure the row reduction and cost of candidate window widths and grouping keys."""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.names import column, quoted
from logfold.functions.times import bucket_start, duration_seconds
from logfold.operators.fields import extract_timed_events
from logfold.operators.metrics import metric_row_count
from logfold.operators.sketches import estimate_cardinalities
from logfold.plans.views import RollupView
from logfold.sinks.views import StoredView


def measure_rollup_reduction(
    records: DataFrame, designs: Mapping[str, RollupView]
) -> DataFrame:
    """Return ``input_rows``, ``view_rows`` and their ratio, ``reduction``, for each ``design``.

    ``distinct_<key>`` is the cardinality of each key, counting null as a value, and is null if the
    design does not use that key. All counts are exact. The designs must share a time field, and
    keys with the same name must have the same definition.

    The records are scanned once and pre-aggregated to the finest grain any design needs. Each
    design and each individual key is then computed as a grouping set over that result.
    """
    event_time = next(iter(designs.values())).time
    keys = {key.name: key for design in designs.values() for key in design.keys}
    windows = {_window_column_name(design): design.width for design in designs.values()}
    window_starts = [
        bucket_start(column(event_time.name), width).alias(n)
        for n, width in windows.items()
    ]
    events_df = extract_timed_events(records, event_time, keys.values())
    preaggregated_df = events_df.groupBy(*window_starts, *map(quoted, keys)).agg(
        F.count("*").alias("_events")
    )

    group_cols = [*windows, *keys]
    cols_by_design = {
        name: frozenset(
            [_window_column_name(design), *(key.name for key in design.keys)]
        )
        for name, design in designs.items()
    }
    grouping_sets = dict.fromkeys(
        [*cols_by_design.values(), *(frozenset([key]) for key in keys)]
    )
    grouped_df = preaggregated_df.groupingSets(
        [[column(name) for name in sorted(cols)] for cols in grouping_sets],
        *map(column, group_cols),
    ).agg(F.grouping_id().alias("_set"), F.sum("_events").alias("_events"))

    def in_grouping_set(cols: frozenset[str]) -> Column:
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in cols
        )
        return F.col("_set") == grouping_id

    reports = []
    for name, cols in cols_by_design.items():
        input_rows = F.coalesce(
            F.sum(F.when(in_grouping_set(cols), F.col("_events"))), F.lit(0)
        )
        view_rows = F.count_if(in_grouping_set(cols))
        cardinalities = [
            (
                F.count_if(in_grouping_set(frozenset([key])))
                if key in cols
                else F.lit(None)
            )
            .cast("bigint")
            .alias(f"distinct_{key}")
            for key in keys
        ]
        reports.append(
            F.struct(
                F.lit(name).alias("design"),
                input_rows.alias("input_rows"),
                view_rows.alias("view_rows"),
                F.try_divide(input_rows, view_rows).alias("reduction"),
                *cardinalities,
            )
        )
    return grouped_df.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def estimate_key_cardinalities(records: DataFrame, view: RollupView) -> DataFrame:
    """Return ``filled_rows`` and estimated ``distinct_values`` for each view key, named by path.

    Key defaults are not applied, and records without a timestamp are excluded. A key whose
    cardinality is close to the row count prevents the rollup from reducing the data.
    """
    keys = view.keeping_nulls().keys
    keys_df = extract_timed_events(records, view.time, keys).drop(view.time.name)
    return estimate_cardinalities(keys_df.toDF(*(key.paths[0] for key in keys)))


class CandidateView(NamedTuple):
    """A view to benchmark, with its query for the dashboard panel shared by all candidates."""

    name: str
    stored: StoredView
    panel: Callable[[DataFrame], DataFrame]


def compare_storage(
    records: DataFrame, candidates: Sequence[CandidateView]
) -> DataFrame:
    """Materialize each candidate view from ``records`` and benchmark its size and speed.

    Returns one row per ``view`` with ``view_rows``, ``stored_bytes``, ``size_ratio`` (relative to
    the first candidate), ``refresh_seconds`` and ``panel_seconds``. The panel query is timed on its
    second (warm) run, to reflect the latency of a dashboard that is already open.
    """
    reports, baseline_bytes = [], None
    for name, stored_view, panel_query in candidates:
        refresh_seconds = _seconds(stored_view.refresh, records)
        _, panel_seconds = (
            _seconds(_force_evaluation, panel_query(stored_view.read()))
            for _ in range(2)
        )
        stored_bytes = sum(map(sum, stored_view.file_sizes().values()))
        baseline_bytes = stored_bytes if baseline_bytes is None else baseline_bytes
        report_df = metric_row_count(stored_view.read()).select(
            F.lit(name).alias("view"),
            "*",
            F.lit(stored_bytes).cast("bigint").alias("stored_bytes"),
            F.try_divide(F.lit(stored_bytes), F.lit(baseline_bytes)).alias(
                "size_ratio"
            ),
            F.lit(refresh_seconds).alias("refresh_seconds"),
            F.lit(panel_seconds).alias("panel_seconds"),
        )
        reports.append(report_df)
    return reduce(DataFrame.unionByName, reports)


def _window_column_name(design: RollupView) -> str:
    return f"_window_{duration_seconds(design.width)}"


def _force_evaluation(rows: DataFrame) -> None:
    rows.write.format("noop").mode("overwrite").save()


def _seconds(action: Callable[[DataFrame], None], rows: DataFrame) -> float:
    start_time = time.perf_counter()
    action(rows)
    return time.perf_counter() - start_time
