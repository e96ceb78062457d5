"""The two view types: detail (one row per event) and rollup (one row per window and grouping keys).

Views are declarative and support both batch and streaming input. Columns use short names in
DataFrames and namespaced, dotted names such as ``aws.vpc.srcaddr`` in storage.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.names import column
from logfold.functions.times import (
    FIRST_INSTANT,
    LAST_INSTANT,
    as_utc,
    duration_seconds,
)
from logfold.functions.units import to_mib
from logfold.operators.fields import Field, map_fields
from logfold.operators.filters import (
    EVENT_DATE,
    Filters,
    filter_ingest_range,
    filter_sources,
)
from logfold.operators.rollup import (
    DEFAULT_DELAY,
    DEFAULT_WIDTH,
    WINDOW_START,
    distinct_rollup,
    window_rollup,
)

# Maps each aggregate to its function and result type (None if derived from the input type).
_AGGREGATES: dict[str, tuple[Callable[[Column], Column], str | None]] = {
    "count": (lambda _: F.count("*"), "bigint"),
    "count_values": (F.count, "bigint"),
    "sum": (F.sum, None),
    "sum_mib": (lambda byte_count: to_mib(F.sum(byte_count)), "double"),
    "avg": (F.avg, "double"),
    "min": (F.min, None),
    "max": (F.max, None),
}

# Functions that merge partial aggregates. Averages cannot be merged: store a sum and a count instead.
_COMBINERS = {
    **dict.fromkeys(
        ("count", "count_values"), lambda counts: F.coalesce(F.sum(counts), F.lit(0))
    ),
    **dict.fromkeys(("sum", "sum_mib"), F.sum),
    "min": F.min,
    "max": F.max,
}
_NARROW_INTEGERS = ("tinyint", "smallint", "int", "integer")


@dataclass(frozen=True)
class Measure(Field):
    """A field that a rollup aggregates with ``sum``, ``sum_mib``, ``avg``, ``min`` or ``max``.

    Nulls that remain after applying the default are ignored. ``count_values`` counts non-null
    values, while ``count`` counts events without reading any field.
    """

    type: str = "bigint"
    aggregate: str = "sum"

    def __post_init__(self) -> None:
        if self.aggregate not in _AGGREGATES:
            raise ValueError(f"{self.aggregate!r} is none of {', '.join(_AGGREGATES)}")

    @property
    def result_type(self) -> str:
        if self.aggregate == "sum" and self.sql_type in _NARROW_INTEGERS:
            return "bigint"
        return _AGGREGATES[self.aggregate][1] or self.sql_type

    def stored_name(self, namespace: str) -> str:
        """Return the stored name, based on the measure name since measures may share a source field."""
        return self.stored or f"{namespace}.{self.name}"

    def result(self) -> Column:
        """Return the aggregate expression over this measure's column from ``map_fields``."""
        agg_func, _ = _AGGREGATES[self.aggregate]
        return agg_func(column(self.name)).cast(self.result_type).alias(self.name)

    @property
    def can_be_combined(self) -> bool:
        return self.aggregate in _COMBINERS

    def combined(self) -> Column:
        """Return the expression that re-aggregates this measure across view rows."""
        return (
            _COMBINERS[self.aggregate](column(self.name))
            .cast(self.result_type)
            .alias(self.name)
        )


@dataclass(frozen=True, kw_only=True)
class View(ABC):
    """Base class for view definitions.

    Attributes:
        namespace: The prefix of the stored column names.
        time: The event time field, which is required in the source. Any other field missing from
            the source is null or takes its default.
    """

    namespace: str
    time: Field

    def __post_init__(self) -> None:
        if self.time.sql_type != "timestamp":
            raise ValueError(
                f"the time field {self.time.name} has the type {self.time.type}"
            )
        input_names = [field.name for field in self.inputs]
        for names in (
            [*self.names, EVENT_DATE],
            [*self.stored_names, EVENT_DATE],
            input_names,
        ):
            if len({name.lower() for name in names}) < len(names):
                raise ValueError(f"two columns share a name among {', '.join(names)}")

    @property
    @abstractmethod
    def columns(self) -> tuple[Field, ...]:
        """The view's columns, in order."""

    @property
    @abstractmethod
    def inputs(self) -> tuple[Field, ...]:
        """The fields that the view reads from each record."""

    @property
    @abstractmethod
    def time_column(self) -> str:
        """The name of the view's time column."""

    @abstractmethod
    def build(self, records: DataFrame) -> DataFrame:
        """Build the view from a batch or streaming DataFrame of log records."""

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.columns]

    @property
    def stored_names(self) -> list[str]:
        return [field.stored_name(self.namespace) for field in self.columns]

    @property
    def types(self) -> list[str]:
        return [
            f.result_type if isinstance(f, Measure) else f.sql_type
            for f in self.columns
        ]

    @property
    def source_paths(self) -> list[str]:
        """The field paths that a reader must provide; all others can be pruned."""
        return [path for field in self.inputs for path in field.paths]

    def narrow(self, records: DataFrame, filters: Filters) -> DataFrame:
        """Pre-filter ``records`` to drop input that cannot contribute to a row matching ``filters``.

        The predicates use raw columns so that pushdown can skip files and row groups. This is
        best-effort, so the filters must still be applied to the view.
        """
        if filters.start or filters.end:
            scan_end = (
                as_utc(filters.end) + self._row_span if filters.end else LAST_INSTANT
            )
            records = filter_ingest_range(
                records, self.time, filters.start or FIRST_INSTANT, scan_end
            )
        dimensions = (field for field in self.inputs if not isinstance(field, Measure))
        return filter_sources(records, dimensions, filters.selections)

    @property
    def _row_span(self) -> timedelta:
        """The span of event time that a row covers, starting at its timestamp."""
        return timedelta()

    def _events(self, records: DataFrame) -> DataFrame:
        self.time.require(records.schema)
        return map_fields(records, self.inputs)


@dataclass(frozen=True, kw_only=True)
class DetailView(View):
    """A view with one row per record, projected to ``fields``, which include ``time``."""

    fields: tuple[Field, ...]

    @property
    def columns(self) -> tuple[Field, ...]:
        return self.fields

    @property
    def inputs(self) -> tuple[Field, ...]:
        return self.fields

    @property
    def time_column(self) -> str:
        return self.time.name

    def build(self, records: DataFrame) -> DataFrame:
        return self._events(records)


@dataclass(frozen=True, kw_only=True)
class RollupView(View):
    """A view with one row per tumbling window and combination of grouping keys.

    Attributes:
        keys: The fields to group by. Null is a valid key, and an array is treated as a single key.
        measures: The aggregates computed for each group.
        width: The window duration.
        delay: The watermark delay: how long a stream keeps a window open for late events.
        stored_time: The stored name of the window start column.
        stamps: Constant audit columns that identify the run that wrote a row. Each is a field with
            only a default.
    """

    keys: tuple[Field, ...]
    measures: tuple[Measure, ...]
    width: str = DEFAULT_WIDTH
    delay: str = DEFAULT_DELAY
    stored_time: str = WINDOW_START
    stamps: tuple[Field, ...] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if duration_seconds(self.width) <= 0 or not self.measures:
            raise ValueError("a rollup needs a positive width and at least one measure")

    @classmethod
    def declared(cls, config: Mapping[str, Any]) -> Self:
        """Create a view from a mapping of its attributes, such as parsed JSON."""
        try:
            fields = {
                "time": Field(**{"name": "event_time", **config["time"]}),
                "keys": tuple(Field(**key) for key in config.get("keys", ())),
                "measures": tuple(Measure(**measure) for measure in config["measures"]),
            }
            return cls(**{**config, **fields})
        except (KeyError, TypeError) as error:
            raise ValueError(f"not a valid view declaration: {error!r}") from error

    def keeping_nulls(self) -> Self:
        """Return a copy without defaults, so null keys and all-null sums stay null."""
        return replace(
            self,
            keys=tuple(replace(key, default=None) for key in self.keys),
            measures=tuple(replace(measure, default=None) for measure in self.measures),
        )

    def with_keys(self, *names: str) -> Self:
        """Return a copy grouped by only the named keys."""
        keys_by_name = {key.name: key for key in self.keys}
        return replace(self, keys=tuple(keys_by_name[name] for name in names))

    @property
    def columns(self) -> tuple[Field, ...]:
        window_start = Field(WINDOW_START, type="timestamp", stored=self.stored_time)
        return window_start, *self.keys, *self.measures, *self.stamps

    @property
    def inputs(self) -> tuple[Field, ...]:
        return (
            self.time,
            *self.keys,
            *(m for m in self.measures if m.aggregate != "count"),
        )

    @property
    def time_column(self) -> str:
        return WINDOW_START

    @property
    def count_column(self) -> str:
        """The name of the measure that counts events."""
        for measure in self.measures:
            if measure.aggregate == "count":
                return measure.name
        raise ValueError("the view does not count its events")

    def build(self, records: DataFrame) -> DataFrame:
        rollup_df = self._aggregate(
            self._events(records), [key.name for key in self.keys]
        )
        for audit_field in self.stamps:
            rollup_df = rollup_df.withColumn(
                audit_field.name, F.lit(audit_field.default).cast(audit_field.sql_type)
            )
        return rollup_df

    @property
    def _row_span(self) -> timedelta:
        return timedelta(seconds=duration_seconds(self.width))

    def _aggregate(self, events_df: DataFrame, keys: list[str]) -> DataFrame:
        agg_exprs = [measure.result() for measure in self.measures]
        return window_rollup(
            events_df, self.time.name, keys, agg_exprs, self.width, self.delay
        )


@dataclass(frozen=True, kw_only=True)
class DistinctRollupView(RollupView):
    """A rollup that counts events deduplicated by time, grouping keys and ``identity``.

    The distinct count is its only measure.
    """

    identity: tuple[Field, ...] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if [measure.aggregate for measure in self.measures] != ["count"]:
            raise ValueError("a distinct rollup has exactly one measure, its count")

    @property
    def inputs(self) -> tuple[Field, ...]:
        return *super().inputs, *self.identity

    def _aggregate(self, events_df: DataFrame, keys: list[str]) -> DataFrame:
        dedup_cols = [field.name for field in self.identity]
        return distinct_rollup(
            events_df,
            self.time.name,
            keys,
            dedup_cols,
            self.count_column,
            self.width,
            self.delay,
        )
