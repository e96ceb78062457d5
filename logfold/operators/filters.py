"""Row filters: time ranges, exact matches and their boolean combinations.

String matching is exact. A condition on a null field is treated as false, so its negation is true.
"""

import math
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType, IntegralType

from logfold.functions.lists import let
from logfold.functions.names import column
from logfold.functions.times import Instant, as_utc, epoch_micros, time_ago
from logfold.operators.fields import EPOCH_SECONDS, Field
from logfold.operators.rollup import WINDOW_START

EVENT_DATE = "event_date"

# A field path and the value or list of values to match.
Condition = tuple[str, Any]


def filter_ingest_range(
    records: DataFrame, time_field: Field, since: Instant, until: Instant | None = None
) -> DataFrame:
    """Filter raw records to timestamps from ``since`` to ``until`` (default: now), inclusive.

    For epoch seconds, the bounds are converted instead of the column so that the predicate is
    pushed down to the scan and whole row groups are skipped.
    """
    time_field.require(records.schema)
    since, until = as_utc(since), as_utc(until)
    resolved, *others = time_field.locate(records.schema)
    if (
        time_field.type == EPOCH_SECONDS
        and isinstance(resolved.data_type, IntegralType)
        and not others
    ):
        bounds = math.ceil(since.timestamp()), math.floor(until.timestamp())
        return records.where(F.col(resolved.name).between(*bounds))
    micros = F.unix_micros(time_field.value(records.schema))
    return records.where(
        let(micros, lambda ts: ts.between(*map(epoch_micros, (since, until))))
    )


def filter_time_range(
    view: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    time_col: str = WINDOW_START,
) -> DataFrame:
    """Filter rows to timestamps from ``start`` to ``end``, inclusive; None means unbounded.

    Rollups are filtered by window start, so each window is fully included or excluded. For stored
    views, date partitions outside the range are pruned.
    """
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            bound_utc = as_utc(bound)
            view = view.where(compare(column(time_col), F.lit(bound_utc)))
            if EVENT_DATE in view.columns:
                view = view.where(compare(F.col(EVENT_DATE), F.lit(bound_utc.date())))
    return view


def matches(df: DataFrame, path: str, match_values: Any) -> Column:
    """Test whether the field at ``path`` (or any element, for arrays) is in ``match_values``."""
    target = Field(path)
    target.require(df.schema)
    values, predicates = _as_list(match_values), []
    for name, data_type in target.locate(df.schema):
        # Cast the values to the field's type. Casting the field instead could fail on any row.
        is_array = isinstance(data_type, ArrayType)
        literals = [
            F.lit(v).try_cast(data_type.elementType if is_array else data_type)
            for v in values
        ]
        col = F.col(name)
        predicates.append(
            F.arrays_overlap(col, F.array(*literals))
            if is_array
            else col.isin(literals)
        )
    return reduce(operator.or_, predicates)


def filter_bool(
    df: DataFrame,
    all_of: Iterable[Condition] = (),
    any_of: Iterable[Condition] = (),
    none_of: Iterable[Condition] = (),
) -> DataFrame:
    """Keep rows that match every ``all_of``, at least one ``any_of`` and no ``none_of`` condition.

    Empty condition lists are ignored.
    """
    predicates = [matches(df, *condition) for condition in all_of]
    if alternatives := [matches(df, *condition) for condition in any_of]:
        predicates.append(reduce(operator.or_, alternatives))
    predicates += [~matches(df, *condition).eqNullSafe(True) for condition in none_of]
    return df.where(reduce(operator.and_, predicates)) if predicates else df


def filter_phrase(
    df: DataFrame, path: str, value: Any, negate: bool = False
) -> DataFrame:
    """Keep rows whose field exactly matches ``value``, or exclude them if ``negate`` is set."""
    if negate:
        return filter_bool(df, none_of=[(path, value)])
    return filter_bool(df, all_of=[(path, value)])


def filter_controls(df: DataFrame, selections: Mapping[str, Any]) -> DataFrame:
    """Keep rows that match a selected value in every field, ignoring empty selections."""
    conditions = [
        (path, values) for path, values in selections.items() if _as_list(values)
    ]
    return filter_bool(df, all_of=conditions)


def filter_sources(
    records: DataFrame, fields: Iterable[Field], selections: Mapping[str, Any]
) -> DataFrame:
    """Prefilter raw records by applying ``selections`` to the source columns of ``fields``.

    Filters on raw columns are pushed down to the scan, unlike those on null-filled columns. Nulls
    are kept if the field's default is selected, and fields that need a cast are skipped.
    """
    for spec in fields:
        values, resolved = _as_list(selections.get(spec.name, ())), spec.locate(
            records.schema
        )
        if (
            values
            and len(resolved) == 1
            and _is_noop_cast(resolved[0].data_type, spec.sql_type)
        ):
            raw = F.col(resolved[0].name)
            default = F.lit(spec.default).cast(spec.sql_type)
            literals = [F.lit(value).try_cast(spec.sql_type) for value in values]
            raw_literals = [value.try_cast(resolved[0].data_type) for value in literals]
            records = records.where(
                raw.isin(raw_literals) | (raw.isNull() & default.isin(literals))
            )
    return records


def _is_noop_cast(from_type: DataType, sql_type: str) -> bool:
    if isinstance(from_type, IntegralType) and sql_type == "bigint":
        return True
    return isinstance(from_type, AtomicType) and from_type.simpleString() == sql_type


def _as_list(value: Any) -> list:
    return list(value) if isinstance(value, list | tuple | set | frozenset) else [value]


@dataclass(frozen=True)
class Filters:
    """The time range and filter controls shared by all panels of a dashboard.

    Attributes:
        start: The earliest window start to keep.
        end: The latest window start to keep.
        selections: Allowed values for each column.
        exclusions: Excluded values for each column.
    """

    start: Instant | None = None
    end: Instant | None = None
    selections: Mapping[str, Any] = field(default_factory=dict)
    exclusions: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def last(
        cls, duration: str, now: Instant | None = None, **controls: Mapping
    ) -> Self:
        """Create filters for the ``duration`` ending at ``now`` (default: the current time)."""
        end = as_utc(now)
        return cls(time_ago(duration, end), end, **controls)

    def apply(self, view: DataFrame, time_col: str = WINDOW_START) -> DataFrame:
        in_range_df = filter_time_range(view, self.start, self.end, time_col)
        selected_df = filter_controls(in_range_df, self.selections)
        return filter_bool(selected_df, none_of=self.exclusions.items())


NO_FILTERS = Filters()
