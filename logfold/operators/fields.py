"""Extract fields from log records: resolve paths, cast, fill nulls and rename."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampNTZType

from logfold.functions import times
from logfold.functions.names import sql_text
from logfold.functions.paths import ResolvedField, locate
from logfold.operators.flatten import unflatten_arrays
from logfold.operators.rollup import drop_null_timestamps

# Field types that are parsed as timestamps, named after the source format.
EPOCH_SECONDS = "epoch_seconds"
EPOCH_MILLIS = "epoch_millis"
ISO_TIME = "iso_time"

_TIME_PARSERS = {
    EPOCH_SECONDS: times.time_from_seconds,
    EPOCH_MILLIS: times.time_from_millis,
    ISO_TIME: times.time_from_iso,
    "timestamp": times.time_from_iso,
}


class MissingFieldError(ValueError):
    """Raised when a source is missing a field that a view requires."""


@dataclass(frozen=True)
class Field:
    """A column extracted from a log record.

    Attributes:
        name: Short column name used in DataFrames.
        source: Nested or flat path in the record, or several alternative paths.
            Defaults to ``name``.
        type: A Spark SQL type, or ``epoch_seconds``, ``epoch_millis`` or ``iso_time``.
        default: Replaces nulls after the cast. Empty strings and ``-`` are not treated as null.
        stored: Column name in a stored view. Defaults to the view's namespace plus the path.
    """

    name: str
    source: str | tuple[str, ...] | None = None
    type: str = "string"
    default: str | int | float | bool | None = None
    stored: str | None = None

    @property
    def paths(self) -> tuple[str, ...]:
        source = self.name if self.source is None else self.source
        return (source,) if isinstance(source, str) else tuple(source)

    @property
    def sql_type(self) -> str:
        return "timestamp" if self.type in _TIME_PARSERS else self.type

    def stored_name(self, namespace: str) -> str:
        return self.stored or f"{namespace}.{self.paths[0]}"

    def locate(self, schema: StructType) -> list[ResolvedField]:
        """Return all matches for this field in ``schema``."""
        return [resolved for path in self.paths for resolved in locate(schema, path)]

    def require(self, schema: StructType) -> None:
        """Raise ``MissingFieldError`` if this field is missing from ``schema``."""
        if not self.locate(schema):
            raise MissingFieldError(
                f"the source has no field {' or '.join(self.paths)}; "
                f"its columns are {', '.join(schema.names)}"
            )

    def value(self, schema: StructType) -> Column:
        """Build the column expression that reads this field from records with ``schema``.

        Missing, null or uncastable values fall back to the default, or null if there is none.
        """
        candidates = [self._cast(resolved) for resolved in self.locate(schema)]
        if self.default is not None or not candidates:
            default = "NULL" if self.default is None else sql_text(str(self.default))
            candidates.append(F.expr(f"CAST({default} AS {self.sql_type})"))
        return candidates[0] if len(candidates) == 1 else F.coalesce(*candidates)

    def read_time(self, raw: Column) -> Column:
        """Parse a raw value of this time field as a timestamp, returning null if it is invalid."""
        return _TIME_PARSERS[self.type](raw)

    def _cast(self, resolved: ResolvedField) -> Column:
        value = F.expr(resolved.name)
        if resolved.data_type.simpleString() == self.sql_type:
            return value
        if self.type not in _TIME_PARSERS:
            return _cast_by_name(
                value, resolved.data_type, DataType.fromDDL(self.sql_type)
            )
        if resolved.data_type == TimestampNTZType():
            return times.time_from_utc_ntz(value)
        return self.read_time(value)


def map_fields(records: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Select one column per field from nested or flat ``records``, applying casts and defaults."""
    records = unflatten_arrays(records)
    schema = records.schema
    columns = {field.name: field.value(schema) for field in fields}
    return records.select(*columns.values()).toDF(*columns)


def extract_timed_events(
    records: DataFrame, time_field: Field, fields: Iterable[Field] = ()
) -> DataFrame:
    """Select ``time_field`` and ``fields``, dropping records without a valid timestamp."""
    time_field.require(records.schema)
    return drop_null_timestamps(
        map_fields(records, [time_field, *fields]), time_field.name
    )


def _cast_by_name(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Cast like ``try_cast``, but match struct fields by name instead of by position."""
    if _struct_fields_align(from_type, to_type):
        return value.try_cast(to_type)
    if isinstance(to_type, ArrayType):
        return F.transform(
            value,
            lambda e: _cast_by_name(e, from_type.elementType, to_type.elementType),
        )
    source_fields = {field.name.lower(): field for field in from_type}
    cast_fields = []
    for field in to_type:
        if source := source_fields.get(field.name.lower()):
            cast_value = _cast_by_name(
                value[source.name], source.dataType, field.dataType
            )
        else:
            cast_value = F.lit(None).cast(field.dataType)
        cast_fields.append(cast_value.alias(field.name))
    return F.when(value.isNotNull(), F.struct(*cast_fields))


def _struct_fields_align(from_type: DataType, to_type: DataType) -> bool:
    if isinstance(from_type, ArrayType) and isinstance(to_type, ArrayType):
        return _struct_fields_align(from_type.elementType, to_type.elementType)
    if isinstance(from_type, StructType) and isinstance(to_type, StructType):
        return len(from_type) == len(to_type) and all(
            a.name.lower() == b.name.lower()
            and _struct_fields_align(a.dataType, b.dataType)
            for a, b in zip(from_type, to_type, strict=True)
        )
    return True
