"""Log format parsers that convert a unit of raw text (a line, message or document) into records.

Files, catalog tables and log group messages share these parsers, so malformed input is handled
consistently. Each format defines two SQL expressions: ``decode_sql`` does the expensive parsing
once per unit, and ``records_sql`` extracts the records from its result. Both are SQL strings so
they can be used in catalog views as well as DataFrames.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType, StringType, StructField, StructType

from logfold.functions.json_numbers import (
    needs_quoting_sql,
    quote_numbers_sql,
    unquote_numbers_sql,
)
from logfold.functions.names import quoted, sql_text
from logfold.functions.paths import prune_schema
from logfold.sources import schemas

TEXT_COLUMN = "value"
DECODED_COLUMN = "decoded"
_RECORDS_PATH = f"{DECODED_COLUMN}.records"

# Document delimiter in a JSON text sequence (RFC 7464). It never appears in valid JSON.
DOCUMENT_SEPARATOR = "\x1e"


@dataclass(frozen=True)
class LogFormat(ABC):
    """Base class for parsing the text column ``value`` into a declared schema."""

    schema: StructType

    # The label for this format's input units, and the text reader options that split files into them.
    units: ClassVar[str] = "lines"
    text_options: ClassVar[Mapping[str, str]] = {}

    @abstractmethod
    def decode_sql(self) -> str:
        """Return a SQL expression that decodes one input unit from ``value``."""

    @abstractmethod
    def records_sql(self) -> str:
        """Return SQL over ``value`` and ``decoded`` that yields an array of records, or null."""

    @abstractmethod
    def damaged_sql(self) -> str:
        """Return a SQL predicate over ``value`` and ``decoded`` that flags malformed input."""

    def only(self, paths: Iterable[str]) -> Self:
        """Return a copy of this format with its schema pruned to ``paths``."""
        return replace(self, schema=prune_schema(self.schema, paths))

    def decode(self, text_df: DataFrame) -> DataFrame:
        """Add the ``decoded`` column to ``text_df``."""
        return text_df.selectExpr("*", f"{self.decode_sql()} AS {DECODED_COLUMN}")

    def parse(self, text_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse ``text_df`` into one row per record, with the ``keep`` columns first.

        Records are emitted by a generator, which blocks predicate pushdown. Otherwise each
        downstream filter would decode the input again.
        """
        return self.decode(text_df).selectExpr(
            *map(quoted, keep), f"inline({self.records_sql()})"
        )


def not_blank_sql() -> str:
    """Return a SQL predicate that is true if ``value`` contains anything other than spaces."""
    return f"trim({TEXT_COLUMN}) != ''"


@dataclass(frozen=True)
class FlowLines(LogFormat):
    """Flow log format with fields delimited by single spaces, and no header or quoting.

    Extra fields are ignored. Missing or empty fields and invalid numbers become null without
    dropping the line: a no-data line keeps ``-`` for its addresses and has null counters.
    """

    schema: StructType = schemas.VPC_LINE
    field_order: tuple[str, ...] = tuple(schemas.VPC_LINE.names)
    keep_blank: bool = False

    def decode_sql(self) -> str:
        return f"split({TEXT_COLUMN}, ' ', {len(self.field_order) + 1})"

    def piece_sql(self, name: str) -> str:
        """Return SQL for a field's raw text, which is null if the line has too few fields."""
        return f"get({DECODED_COLUMN}, {self.field_order.index(name)})"

    def value_sql(self, field: StructField) -> str:
        """Return SQL for a field's value, cast to its declared type."""
        raw_sql = self.piece_sql(field.name)
        if field.dataType == StringType():
            return f"IF({raw_sql} = '', NULL, {raw_sql})"
        # A failed cast throws and catches an exception, which is too slow for a value as common as '-'.
        return f"try_cast(IF({raw_sql} = '-', NULL, {raw_sql}) AS {field.dataType.simpleString()})"

    def records_sql(self) -> str:
        values = ", ".join(
            f"{self.value_sql(f)} AS {quoted(f.name)}" for f in self.schema
        )
        records = f"array(struct({values}))"
        return records if self.keep_blank else f"IF({not_blank_sql()}, {records}, NULL)"

    def damaged_sql(self) -> str:
        conditions = [f"size({DECODED_COLUMN}) < {len(self.field_order)}"]
        conditions += [
            f"({self.piece_sql(field.name)} NOT IN ('', '-') AND {self.value_sql(field)} IS NULL)"
            for field in self.schema
            if field.dataType != StringType()
        ]
        return " OR ".join(conditions)


@dataclass(frozen=True)
class JsonLines(LogFormat):
    """JSON Lines format, with one object per line.

    Any other line yields no record. A value of the wrong type becomes null without affecting the
    object's other fields. With a map schema, each record retains all of its keys.
    """

    schema: StructType | MapType

    def decode_sql(self) -> str:
        # Spark's parser stops after the first value and returns a truncated object as all nulls.
        # Wrap the input in an envelope, whose ``closed`` field is only reached on complete input.
        envelope = schemas.build_schema(
            {
                "records": [self.schema],
                "closed": schemas.BOOLEAN,
                "suspect": schemas.STRING,
            }
        )
        return f"""from_json(
            concat('{{"records":', {self.as_array_sql()}, ',"closed":true}}'),
            {sql_text(envelope.toDDL())},
            map('columnNameOfCorruptRecord', 'suspect',
                'allowSingleQuotes', 'false',
                'allowNonNumericNumbers', 'false'))"""

    def records_sql(self) -> str:
        return f"IF({self._is_whole_sql()}, {self._exact_records_sql()}, NULL)"

    def damaged_sql(self) -> str:
        return f"({self._is_whole_sql()}) IS NOT TRUE"

    def as_array_sql(self) -> str:
        """Return SQL that formats ``value`` as a string containing a JSON array of records."""
        return f"concat('[', {TEXT_COLUMN}, ']')"

    def _is_whole_sql(self) -> str:
        # The parser tolerates some syntax errors, and the input could close the envelope itself.
        # Checking the length of a wrapping array catches both without materializing any values.
        return f"""{DECODED_COLUMN}.closed
            AND {self._holds_objects_sql()}
            AND json_array_length(concat('[', {self.as_array_sql()}, ',0]')) = 2"""

    def _holds_objects_sql(self) -> str:
        return f"size({_RECORDS_PATH}) = 1 AND get({_RECORDS_PATH}, 0) IS NOT NULL"

    def _exact_records_sql(self) -> str:
        """Return SQL for the records, reparsing payloads in the rare case of very long numbers."""
        fields = self.schema.fields if isinstance(self.schema, StructType) else []
        payload_fields = [
            f
            for f in fields
            if f.name in schemas.PAYLOAD_FIELDS and f.dataType == StringType()
        ]
        if not payload_fields:
            return _RECORDS_PATH

        def build_field_sql(field: StructField) -> str:
            name = quoted(field.name)
            value = (
                unquote_numbers_sql(f"exact.{name}")
                if field in payload_fields
                else f"record.{name}"
            )
            return f"{value} AS {name}"

        schema = sql_text(f"array<{StructType(payload_fields).simpleString()}>")
        return f"""IF(
            {needs_quoting_sql(TEXT_COLUMN)},
            zip_with(
                {_RECORDS_PATH},
                from_json({quote_numbers_sql(self.as_array_sql())}, {schema}),
                (record, exact) -> struct({", ".join(map(build_field_sql, fields))})),
            {_RECORDS_PATH})"""


@dataclass(frozen=True)
class JsonDocuments(JsonLines):
    """Multi-line JSON format. Only an object or an array of objects yields records.

    A file normally contains one document. It may also contain many as a JSON text sequence, which
    Spark can split across tasks and which avoids storing many small files.
    """

    units: ClassVar[str] = "documents"
    text_options: ClassVar[Mapping[str, str]] = {"lineSep": DOCUMENT_SEPARATOR}

    def as_array_sql(self) -> str:
        return f"IF({self._is_array_sql()}, {TEXT_COLUMN}, {super().as_array_sql()})"

    def _holds_objects_sql(self) -> str:
        only_objects = f"forall({_RECORDS_PATH}, record -> record IS NOT NULL)"
        return f"IF({self._is_array_sql()}, {only_objects}, {super()._holds_objects_sql()})"

    def _is_array_sql(self) -> str:
        return rf"startswith(trim(LEADING ' \t\r\n' FROM {TEXT_COLUMN}), '[')"


VPC_TEXT = FlowLines()
CLOUDTRAIL_FULL = JsonDocuments(schemas.CLOUDTRAIL_FULL)
CLOUDTRAIL_COMPACT = JsonDocuments(schemas.CLOUDTRAIL_COMPACT)
WAF_LINES = JsonLines(schemas.WAF)
FIREWALL_DOCUMENTS = JsonDocuments(schemas.FIREWALL)
EXPORT_DOCUMENTS = JsonDocuments(schemas.LOG_EXPORT)
