"""Parsers for log group exports, where each envelope wraps a message containing one record.

JSON records may be nested (``{"userIdentity": {"type": ...}}``) or flattened, with dotted keys
(``userIdentity.type``) and indexed array elements (``resources.0.ARN``).
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from logfold.functions.names import column
from logfold.functions.nesting import unflatten_json
from logfold.functions.paths import prune_schema
from logfold.sources.formats import TEXT_COLUMN, FlowLines, JsonLines, LogFormat
from logfold.sources.schemas import PAYLOAD_FIELDS

GROUP_COLUMN = "loggroup"
MESSAGE_COLUMNS = ("message", "@message")

# ``LogFormat.parse``, or a compatible function that also counts malformed input.
ParseFn = Callable[[LogFormat, DataFrame, Sequence[str]], DataFrame]


def get_message_format(log_format: LogFormat) -> LogFormat:
    """Return the message format that corresponds to a log family's file format.

    A JSON message must be exactly one object. Every flow message yields a record, even if blank.
    """
    if isinstance(log_format, FlowLines):
        return replace(log_format, keep_blank=True)
    return JsonLines(log_format.schema)


def messages(export_df: DataFrame, group: str | None = None) -> DataFrame:
    """Move each message into the text column ``value``, optionally filtering by log group.

    The message is read from ``message`` or ``@message``, and may be a string or a nested value.
    """
    message_fields = [
        field for field in export_df.schema if field.name in MESSAGE_COLUMNS
    ]
    if not message_fields:
        raise ValueError(
            f"the export has no {' or '.join(MESSAGE_COLUMNS)}: {export_df.columns}"
        )
    text_cols = [
        (
            column(field.name)
            if field.dataType == StringType()
            else F.to_json(column(field.name))
        )
        for field in message_fields
    ]
    if group is not None:
        export_df = export_df.where(F.col(GROUP_COLUMN) == group)
    return export_df.withColumn(TEXT_COLUMN, F.coalesce(*text_cols)).drop(
        *MESSAGE_COLUMNS
    )


def unwrap_log_export(
    export_df: DataFrame,
    log_format: LogFormat,
    group: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse exported messages into their declared schema, with the ``keep`` envelope columns first."""
    return get_message_format(log_format).parse(messages(export_df, group), keep)


def parse_log_group_records(
    export_df: DataFrame,
    log_format: LogFormat,
    paths: Iterable[str],
    group: str | None = None,
    parse_fn: ParseFn = LogFormat.parse,
) -> DataFrame:
    """Parse the fields at ``paths`` from a log group's nested or flattened records.

    A field that can appear in both forms gets a column for each, which views coalesce. Arrays and
    payloads are reconstructed, since their flattened keys cannot be declared in a schema.
    """
    text_df = messages(export_df, group)
    if isinstance(log_format, FlowLines):
        return parse_fn(get_message_format(log_format.only(paths)), text_df, ())
    schema = prune_schema(StructType(list(_flatten_schema(log_format.schema))), paths)
    unflattened_cols = {
        field.name: _extract_indexed_array(field.name, element_type)
        for field in schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(element_type := field.dataType.elementType, StructType)
    } | {
        field.name: _extract_flattened_payload(field.name)
        for field in schema
        if field.name in PAYLOAD_FIELDS and field.dataType == StringType()
    }
    merged_cols = {
        name: F.coalesce(column(name), value)
        for name, value in unflattened_cols.items()
    }
    return (
        parse_fn(JsonLines(schema), text_df, [TEXT_COLUMN])
        .withColumns(merged_cols)
        .drop(TEXT_COLUMN)
    )


def _extract_flattened_payload(path: str) -> Column:
    """Rebuild a JSON object string from flattened keys such as ``path.field``."""
    text = F.col(TEXT_COLUMN)
    return F.when(text.contains(f'"{path}.'), unflatten_json(text, f"{path}."))


def _flatten_schema(schema: StructType, prefix: str = "") -> Iterator[StructField]:
    """Recursively yield each field of ``schema`` as a top-level field named by its dotted path."""
    for field in schema:
        path = prefix + field.name
        data_type = field.dataType
        yield StructField(path, data_type)
        if isinstance(data_type, StructType):
            yield from _flatten_schema(data_type, f"{path}.")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            for subfield in data_type.elementType:
                yield StructField(
                    f"{path}.{subfield.name}", ArrayType(subfield.dataType)
                )


def _extract_indexed_array(path: str, element_type: StructType) -> Column:
    """Rebuild an array of structs from indexed keys such as ``path.0.field`` and ``path.1.field``.

    A schema cannot declare an unbounded set of keys, so messages with such keys are reparsed as maps.
    """
    text = F.col(TEXT_COLUMN)
    index_pattern = rf'"{re.escape(path)}\.(\d{{1,9}})\.\w+"\s*:'
    matched_indices = F.regexp_extract_all(text, F.lit(index_pattern)).cast(
        "array<int>"
    )
    indices = F.sort_array(F.array_distinct(matched_indices))

    def build_array(flat_map: Column) -> Column:
        def build_element(index: Column) -> Column:
            keys = (
                F.concat_ws(".", F.lit(path), index, F.lit(name))
                for name in element_type.names
            )
            return F.struct(
                *(F.try_element_at(flat_map, key) for key in keys)
            ).try_cast(element_type)

        return F.transform(indices, build_element)

    array_col = F.transform(
        F.array(F.from_json(text, "map<string,string>")), build_array
    )[0]
    return F.when(text.contains(f'"{path}.') & text.rlike(index_pattern), array_col)
