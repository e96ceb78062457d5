"""Quarantine raw input that cannot be assigned to a window, with its position and rejection reason."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.lists import evaluate_once
from logfold.functions.names import quoted
from logfold.operators.fields import Field
from logfold.sources.formats import TEXT_COLUMN, JsonDocuments, LogFormat, not_blank_sql

BROKEN, NO_TIME = "broken", "no_time"


def quarantine(
    raw_df: DataFrame,
    log_format: LogFormat,
    time_field: Field,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return rejected input with ``passthrough_cols``, ``record_no``, ``reason`` and ``raw_text``.

    A line or document that fails to parse is ``broken``, with record number 0. A record without a
    valid event time is ``no_time``, with its 1-based position in the line or document. ``raw_text``
    holds the whole line or document, except for a record within a document, where it holds only
    that record. Blank input is ignored.
    """
    parser = log_format.only(time_field.paths)
    decoded_df = parser.decode(raw_df.where(not_blank_sql()))
    parsed_df = decoded_df.withColumn(
        "_records", evaluate_once(F.expr(parser.records_sql()))
    )
    records = F.col("_records")

    def is_missing_time(record: Column) -> Column:
        return time_field.read_time(
            reduce(Column.getField, time_field.paths[0].split("."), record)
        ).isNull()

    raw_records = F.array(TEXT_COLUMN)
    if isinstance(parser, JsonDocuments):
        raw_records = F.from_json(F.expr(parser.as_array_sql()), "array<string>")
    entries = F.transform(
        raw_records,
        lambda raw_text, i: _build_quarantine_entry(i + 1, NO_TIME, raw_text),
    )
    rejected = F.when(
        records.isNull(),
        F.array(_build_quarantine_entry(F.lit(0), BROKEN, F.col(TEXT_COLUMN))),
    )
    rejected = rejected.otherwise(
        F.filter(entries, lambda _, i: is_missing_time(F.get(records, i)))
    )
    invalid_df = parsed_df.where(records.isNull() | F.exists(records, is_missing_time))
    return invalid_df.select(*map(quoted, passthrough_cols), F.inline(rejected))


def _build_quarantine_entry(record_no: Column, reason: str, raw_text: Column) -> Column:
    return F.struct(
        record_no.alias("record_no"),
        F.lit(reason).alias("reason"),
        raw_text.alias("raw_text"),
    )
