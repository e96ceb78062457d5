"""JSON Lines output for search index documents and unwrapped log records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logfold.functions.names import quoted
from logfold.plans.views import View
from logfold.sinks.replacing import create_overwrite_writer
from logfold.sources.formats import LogFormat
from logfold.sources.log_groups import get_message_format, messages

DOCUMENT_COLUMN = "document"

# Timestamps are written in UTC with microsecond precision, e.g. 2025-03-30T00:05:00.000000+0000.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def to_documents(df: DataFrame, view: View) -> DataFrame:
    """Serialize each row of a view to a JSON ``document``.

    Keys are the flat dotted column names. Null fields are omitted; empty arrays are kept.
    """
    stored_df = df.select(*map(quoted, view.names)).toDF(*view.stored_names)
    return stored_df.select(
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias(DOCUMENT_COLUMN)
    )


def export_documents(df: DataFrame, view: View, path: str) -> None:
    """Write a view's documents as JSON Lines files, overwriting any previous export."""
    create_overwrite_writer(to_documents(df, view), path).text(path)


def read_documents(
    spark: SparkSession, view: View, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read exported documents along with the view ``columns`` parsed from each one."""
    stored_fields = dict(
        zip(view.names, zip(view.stored_names, view.types, strict=True), strict=True)
    )
    schema = ", ".join(
        f"{quoted(name)} {type_}" for name, type_ in map(stored_fields.get, columns)
    )
    values = F.inline(F.array(F.from_json("value", schema, _JSON_OPTIONS)))
    return spark.read.text(path).select("value", values).toDF(DOCUMENT_COLUMN, *columns)


def write_unwrapped_records(
    exports: DataFrame,
    log_format: LogFormat,
    path: str,
    log_group: str | None = None,
    keep: Sequence[str] = (),
) -> tuple[int, int]:
    """Write the JSON records of a log group export as plain JSON Lines files.

    The envelope columns in ``keep`` are written as extra keys, which a regular table over the files
    ignores. Returns the number of messages with no record and the total number of messages, both
    observed during the write.
    """
    parser = get_message_format(log_format)
    observation = Observation()
    metrics = F.count_if(F.col("record").isNull()).alias("failed"), F.count("*").alias(
        "messages"
    )
    unwrapped_df = (
        parser.decode(messages(exports, log_group))
        .select(
            *map(quoted, keep),
            F.explode_outer(F.expr(parser.records_sql())).alias("record"),
        )
        .observe(observation, *metrics)
        .where(F.col("record").isNotNull())
        .select(*map(quoted, keep), "record.*")
    )
    create_overwrite_writer(unwrapped_df, path).options(**_JSON_OPTIONS).json(path)
    return observation.get["failed"], observation.get["messages"]
