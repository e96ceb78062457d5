"""Log conversion jobs: unwrap log group envelopes, flatten records and export JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logfold.jobs.steps import log_data_loss
from logfold.operators.fields import Field, map_fields
from logfold.operators.flatten import flatten_fields
from logfold.plans import cloudtrail, waf
from logfold.sinks.documents import (
    export_documents,
    read_documents,
    write_unwrapped_records,
)
from logfold.sinks.replacing import create_overwrite_writer
from logfold.sources import archive, formats, schemas
from logfold.sources.files import read_logs
from logfold.sources.flat_records import build_field_catalog, restore_messages
from logfold.sources.formats import JsonLines
from logfold.sources.log_groups import unwrap_log_export
from logfold.storage import Workspace

_EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_ENVELOPE = (Field("logstream"), Field("ingestiontime", type="timestamp"))
_REQUEST = waf.leaves(
    *("timestamp_ms", "webaclid", "action", "formatversion"),
    *(
        "clientip",
        "country",
        "headers",
        "uri",
        "args",
        "httpversion",
        "httpmethod",
        "requestid",
    ),
    *(
        "httpsourceid",
        "httpsourcename",
        "requestbodysize",
        "requestbodysizeinspectedbywaf",
    ),
    *("terminatingruleid", "terminatingruletype"),
    *("rulegrouplist", "ratebasedrulelist", "nonterminatingmatchingrules"),
)

_RESTORED_EVENT = (
    Field("ingestiontime", type="timestamp"),
    *cloudtrail.leaves("eventid"),
    cloudtrail.TIME,
    *cloudtrail.leaves("identity_type"),
    Field("field_count", type="int"),
    *cloudtrail.leaves("resources"),
    Field("requestparameter", "requestParameters"),
    Field("responseelements", "responseElements"),
)


def waf_export_unwrap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Unwrap WAF requests from log group envelopes into files the standard WAF table can read.

    Returns the requests read back from those files, with their log stream and ingestion time.
    """
    output_dir = Workspace(spark, "waf_export_unwrap", work_dir).path("files")
    envelope_columns = [field.name for field in _ENVELOPE]
    exports = archive.LOG_EXPORTS.read(spark, data_dir)
    failed, total = write_unwrapped_records(
        exports, formats.WAF_LINES, output_dir, "waf", keep=envelope_columns
    )
    log_data_loss(output_dir, failed, total, "messages could not be unwrapped")

    log_format = JsonLines(
        StructType([*exports.select(envelope_columns).schema, *schemas.WAF])
    )
    return map_fields(read_logs(spark, log_format, output_dir), [*_ENVELOPE, *_REQUEST])


def cloudtrail_log_group_flatten(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    separator: str = ".",
    positions: int = 2,
) -> DataFrame:
    """Flatten exported CloudTrail messages to Parquet, with one column per leaf field.

    Arrays are expanded by index. Stored column names look like ``resources.0.ARN``; returned
    names are normalized to ``resources_0_arn``.
    """
    output_dir = Workspace(spark, "cloudtrail_log_group_flatten", work_dir).path(
        "table"
    )
    events = unwrap_log_export(
        archive.LOG_EXPORTS.read(spark, data_dir),
        JsonLines(schemas.CLOUDTRAIL_LOG_GROUP),
        "cloudtrail",
        keep=["ingestiontime"],
    )
    flattened_df = flatten_fields(events, separator, positions)
    create_overwrite_writer(flattened_df, output_dir).parquet(output_dir)
    stored_df = spark.read.schema(flattened_df.schema).parquet(output_dir)
    return stored_df.toDF(
        *(name.replace(separator, "_").lower() for name in stored_df.columns)
    )


def log_group_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dotted field paths in each log group, with their types and frequencies."""
    return build_field_catalog(archive.LOG_EXPORTS.read(spark, data_dir))


def restore_flat_events(exports: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Unflatten CloudTrail log group messages, write them as JSON and summarize each event.

    The standard CloudTrail table can read the output files. Each event starts with two metadata
    fields that the table ignores: the source message's ``ingestiontime`` and ``field_count``.
    """
    spark = exports.sparkSession
    output_dir = Workspace(spark, "restore_flat_events", work_dir).path("files")
    restored_df = restore_messages(exports)
    envelope_schema = restored_df.select("ingestiontime", "field_count").schema
    envelope_json = F.to_json(
        F.struct(*envelope_schema.names), {"timestampFormat": _EXACT_TIME}
    )
    event = F.col("message")
    json_suffix = F.when(event == "{}", "}").otherwise(
        F.concat(F.lit(","), F.substr(event, F.lit(2)))
    )
    documents = restored_df.select(
        F.concat(F.rtrim(envelope_json, F.lit("}")), json_suffix)
    )
    create_overwrite_writer(documents, output_dir).options(
        **formats.CLOUDTRAIL_FULL.text_options
    ).text(output_dir)

    log_format = formats.JsonDocuments(
        StructType([*envelope_schema, *schemas.CLOUDTRAIL_FULL])
    )
    parser = log_format.only(path for field in _RESTORED_EVENT for path in field.paths)
    return map_fields(read_logs(spark, parser, output_dir), _RESTORED_EVENT)


def waf_export_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the five-minute WAF view as JSON documents for a search index."""
    output_dir = Workspace(spark, "waf_export_documents", work_dir).path("documents")
    view = waf.ROLLUP_NULLABLE
    export_documents(
        view.build(archive.WAF_REQUESTS.read(spark, data_dir)), view, output_dir
    )
    return read_documents(
        spark, view, output_dir, [view.time_column, view.count_column]
    )
