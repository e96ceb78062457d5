"""Jobs that create and validate a typed table over each log family's raw files."""

from pyspark.sql import DataFrame, SparkSession

from logfold.jobs.steps import prepare_log_files, log_data_loss
from logfold.operators.fields import map_fields
from logfold.plans import cloudtrail, families, firewall, waf
from logfold.plans.families import Family
from logfold.quality.profiles import summarize_source_health
from logfold.sources import formats
from logfold.sources.catalog import LogTable, declare_log_table, derive_table_name
from logfold.sources.formats import LogFormat
from logfold.storage import Workspace


def vpc_text_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create and read the typed 14-column table over space-delimited flow log files."""
    table = _create_validated_table(
        Workspace(spark, "vpc_text_table", work_dir), data_dir, families.VPC
    )
    return table.records().withColumnsRenamed(
        {"start": "start_epoch", "end": "end_epoch"}
    )


def cloudtrail_full_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the full CloudTrail table flattened, with all identity fields and raw JSON payloads."""
    workspace = Workspace(spark, "cloudtrail_full_table", work_dir)
    return map_fields(
        _create_validated_table(workspace, data_dir, families.CLOUDTRAIL).records(),
        cloudtrail.LEAVES,
    )


def cloudtrail_flat_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the compact CloudTrail table with typed payloads, flattened to 33 columns.

    Files are read with a nested schema and then flattened; a flat schema would miss nested fields.
    """
    workspace = Workspace(spark, "cloudtrail_flat_table", work_dir)
    table = _create_validated_table(
        workspace, data_dir, families.CLOUDTRAIL, formats.CLOUDTRAIL_COMPACT
    )
    flat_df = table.declare_flat(f"{table.name}_flat")
    return flat_df.toDF(*map(str.lower, flat_df.columns))


def waf_json_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the flattened WAF table over JSON Lines files, including headers and rule lists."""
    workspace = Workspace(spark, "waf_json_table", work_dir)
    return map_fields(
        _create_validated_table(workspace, data_dir, families.WAF).records(), waf.LEAVES
    )


def firewall_json_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the flattened network firewall table over multi-line JSON files."""
    workspace = Workspace(spark, "firewall_json_table", work_dir)
    return map_fields(
        _create_validated_table(workspace, data_dir, families.FIREWALL).records(),
        firewall.LEAVES,
    )


def _create_validated_table(
    workspace: Workspace,
    data_dir: str,
    family: Family,
    log_format: LogFormat | None = None,
) -> LogTable:
    """Create a log family's table and log counts of unreadable inputs and missing event times."""
    log_dir = prepare_log_files(workspace, data_dir, family, workspace.path("files"))
    log_format = log_format or family.log_format
    table_name = derive_table_name(workspace.spark, family.name, log_format, log_dir)
    table = declare_log_table(workspace.spark, table_name, log_format, log_dir)
    health = summarize_source_health(
        table.text(), log_format, family.view().time
    ).first()
    log_data_loss(
        table.name, health.unreadable_units, health.input_units, "inputs are unreadable"
    )
    log_data_loss(
        table.name, health.untimed_records, health.records, "records have no event time"
    )
    return table
