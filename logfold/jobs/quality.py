"""Data quality and profiling jobs for designing or troubleshooting a view."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.jobs.steps import RAW_TABLES
from logfold.operators.ranking import top_terms
from logfold.plans import cloudtrail, firewall, vpc, waf
from logfold.plans.families import FAMILIES
from logfold.quality import profiles, sizing
from logfold.quality.delays import CANDIDATE_DELAYS, evaluate_watermark_delays
from logfold.sinks.views import StoredView
from logfold.sources import archive
from logfold.storage import Workspace

# Top-level CloudTrail field names as used by the views. Views resolve fields case-insensitively,
# but a JSON schema built from these names would silently miss keys that the log spells with "ID".
AUDIT_FIELD_NAMES = tuple(
    dict.fromkeys(leaf.paths[0].split(".")[0] for leaf in cloudtrail.LEAVES)
)

_REQUEST_FIELDS = (
    waf.TIME,
    *waf.leaves(
        "webaclid", "action", "clientip", "country", "uri", "httpmethod", "httpsourceid"
    ),
    *waf.leaves(
        "terminatingruleid", "terminatingruletype", "rulegrouplist", "requestbodysize"
    ),
)

_FLOW_VIEW_DESIGNS = {
    "minute": vpc.ROLLUP_MINUTE,
    "pairs": replace(vpc.ROLLUP_MINUTE, width="5 minutes"),
    "protocol": vpc.ROLLUP_NULLABLE,
    "port": vpc.ROLLUP_PORT,
}


def raw_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed raw inputs and records without a timestamp for each log family."""
    reports = [
        profiles.summarize_source_health(
            RAW_TABLES[name].text(spark, data_dir),
            family.log_format,
            family.view().time,
        ).select(F.lit(name).alias("family"), "*")
        for name, family in FAMILIES.items()
    ]
    return reduce(DataFrame.union, reports)


def vpc_profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty, placeholder, malformed and valid values for each flow log field."""
    return profiles.profile_flow_lines(archive.VPC_LINES.text(spark, data_dir))


def waf_profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values in raw WAF lines for each field the views require."""
    return profiles.profile_json_lines(
        archive.WAF_LINES.text(spark, data_dir), _REQUEST_FIELDS
    )


def cloudtrail_profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values in typed CloudTrail events for each wide view column."""
    events = archive.CLOUDTRAIL_EVENTS.read(spark, data_dir)
    return profiles.profile_source(events, cloudtrail.DETAIL_WIDE.inputs)


def cloudtrail_schema_match(
    spark: SparkSession, data_dir: str, declared: Sequence[str] = AUDIT_FIELD_NAMES
) -> DataFrame:
    """Check CloudTrail keys against ``declared`` for case mismatches, unused or undeclared keys."""
    return profiles.compare_schema_keys(
        archive.CLOUDTRAIL_FILES.text(spark, data_dir), declared
    )


def vpc_rollup_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the row reduction ratio and key cardinalities of each candidate flow view."""
    return sizing.measure_rollup_reduction(
        archive.VPC_FLOWS.read(spark, data_dir), _FLOW_VIEW_DESIGNS
    )


def firewall_key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each of the firewall view's 18 grouping keys."""
    cardinalities = sizing.estimate_key_cardinalities(
        archive.FIREWALL_EVENTS.read(spark, data_dir), firewall.ROLLUP
    )
    return cardinalities.withColumn("field", F.regexp_replace("field", r"^event\.", ""))


def view_storage_comparison(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare storage size and query latency of detail and five-minute views of the same flows.

    Both views are benchmarked with a query for the top sources by bytes.
    """
    workspace = Workspace(spark, "view_storage_comparison", work_dir)
    candidates = [
        sizing.CandidateView(
            "detail",
            StoredView(spark, vpc.DETAIL, workspace.path("detail")),
            lambda df: top_terms(
                df.dropna(subset=[vpc.TIME.name]), ["srcaddr"], "bytes"
            ),
        ),
        sizing.CandidateView(
            "rollup",
            StoredView(spark, vpc.ROLLUP, workspace.path("rollup")),
            lambda df: top_terms(df, ["srcaddr"], "total_bytes"),
        ),
    ]
    return sizing.compare_storage(archive.VPC_FLOWS.read(spark, data_dir), candidates)


def vpc_lateness_sweep(
    spark: SparkSession, data_dir: str, delay_minutes: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Measure the late data the streaming flow view would drop per candidate watermark delay."""
    flows = archive.VPC_FLOWS.read(spark, data_dir)
    return evaluate_watermark_delays(
        flows, vpc.ROLLUP, vpc.BYTES, delay_minutes
    ).withColumnsRenamed(
        {"total_events": "total_flows", "dropped_events": "dropped_flows"}
    )
