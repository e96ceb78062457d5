"""Builders for test log records and files. All accounts, addresses and names are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logfold.sources import archive

# A Monday at midnight UTC; tests specify times as offsets from it in seconds.
ORIGIN = datetime(2024, 1, 1)
ORIGIN_SECONDS = int(ORIGIN.replace(tzinfo=UTC).timestamp())
DAY = 86_400


def at(seconds: float) -> datetime:
    """Return ``ORIGIN`` plus ``seconds`` as a naive UTC datetime, for expected results."""
    return ORIGIN + timedelta(seconds=seconds)


def aware_timestamp(seconds: float) -> datetime:
    """Return ``ORIGIN`` plus ``seconds`` as a timezone-aware datetime, for input records."""
    return at(seconds).replace(tzinfo=UTC)


def table(spark: SparkSession, schema: str | StructType, *records: Any) -> DataFrame:
    """Create a two-partition DataFrame from tuples or dicts."""
    return spark.createDataFrame(spark.sparkContext.parallelize(records, 2), schema)


def text(spark: SparkSession, *values: str) -> DataFrame:
    return table(spark, "value string", *((value,) for value in values))


def flow(second: int | None = 0, delivered: int = 0, **fields: Any) -> dict:
    return {
        "srcaddr": "10.0.0.1",
        "dstaddr": "10.0.0.2",
        "action": "ACCEPT",
        "protocol": 6,
        "bytes": 100,
        "packets": 1,
        "start_epoch": None if second is None else ORIGIN_SECONDS + second,
        "delivered_at": aware_timestamp(delivered),
        **fields,
    }


def flows(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, archive.VPC_FLOWS.schema, *records)


def flow_line(second: int = 0, source: str = "10.0.0.1", size: int = 100) -> str:
    start = ORIGIN_SECONDS + second
    return f"2 acct-1 eni-1 {source} 192.0.2.7 40001 443 6 3 {size} {start} {start + 30} ACCEPT OK"


def make_waf_request(
    second: float | None = 0, http: dict | None = None, **fields: Any
) -> dict:
    millis = None if second is None else str(round(1000 * (ORIGIN_SECONDS + second)))
    return {"timestamp_ms": millis, "action": "ALLOW", "httprequest": http, **fields}


def make_waf_df(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, archive.WAF_REQUESTS.schema, *records)


def request_line(second: int = 0, **fields: Any) -> str:
    return json.dumps(
        {"timestamp": 1000 * (ORIGIN_SECONDS + second), "action": "ALLOW", **fields}
    )


def iso_timestamp(second: int) -> str:
    return f"{at(second).isoformat()}Z"


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def deliver(records: DataFrame, landing_dir: Path) -> None:
    """Append records to a landing directory as new Parquet files."""
    records.write.mode("append").parquet(str(landing_dir))
