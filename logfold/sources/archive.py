"""The log archive: a directory of Parquet tables that store logs as typed records or raw text.

Each table is a file or directory named ``<name>.parquet``. Typed tables use lowercase field names.
Timestamps are stored in UTC, and the declared schemas read them as instants.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from logfold.functions.paths import prune_schema
from logfold.sources import schemas
from logfold.sources.formats import TEXT_COLUMN, LogFormat
from logfold.sources.schemas import (
    DELIVERED_AT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
    string_fields,
)


@dataclass(frozen=True)
class ArchiveTable:
    """An archive table and its declared schema."""

    name: str
    schema: StructType

    def only(self, paths: Iterable[str]) -> Self:
        """Return a copy of the table with its schema pruned to the fields at ``paths``."""
        return replace(self, schema=prune_schema(self.schema, paths))

    def read(
        self, spark: SparkSession, data_dir: str, streaming: bool = False
    ) -> DataFrame:
        """Read the table from the archive at ``data_dir``, as a batch or a file stream."""
        if streaming:
            # File streams require a directory or a glob; this glob also matches a single file.
            return spark.readStream.schema(self.schema).parquet(
                f"{data_dir}/{self.name}[.]parquet"
            )
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


@dataclass(frozen=True)
class RawArchiveTable(ArchiveTable):
    """A table that stores raw log files, with one line or one whole document per row."""

    text_column: str

    def text(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw lines or documents into the column that log formats parse."""
        return self.read(spark, data_dir).select(
            F.col(self.text_column).alias(TEXT_COLUMN)
        )

    def restore(
        self,
        spark: SparkSession,
        data_dir: str,
        log_format: LogFormat,
        path: str,
        checkpoint: str | None = None,
    ) -> str:
        """Restore the raw text as log files under ``path``, and return that path.

        With a ``checkpoint``, each call appends only the archive files added since the last call.
        Without one, the directory must not exist. Each task writes its lines or documents unchanged
        to one splittable file. There is no shuffle, and a huge original file causes no task skew.
        """
        text_df = self.read(spark, data_dir, streaming=bool(checkpoint)).select(
            self.text_column
        )
        if checkpoint:
            writer = text_df.writeStream.format("text").trigger(availableNow=True)
            options = {"checkpointLocation": checkpoint, **log_format.text_options}
            writer.start(path, **options).awaitTermination()
        else:
            text_df.write.options(**log_format.text_options).text(path)
        return path


def _build_archive_table(
    name: str, schema: StructType, renames: Mapping[str, str] | None = None
) -> ArchiveTable:
    fields = [
        StructField((renames or {}).get(field.name, field.name), field.dataType)
        for field in _lowercase_field_names(schema)
    ]
    return ArchiveTable(
        name, StructType([*fields, StructField(DELIVERED_AT, TIMESTAMP)])
    )


def _lowercase_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name.lower(), _lowercase_field_names(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_lowercase_field_names(data_type.elementType))
    return data_type


_RAW_LINES_SCHEMA = build_schema(
    {"file_path": STRING, "line_no": LONG, "line": STRING, DELIVERED_AT: TIMESTAMP}
)
_RAW_FILES_SCHEMA = build_schema(
    {**string_fields("file_path", "content"), DELIVERED_AT: TIMESTAMP}
)

VPC_FLOWS = _build_archive_table(
    "vpc_flows", schemas.VPC_EXTENDED, {"start": "start_epoch", "end": "end_epoch"}
)
CLOUDTRAIL_EVENTS = _build_archive_table("cloudtrail_events", schemas.CLOUDTRAIL_FULL)
WAF_REQUESTS = _build_archive_table(
    "waf_requests", schemas.WAF, {"timestamp": "timestamp_ms"}
)
FIREWALL_EVENTS = _build_archive_table("firewall_events", schemas.FIREWALL)

VPC_LINES = RawArchiveTable("vpc_lines", _RAW_LINES_SCHEMA, "line")
CLOUDTRAIL_FILES = RawArchiveTable("cloudtrail_files", _RAW_FILES_SCHEMA, "content")
WAF_LINES = RawArchiveTable("waf_lines", _RAW_LINES_SCHEMA, "line")
FIREWALL_FILES = RawArchiveTable("firewall_files", _RAW_FILES_SCHEMA, "content")

LOG_EXPORTS = ArchiveTable(
    "log_exports",
    build_schema(
        {
            **string_fields("loggroup", "logstream"),
            "ingestiontime": TIMESTAMP,
            "message": STRING,
        }
    ),
)
COUNTRIES = ArchiveTable(
    "countries", build_schema(string_fields("iso2", "iso3", "name"))
)
