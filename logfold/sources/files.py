"""Batch and streaming readers that recursively load directories of log files."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logfold.sources import schemas
from logfold.sources.formats import LogFormat


def read_logs(
    spark: SparkSession,
    log_format: LogFormat,
    path: str,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read the text or JSON files under ``path`` as typed records.

    ``max_files`` limits the files per micro-batch; the rest are deferred to later batches.
    """
    return log_format.parse(read_text(spark, log_format, path, streaming, max_files))


def read_text(
    spark: SparkSession,
    log_format: LogFormat,
    path: str,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read the files under ``path`` as unparsed lines or documents."""
    reader = _create_reader(spark, streaming, max_files)
    return reader.options(recursiveFileLookup=True, **log_format.text_options).text(
        path
    )


def read_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read the Parquet data at ``path``; ``schema`` columns missing from a file are null."""
    reader = _create_reader(spark, streaming, max_files)
    return reader.schema(schema).option("recursiveFileLookup", True).parquet(path)


def read_vpc_parquet(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read extended VPC flow records delivered as Parquet."""
    return read_parquet(spark, schemas.VPC_EXTENDED, path, streaming, max_files)


def _create_reader(
    spark: SparkSession, streaming: bool, max_files: int | None
) -> DataFrameReader | DataStreamReader:
    if not streaming:
        return spark.read
    if max_files is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", max_files)
