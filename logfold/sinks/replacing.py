"""Safely overwrite previous output without deleting unrelated data."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from logfold.storage import SUCCESS_MARKER_OPTIONS, Folder

# Filename prefix of Spark's data files.
_DATA_FILE_PREFIX = "part-"


def create_overwrite_writer(
    df: DataFrame, path: str, partition_col: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites all output at ``path``, with an optional partition column."""
    list_existing_output(df.sparkSession, path, partition_col)
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    return writer.partitionBy(partition_col) if partition_col else writer


def list_existing_output(
    spark: SparkSession, path: str, partition_col: str | None = None
) -> list[str]:
    """List the data files or partitions at ``path``, raising if it contains anything else.

    Unexpected content usually means a mistyped path, and overwriting it would cause data loss.
    """
    names = Folder(spark, path).names()
    for name in names:
        if not name.startswith(
            f"{partition_col}=" if partition_col else _DATA_FILE_PREFIX
        ):
            raise ValueError(
                f"{path} holds {name}, which is not earlier output of this kind"
            )
    return names
