"""Unit conversions for traffic volumes."""

from pyspark.sql import Column

BYTES_PER_MIB = 1_048_576


def to_mib(byte_count: Column) -> Column:
    """Convert bytes to MiB without rounding. Apply after summing to keep the sum exact."""
    return byte_count / BYTES_PER_MIB
