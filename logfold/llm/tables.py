"""Materialize intermediate results as tables in shared storage so they survive executor loss."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.storage import Workspace, session_settings, write_table

# Delete a write's shuffle files as soon as it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# monotonically_increasing_id() puts the row index in these low bits and the partition id above.
_ROW_BITS = 33


class TableStore(Workspace):
    """Stores the tables of one operator run. Intermediate tables are deleted on context exit."""

    def __init__(self, spark: SparkSession, operator: str):
        super().__init__(spark, operator)
        self._numbers = itertools.count()

    @property
    def partitions(self) -> int:
        """The session's number of shuffle partitions."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def step(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table that only this run reads."""
        return self.counted_step(df)[0]

    def counted_step(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df`` like ``step`` and also return its row count."""
        return self._write(df, self.scratch(f"step-{next(self._numbers)}"))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that backs the operator's output."""
        return self._write(df, self.path(f"result-{next(self._numbers)}"))[0]

    def _write(self, df: DataFrame, path: str) -> tuple[DataFrame, int]:
        with session_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            return write_table(df, path)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], tables: TableStore
) -> DataFrame:
    """Add a consecutive, zero-based ``number`` column in ``order_by`` order.

    Each task numbers one range partition, and only the partition sizes (one row each) are sent to
    a single task. Sorting reads ``df`` twice, so pass a materialized table.
    """
    with_ids = df.withColumn("number", F.monotonically_increasing_id())
    sorted_df = tables.step(
        with_ids.orderBy(*order_by, "number").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("number", _ROW_BITS)
    preceding_rows = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    offset = preceding_rows - F.shiftleft("task", _ROW_BITS)
    offsets = (
        sorted_df.groupBy(partition_id.alias("task"))
        .count()
        .select("task", offset.alias("shift"))
    )
    return sorted_df.join(F.broadcast(offsets), partition_id == F.col("task")).select(
        *df.columns, (F.col("number") + F.col("shift")).alias("number")
    )
