"""Repartition each date into a target number of files, without holding a whole file in memory.

Rows take about ten times their on-disk size during a sort. Each date is therefore split by time
into chunks with a bounded row count. Each chunk is sorted in its own task, and consecutive chunks
are streamed into one output file.
"""

import math
from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.functions.names import quoted
from logfold.operators.filters import EVENT_DATE

STRETCH_ROWS = 250_000

_LAYOUT = pa.schema(
    [
        (EVENT_DATE, pa.date32()),
        *(
            (name, pa.int64())
            for name in ("_files", "_per_file", "_first_file", "_first_stretch")
        ),
    ]
)


def repartition_for_compaction(
    rows: DataFrame, time: Column, file_counts: Mapping[date | None, int]
) -> DataFrame:
    """Repartition stored ``rows`` into one partition per file, given ``file_counts`` by date.

    A date's files have similar row counts, and each covers its own time range. A file of up to
    ``STRETCH_ROWS`` rows is sorted by ``time``. A larger file contains sorted chunks in arbitrary
    order, so time filters can still skip pages. Write with ``CONCURRENT_WRITERS_CONF`` set, or
    Spark will sort the rows again.
    """
    layout, n_files, n_chunks = [], 0, 0
    for day, row_count in sorted(rows.groupBy(EVENT_DATE).count().collect(), key=str):
        files_for_day = min(file_counts[day], row_count)
        chunks_per_file = math.ceil(row_count / files_for_day / STRETCH_ROWS)
        values = (day, files_for_day, chunks_per_file, n_files, n_chunks)
        layout.append(dict(zip(_LAYOUT.names, values, strict=True)))
        n_files += files_for_day
        n_chunks += files_for_day * chunks_per_file
    if not layout:
        return rows

    layout_df = rows.sparkSession.createDataFrame(pa.Table.from_pylist(layout, _LAYOUT))
    chunk_index_sql = "(_place * _files * _per_file div _in_date)"
    assigned_df = _look_up(
        _with_row_position(rows, time), layout_df, EVENT_DATE
    ).selectExpr(
        *map(quoted, rows.columns),
        f"int(_first_stretch + {chunk_index_sql}) AS _stretch",
        f"int(_first_file + {chunk_index_sql} div _per_file) AS _file",
    )
    chunks_df = assigned_df.repartitionById(n_chunks, "_stretch").sortWithinPartitions(
        time
    )
    return chunks_df.repartitionById(n_files, "_file").drop("_stretch", "_file")


def _with_row_position(rows: DataFrame, time: Column) -> DataFrame:
    """Add each row's position in its date (``_place``) and the date's row count (``_in_date``).

    Positions are ordered by minute and assigned by hash within each minute, so skewed minutes and
    rows with a null date are also split across chunks.
    """
    with_minute_df = rows.withColumn("_minute", F.floor(F.unix_seconds(time) / 60))
    row_count = F.col("_in_minute")
    date_window = Window.partitionBy(EVENT_DATE)
    minute_counts_df = with_minute_df.groupBy(EVENT_DATE, "_minute").agg(
        F.count("*").alias("_in_minute")
    )
    offsets_df = minute_counts_df.select(
        "_minute",
        row_count,
        (F.sum(row_count).over(date_window.orderBy("_minute")) - row_count).alias(
            "_earlier"
        ),
        F.sum(row_count).over(date_window).alias("_in_date"),
    )
    position = F.col("_earlier") + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), row_count
    )
    return _look_up(with_minute_df, offsets_df, "_minute").withColumn(
        "_place", position
    )


def _look_up(rows: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to broadcast ``small`` on ``key`` (null-safe), which is unique in ``small``."""
    lookup_df = F.broadcast(small.withColumnRenamed(key, "_key"))
    return rows.join(lookup_df, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
