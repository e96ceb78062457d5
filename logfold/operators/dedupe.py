"""Deduplicate events that were delivered more than once."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.functions.names import column, quoted
from logfold.storage import Workspace, write_table

COPIES = "copies"


def dedupe_events(
    events: DataFrame, id_columns: Sequence[str], prefer: Sequence[str]
) -> DataFrame:
    """Return one full row per event id, with the id's original row count in ``copies``.

    Keeps the first row when ordered by the ``prefer`` columns, ascending with nulls last. Rows with
    a null id column are never deduplicated and skip the shuffle. The rest use an aggregation rather
    than a window, so partial aggregation reduces a heavily duplicated id to one row per task.
    """
    value_columns = [name for name in events.columns if name not in id_columns]
    sort_key = F.struct(
        *(p for name in prefer for p in (column(name).isNull(), column(name)))
    )
    has_id = _has_id(id_columns)
    deduped = (
        events.where(has_id)
        .groupBy(*map(quoted, id_columns))
        .agg(
            F.min_by(F.struct(*map(quoted, value_columns)), sort_key).alias("_kept"),
            F.count("*").alias(COPIES),
        )
        .select(*map(quoted, id_columns), "_kept.*", COPIES)
    )
    return (
        events.where(~has_id)
        .withColumn(COPIES, F.lit(1).cast("bigint"))
        .unionByName(deduped)
    )


def dedupe_event_files(
    events: DataFrame, id_columns: Sequence[str], prefer: Sequence[str]
) -> DataFrame:
    """Apply ``dedupe_events`` to wide rows read directly from Parquet, with one event per row.

    The rows to keep are chosen using only the id and ``prefer`` columns and each row's position in
    its file. Full rows are read once and joined only against the duplicated ids.
    """
    metadata = events.metadataColumn("_metadata")
    row_id = F.struct(
        F.xxhash64(metadata.file_path).alias("file"), metadata.row_index.alias("row")
    )
    indexed_df = events.withColumn("_place", row_id)
    required_columns = dict.fromkeys([*id_columns, *prefer, "_place"])
    projected_df = indexed_df.where(_has_id(id_columns)).select(
        *map(quoted, required_columns)
    )
    preferred_rows = dedupe_events(projected_df, id_columns, prefer).where(
        F.col(COPIES) > 1
    )
    duplicate_ids, _ = write_table(
        preferred_rows.select(
            *map(quoted, id_columns), F.col("_place").alias("_winner"), COPIES
        ),
        Workspace(events.sparkSession, "dedupe_event_files").path("repeated"),
    )
    return (
        indexed_df.join(duplicate_ids, list(id_columns), "left")
        .where(F.col(COPIES).isNull() | (F.col("_place") == F.col("_winner")))
        .select(
            *map(quoted, events.columns), F.coalesce(COPIES, F.lit(1)).alias(COPIES)
        )
    )


def dedupe_event_stream(
    events: DataFrame, id_columns: Sequence[str], time: str, watermark_delay: str
) -> DataFrame:
    """Deduplicate a stream by event id within ``watermark_delay`` on the ``time`` column.

    Ids expire after the delay, which bounds the state, and rows behind the watermark are dropped.
    Use the delivery time as ``time`` to avoid losing late rows. Rows with a null id pass through.
    """
    has_id = _has_id(id_columns)
    watermarked = events.where(has_id).withWatermark(quoted(time), watermark_delay)
    return watermarked.dropDuplicatesWithinWatermark(list(id_columns)).union(
        events.where(~has_id)
    )


def _has_id(id_columns: Sequence[str]) -> Column:
    return reduce(operator.and_, (column(name).isNotNull() for name in id_columns))
