"""Process a backlog of files into a detail view, logging metrics for each refresh."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.times import as_utc
from logfold.sinks.batches import BatchStore
from logfold.sinks.views import StoredView
from logfold.sources.files import read_text
from logfold.sources.formats import LogFormat
from logfold.sources.packs import FILE_COLUMN, with_source_file
from logfold.streaming.refresh import (
    DEFAULT_INTERVAL,
    DETAIL_FILES_PER_BATCH,
    ONCE,
    Refresh,
    RepeatedRefresh,
    prepare_for_stream,
    start_stream,
)

_LOG_SCHEMA = "refresh string, batch bigint, new_files bigint, new_rows bigint"


@dataclass(frozen=True)
class LoggedRefresh:
    """Incrementally refreshes ``stored`` from the log files under ``source``.

    ``folder`` contains the checkpoint and refresh log. Each batch reads up to ``max_files`` files
    (unlimited if None). Files in a pack are counted individually in the log, but are always
    processed together and count as one file towards the limit.
    """

    stored: StoredView
    log_format: LogFormat
    source: str
    folder: str
    max_files: int | None = DETAIL_FILES_PER_BATCH

    def start(self, every: str = DEFAULT_INTERVAL, name: str | None = None) -> Refresh:
        """Process all pending files, once or at each interval.

        Refreshes are logged under ``name``, which defaults to the current UTC timestamp.
        """
        if every == ONCE:
            return self._start_once(name)
        return RepeatedRefresh(self.stored.spark, lambda: self._start_once(name), every)

    def log(self) -> DataFrame:
        """Return ``new_files``, ``batches``, ``new_rows`` and ``view_rows`` per ``refresh`` with input.

        ``view_rows`` is the running total of stored rows. Zero-byte files are not counted.
        """
        log_df = self.stored.spark.read.schema(_LOG_SCHEMA).parquet(
            *self._entries().committed()
        )
        return log_df.groupBy("refresh").agg(
            F.sum("new_files").alias("new_files"),
            F.count("*").alias("batches"),
            F.sum("new_rows").alias("new_rows"),
            F.sum(F.sum("new_rows"))
            .over(Window.orderBy(F.min("batch")))
            .alias("view_rows"),
        )

    def _start_once(self, name: str | None) -> StreamingQuery:
        stored_view = self.stored
        checkpoint = f"{self.folder}/checkpoint"
        parser = self.log_format.only(stored_view.view.source_paths)
        name = name or as_utc().isoformat()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stored_view.add_streamed(
                stored_view.view.build(parser.parse(batch_df)), batch_id
            )
            if not self._entries().holds(batch_id):
                metrics_df = batch_df.agg(
                    F.lit(name).alias("refresh"),
                    F.lit(batch_id).cast("bigint").alias("batch"),
                    F.count_distinct(FILE_COLUMN).alias("new_files"),
                    F.lit(stored_view.read_streamed(batch_id).count())
                    .cast("bigint")
                    .alias("new_rows"),
                )
                self._entries().commit(batch_id, metrics_df)

        prepare_for_stream(stored_view, checkpoint)
        text_df = read_text(
            stored_view.spark, parser, self.source, True, self.max_files
        )
        input_df = with_source_file(text_df)
        return start_stream(
            stored_view.spark,
            input_df.writeStream.foreachBatch(process_batch),
            checkpoint,
            ONCE,
        )

    def _entries(self) -> BatchStore:
        return BatchStore(self.stored.spark, f"{self.folder}/log")
