"""Automatic refresh: a streaming query that appends to a stored view, periodically or once.

The checkpoint tracks source offsets and open windows, and the view tracks its committed batches.
After a restart, a refresh reads only new input and writes no duplicates.
"""

import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from threading import Event, Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logfold.functions.times import duration_seconds
from logfold.plans.views import DetailView
from logfold.quality.intake import log_loss
from logfold.sinks.views import StoredView
from logfold.storage import Folder, session_settings

DEFAULT_INTERVAL = "15 minutes"

# Pass instead of an interval to process all available input and then stop.
ONCE = "once"

# Maximum files per micro-batch for a detail view. Rollups read all available files, because the
# watermark advances between batches and would close windows that still have events in unread files.
DETAIL_FILES_PER_BATCH = 10

# Use RocksDB: open windows can hold about one state entry per flow, too many for the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = Lock()


class RepeatedRefresh:
    """A ``StreamingQuery``-like wrapper that processes the entire backlog at each interval.

    Spark's processing-time trigger runs one micro-batch per interval, so a source that limits files
    per batch might never catch up.
    """

    # Empty because each run reports its own progress while it executes.
    recentProgress = ()

    def __init__(
        self, spark: SparkSession, start_once: Callable[[], StreamingQuery], every: str
    ):
        self._start_once = start_once
        self._seconds = duration_seconds(every)
        self._stopped, self._lock = Event(), Lock()
        self._query = start_once()
        pool = ThreadPoolExecutor(1)
        self._runs = pool.submit(inheritable_thread_target(spark)(self._repeat))
        pool.shutdown(wait=False)

    @property
    def isActive(self) -> bool:
        return not self._runs.done()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Return whether the refresh terminated within ``timeout`` seconds; raise if it failed."""
        done, _ = wait([self._runs], timeout)
        return bool(done) and self._runs.result() is None

    def stop(self) -> None:
        with self._lock:
            self._stopped.set()
            self._query.stop()
        wait([self._runs])

    def _repeat(self) -> None:
        while True:
            next_run_time = time.monotonic() + self._seconds
            await_all(self._query)
            self._stopped.wait(next_run_time - time.monotonic())
            with self._lock:
                if self._stopped.is_set():
                    return
                self._query = self._start_once()


Refresh = StreamingQuery | RepeatedRefresh


def start_refresh(
    stored_view: StoredView,
    records: DataFrame,
    checkpoint: str,
    every: str = DEFAULT_INTERVAL,
) -> Refresh:
    """Start incrementally refreshing a stored view from a stream of log records.

    Each refresh processes all available input. A detail view appends records as they arrive. A
    rollup emits each window once, when it closes, so its latest window is always pending. Changing
    the grouping keys or window duration requires a new output directory and checkpoint.
    """
    prepare_for_stream(stored_view, checkpoint)
    writer = stored_view.view.build(records).writeStream.foreachBatch(
        stored_view.add_streamed
    )
    if every != ONCE and isinstance(stored_view.view, DetailView):
        return RepeatedRefresh(
            stored_view.spark,
            lambda: start_stream(stored_view.spark, writer, checkpoint, ONCE),
            every,
        )
    return start_stream(stored_view.spark, writer, checkpoint, every)


def prepare_for_stream(stored_view: StoredView, checkpoint: str) -> None:
    """Validate the view against the checkpoint, then initialize it so that it can be read."""
    stored_view.check_folder(streaming=True)
    validate_checkpoint(
        stored_view.spark,
        checkpoint,
        stored_view.path,
        stored_view.has_streamed_batches(),
    )
    stored_view.create()


def refresh_now(stored_view: StoredView, records: DataFrame, checkpoint: str) -> None:
    """Refresh a stored view synchronously: incrementally from a stream, or fully from a batch."""
    if records.isStreaming:
        await_all(start_refresh(stored_view, records, checkpoint, ONCE))
    else:
        stored_view.refresh(records)


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str = DEFAULT_INTERVAL,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start ``writer`` with a checkpoint, triggered at the given interval or ``ONCE``.

    A streaming query copies the session config at startup, so ``settings`` and the defaults for any
    unset state store options apply to this query only.
    """
    trigger = {"availableNow": True} if every == ONCE else {"processingTime": every}
    state_conf = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_DEFAULTS.items()
    }
    with _start_lock, session_settings(spark, {**state_conf, **(settings or {})}):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def validate_checkpoint(
    spark: SparkSession, checkpoint: str, output_path: str, has_batches: bool
) -> None:
    """Raise if the checkpoint has recorded batches but the output has none, or vice versa.

    Both cases cause silent data loss. A new checkpoint restarts batch IDs at zero, so the sink would
    skip them as already committed; an existing checkpoint would not reprocess its input.
    """
    checkpoint_dir = Folder(spark, checkpoint)
    if has_batches and not (checkpoint_dir / "offsets").names():
        raise ValueError(
            f"{output_path} was written under another checkpoint than {checkpoint}"
        )
    if not has_batches and (checkpoint_dir / "commits").names():
        raise ValueError(
            f"{checkpoint} has written batches that are not in {output_path}"
        )


def await_all(*queries: Refresh) -> None:
    """Wait for all queries to terminate; if one fails, stop the others and re-raise its error.

    While waiting, log any input loss recorded by an ``Intake``.
    """
    last_logged = dict.fromkeys(queries, -1)
    try:
        pending = list(queries)
        while pending:
            pending = [
                query for query in pending if not query.awaitTermination(timeout=1)
            ]
            last_logged = {
                query: _log_losses(query, batch_id)
                for query, batch_id in last_logged.items()
            }
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _log_losses(query: Refresh, last_batch_id: int) -> int:
    """Log input loss for non-empty batches after ``last_batch_id``; return the last ID handled."""
    for progress in query.recentProgress:
        if progress.numInputRows and progress.batchId > last_batch_id:
            last_batch_id = progress.batchId
            for observation_name, metrics in progress.observedMetrics.items():
                log_loss(observation_name, metrics.asDict())
    return last_batch_id
