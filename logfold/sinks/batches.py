"""Exactly-once batch commits on plain Parquet.

Each batch is written to its own directory and becomes visible only once it is marked complete.
Nothing is modified in place, so a crash leaves earlier batches intact and readers never see a
partial batch. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logfold.storage import NO_SUCCESS_MARKER_OPTIONS, Folder, session_settings

_BATCH_DIR_PATTERN = re.compile(r"(?P<sequence>\d{10})_(?P<batch>[\w.-]+)")

# Unlike Spark's default timestamp type, this one has statistics, so time filters skip row groups.
_TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class BatchStore:
    """Manages the batches under a root path, in commit order."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._own: set[str] = set()

    def started(self) -> list[str]:
        """Return the IDs of all started batches, committed or not, oldest first."""
        return [match["batch"] for match in self._started()]

    def committed(self) -> list[str]:
        """Return the paths of the committed batches, oldest first."""
        return [self._path(name) for name in self._committed_names()]

    def abandoned(self) -> list[str]:
        """Return the paths of uncommitted batches that precede the latest commit."""
        committed = set(self._committed_names())
        last_committed = max(committed, default="")
        started = (match[0] for match in self._started())
        return [
            self._path(name)
            for name in started
            if name < last_committed and name not in committed
        ]

    def history(self, partition_col: str) -> list[tuple[str, list[tuple[str, str]]]]:
        """Return each committed batch's ID and its partitions' values and paths, oldest first."""
        partitions_by_batch = {name: [] for name in self._committed_names()}
        for name, partition in self.root.in_subfolders(f"{partition_col}=*"):
            if name in partitions_by_batch:
                value = partition.removeprefix(f"{partition_col}=")
                partitions_by_batch[name].append(
                    (value, f"{self._path(name)}/{partition}")
                )
        return [
            (_BATCH_DIR_PATTERN.fullmatch(name)["batch"], partitions)
            for name, partitions in partitions_by_batch.items()
        ]

    def partitions(self, partition_col: str) -> list[tuple[str, str]]:
        """Return the value and path of each committed ``partition_col`` partition, oldest first."""
        return [
            partition
            for _, partitions in self.history(partition_col)
            for partition in partitions
        ]

    def latest(self) -> str | None:
        """Return the path of the latest committed batch, if any."""
        newest_first = (match[0] for match in reversed(self._started()))
        return next(
            (self._path(name) for name in newest_first if self._is_committed(name)),
            None,
        )

    def holds(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return self.path_of(batch_id) is not None

    def path_of(self, batch_id: int | str) -> str | None:
        """Return the batch's path if it is committed, without inspecting other batches."""
        attempts = (
            match[0] for match in self._started() if match["batch"] == str(batch_id)
        )
        return next(
            (self._path(name) for name in attempts if self._is_committed(name)), None
        )

    def commit(
        self,
        batch_id: int | str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[], None] | None = None,
    ) -> None:
        """Write a batch as Parquet, then commit it unless ``check`` raises."""
        with self.writing(batch_id) as path, session_settings(
            df.sparkSession, _TIMESTAMP_PUSHDOWN_CONF
        ):
            df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                *partition_by
            ).parquet(path)
            if check:
                check()

    @contextmanager
    def writing(self, batch_id: int | str) -> Iterator[str]:
        """Yield a batch path with the next sequence number, and commit it if the block succeeds."""
        sequence = (
            max((int(match["sequence"]) for match in self._started()), default=0) + 1
        )
        name = f"{sequence:010d}_{batch_id}"
        if not _BATCH_DIR_PATTERN.fullmatch(name):
            raise ValueError(
                f"a batch id holds only letters, digits and _.-, not {batch_id!r}"
            )
        yield self._path(name)
        self._own.add(name)
        (self.root / name).mark_complete()

    def remove_own(self, partition_paths: Iterable[str]) -> None:
        """Delete the given partitions, skipping any that this instance did not write."""
        for path in partition_paths:
            *_, name, partition = path.split("/")
            if name in self._own:
                (self.root / name / partition).remove()

    def refuse_other_content(self) -> None:
        """Raise if the root contains anything but batches, which usually means a mistyped path."""
        for name in self.root.names():
            if not _BATCH_DIR_PATTERN.fullmatch(name):
                raise ValueError(
                    f"{self.root.path} holds {name}, which is not earlier output of this kind"
                )

    def _started(self) -> list[re.Match]:
        return list(filter(None, map(_BATCH_DIR_PATTERN.fullmatch, self.root.names())))

    def _committed_names(self) -> list[str]:
        return list(
            filter(_BATCH_DIR_PATTERN.fullmatch, self.root.complete_subfolders())
        )

    def _is_committed(self, name: str) -> bool:
        return (self.root / name).is_complete()

    def _path(self, name: str) -> str:
        return f"{self.root.path}/{name}"
