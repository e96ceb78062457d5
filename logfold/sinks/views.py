"""Materialized views, stored as Parquet with dotted column names and partitioned by UTC date.

Each refresh writes its own batch directory, which is visible to readers only once committed. The
directory name determines how the batch affects earlier ones, so nothing is modified in place and a
failed refresh leaves the view unchanged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.names import column, quoted
from logfold.functions.times import utc_date
from logfold.operators.filters import EVENT_DATE, NO_FILTERS, Filters
from logfold.plans.views import RollupView, View
from logfold.sinks.batches import BatchStore
from logfold.sinks.merging import repartition_for_compaction
from logfold.storage import CONCURRENT_WRITERS_CONF, Folder, session_settings

WRITE_MODES = ("overwrite", "append")
DEFAULT_FILE_BYTES = 128 << 20

# A batch ID is either a write mode or one of these prefixes plus a micro-batch ID or a date.
_STREAMED, _UPKEEP = "stream-", "upkeep-from-"

# Spark's partition value for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredView:
    """A view definition and the directory where it is materialized."""

    spark: SparkSession
    view: View
    path: str
    _batches: BatchStore = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "_batches", BatchStore(self.spark, self.path))

    def create(self) -> None:
        """Create an empty view that can be read before its first refresh."""
        self._batches.root.create()

    def refresh(
        self,
        records: DataFrame,
        mode: str = "overwrite",
        compact: bool | None = None,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Recompute the view from all of ``records``.

        By default the result overwrites the stored data, so reruns are idempotent;
        ``mode="append"`` appends instead. ``check`` runs after the write, and nothing is committed
        if it raises.

        Each task writes one file per date in its partition. ``compact`` adds a shuffle to reduce
        the files per date, though large dates are still split. It defaults to on for rollups only.
        """
        if mode not in WRITE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
            )
        self.check_folder(streaming=False)
        self._commit(mode, self._laid_out(self.view.build(records), compact), check)

    def add_streamed(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of view rows, unless it has already been committed."""
        if self._batches.holds(f"{_STREAMED}{batch_id}"):
            # A batch replayed after a restart must still be consumed for the state store to commit.
            df.write.format("noop").mode("append").save()
        else:
            self._commit(f"{_STREAMED}{batch_id}", self._laid_out(df))

    def upkeep(
        self, keep_from: date = date.min, file_bytes: int = DEFAULT_FILE_BYTES
    ) -> None:
        """Drop date partitions before ``keep_from`` and compact small files in the rest.

        Rows with a null date are retained, as are rows that later refreshes add to a dropped date.
        Only dates with more files than their size requires are rewritten. Run between refreshes.
        """
        target_file_counts = {
            day: file_count
            for day, sizes in self.file_sizes().items()
            if (day or date.max) >= keep_from
            and len(sizes) > (file_count := math.ceil(sum(sizes) / file_bytes))
        }
        paths_by_date = self._folders()
        df = self._scan(
            [path for day in target_file_counts for path in paths_by_date[day]]
        )
        compacted_df = repartition_for_compaction(
            df, self._stored_time(), target_file_counts
        )
        with session_settings(self.spark, CONCURRENT_WRITERS_CONF):
            self._batches.commit(f"{_UPKEEP}{keep_from}", compacted_df, [EVENT_DATE])

    def read(self, filters: Filters = NO_FILTERS) -> DataFrame:
        """Read the stored rows that match ``filters``, using short column names."""
        df = self.from_stored_form(self.read_stored())
        return filters.apply(df, self.view.time_column).drop(EVENT_DATE)

    def read_stored(self) -> DataFrame:
        """Read the view as of the last committed refresh, in its storage schema.

        Raises rather than returning an empty result if the first full refresh has not finished.
        """
        return self._scan(
            [path for paths in self._folders().values() for path in paths]
        )

    def read_streamed(self, batch_id: int) -> DataFrame:
        """Read the stored rows appended by a single micro-batch."""
        if (path := self._batches.path_of(f"{_STREAMED}{batch_id}")) is None:
            raise KeyError(f"{self.path} holds no batch {batch_id}")
        return self._scan(
            [f"{path}/{partition}" for partition in Folder(self.spark, path).names()]
        )

    def file_sizes(self) -> dict[date | None, list[int]]:
        """Return the data file sizes for each date."""
        return {
            day: [
                size for path in paths for size in Folder(self.spark, path).file_sizes()
            ]
            for day, paths in self._folders().items()
        }

    def superseded(self) -> list[str]:
        """Return unreferenced directories, which can be deleted once no reader is using them."""
        return [*self._batches.abandoned(), *self._replaced()]

    def free_superseded(self) -> None:
        """Delete the superseded directories written by this instance."""
        self._batches.remove_own(self._replaced())

    @property
    def schema(self) -> str:
        """The storage schema as DDL. Declaring it skips inference and works when no files exist."""
        columns = zip(self.view.stored_names, self.view.types, strict=True)
        return ", ".join(
            [*(f"{quoted(n)} {type_}" for n, type_ in columns), f"{EVENT_DATE} date"]
        )

    def in_stored_form(self, df: DataFrame) -> DataFrame:
        """Rename view columns to their dotted storage names and add ``event_date``."""
        event_date = utc_date(column(self.view.time_column))
        with_date_df = df.select(*map(quoted, self.view.names), event_date)
        return with_date_df.toDF(*self.view.stored_names, EVENT_DATE)

    def from_stored_form(self, stored_df: DataFrame) -> DataFrame:
        """Rename stored columns to their short names, keeping ``event_date``."""
        return stored_df.toDF(*self.view.names, EVENT_DATE)

    def has_streamed_batches(self) -> bool:
        """Return whether a streaming refresh has committed any batches."""
        return self._batches.holds(f"{_STREAMED}0")

    def check_folder(self, streaming: bool) -> None:
        """Raise if the directory contains anything but a view with the same refresh type.

        Streaming and manual refreshes cannot share a directory, because the stream would duplicate
        rows written by the manual refresh.
        """
        self._batches.refuse_other_content()
        if not streaming and self.has_streamed_batches():
            raise ValueError(
                f"{self.path} is refreshed automatically; choose another folder"
            )
        if streaming and self._is_manual():
            raise ValueError(
                f"{self.path} is refreshed manually; choose another folder"
            )

    def _is_manual(self) -> bool:
        return any(batch_id in WRITE_MODES for batch_id in self._batches.started())

    def _folders(self) -> dict[date | None, list[str]]:
        """Replay the commit history to find the active partition directories for each date."""
        history = self._batches.history(EVENT_DATE)
        if not history:
            if not self._batches.root.exists():
                raise FileNotFoundError(f"there is no view at {self.path}")
            self._batches.refuse_other_content()
            if self._is_manual():
                raise ValueError(f"the refresh of {self.path} has not finished")
        active_paths: dict[date | None, list[str]] = {}
        for batch_id, partitions in history:
            batch_paths = {
                None if value == _NULL_PARTITION else date.fromisoformat(value): path
                for value, path in partitions
            }
            if batch_id == "overwrite":
                active_paths = {}
            elif batch_id.startswith(_UPKEEP):
                keep_from = date.fromisoformat(batch_id.removeprefix(_UPKEEP))
                retained_dates = (
                    day
                    for day in active_paths
                    if (day or date.max) >= keep_from and day not in batch_paths
                )
                active_paths = {day: active_paths[day] for day in retained_dates}
            for day, path in batch_paths.items():
                active_paths.setdefault(day, []).append(path)
        return active_paths

    def _replaced(self) -> list[str]:
        active_paths = {path for paths in self._folders().values() for path in paths}
        return [
            path
            for _, path in self._batches.partitions(EVENT_DATE)
            if path not in active_paths
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        options = (
            {"basePath": self.path, "ignoreInvalidPartitionPaths": True}
            if paths
            else {}
        )
        return self.spark.read.schema(self.schema).options(**options).parquet(*paths)

    def _laid_out(self, df: DataFrame, compact: bool | None = None) -> DataFrame:
        compact = isinstance(self.view, RollupView) if compact is None else compact
        stored_df = self.in_stored_form(df)
        return stored_df.hint("rebalance", EVENT_DATE) if compact else stored_df

    def _commit(
        self, batch_id: str, df: DataFrame, check: Callable[[], None] | None = None
    ) -> None:
        """Commit a batch with each file sorted by time, so time filters can skip row groups."""
        sorted_df = df.sortWithinPartitions(EVENT_DATE, self._stored_time())
        self._batches.commit(batch_id, sorted_df, [EVENT_DATE], check)

    def _stored_time(self) -> Column:
        return column(
            self.view.stored_names[self.view.names.index(self.view.time_column)]
        )
