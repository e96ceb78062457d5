"""Replay archived records in their original delivery order.

The contents of a streaming view depend on arrival order. Replaying history in that order lets you
rebuild a view accurately, or test a delay or a restart before relying on it.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.functions.times import as_utc, utc_date
from logfold.sinks.batches import BatchStore
from logfold.sources.files import read_parquet
from logfold.sources.formats import TEXT_COLUMN, LogFormat
from logfold.sources.packs import FILE_COLUMN, file_id, packed
from logfold.sources.schemas import DELIVERED_AT
from logfold.storage import CONCURRENT_WRITERS_CONF, Folder, session_settings
from logfold.streaming.refresh import ONCE, start_stream

_DELIVERY_COLUMN = "delivery"


def split_into_daily_batches(records: DataFrame) -> list[tuple[str, DataFrame]]:
    """Return (UTC delivery date, records) pairs in date order, for batch consumers.

    Each batch is a range filter on ``delivered_at``, so its scan can skip files from other dates.
    """
    delivered_at = F.col(DELIVERED_AT)
    dates = records.select(utc_date(delivered_at)).distinct().collect()
    batches = []
    for day in sorted(row[0].isoformat() for row in dates):
        day_start = as_utc(day)
        day_filter = (delivered_at >= day_start) & (
            delivered_at < day_start + timedelta(days=1)
        )
        batches.append((day, records.where(day_filter)))
    return batches


class Replay:
    """Stages records under ``base_dir`` and moves them to a landing directory, one delivery at a time.

    ``records`` is a streaming DataFrame, and ``delivery_key`` assigns each record to a delivery,
    defaulting to its UTC delivery date. Records are partitioned in a single pass, unmodified. If
    ``base_dir`` contains an earlier replay, this one resumes from it and stages any records added
    since.
    """

    def __init__(
        self, records: DataFrame, base_dir: str, delivery_key: Column | None = None
    ):
        self._spark = records.sparkSession
        self._schema = records.schema
        self._held_back = BatchStore(self._spark, f"{base_dir}/waiting")
        self.landing = Folder(self._spark, base_dir) / "landing"
        self.landing.create()
        if delivery_key is None:
            delivery_key = utc_date(F.col(DELIVERED_AT))
        writer = records.withColumn(
            _DELIVERY_COLUMN, delivery_key
        ).writeStream.foreachBatch(self._hold_back)
        start_stream(
            self._spark, writer, f"{base_dir}/checkpoint", ONCE
        ).awaitTermination()

    def landed(self) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        return read_parquet(
            self._spark, self._schema, self.landing.path, streaming=True
        )

    def last_landed(self) -> str | None:
        """Return the name of the latest landed delivery, whose refresh may have been interrupted."""
        return max(self.landing.names(), default=None)

    def waiting(self) -> list[str]:
        """Return the sorted names of the deliveries that are still staged."""
        return sorted(
            {name for name, _ in self._held_back.partitions(_DELIVERY_COLUMN)}
        )

    def deliver(self, name: str) -> None:
        """Move staged deliveries up to and including ``name`` to the landing directory."""
        for staged_name, path in self._held_back.partitions(_DELIVERY_COLUMN):
            if staged_name <= name:
                *_, batch_dir, _ = path.split("/")
                (self.landing / name).create()
                Folder(self._spark, path).move_to(
                    self.landing / name / f"{batch_dir}-{staged_name}"
                )

    def __iter__(self) -> Iterator[str]:
        """Move each staged delivery to the landing directory in name order, yielding its name.

        When resuming, first yield the previous run's last delivery again.
        """
        if last_delivery := self.last_landed():
            yield last_delivery
        for name in self.waiting():
            self.deliver(name)
            yield name

    def _hold_back(self, records: DataFrame, batch_id: int) -> None:
        if not self._held_back.holds(batch_id):
            with self._held_back.writing(batch_id) as path:
                self._write(records, path)

    def _write(self, records: DataFrame, path: str) -> None:
        with session_settings(records.sparkSession, CONCURRENT_WRITERS_CONF):
            records.write.partitionBy(_DELIVERY_COLUMN).parquet(path)


class FileReplay(Replay):
    """Replays raw text as its original source files, one per ``file_path``.

    Each file is assigned to its latest UTC delivery date. Read ``landing`` with a log file reader.

    With ``in_packs``, each day's files are compacted into a few packs regardless of file count, for
    consumers that process them all at once and read them through ``packs.with_source_file``.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        text_column: str,
        log_format: LogFormat,
        base_dir: str,
        in_packs: bool = False,
    ):
        self._text_column = text_column
        self._log_format = log_format
        self._in_packs = in_packs
        super().__init__(raw_df, base_dir)

    def _write(self, records: DataFrame, path: str) -> None:
        text = F.coalesce(self._text_column, F.lit("")).alias(TEXT_COLUMN)
        text_df = records.select(
            file_id(F.col("file_path")).alias(FILE_COLUMN), _DELIVERY_COLUMN, text
        )
        files_df = text_df.withColumn(
            _DELIVERY_COLUMN,
            F.max(_DELIVERY_COLUMN).over(Window.partitionBy(FILE_COLUMN)),
        )
        if self._in_packs:
            files_df = packed(files_df, self._log_format)
        writer = files_df.write.options(**self._log_format.text_options)
        writer.partitionBy(_DELIVERY_COLUMN, FILE_COLUMN).text(path)
