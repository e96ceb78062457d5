"""Top-k rankings over all events since the stream started, updated on every refresh.

Streaming state holds running counts for all members, so those outside the top k keep their earlier
counts. Since counts only increase, each refresh only needs to rank the previous top k and the
members whose counts just changed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.names import column, quoted
from logfold.operators.filters import Condition, matches
from logfold.operators.ranking import DEFAULT_SIZE, RANK, top_n_rows
from logfold.sinks.batches import BatchStore
from logfold.streaming.refresh import (
    DEFAULT_INTERVAL,
    validate_checkpoint,
    start_stream,
)

EVENT_COUNT = "event_count"


@dataclass(frozen=True)
class Leaderboard:
    """A persisted ranking of each group's top members by event count.

    Attributes:
        group: The string column that partitions the ranking.
        member: The string column whose values are ranked.
        tallies: Additional count columns, each mapped to the condition that events must match.
    """

    spark: SparkSession
    path: str
    group: str
    member: str
    tallies: Mapping[str, Condition] = field(default_factory=dict)
    size: int = DEFAULT_SIZE

    def start(
        self, events_df: DataFrame, checkpoint: str, every: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start a stream that writes a snapshot per refresh, excluding null groups and members."""
        has_snapshot = BatchStore(self.spark, self.path).latest() is not None
        validate_checkpoint(self.spark, checkpoint, self.path, has_snapshot)
        valid_df = events_df.where(
            column(self.group).isNotNull() & column(self.member).isNotNull()
        )
        counts_df = valid_df.groupBy(quoted(self.group), quoted(self.member)).agg(
            F.count("*").alias(EVENT_COUNT),
            *(
                F.count_if(matches(events_df, *condition)).alias(name)
                for name, condition in self.tallies.items()
            ),
        )
        writer = counts_df.writeStream.outputMode("update").foreachBatch(
            self._replace_panel
        )
        return start_stream(self.spark, writer, checkpoint, every)

    def read(self) -> DataFrame:
        """Return the latest snapshot, with group, rank, member and count columns."""
        latest_path = BatchStore(self.spark, self.path).latest()
        counts_ddl = ", ".join(f"{quoted(name)} bigint" for name in self._counts)
        schema = f"{quoted(self.group)} string, {RANK} int, {quoted(self.member)} string, {counts_ddl}"
        return self.spark.read.schema(schema).parquet(
            *([latest_path] if latest_path else [])
        )

    def superseded(self) -> list[str]:
        """Return the paths of older snapshots, which can be deleted once no reader is using them."""
        return BatchStore(self.spark, self.path).committed()[:-1]

    @property
    def _counts(self) -> list[str]:
        return [EVENT_COUNT, *self.tallies]

    def _replace_panel(self, updates_df: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart must still be consumed for its state to commit.
        # Taking the max of the old and new counts makes the replay idempotent.
        current_df = self.read()
        candidates_df = (
            updates_df.unionByName(current_df.drop(RANK))
            .groupBy(quoted(self.group), quoted(self.member))
            .agg(*(F.max(column(name)).alias(name) for name in self._counts))
        )
        sort_order = [F.col(EVENT_COUNT).desc(), column(self.member)]
        ranked_df = top_n_rows(candidates_df, sort_order, self.size, [self.group])
        BatchStore(self.spark, self.path).commit(
            batch_id, ranked_df.select(*map(quoted, current_df.columns))
        )
