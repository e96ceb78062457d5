"""Hash-based sharding with a fixed number of virtual slots.

Each record hashes to one of a few thousand slots, and a small versioned map assigns slots to
shards. Rebalancing or changing the shard count updates the map, and only reassigned slots move.
Identical texts share a slot unless their combined size exceeds a shard. The map lists those few
oversized groups, and their records are salted by id.

A record's size is the UTF-8 byte length of its text (zero if null) plus a fixed overhead. Rows with
null or duplicate ids are sharded normally. Empty input produces a uniform map and no rows.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.tables import TableStore, with_row_numbers
from logfold.llm.text import text_or_empty
from logfold.storage import SUCCESS_MARKER_OPTIONS, Folder

RECORD_OVERHEAD_BYTES = 16
UNASSIGNED_SHARD = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with the hashes of the oversized groups to salt."""

    version: int
    shards: int
    owners: tuple[int, ...]
    spread_groups: tuple[int, ...] = ()

    def slot(self) -> Column:
        """Return an expression for a document's virtual slot."""
        return _assign_slot(_group_hash(), len(self.owners), self.spread_groups)

    def shard(self, slot: Column) -> Column:
        """Return an expression for the shard that owns ``slot``."""
        return F.from_json(F.lit(json.dumps(self.owners)), "array<int>")[slot]

    def rebalanced(self, slot_bytes: Sequence[int], shards: int | None = None) -> Self:
        """Return the next version, rebalanced for ``slot_bytes`` and an optional new shard count.

        Each shard keeps its largest slots up to the average shard size. Remaining slots are
        assigned to the least-loaded shard, largest first, so little more than the excess data
        moves. Unassigned empty slots are distributed round-robin to balance future records.
        """
        shards = self.shards if shards is None else shards
        if not 0 < shards <= len(self.owners):
            raise ValueError(
                "there must be at least one shard, and no more shards than slots"
            )
        target_bytes = sum(slot_bytes) / shards
        owners = list(self.owners)
        loads = [0] * shards
        unassigned_slots = []
        for slot in sorted(range(len(owners)), key=lambda slot: -slot_bytes[slot]):
            owner, size = owners[slot], slot_bytes[slot]
            has_owner = 0 <= owner < shards
            if not size:
                owners[slot] = owner if has_owner else slot % shards
            elif has_owner and (
                not loads[owner] or loads[owner] + size <= target_bytes
            ):
                loads[owner] += size
            else:
                unassigned_slots.append(slot)
        load_heap = sorted((load, shard) for shard, load in enumerate(loads))
        for slot in unassigned_slots:
            load, owners[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], owners[slot]))
        return replace(
            self, version=self.version + 1, shards=shards, owners=tuple(owners)
        )


class SlotMapStore:
    """Stores immutable, write-once versions of a slot map under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def versions(self) -> list[int]:
        return sorted(
            int(name.removeprefix("v")) for name in self.folder.complete_subfolders()
        )

    def save(self, slot_map: SlotMap) -> None:
        """Write a new version. Fails if it already exists, e.g. after a concurrent update."""
        json_df = self.spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(slot_map)))
        )
        json_df.write.options(**SUCCESS_MARKER_OPTIONS).text(
            f"{self.folder.path}/v{slot_map.version}"
        )

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, defaulting to the latest."""
        version = max(self.versions(), default=1) if version is None else version
        payload = json.loads(
            self.spark.read.text(f"{self.folder.path}/v{version}").first().value
        )
        return SlotMap(
            version,
            payload["shards"],
            tuple(payload["owners"]),
            tuple(payload["spread_groups"]),
        )


def shard_documents(
    docs: DataFrame, shards: int, *, slots: int = 8192, map_path: str | None = None
) -> DataFrame:
    """Assign ``docs`` to shards balanced by byte size, and save the slot map.

    If ``map_path`` already contains a map, it is rebalanced and its slots stay fixed. Without a
    path, the map is saved alongside the result in shared storage. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``virtual_slot``, ``shard``, ``position`` (0-based within the shard) and
    ``map_version``.
    """
    spark = docs.sparkSession
    with TableStore(spark, "sharding") as tables:
        records_df = tables.step(
            docs.select(
                "doc_id",
                (
                    F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
                ).alias("size"),
                F.crc32(text_or_empty()).alias("text_crc32"),
                _group_hash().alias("group"),
            )
        )
        store = SlotMapStore(spark, map_path or tables.path("map"))
        current_map = (
            store.load()
            if store.versions()
            else _create_initial_slot_map(records_df, shards, slots)
        )
        slot = _assign_slot(
            F.col("group"), len(current_map.owners), current_map.spread_groups
        )
        slotted_df = records_df.withColumn("virtual_slot", slot).drop("group")
        slot_map = current_map.rebalanced(
            _slot_bytes(slotted_df, len(current_map.owners)), shards
        )
        store.save(slot_map)

        sharded_df = slotted_df.withColumn(
            "shard", slot_map.shard(F.col("virtual_slot"))
        )
        numbered_df = with_row_numbers(
            sharded_df, ["shard", "virtual_slot", "doc_id", "text_crc32"], tables
        )
        shard_offsets_df = numbered_df.groupBy("shard").agg(
            F.min("number").alias("start")
        )
        return tables.result(
            numbered_df.join(F.broadcast(shard_offsets_df), "shard").select(
                *sharded_df.columns,
                (F.col("number") - F.col("start")).alias("position"),
                F.lit(slot_map.version).alias("map_version"),
            )
        )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write ``virtual_slot`` and the full ``document`` to new Parquet output partitioned by shard.

    Rows are range-partitioned across tasks, so a shard can be far larger than one task can handle.
    """
    slotted_df = docs.select(
        slot_map.slot().alias("virtual_slot"), F.struct("*").alias("document")
    )
    sharded_df = slotted_df.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
    sorted_df = sharded_df.orderBy("shard", "virtual_slot", "document.doc_id")
    sorted_df.write.partitionBy("shard").parquet(path)


def _group_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _assign_slot(
    group_hash: Column, slots: int, spread_groups: Sequence[int]
) -> Column:
    salted_hash = F.xxhash64(group_hash, F.col("doc_id").cast("string"))
    return F.pmod(
        F.when(group_hash.isin(*spread_groups), salted_hash).otherwise(group_hash),
        slots,
    ).cast("int")


def _create_initial_slot_map(records_df: DataFrame, shards: int, slots: int) -> SlotMap:
    """Create an unassigned slot map to rebalance into version 1.

    Collecting the oversized groups is safe: fewer than ``shards`` groups can exceed a shard's size.
    """
    total_bytes = records_df.agg(F.sum("size")).first()[0] or 0
    group_sizes_df = records_df.groupBy("group").agg(F.sum("size").alias("size"))
    oversized = group_sizes_df.where(
        F.col("size") > total_bytes / max(shards, 1)
    ).collect()
    return SlotMap(
        0,
        0,
        (UNASSIGNED_SHARD,) * slots,
        tuple(sorted(row["group"] for row in oversized)),
    )


def _slot_bytes(slotted_df: DataFrame, slots: int) -> list[int]:
    sizes = dict(slotted_df.groupBy("virtual_slot").sum("size").collect())
    return [sizes.get(slot, 0) for slot in range(slots)]
