import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from logfold.llm.sharding import (
    UNASSIGNED_SHARD,
    SlotMap,
    SlotMapStore,
    shard_documents,
    write_shards,
)
from tests.comparing import rows
from tests.llm.corpus import documents, generate_text


def corpus(spark):
    """Build a skewed corpus: a third of the rows share one text; the rest are duplicate pairs."""
    texts = (
        generate_text(0, 30) if n % 3 == 0 else generate_text(n // 3, 5 + n // 3 % 50)
        for n in range(3000)
    )
    return documents(spark, enumerate(texts))


def get_shard_sizes(slot_map: SlotMap, slot_bytes: list[int]) -> list[int]:
    totals = Counter()
    for shard_id, size in zip(slot_map.owners, slot_bytes):
        totals[shard_id] += size
    return [totals[shard] for shard in range(slot_map.shards)]


def test_shards_are_balanced_and_only_oversized_groups_are_split(spark):
    sizes = Counter()
    positions = defaultdict(list)
    shards_by_hash = defaultdict(set)
    for row in shard_documents(corpus(spark), 8).collect():
        sizes[row.shard] += row.size
        positions[row.shard].append(row.position)
        shards_by_hash[row.text_crc32].add(row.shard)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in positions.values()
    )
    assert [len(shards) for shards in shards_by_hash.values() if len(shards) > 1] == [8]


def test_adding_shard_updates_stored_map_with_limited_data_movement(spark, tmp_path):
    docs_df = corpus(spark)
    path = str(tmp_path / "map")
    before, after = (
        rows(
            shard_documents(docs_df, n_shards, map_path=path).select(
                "doc_id", "virtual_slot", "shard"
            )
        )
        for n_shards in (4, 5)
    )
    assert [row[:2] for row in before] == [row[:2] for row in after]
    assert sum(old != new for old, new in zip(before, after)) < 0.4 * len(before)

    store = SlotMapStore(spark, path)
    assert (store.versions(), store.load(1).shards, store.load().shards) == (
        [1, 2],
        4,
        5,
    )
    with pytest.raises(AnalysisException):
        store.save(store.load())

    write_shards(docs_df, store.load(), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df.select("document.doc_id", "virtual_slot", "shard")) == after
    assert rows(written_df.select("document.*")) == rows(docs_df)


@pytest.mark.parametrize("shards", [39, 40, 41])
def test_rebalancing_data_movement_is_near_minimal(shards):
    rng = random.Random(0)
    slot_bytes = [rng.randrange(10_000) for _ in range(4096)]
    old_map = SlotMap(0, 0, (UNASSIGNED_SHARD,) * 4096).rebalanced(slot_bytes, 40)
    new_map = old_map.rebalanced(slot_bytes, shards)
    moved_bytes = sum(
        size for size, a, b in zip(slot_bytes, old_map.owners, new_map.owners) if a != b
    )
    assert new_map.version == 2
    assert moved_bytes / sum(slot_bytes) < abs(shards - 40) / 40 + 0.002
    assert max(get_shard_sizes(new_map, slot_bytes)) < 1.02 * min(
        get_shard_sizes(new_map, slot_bytes)
    )


def test_edge_case_rows_get_unique_shard_positions(spark):
    records = [
        (None, None),
        (None, None),
        (1, ""),
        (2, "é😀"),
        (2, "é😀"),
        (3, "w" * 1_000_000),
    ]
    sharded_df = shard_documents(documents(spark, records), 3)
    assert rows(sharded_df.select("doc_id", "size", "text_crc32")) == [
        (doc_id, len(text_bytes) + 16, zlib.crc32(text_bytes))
        for doc_id, text_bytes in (
            (doc_id, (text or "").encode()) for doc_id, text in records
        )
    ]
    assert sharded_df.select("shard", "position").distinct().count() == 6


def test_empty_input_produces_balanced_slot_map(spark, tmp_path):
    assert (
        shard_documents(
            documents(spark, []), 4, slots=64, map_path=str(tmp_path)
        ).count()
        == 0
    )
    assert (
        get_shard_sizes(SlotMapStore(spark, str(tmp_path)).load(), [1] * 64) == [16] * 4
    )
