"""Cluster candidate texts into connected components by exact Jaccard similarity.

Connectivity within each candidate group is preserved without materializing all pairs or holding
more than two blocks of texts in a task. A task compares the texts in a cell (a pair of blocks) and
emits only the edges that merge two clusters.

1. Split each candidate group into blocks, each of which forms a cell with the pivot. This fully
   resolves single-block groups and merges a large group of near-duplicates in linear time.
2. In multi-block groups, skip comparisons within the largest cluster found so far. Compare the
   remaining texts with that cluster and with each other, block by block.
"""

import functools
import itertools
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.batches import split_batches_by_bytes, rows_of
from logfold.llm.tables import TableStore
from logfold.llm.text import digest
from logfold.llm.union_find import find_roots, resolve_roots

_CELL_KEYS = ("area", "first_block", "second_block")
_BLOCK_BYTES = 2**19
_LINKS_PER_BATCH = 10_000
_BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class Jaccard:
    """Matches texts whose ``shingles`` sets have a Jaccard similarity of at least ``threshold``.

    A block holds about ``block_texts`` texts, or fewer if they are long.
    """

    shingles: Callable[[bytes], set]
    threshold: float
    block_texts: int = 192

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold lies above 0 and at most at 1")

    @functools.cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def links(
        self, roots: Sequence[int], texts: Sequence[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of edges between ``roots`` that connects all similar texts.

        Each shingle set is stored as its symmetric difference from the shortest text's set. This
        preserves pairwise differences and reduces near-duplicates to a few shingles. An inverted
        index over the differences gives a text's overlap with all previous texts in one pass.
        """
        numer, denom = self._ratio
        texts, roots = zip(*sorted(zip(texts, roots), key=lambda pair: len(pair[0])))
        base = self.shingles(texts[0])
        roots = np.array(roots)
        sizes = np.full(len(texts), len(base))
        diff_sizes = np.zeros(len(texts), np.int64)
        inverted_index = defaultdict(functools.partial(array, "i"))
        for i, shingle_set in enumerate(map(self.shingles, texts[1:]), 1):
            postings = [inverted_index[shingle] for shingle in shingle_set ^ base]
            sizes[i], diff_sizes[i] = len(shingle_set), len(postings)
            overlap = np.bincount(
                np.frombuffer(b"".join(postings), np.intc), minlength=i
            )
            size_sum = sizes[:i] + len(shingle_set)
            sym_diff = diff_sizes[:i] + len(postings) - 2 * overlap
            similar_roots = roots[:i][
                (denom - numer) * size_sum >= (denom + numer) * sym_diff
            ]
            new_root, *other_roots = sorted({int(roots[i]), *similar_roots.tolist()})
            for old_root in other_roots:
                roots[roots == old_root] = new_root
                yield old_root, new_root
            for posting_list in postings:
                posting_list.append(i)


def cluster_similar_texts(
    texts: DataFrame, candidates: DataFrame, measure: Jaccard, tables: TableStore
) -> DataFrame:
    """Return the ``digest`` and cluster ``root`` of each distinct candidate ``text``.

    Texts in the same connected component share a root. ``candidates`` has the columns ``pivot``
    and ``item``, where an item is the ``xxhash64`` of a text.
    """
    weight = F.greatest(
        F.octet_length("text") / _BLOCK_BYTES, F.lit(1 / measure.block_texts)
    )
    items = texts.select(F.xxhash64("text").alias("item"), F.col("text").cast("binary"))
    nodes = tables.step(
        _prefilter_by_bitmap(items, candidates)
        .join(candidates, "item", "left_semi")
        # Spark only splits skewed join keys if no downstream operation groups by them.
        .select("text")
        .distinct()
        .withColumns(
            {
                "item": F.xxhash64("text"),
                "node": F.monotonically_increasing_id(),
                "digest": digest(F.col("text")),
                "weight": F.least(weight, F.lit(0.5)),
            }
        )
    )

    def cluster_cells(cells: DataFrame) -> DataFrame:
        cell_texts = cells.join(nodes.select("node", "text"), "node").select(
            *_CELL_KEYS, "root", "text"
        )
        # Near-duplicates compress so well that Spark would otherwise coalesce them into one task.
        sorted_df = cell_texts.repartition(
            tables.partitions, *_CELL_KEYS
        ).sortWithinPartitions(*_CELL_KEYS)
        find_pairs = functools.partial(_find_similar_pairs, measure=measure)
        return find_roots(sorted_df.mapInArrow(find_pairs, "a long, b long"), tables)

    members = candidates.withColumnRenamed("pivot", "area").join(
        nodes.drop("text"), "item"
    )
    block_counts = tables.step(
        members.groupBy("area").agg(_blocks(F.lit(True)).alias("blocks"))
    )
    clusters = nodes.select("node", "digest", F.col("node").alias("root"))
    clusters = resolve_roots(
        clusters, cluster_cells(_build_pivot_cells(members.join(block_counts, "area")))
    )

    large_groups = block_counts.where("blocks > 1")
    if not large_groups.isEmpty():
        large_group_members = members.join(large_groups, "area", "left_semi").join(
            clusters, "node"
        )
        large_group_members = tables.step(
            large_group_members.select("area", "node", "root", "weight")
        )
        clusters = resolve_roots(
            clusters, cluster_cells(_build_remaining_cells(large_group_members, tables))
        )
    return tables.step(clusters.select("digest", "root"))


def with_first_occurrence(
    occurrences: DataFrame, clusters: DataFrame, tables: TableStore
) -> DataFrame:
    """Replace ``digest`` with ``first``, the minimum ``place`` among identical or similar texts.

    A row with a null digest is treated as unique.
    """
    group_key = F.coalesce(F.unhex(F.hex("root")), "digest")
    joined = occurrences.join(clusters, "digest", "left")
    keyed = tables.step(joined.withColumn("group", group_key).drop("digest", "root"))
    group_stats = keyed.groupBy("group").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    duplicate_groups = tables.step(group_stats.where("n > 1").drop("n"))
    annotated = keyed.join(duplicate_groups, "group", "left").drop("group")
    return annotated.withColumn("first", F.coalesce("first", "place"))


def _prefilter_by_bitmap(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Prefilter ``df`` by approximate ``item`` membership in ``candidates`` to reduce the shuffle.

    A fixed-size bitmap bounds the broadcast. There are no false negatives, but the false positive
    rate grows as the candidates reach tens of millions.
    """
    word_index = F.pmod(F.shiftright("item", 6), _BITMAP_WORDS)
    bit_mask = F.expr("shiftleft(1L, CAST(item & 63 AS INT))")
    bitmap = candidates.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        bit_mask.bitwiseAND(F.col("bits")) != 0
    )
    return df.join(F.broadcast(bitmap), might_contain, "left_semi")


def _build_pivot_cells(members: DataFrame) -> DataFrame:
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(_assign_block(F.col("blocks")))
    blocks = F.when(F.col("item") == F.col("area"), all_blocks).otherwise(
        assigned_block
    )
    assignments = members.select("area", "node", F.explode(blocks).alias("first_block"))
    return assignments.withColumns(
        {"second_block": F.col("first_block"), "root": F.col("node")}
    )


def _build_remaining_cells(group_members: DataFrame, tables: TableStore) -> DataFrame:
    """Build cells that pair each text outside a group's largest cluster with all other members.

    Candidate groups that share a largest cluster are merged into one ``area``, keyed by that
    cluster's root, to avoid redundant comparisons. Blocks outside the cluster are numbered first.
    """
    cluster_sizes = group_members.groupBy("area", "root").count()
    core_root = F.max(F.struct("count", "root"))["root"]
    largest_clusters = tables.step(
        cluster_sizes.groupBy("area").agg(core_root.alias("core"))
    )
    merged = (
        group_members.join(largest_clusters, "area")
        .drop("area")
        .withColumnRenamed("core", "area")
    )
    members = tables.step(merged.distinct())

    is_outside = F.col("root") != F.col("area")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block_counts = members.groupBy("area").agg(
        _blocks(is_outside).alias("outer"), _blocks(~is_outside).alias("inner")
    )
    assignments = members.join(
        tables.step(block_counts.where(n_outer > 0)), "area"
    ).withColumn(
        "own",
        F.when(is_outside, _assign_block(n_outer)).otherwise(
            n_outer + _assign_block(n_inner)
        ),
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return assignments.withColumn("partner", F.explode(partner_blocks)).withColumns(
        {
            "first_block": F.least("own", "partner"),
            "second_block": F.greatest("own", "partner"),
        }
    )


def _blocks(condition: Column) -> Column:
    return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("area", "node"), num_blocks)


def _find_similar_pairs(
    batches: Iterable[pa.RecordBatch], measure: Jaccard
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[int, int]]:
        rows = itertools.chain.from_iterable(
            map(rows_of, split_batches_by_bytes(batches, _BLOCK_BYTES, "text"))
        )
        for _, cell in itertools.groupby(rows, key=lambda row: row[: len(_CELL_KEYS)]):
            *_, roots, texts = zip(*cell)
            yield from measure.links(roots, texts)

    for edge_batch in itertools.batched(iter_edges(), _LINKS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(node_ids, pa.int64()) for node_ids in zip(*edge_batch)],
            ["a", "b"],
        )
