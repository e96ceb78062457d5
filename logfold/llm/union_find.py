"""Distributed union-find over edges between integer nodes.

Each task merges a bounded subset of the edges into trees rooted at their smallest nodes. A node
that appears in several tasks' trees creates edges between those trees, and this smaller edge set is
processed recursively until none remain. Edges are range-partitioned by a pseudorandom endpoint, so
adjacent edges are co-located, long chains shrink geometrically, and the edges of a high-degree node
are spread across many tasks.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.batches import rows_of
from logfold.llm.tables import TableStore

LINKS_PER_TASK = 250_000


def find_roots(
    edges: DataFrame, tables: TableStore, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, its component's smallest node."""
    edges, num_edges = tables.counted_step(edges)
    num_partitions = math.ceil(num_edges / links_per_task)
    trees = tables.step(
        _partition_links(edges, num_partitions).mapInArrow(
            _union_find_partition, "node long, root long"
        )
    )
    if num_partitions <= 1:
        return trees
    min_roots = tables.step(trees.groupBy("node").agg(F.min("root").alias("root")))
    cross_tree_edges = (
        trees.withColumnRenamed("root", "a")
        .join(min_roots.withColumnRenamed("root", "b"), "node")
        .where("a != b")
        .select("a", "b")
        .distinct()
    )
    return tables.step(
        resolve_roots(min_roots, find_roots(cross_tree_edges, tables, links_per_task))
    )


def resolve_roots(nodes: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each ``root`` in ``nodes`` with its own root from ``root_mapping``, if it has one."""
    new_roots = root_mapping.select(
        F.col("node").alias("root"), F.col("root").alias("higher")
    )
    joined = nodes.join(new_roots, "root", "left")
    return joined.withColumn("root", F.coalesce("higher", "root")).select(
        *nodes.columns
    )


def _partition_links(edges: DataFrame, num_partitions: int) -> DataFrame:
    if num_partitions <= 1:
        return edges.coalesce(1)
    node_hashes = F.xxhash64("a"), F.xxhash64("b")
    return edges.repartitionByRange(
        num_partitions, F.least(*node_hashes), F.greatest(*node_hashes)
    )


def _union_find_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for a, b in rows_of(batch):
            low, high = sorted((find(a), find(b)))
            parents[high] = low
    columns = {"node": list(parents), "root": [find(node) for node in parents]}
    yield pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
