"""Graph algorithms over addresses: connected components and shortest paths.

Both algorithms take ``edges`` with ``source`` and ``target`` columns and iterate until convergence.
Each iteration is materialised under ``work_dir``, which must be new and shared by all executors.
This truncates lineage, tolerates executor loss, and gives Spark accurate table sizes for choosing
between a broadcast join and a shuffle join. Spark's skew join optimisation only applies when both
sides are tables, so aggregates are materialised before they are joined. Neighbours are always
aggregated, never collected into an adjacency list.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.storage import write_table

# After this many hops, the search compacts the per-hop tables and prunes edges into visited nodes.
_HOPS_BETWEEN_PRUNING = 12

# Target number of edges per salt bucket for a single source.
_LINKS_PER_PART = 1_000_000


def find_connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """Find the connected components of an undirected graph, with one row per non-isolated node.

    Returns ``node``, ``group`` (the component's smallest node), ``group_size`` and ``peers`` (the
    node's degree).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its smallest node. The
    iteration count grows with the logarithm of a component's size, not with its diameter.
    """
    canonical_edges = edges.where(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    pairs, _ = write_table(canonical_edges.distinct(), f"{work_dir}/pairs")
    stars = pairs
    for step in itertools.count(1):
        stars = _small_star(
            _large_star(stars, f"{work_dir}/step-{step}"), f"{work_dir}/step-{step}"
        )
        if _is_star_forest(stars):
            break

    degrees = _symmetrize_edges(pairs).groupBy("node").agg(F.count("*").alias("peers"))
    components = degrees.join(stars, F.col("node") == F.col("high"), "left").select(
        "node", F.coalesce("low", "node").alias("group"), "peers"
    )
    sizes = stars.groupBy(F.col("low").alias("group")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    sizes, _ = write_table(sizes, f"{work_dir}/sizes")
    return components.join(sizes, "group").select(
        "node", "group", "group_size", "peers"
    )


def shortest_hops(
    edges: DataFrame,
    origins: DataFrame,
    work_dir: str,
    links_per_part: int = _LINKS_PER_PART,
) -> DataFrame:
    """Find the nodes reachable over directed edges from the ``node`` column of ``origins``.

    Returns ``node``, ``hops`` (the shortest path length) and ``origin`` (the smallest origin at
    that distance). The origins themselves are excluded. Runs a multi-source breadth-first search
    in which each iteration writes only newly visited nodes.

    Edges are partitioned by source and cached, so each hop shuffles only its frontier. High-degree
    sources are salted, and their frontier rows are replicated across the salt buckets.
    """
    start_nodes = origins.where(F.col("node").isNotNull()).select("node").distinct()
    edges, _ = write_table(
        edges.select("source", "target").dropna().distinct(), f"{work_dir}/links"
    )
    salt_count = F.ceil(F.count("*") / links_per_part).alias("parts")
    hubs, _ = write_table(
        edges.groupBy("source").agg(salt_count).where("parts > 1"), f"{work_dir}/hubs"
    )
    hop_paths = [f"{work_dir}/hops-0"]
    origins = start_nodes.selectExpr("node", "0 AS hops", "node AS origin")
    frontier, frontier_size = write_table(origins, hop_paths[0])
    hops = 0
    while frontier_size:
        salted_edges = _partition_by_source(edges, hubs).persist()
        try:
            while frontier_size and len(hop_paths) <= _HOPS_BETWEEN_PRUNING:
                hops += 1
                neighbours = _expand_frontier(salted_edges, hubs, frontier, hops)
                unvisited = neighbours.join(
                    _read(frontier, *hop_paths), "node", "left_anti"
                )
                hop_paths.append(f"{work_dir}/hops-{hops}")
                frontier, frontier_size = write_table(unvisited, hop_paths[-1])
        finally:
            salted_edges.unpersist()
        if frontier_size:
            merged_hops = _read(frontier, *hop_paths)
            hop_paths = [f"{work_dir}/hops-up-to-{hops}"]
            visited, _ = write_table(merged_hops, hop_paths[0])
            remaining_edges = edges.join(
                visited, F.col("target") == F.col("node"), "left_anti"
            )
            edges, _ = write_table(remaining_edges, f"{work_dir}/links-after-{hops}")
    return _read(frontier, *hop_paths).where(F.col("hops") > 0)


def _with_salt_counts(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    return rows.join(hubs, "source", "left").withColumn(
        "parts", F.coalesce("parts", F.lit(1))
    )


def _partition_by_source(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64("target"), "parts").alias("part")
    salted = _with_salt_counts(edges, hubs).select("source", salt, "target")
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted.repartition(num_partitions, "source", "part").sortWithinPartitions(
        "source", "part"
    )


def _expand_frontier(
    salted_edges: DataFrame, hubs: DataFrame, frontier: DataFrame, hops: int
) -> DataFrame:
    sources = _with_salt_counts(
        frontier.select(F.col("node").alias("source"), "origin"), hubs
    )
    replicated = sources.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        salted_edges.join(replicated, ["source", "part"])
        .groupBy(F.col("target").alias("node"))
        .agg(F.lit(hops).alias("hops"), F.min("origin").alias("origin"))
    )


def _large_star(pairs: DataFrame, work_dir: str) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = pairs.groupBy(F.col("high").alias("centre")).agg(
        F.min("low").alias("smallest")
    )
    min_neighbours, _ = write_table(min_neighbours, f"{work_dir}/smallest-before")
    return pairs.join(min_neighbours, F.col("low") == F.col("centre"), "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(pairs: DataFrame, work_dir: str) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum and materialise the result."""
    pairs, _ = write_table(pairs, f"{work_dir}/pairs")
    min_neighbours = pairs.groupBy("high").agg(F.min("low").alias("smallest"))
    min_neighbours, _ = write_table(min_neighbours, f"{work_dir}/smallest")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    edge_cols = new_high.alias("high"), F.col("smallest").alias("low")
    return write_table(
        pairs.join(min_neighbours, "high").select(*edge_cols).distinct(),
        f"{work_dir}/stars",
    )[0]


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(pairs)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("neighbours"))
    )
    return node_stats.where(
        (F.col("smallest") < F.col("node")) & (F.col("neighbours") > 1)
    ).isEmpty()


def _symmetrize_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _read(reference_df: DataFrame, *paths: str) -> DataFrame:
    return reference_df.sparkSession.read.schema(reference_df.schema).parquet(*paths)
