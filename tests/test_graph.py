"""Tests for connected components and shortest paths against a pure-Python breadth-first search."""

import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest

from logfold.operators import graph
from logfold.operators.graph import find_connected_components, shortest_hops
from logfold.storage import session_settings, write_table
from tests.building import table
from tests.comparing import rows

EDGE_SCHEMA = "source string, target string"

# Make Spark plan joins on small test tables as it would on large inputs.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def random_edges(seed, nodes, count):
    """Generate random edges with duplicates, a self-loop, null endpoints and a high-degree node."""
    rng = random.Random(seed)
    node_ids = [f"n{i}" for i in range(nodes)]
    edges = [(rng.choice(node_ids), rng.choice(node_ids)) for _ in range(count)]
    hub_edges = [("n7", node_id) for node_id in rng.sample(node_ids, nodes // 6)]
    return [
        *edges,
        *edges[:5],
        *hub_edges,
        ("alone", "alone"),
        ("n1", None),
        (None, "n2"),
    ]


def search(neighbours, start):
    hops, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            frontier.append(neighbour)
    return hops


@pytest.mark.parametrize("seed", range(2))
def test_connected_components_match_reference_bfs(spark, tmp_path, seed):
    edges = random_edges(seed, nodes=90, count=50)
    neighbours = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    components = {node: search(neighbours, node) for node in neighbours}
    expected = [
        (node, min(c), len(c), len(neighbours[node])) for node, c in components.items()
    ]
    assert rows(
        find_connected_components(table(spark, EDGE_SCHEMA, *edges), str(tmp_path))
    ) == sorted(expected)


def test_connected_components_converge_in_few_iterations_on_long_chain(spark, tmp_path):
    chain_df = table(spark, EDGE_SCHEMA, *pairwise(f"{i:04d}" for i in range(500)))
    components_df = find_connected_components(chain_df, str(tmp_path))
    assert rows(components_df.groupBy("group", "group_size").count()) == [
        ("0000", 500, 500)
    ]
    assert len(list(tmp_path.glob("step-*"))) <= 10


@pytest.mark.parametrize("seed", range(2))
def test_shortest_hops_match_reference_bfs_from_multiple_origins(spark, tmp_path, seed):
    edges = random_edges(seed, nodes=40, count=70)
    origins = ["n1", "n20", "n3", "n3", "unlinked"]
    neighbours = defaultdict(set)
    for src, dst in edges:
        if dst is not None:
            neighbours[src].add(dst)
    distances = defaultdict(list)
    for origin in origins:
        for node, hops in search(neighbours, origin).items():
            distances[node].append((hops, origin))
    expected = [
        (node, *min(candidates))
        for node, candidates in distances.items()
        if node not in origins
    ]

    origins_df = table(
        spark, "node string", *((origin,) for origin in [*origins, None])
    )
    hops_df = shortest_hops(
        table(spark, EDGE_SCHEMA, *edges), origins_df, str(tmp_path), links_per_part=2
    )
    assert rows(hops_df) == sorted(expected)


def test_shortest_hops_traverses_long_cycle_and_terminates(spark, tmp_path):
    nodes = [f"{i:02d}" for i in range(27)]
    edges_df = table(spark, EDGE_SCHEMA, *pairwise(nodes), ("26", "03"))
    hops_df = shortest_hops(
        edges_df, table(spark, "node string", ("00",)), str(tmp_path)
    )
    assert rows(hops_df) == [(node, int(node), "00") for node in nodes[1:]]


def test_graph_without_edges_returns_no_rows(spark, tmp_path):
    empty_edges_df = table(spark, EDGE_SCHEMA)
    origins_df = table(spark, "node string", ("a",))
    assert (
        rows(find_connected_components(empty_edges_df, str(tmp_path / "groups"))) == []
    )
    assert rows(shortest_hops(empty_edges_df, origins_df, str(tmp_path / "hops"))) == []


@pytest.fixture
def step_plans(spark, monkeypatch):
    """Capture each written step's executed plan by output path, with auto-broadcast disabled."""
    plans = {}

    def capture_plan_and_write(df, path):
        df.toArrow()
        plans[path] = df._jdf.queryExecution().executedPlan().toString()
        return write_table(df, path)

    monkeypatch.setattr(graph, "write_table", capture_plan_and_write)
    with session_settings(spark, LARGE_INPUT_CONF):
        yield plans


def test_giant_component_triggers_skew_join_optimization(spark, tmp_path, step_plans):
    edges_df = spark.range(1, 50_000).selectExpr(
        "id AS source", "if(id < 40000, 0, id ^ 1) AS target"
    )
    components_df = find_connected_components(edges_df, str(tmp_path))
    graph.write_table(components_df, f"{tmp_path}/groups")
    assert "skew=true" in step_plans[f"{tmp_path}/step-1/pairs"]
    assert "skew=true" in step_plans[f"{tmp_path}/groups"]
    assert rows(components_df.groupBy("group_size").count()) == [
        (2, 10_000),
        (40_000, 40_000),
    ]


def test_shortest_hops_does_not_reshuffle_edges(spark, tmp_path, step_plans):
    edges_df = table(spark, EDGE_SCHEMA, *pairwise("abc"))
    origins_df = table(spark, "node string", ("a",))
    assert rows(shortest_hops(edges_df, origins_df, str(tmp_path))) == [
        ("b", 1, "a"),
        ("c", 2, "a"),
    ]
    plan = step_plans[f"{tmp_path}/hops-2"]
    assert (
        "Exchange"
        not in re.search(r"(?s)Join \[source#\d+, part.*?InMemoryTableScan", plan)[0]
    )
