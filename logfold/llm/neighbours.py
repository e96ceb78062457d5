"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every row is assigned to a leaf. Queries visit leaves
in best-first order, and the number of visits is calibrated against an exhaustive search on a query
sample. Adjacent leaves are grouped into cells, and a query is routed once to each cell containing
a leaf it visits. Each task compares one block of a cell's rows with one block of its queries, so
skew in leaf size or query traffic cannot overload a task.

Input tables have ``vec_id`` and ``embedding`` columns. A row is dropped if its id or vector is
null, or if the vector is zero or has a null or non-finite component. Shorter vectors are
zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logfold.llm.kmeans_tree import KMeansTree
from logfold.llm.tables import TableStore

_VISIT_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("cell", pa.int32()),
        ("leaves", pa.list_(pa.int32())),
    ]
)
_NEIGHBOUR_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

_MIN_SAMPLES_PER_LEAF = 8
_VISIT_GROWTH_FACTOR = 1.1
_VISITS_PER_BATCH = 2048
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Calibration:
    """Number of leaves to visit per query, and the recall measured on the query sample."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class QueryRouter:
    """Routes queries using the tree and the row count and cell of each non-empty leaf."""

    tree: KMeansTree
    leaf_rows: dict[int, int]
    cells: dict[int, int]

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Iterate over the non-empty leaves in best-first order."""
        return filter(self.leaf_rows.__contains__, self.tree.best_bins_first(query))

    def route(
        self, query: np.ndarray, visits: int, least_rows: int
    ) -> dict[int, list[int]]:
        """Group the top ``visits`` leaves by cell, adding more if needed to reach ``least_rows``."""
        leaves_by_cell, row_count = {}, 0
        for visit_count, leaf in enumerate(self.leaves(query), 1):
            leaves_by_cell.setdefault(self.cells[leaf], []).append(leaf)
            row_count += self.leaf_rows[leaf]
            if visit_count >= visits and row_count >= least_rows:
                break
        return leaves_by_cell


@dataclass(frozen=True)
class TreeIndex:
    """Index of all valid rows and their leaf assignments, materialized in shared storage."""

    rows: DataFrame
    router: QueryRouter
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_rows: int = 40_000,
        branching: int = 16,
        leaf_rows: int = 96,
        block_rows: int = 1024,
        seed: int = 0,
    ) -> Self:
        """Fit the tree on at most ``sample_rows`` rows, then index all rows.

        Each leaf holds about ``leaf_rows`` rows if the sample is large enough to split that finely.
        """
        with TableStore(vectors.sparkSession, "neighbour-index") as tables:
            valid_df, row_count = tables.counted_step(_clean_vectors(vectors))
            dim = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
            points = _to_unit_vectors(
                _sample(valid_df, row_count, sample_rows).toArrow()["embedding"], dim
            )
            leaf_size = max(
                leaf_rows * len(points) // max(row_count, 1), _MIN_SAMPLES_PER_LEAF
            )
            tree = KMeansTree.fit(points, branching, leaf_size, seed)
            assign_leaves = functools.partial(_place, tree=tree)
            indexed_df = tables.result(
                valid_df.mapInArrow(
                    assign_leaves, f"{valid_df.schema.toDDL()}, leaf int"
                )
            )
        counts = dict(sorted(indexed_df.groupBy("leaf").count().collect()))
        return cls(
            indexed_df,
            QueryRouter(tree, counts, _assign_leaves_to_cells(counts, block_rows)),
            block_rows,
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> Calibration:
        """Increase leaf visits until ``recall`` is reached on up to ``sample_queries`` queries."""
        with TableStore(queries.sparkSession, "neighbour-calibration") as tables:
            valid_df, query_count = tables.counted_step(_clean_vectors(queries))
            sample_df = tables.step(_sample(valid_df, query_count, sample_queries))
            ground_truth_df = self._search(sample_df, k, len(self.router.cells), tables)
            neighbours_df = self.rows.join(F.broadcast(ground_truth_df), "vec_id")
            true_leaves = dict(
                neighbours_df.groupBy("query_id").agg(F.collect_list("leaf")).collect()
            )
            sample_table = sample_df.toArrow()

        dim, ranks = self.router.tree.centres.shape[1], []
        for query_id, query in zip(
            sample_table["vec_id"].to_pylist(),
            _to_unit_vectors(sample_table["embedding"], dim),
        ):
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(self.router.leaves(query))
            }
            ranks += [rank_by_leaf[leaf] for leaf in true_leaves.get(query_id, ())]
        visits, ranks = 1, np.array(ranks or [0])
        while (measured_recall := float(np.mean(ranks < visits))) < min(recall, 1):
            visits = math.ceil(visits * _VISIT_GROWTH_FACTOR)
        return Calibration(visits, measured_recall)

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top k in visited leaves."""
        with TableStore(queries.sparkSession, "neighbour-search") as tables:
            return tables.result(
                self._search(_clean_vectors(queries), k, leaf_visits, tables)
            )

    def _search(
        self, queries: DataFrame, k: int, leaf_visits: int, tables: TableStore
    ) -> DataFrame:
        route = functools.partial(
            _route_queries, router=self.router, visits=leaf_visits, least_rows=k + 1
        )
        visits_df = tables.step(
            queries.mapInArrow(route, from_arrow_schema(_VISIT_SCHEMA))
        )

        # Both broadcast tables have at most one row per leaf, and the sample size caps the leaf count.
        leaves_df = self._leaves()
        row_blocks_df = leaves_df.groupBy("cell").agg(
            self._blocks(F.sum("rows")).alias("row_blocks")
        )
        blocks_df = visits_df.groupBy("cell").agg(
            self._blocks(F.count("*")).alias("query_blocks")
        )
        blocks_df = F.broadcast(blocks_df.join(row_blocks_df, "cell"))
        candidates_df = self.rows.join(F.broadcast(leaves_df), "leaf").join(
            blocks_df, "cell"
        )

        def group_by_tile(
            df: DataFrame, salt_col: str, replica_col: str, *columns: str
        ):
            return df.select(
                F.col("cell").alias("tile_cell"),
                F.pmod(F.xxhash64("vec_id"), f"{salt_col}s").alias(salt_col),
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                    replica_col
                ),
                *columns,
            ).groupBy("tile_cell", "row_block", "query_block")

        routed_queries_df = visits_df.join(blocks_df, "cell")
        neighbours_df = (
            group_by_tile(
                routed_queries_df,
                "query_block",
                "row_block",
                "vec_id",
                "embedding",
                "leaves",
            )
            .cogroup(
                group_by_tile(
                    candidates_df,
                    "row_block",
                    "query_block",
                    "vec_id",
                    "embedding",
                    "leaf",
                )
            )
            .applyInArrow(
                lambda left, right: _find_nearest_in_block(left, right, k),
                from_arrow_schema(_NEIGHBOUR_SCHEMA),
            )
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = neighbours_df.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _leaves(self) -> DataFrame:
        columns = {
            "leaf": pa.array(self.router.cells.keys(), pa.int32()),
            "cell": pa.array(self.router.cells.values(), pa.int32()),
            "rows": pa.array(self.router.leaf_rows.values(), pa.int64()),
        }
        return self.rows.sparkSession.createDataFrame(pa.table(columns))

    def _blocks(self, count: Column) -> Column:
        return F.ceil(count / self.block_rows)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    **index_options: int,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per query, or all rows if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact cosine similarity
    in double precision. Ties are broken by ascending id, and the row with the query's own id is
    excluded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = TreeIndex.build(vectors, **index_options)
    return index.search(queries, k, index.calibrate(queries, k, recall).leaf_visits)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = typed_df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample(df: DataFrame, row_count: int, size: int) -> DataFrame:
    """Sample at most ``size`` rows by id hash, filtering first to reduce the shuffle."""
    bucket = F.pmod(F.xxhash64("vec_id", F.lit("sample")), max(row_count, 1))
    return df.where(bucket < size).orderBy(bucket, "vec_id").limit(size)


def _assign_leaves_to_cells(
    leaf_rows: dict[int, int], block_rows: int
) -> dict[int, int]:
    """Group consecutive leaves, which are close in the tree, into a cell while they fit a block."""
    cells, cell, cell_rows = {}, 0, 0
    for leaf, row_count in leaf_rows.items():
        if cell_rows + row_count > block_rows:
            cell, cell_rows = cell + 1, 0
        cells[leaf], cell_rows = cell, cell_rows + row_count
    return cells


def _place(
    batches: Iterable[pa.RecordBatch], tree: KMeansTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = tree.leaves_of(
            _to_unit_vectors(batch["embedding"], tree.centres.shape[1])
        )
        yield batch.append_column("leaf", pa.array(leaves))


def _route_queries(
    batches: Iterable[pa.RecordBatch], router: QueryRouter, visits: int, least_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        routes = (
            (row_idx, cell, leaves)
            for row_idx, query in enumerate(
                _to_unit_vectors(batch["embedding"], router.tree.centres.shape[1])
            )
            for cell, leaves in router.route(query, visits, least_rows).items()
        )
        for chunk in itertools.batched(routes, _VISITS_PER_BATCH):
            row_indices, cells, leaves = map(list, zip(*chunk))
            yield pa.record_batch(
                [*batch.take(row_indices).columns, cells, leaves], schema=_VISIT_SCHEMA
            )


def _find_nearest_in_block(
    query_block: pa.Table, row_block: pa.Table, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest rows in a block, considering only the leaves it visits."""
    if not query_block.num_rows or not row_block.num_rows:
        return _NEIGHBOUR_SCHEMA.empty_table()
    dim = max(
        _max_dimension(query_block["embedding"]), _max_dimension(row_block["embedding"])
    )
    queries = _to_scaled_matrix(query_block["embedding"], dim)
    rows = _to_scaled_matrix(row_block["embedding"], dim)
    query_norms, row_norms = (
        np.sqrt((matrix**2).sum(axis=1)) for matrix in (queries, rows)
    )
    query_ids, row_ids, row_leaves = (
        column.to_numpy()
        for column in (query_block["vec_id"], row_block["vec_id"], row_block["leaf"])
    )
    visits = query_block["leaves"].combine_chunks()
    query_indices = visits.value_parent_indices().to_numpy()
    visited_leaves = visits.flatten().to_numpy()

    approx_scores = np.full((len(queries), len(rows)), -np.inf)
    for leaf in np.unique(visited_leaves):
        query_idx = query_indices[visited_leaves == leaf]
        row_idx = np.flatnonzero(row_leaves == leaf)
        approx_scores[np.ix_(query_idx, row_idx)] = queries[query_idx] @ rows[row_idx].T
    approx_scores /= np.outer(query_norms, row_norms)
    approx_scores[query_ids[:, None] == row_ids] = -np.inf

    # Matrix multiplication can round identical rows differently, so rescore candidates individually.
    top_k = min(k, len(rows))
    thresholds = (
        np.partition(approx_scores, -top_k, axis=1)[:, -top_k] - _ROUNDING_TOLERANCE
    )
    results = []
    for i, query_id in enumerate(query_ids):
        candidates = np.flatnonzero(approx_scores[i] > thresholds[i])
        scores = (rows[candidates] * queries[i]).sum(axis=1) / (
            row_norms[candidates] * query_norms[i]
        )
        top_idx = np.lexsort((row_ids[candidates], -scores))[:k]
        results.append(
            (
                np.full(len(top_idx), query_id),
                row_ids[candidates[top_idx]],
                scores[top_idx],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOUR_SCHEMA
    )


def _max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two so norms cannot overflow or underflow."""
    matrix = np.zeros((len(vectors), dim))
    mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, max(dim, _max_dimension(vectors)))
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]
