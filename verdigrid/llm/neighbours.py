"""Approximate cosine nearest neighbour search over balanced posting lists (Chen et al., 2021).

Only the centroids are held in memory. Each vector is assigned to the posting list of its nearest
centroid, and vectors near a boundary are replicated to several lists. A query searches the centroid
graph, prunes lists that are much farther than the nearest, and is joined to the rest in a shuffle.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.llm.arrays import Batches
from verdigrid.llm.centroids import CentroidGraph, fit_balanced_centroids
from verdigrid.llm.frames import bounded_sample
from verdigrid.operators import skew
from verdigrid.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index."""

    sample_size: int = 100_000
    """Maximum number of vectors used to fit the centroids. All vectors are indexed."""
    list_size: int = 256
    max_lists: int = 16_384
    """Maximum number of posting lists. Once it is reached, lists grow beyond ``list_size``."""
    replicas: int = 4
    boundary_ratio: float = 1.15
    graph_degree: int = 24
    target_recall: float = 0.97
    trial_queries: int = 400
    """Number of sampled vectors searched by brute force to tune the pruning parameters."""
    tile_rows: int = 4096
    """Posting lists and query groups with more rows are split. This does not affect results."""
    seed: int = 0


@dataclass(frozen=True)
class Pruning:
    """Limits a query to its ``beam`` nearest lists, within ``ratio`` times the nearest distance.

    The nearest distance is clamped to at least ``floor``; otherwise a query that coincides with a
    centroid would probe no other list.
    """

    beam: int
    ratio: float
    floor: float

    def ratios(self, distances: np.ndarray) -> np.ndarray:
        """Divide each distance by its row minimum, clamped to at least ``floor``."""
        return distances / np.maximum(distances.min(axis=1, keepdims=True), self.floor)


@dataclass(frozen=True)
class VectorIndex:
    """An index whose ``vectors`` hold ``vec_id``, ``embedding`` and assigned posting ``lists``."""

    vectors: DataFrame
    graph: CentroidGraph | None
    pruning: Pruning
    trial_recall: float
    settings: IndexSettings


def build_index(
    vectors: DataFrame, k: int = 5, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index every row of ``vec_id`` and ``embedding``, tuned for finding ``k`` neighbours.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or contain a null
    or non-finite component. Shorter vectors are zero-padded. Duplicate rows count once. Empty
    input gives an empty index. Other columns are ignored.
    """
    vectors, metrics = materialize_with_metrics(
        _filter_valid_vectors(vectors),
        F.count("*").alias("rows"),
        F.max(F.size("embedding")).alias("width"),
    )
    if not metrics["rows"]:
        return VectorIndex(vectors, None, Pruning(1, 1.0, 1.0), 1.0, settings)
    sample = bounded_sample(vectors, settings.sample_size)
    unit_vectors = _to_unit_vectors(
        sample.toArrow().sort_by("draw")["embedding"], metrics["width"]
    )
    num_lists = min(settings.max_lists, math.ceil(metrics["rows"] / settings.list_size))
    graph = CentroidGraph.of(
        fit_balanced_centroids(unit_vectors, num_lists, settings.seed),
        settings.graph_degree,
    )

    def assign_lists(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return graph.assign(block, settings.replicas, settings.boundary_ratio)

    indexed = _assign_posting_lists(vectors, assign_lists, metrics["width"])
    trial_queries = materialize(
        sample.orderBy("draw").limit(settings.trial_queries).drop("draw")
    )
    pruning, recall = _tune_pruning(graph, indexed, trial_queries, k, settings)
    log.info(
        "%d lists, %s: recall %.3f on the trial queries",
        len(graph.links),
        pruning,
        recall,
    )
    return VectorIndex(indexed, graph, pruning, recall, settings)


def search_index(index: VectorIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row of ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity of the
    original vectors in double precision. A query never matches its own id, and ties go to the
    smaller id. Invalid queries (see :func:`build_index`) and an empty index produce no rows. Rows
    that share an id count as one query, or one neighbour, with their best score. Other columns are
    ignored.
    """
    graph, pruning = index.graph, index.pruning
    if graph is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    def select_probe_lists(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, distances = graph.search(block, pruning.beam)
        rows, cols = np.nonzero(pruning.ratios(distances) <= pruning.ratio)
        return rows, lists[rows, cols]

    routed_queries = _assign_posting_lists(
        _filter_valid_vectors(queries), select_probe_lists, graph.centroids.shape[1]
    )
    return _search_posting_lists(
        index.vectors, routed_queries, k, index.settings.tile_rows
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, tile_rows: int = 4096
) -> DataFrame:
    """Compute the exact result that :func:`search_index` approximates, by tiled brute force."""
    single_list = F.array(F.lit(0))
    inputs = (
        _filter_valid_vectors(df).withColumn("lists", single_list)
        for df in (vectors, queries)
    )
    return _search_posting_lists(*inputs, k, tile_rows)


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left").fillna(0, ["hit"])
    return joined.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.isnotnull("vec_id")
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with at least ``width`` columns.

    Rows are rescaled by powers of two, which introduces no rounding error.
    """
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    blocks = (
        _to_matrix(embeddings[i : i + 4096], width)
        for i in range(0, len(embeddings), 4096)
    )
    normalised = (
        block / np.linalg.norm(block, axis=1, keepdims=True) for block in blocks
    )
    return np.vstack([block[:, :width].astype(np.float32) for block in normalised])


def _assign_posting_lists(
    vectors: DataFrame,
    assign_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    width: int,
) -> DataFrame:
    """Add a ``lists`` column from the (row, list) pairs of ``assign_fn``, and materialize."""

    def add_lists(batches: Batches) -> Batches:
        for batch in batches:
            rows, lists = assign_fn(_to_unit_vectors(batch["embedding"], width))
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(
                np.int32
            )
            lists = pa.ListArray.from_arrays(offsets, lists.astype(np.int32))
            yield batch.append_column("lists", lists)

    schema = f"{vectors.schema.toDDL()}, lists array<int>"
    return materialize(vectors.mapInArrow(add_lists, schema))


def _tune_pruning(
    graph: CentroidGraph,
    indexed: DataFrame,
    trial_queries: DataFrame,
    k: int,
    settings: IndexSettings,
) -> tuple[Pruning, float]:
    """Return the tightest pruning that meets the target recall on the trials, and its recall."""
    ground_truth = find_exact_neighbours(
        indexed, trial_queries, k, settings.tile_rows
    ).select("query_id", "vec_id")
    ground_truth = indexed.select("vec_id", "lists").join(
        skew.materialize_for_join(ground_truth), "vec_id"
    )
    ground_truth = ground_truth.dropDuplicates(["query_id", "vec_id"]).collect()
    trial_queries = trial_queries.toArrow()
    row_by_query_id = {
        query_id: row
        for row, query_id in enumerate(trial_queries["vec_id"].to_pylist())
    }
    queries = _to_unit_vectors(trial_queries["embedding"], graph.centroids.shape[1])

    beam = 8
    while True:
        lists, distances = graph.search(queries, beam)
        floor = max(float(np.median(distances.min(axis=1))), 1e-3)
        ratios = Pruning(beam, math.inf, floor).ratios(distances)
        required_ratios = np.ones(max(1, len(ground_truth)))
        for i, neighbour in enumerate(ground_truth):
            row = row_by_query_id[neighbour.query_id]
            required_ratios[i] = ratios[row, np.isin(lists[row], neighbour.lists)].min(
                initial=np.inf
            )
        ratio = max(
            1.0,
            float(
                np.quantile(required_ratios, settings.target_recall, method="higher")
            ),
        )
        if ratio < math.inf or beam >= len(graph.links):
            return Pruning(beam, ratio, floor), float(np.mean(required_ratios <= ratio))
        beam += beam // 2


def _search_posting_lists(
    vectors: DataFrame, queries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Compare the queries and vectors of each posting list, in tiles bounded on both sides."""
    vectors, queries = (
        df.select("vec_id", "embedding", F.explode("lists").alias("list"))
        for df in (vectors, queries)
    )

    def count_splits(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / tile_rows).alias(name))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(split_counts, "list").selectExpr(
            "list",
            f"pmod(xxhash64(vec_id), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
            "vec_id",
            "embedding",
        )

    def search_tile(vector_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(vector_tile, query_tile, k)

    split_counts = skew.materialize_for_join(
        count_splits(vectors, "parts").join(count_splits(queries, "crowds"), "list")
    )
    tile_keys = ["list", "part", "crowd"]
    vector_tiles = skew.spread(
        assign_tiles(vectors, "part", "crowd"), *tile_keys
    ).groupBy(*tile_keys)
    query_tiles = assign_tiles(queries, "crowd", "part")
    query_tiles = query_tiles.toDF(*(f"query_{name}" for name in query_tiles.columns))
    tile_keys = [f"query_{name}" for name in tile_keys]
    candidates = vector_tiles.cogroup(
        skew.spread(query_tiles, *tile_keys).groupBy(*tile_keys)
    ).applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Each task first filters to its local top k, so few rows are shuffled.
    candidates = candidates.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= k
    )
    candidates = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score")


def _top_k_in_tile(vector_tile: pa.Table, query_tile: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest vectors in the tile for each query."""
    column_names = ["query_id", "vec_id", "score"]
    results = []
    if not (vector_tile.num_rows and query_tile.num_rows):
        return pa.table(
            [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)], column_names
        )
    queries = _to_matrix(query_tile["query_embedding"])
    vectors = _to_matrix(vector_tile["embedding"], queries.shape[1])
    queries = np.pad(queries, ((0, 0), (0, vectors.shape[1] - queries.shape[1])))
    ids = vector_tile["vec_id"].to_numpy()
    query_ids = query_tile["query_vec_id"].to_numpy()
    if len(np.unique(ids)) < len(ids):
        rows = np.column_stack([ids, vectors.view(np.int64)])
        unique_idx = np.unique(rows, axis=0, return_index=True)[1]
        ids, vectors = ids[unique_idx], vectors[unique_idx]
    norms, query_norms = (
        np.sqrt(sum(matrix.T * matrix.T)) for matrix in (vectors, queries)
    )

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = queries[batch] @ vectors.T / np.outer(query_norms[batch], norms)
        approx_scores[query_ids[batch, None] == ids] = -np.inf
        kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids)), None
        ]
        query_idx, vector_idx = np.nonzero(approx_scores > kth_score - 1e-12)
        query_idx += start
        # A matrix product may round equal vectors differently, so rescore the top candidates with
        # a fixed summation order. A pair then has the same score in every tile, and ties are exact.
        scores = sum(q[query_idx] * v[vector_idx] for q, v in zip(queries.T, vectors.T))
        scores /= query_norms[query_idx] * norms[vector_idx]
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append(
            pa.table(
                [query_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k]],
                column_names,
            )
        )
    return pa.concat_tables(results)
