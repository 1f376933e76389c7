"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Candidates are split into blocks of adjacent ids. A term is a signed dimension, and each block stores the
maximum of every term, so a query's weighted sum of those maxima is an upper bound on the block's scores. Each query
visits the blocks in descending order of that bound, scores them using their forward indexes, and stops when the
bound falls below its k-th best score.

Spark partitions the blocks into shards and the queries into batches, both of a fixed size. A task searches one shard
for one batch, so nothing is broadcast and memory use does not depend on the size of either table.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.columnar import group_indices, positions_in_group
from shoplake.llm.tables import deduplicate_by_id
from shoplake.operators.ordered import top_per_group

# Number of queries whose bounds and unmerged hits a task holds in memory at once.
QUERIES_PER_BATCH = 256

_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null if any component is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 64,
    shard_rows: int = 16_384,
    batch_rows: int = 4_096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to `k` best candidates per query, excluding self-matches.

    Both inputs have a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id.
    Rows with a null id or vector are dropped, and duplicate ids are resolved by keeping the greatest vector. Missing
    and null components are treated as zero. Scores are exact and saturate at the 64-bit integer limits.
    """
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    batches = max(1, ceil(queries.count() / batch_rows))
    shards = max(1, ceil(candidates.count() / shard_rows))

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    batched = queries.withColumn(
        "batch", F.pmod(F.xxhash64("vec_id"), batches)
    ).withColumn("shard", explode_range(shards))
    shard = F.pmod(F.xxhash64(F.expr(f"vec_id div {block_rows}")), shards)
    sharded = candidates.withColumn("shard", shard).withColumn(
        "batch", explode_range(batches)
    )

    def search(query_batch: pa.Table, candidate_shard: pa.Table) -> pa.Table:
        return search_shard(query_batch, candidate_shard, k, block_rows)[0]

    cogrouped = batched.groupBy("shard", "batch").cogroup(
        sharded.groupBy("shard", "batch")
    )
    hits = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    ).toDF("vec_id", "vector")
    return deduplicate_by_id(typed.dropna(), "vec_id", "vector")


def search_shard(
    queries: pa.Table, shard: pa.Table, k: int, block_rows: int
) -> tuple[pa.Table, int]:
    """Return the top `k` hits in `shard` for each query, and the number of (query, block) pairs scored."""
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    positions = np.zeros((len(queries), k), int)
    scores = np.full((len(queries), k), _NO_SCORE)
    num_scored = 0
    if len(shard) and len(queries):
        query_vectors, vectors = _to_padded_matrices(
            queries["vector"].combine_chunks(), shard["vector"].combine_chunks()
        )
        index = _BlockIndex(ids, vectors, block_rows)
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = slice(start, start + QUERIES_PER_BATCH)
            num_scored += index.search(
                query_ids[batch], query_vectors[batch], positions[batch], scores[batch]
            )
    query_idx, rank = np.nonzero(scores > _NO_SCORE)
    hits = {
        "query_id": query_ids[query_idx],
        "vec_id": ids[positions[query_idx, rank]],
        "score": scores[query_idx, rank],
    }
    return pa.table(hits), num_scored


def _to_padded_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Zero-pad the vectors into equal-width matrices, using the fastest dtype that keeps inner products exact."""
    lengths = [pc.list_value_length(array).to_numpy() for array in arrays]
    width = max(int(counts.max()) for counts in lengths)
    matrices, score_bound = [], width
    for array, counts in zip(arrays, lengths):
        matrix = np.zeros((len(array), width), np.int64)
        matrix[group_indices(counts), positions_in_group(counts)] = (
            array.flatten().fill_null(0).to_numpy()
        )
        matrices.append(matrix)
        score_bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
    dtype = (
        np.float32
        if score_bound <= 2**24
        else np.float64 if score_bound <= 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = left @ right.T
    return (
        scores.clip(_NO_SCORE + 1, -_NO_SCORE - 1) if scores.dtype == object else scores
    ).astype(np.int64)


class _BlockIndex:
    """Block-max index over a shard's vectors, sorted by id. Each block's slice of `forward` is its forward index."""

    def __init__(self, ids: np.ndarray, forward: np.ndarray, block_rows: int):
        self._ids = ids
        self._forward = forward
        self._block_rows = block_rows
        self._term_maxima = np.maximum.reduceat(
            np.hstack([forward, -forward]), np.arange(0, len(ids), block_rows)
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        positions: np.ndarray,
        scores: np.ndarray,
    ) -> int:
        """Fill each query's row of `positions` and `scores` in place, best first. Return the number of blocks scored.

        Queries advance together in rounds that double in size, so all queries that visit the same block in a round
        share one matrix product.
        """
        bounds = _inner_products(
            np.maximum(np.hstack([queries, -queries]), 0), self._term_maxima
        )
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        sorted_bounds = np.take_along_axis(bounds, block_order, axis=1)
        start = num_scored = 0
        while (
            can_improve := sorted_bounds[:, start : 2 * start + 1] >= scores[:, -1:]
        ).any():
            query_idx, offset = np.nonzero(can_improve)
            to_score = np.zeros(bounds.shape[::-1], bool)
            to_score[block_order[query_idx, start + offset], query_idx] = True
            candidates = [
                (
                    group_indices(np.full(len(scores), scores.shape[1])),
                    positions.ravel(),
                    scores.ravel(),
                )
            ]
            for block in np.flatnonzero(to_score.any(axis=1)):
                active = np.flatnonzero(to_score[block])
                rows, *hits = self._improvements(
                    block,
                    query_ids[active],
                    queries[active],
                    positions[active, -1:],
                    scores[active, -1:],
                )
                candidates.append((active[rows], *hits))
            hit_query, position, score = map(np.concatenate, zip(*candidates))
            best = np.lexsort((position, ~score, hit_query))[
                positions_in_group(np.bincount(hit_query)) < scores.shape[1]
            ]
            positions[:], scores[:] = position[best].reshape(scores.shape), score[
                best
            ].reshape(scores.shape)
            start = 2 * start + 1
            num_scored = num_scored + len(query_idx)
        return num_scored

    def _improvements(
        self,
        block: int,
        query_ids: np.ndarray,
        queries: np.ndarray,
        kth_positions: np.ndarray,
        kth_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, position, score) for the block's rows that outrank a query's current k-th hit."""
        positions = np.arange(
            block * self._block_rows,
            min((block + 1) * self._block_rows, len(self._ids)),
        )
        scores = _inner_products(queries, self._forward[positions])
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (positions < kth_positions)
        )
        query_idx, row_idx = np.nonzero(
            is_better & (self._ids[positions] != query_ids[:, None])
        )
        return query_idx, positions[row_idx], scores[query_idx, row_idx]
