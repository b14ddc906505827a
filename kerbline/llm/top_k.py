"""Exact top-k inner product search using columnar branch and bound.

Candidates are hash-partitioned into tiles and queries into blocks, both of bounded size, and each task searches
one tile for one block. Nothing is broadcast or collected.

Tiles are stored in column-major layout, and scores are accumulated a few dimensions at a time. By the
Cauchy-Schwarz inequality, the remaining dimensions contribute at most the product of the two suffix norms.
Candidates whose upper bound is below a query's k-th score are pruned, and the remaining pairs are compacted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.llm.batches import get_sizes
from kerbline.llm.corpus import read_corpus_table
from kerbline.sources.scratch import checkpoint_with_metrics

TILE_VALUES = 2**21
_DIMENSION_BLOCKS = 8
_PAIR_BATCH_SIZE = 2**19
# Below this fraction of unpruned pairs, a sparse pair list is faster than a dense matrix.
_COMPACTION_THRESHOLD = 0.03
_SEEDS_PER_RESULT = 8
_MIN_PAIRS_PER_TASK = 2**22
_BIGINT_LIMITS = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), clamped to bigint. Null and non-finite values become null."""

    def to_integer(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, to_integer)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query, as query_id, rank (1-based), vec_id and score.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller
    id, and ``skip_own`` excludes candidates with the query's id. Shorter vectors are zero-padded. Rows with a
    null id, vector or component are dropped. Scores are clamped to the bigint range.
    Duplicate candidates are ranked separately, and queries with the same id share one ranking.
    Each tile or block holds about ``tile_values`` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, query_count, query_width = _filter_valid_vectors(queries, distinct=True)
    candidates, candidate_count, candidate_width = _filter_valid_vectors(
        candidates, distinct=False
    )
    width = max(query_width or 1, candidate_width or 1)
    spark = queries.sparkSession
    target_tasks = min(
        spark.sparkContext.defaultParallelism,
        query_count * candidate_count // _MIN_PAIRS_PER_TASK,
    )
    num_tiles = max(1, math.ceil(candidate_count * width / tile_values))
    num_blocks = max(
        1,
        math.ceil(query_count * max(width, k) / tile_values),
        math.ceil(target_tasks / num_tiles),
    )

    def bucket_and_replicate(
        rows: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = rows.withColumn(
            bucket_col, F.pmod(F.hash("vec_id", "vector"), num_buckets)
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    def search_tile(block: pa.Table, tile: pa.Table) -> pa.Table:
        return _CandidateTile(tile, width).search(block, k, skip_own)

    # Set the partition count explicitly, since Spark would coalesce partitions by size rather than compute cost.
    group_keys = ["block", "tile"]
    num_partitions = min(2 * num_blocks * num_tiles, 2**17)
    query_groups = (
        bucket_and_replicate(queries, "block", num_blocks, "tile", num_tiles)
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
    )
    candidate_groups = (
        bucket_and_replicate(candidates, "tile", num_tiles, "block", num_blocks)
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_groups.cogroup(candidate_groups)
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(
    rows: DataFrame, distinct: bool
) -> tuple[DataFrame, int, int | None]:
    """Return the rows with no null id, vector or component, their count and their maximum vector length."""
    rows = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    rows = rows.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    return checkpoint_with_metrics(
        rows.distinct() if distinct else rows, F.count("*"), F.max(F.size("vector"))
    )


def _columns(rows: pa.Table, width: int) -> np.ndarray:
    """Return the vectors as a zero-padded matrix with one row per dimension."""
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < get_sizes(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ascontiguousarray(matrix.T)


def _suffix_norms(columns: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Compute each vector's norm from each block boundary onward, inflated to safely cover rounding error."""
    squared_norms = np.add.reduceat(
        np.square(columns, dtype=np.float64), boundaries[:-1]
    )
    return np.sqrt(
        np.cumsum(np.pad(squared_norms, ((0, 1), (0, 0)))[::-1], axis=0)[::-1]
    ) * (1 + 1e-9)


class _CandidateTile:
    """Candidate vectors sorted by ascending id, with dimensions ordered by descending sum of squares."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("vec_id")
        columns = _columns(rows, width)
        self._ids = rows["vec_id"].to_numpy()
        self._dimensions = np.argsort(-np.square(columns, dtype=np.float64).sum(axis=1))
        self._exact = columns[self._dimensions]
        self._columns = self._exact.astype(np.float64)
        self._cuts = np.unique(np.linspace(0, width, _DIMENSION_BLOCKS + 1).astype(int))
        self._norms = _suffix_norms(self._columns, self._cuts)

    def search(self, queries: pa.Table, k: int, skip_own: bool) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        columns = _columns(queries, len(self._dimensions))[self._dimensions]
        results = [np.zeros((3, 0), np.int64)]
        batch_size = max(1, _PAIR_BATCH_SIZE // max(len(self._ids), 1))
        for start in range(0, len(query_ids) if len(self._ids) else 0, batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch = columns[:, start : start + batch_size]
            # Self-matches are only removed after pruning, so increase k by their count.
            self_match_counts = np.searchsorted(
                self._ids, batch_ids, "right"
            ) - np.searchsorted(self._ids, batch_ids)
            query_idx, candidate_idx = self._survivors(
                batch.astype(np.float64), k + skip_own * int(self_match_counts.max())
            )
            if skip_own:
                is_not_self = batch_ids[query_idx] != self._ids[candidate_idx]
                query_idx = query_idx[is_not_self]
                candidate_idx = candidate_idx[is_not_self]
            scores = self._exact_scores(batch, query_idx, candidate_idx)
            # Bitwise NOT reverses the sort order and, unlike negation, can't overflow.
            order = np.lexsort((~scores, query_idx))
            top_k_idx = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            results.append(
                np.stack(
                    [
                        batch_ids[query_idx[top_k_idx]],
                        self._ids[candidate_idx[top_k_idx]],
                        scores[top_k_idx],
                    ]
                )
            )
        return pa.table(
            list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
        )

    def _exact_scores(
        self, queries: np.ndarray, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Score the given pairs, using arbitrary-precision integers for those that might overflow."""
        scores = _inner_products(queries, query_idx, self._exact, candidate_idx)
        may_overflow = (
            _suffix_norms(queries, self._cuts)[0, query_idx]
            * self._norms[0, candidate_idx]
            >= _BIGINT_LIMITS.max
        )
        if may_overflow.any():
            unclamped_scores = _inner_products(
                queries.astype(object),
                query_idx[may_overflow],
                self._exact,
                candidate_idx[may_overflow],
            )
            scores[may_overflow] = unclamped_scores.clip(
                _BIGINT_LIMITS.min, _BIGINT_LIMITS.max
            )
        return scores

    def _survivors(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (query, candidate) indices left after pruning, including each query's top ``k`` and ties."""
        boundaries = self._cuts
        norms = _suffix_norms(queries, self._cuts)
        # Until half of the squared norm is covered, partial scores are too uninformative for seeding or pruning.
        level = len(boundaries) // 2
        partial_scores = (
            queries[: boundaries[level]].T @ self._columns[: boundaries[level]]
        )
        thresholds = np.minimum(
            self._kth_seed_score(queries, partial_scores, k), _BIGINT_LIMITS.max
        )
        thresholds -= 1e-9 * norms[0] * self._norms[0].max()
        thresholds[thresholds <= _BIGINT_LIMITS.min] = -np.inf

        while True:
            keep_mask = (
                partial_scores + np.multiply.outer(norms[level], self._norms[level])
                >= thresholds[:, None]
            )
            if (
                level == len(boundaries) - 1
                or np.count_nonzero(keep_mask) < _COMPACTION_THRESHOLD * keep_mask.size
            ):
                break
            block = slice(boundaries[level], boundaries[level + 1])
            partial_scores += queries[block].T @ self._columns[block]
            level += 1

        pair_idx = np.flatnonzero(keep_mask)
        (query_idx, candidate_idx), partial_scores = (
            np.divmod(pair_idx, len(self._ids)),
            partial_scores.ravel()[pair_idx],
        )
        for next_level in range(level + 1, len(boundaries)):
            block = slice(boundaries[next_level - 1], boundaries[next_level])
            partial_scores += _inner_products(
                queries[block], query_idx, self._columns[block], candidate_idx
            )
            keep_mask = (
                partial_scores
                + norms[next_level, query_idx] * self._norms[next_level, candidate_idx]
                >= thresholds[query_idx]
            )
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            partial_scores = partial_scores[keep_mask]
        return query_idx, candidate_idx

    def _kth_seed_score(
        self, queries: np.ndarray, partial_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Compute a lower bound on each query's k-th score by fully scoring the best partial match per tile segment."""
        query_count, candidate_count = partial_scores.shape
        if candidate_count < k:
            return np.full(query_count, -np.inf)
        seed_count = min(candidate_count, k * _SEEDS_PER_RESULT)
        segment_size = candidate_count // seed_count
        segment_argmax = (
            partial_scores[:, : seed_count * segment_size]
            .reshape(query_count, seed_count, segment_size)
            .argmax(axis=2)
        )
        seed_idx = (segment_argmax + np.arange(seed_count) * segment_size).ravel()
        scores = _inner_products(
            queries,
            np.repeat(np.arange(query_count), seed_count),
            self._columns,
            seed_idx,
        )
        return np.partition(scores.reshape(query_count, seed_count), -k, axis=1)[:, -k]


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given index pairs, one dimension at a time."""
    total = np.zeros(len(left_idx), left.dtype)
    for left_column, right_column in zip(left, right):
        total += left_column[left_idx] * right_column[right_idx]
    return total


def run_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches among all embeddings for every 20th id, with vectors quantized to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
