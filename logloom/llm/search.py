"""Exact top-k maximum inner product search over vectors bucketed by norm.

Buckets are searched in rounds in descending norm order, using each query's current k-th best score as its threshold.
A query skips buckets whose norms are too small to reach the threshold. Within a bucket, the threshold implies a
minimum cosine similarity, which is used to choose the cheaper of norm-based and coordinate-based pruning. Inner
products are computed exactly for the remaining candidates (based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast
Retrieval of Large Entries in a Matrix Product", 2015).
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.core.ordering import top_per_group
from logloom.session import Scratch, materialize
from logloom.sources.tables import empty_table

BUCKET_ROWS = 4096
BLOCK_ROWS = 4096

_NORM_BIN_RATIO = 1.01
_ROUND_GROWTH_FACTOR = 4
_MAX_SCORE = 2**63 - 1
_TOLERANCE = 1e-6
_FOCUS_COORDINATES = 3
_RANDOM_ACCESS_COST = 8
_QUERIES_PER_BATCH = 256
_SCORES_SCHEMA = "query bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        return F.when(F.abs(value) < math.inf, F.floor(scale * value.cast("double")))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    bucket_rows: int = BUCKET_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors are integer arrays, and ties are broken by ascending id. Shorter vectors are zero-padded. Rows with a
    null id, vector or component are ignored. Scores are clamped to the 64-bit range. Neither queries nor candidates
    are deduplicated. ``bucket_rows`` and ``block_rows`` affect only the execution plan.
    """
    spark = queries.sparkSession
    with Scratch(spark) as scratch:
        query_df = _select_valid_vectors(queries, id_column, vector_column).withColumn(
            "query", F.monotonically_increasing_id()
        )
        query_df, active_count = scratch.store_counted(query_df)
        bucketed, max_norms = _bucket_by_norm(
            scratch.store(_select_valid_vectors(candidates, id_column, vector_column)),
            bucket_rows,
        )
        top_k = empty_table(spark, f"{_SCORES_SCHEMA}, rank int")
        start_bucket = 0
        while start_bucket < len(max_norms) and active_count:
            bucket_ids = range(
                start_bucket,
                min(len(max_norms), _ROUND_GROWTH_FACTOR * start_bucket + 1),
            )
            active_queries, active_count = scratch.store_counted(
                _filter_active_queries(query_df, top_k, k, max_norms[start_bucket])
            )
            round_scores = _search_round(
                active_queries,
                bucketed,
                bucket_ids,
                math.ceil(active_count / block_rows) or 1,
                k,
                skip_own_id,
            )
            merged = top_k.drop("rank").unionByName(round_scores)
            top_k = scratch.store(
                top_per_group(merged, ["query"], [F.desc("score"), "vec_id"], k, "rank")
            )
            start_bucket = bucket_ids.stop
        with_query_ids = top_k.join(
            query_df.select("query", F.col("vec_id").alias("query_id")), "query"
        )
        return materialize(with_query_ids.select("query_id", "rank", "vec_id", "score"))


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.col(vector_column).cast("array<bigint>").alias("vector"),
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x.cast("double"))
    )
    return vectors.withColumn("length", norm).dropna()


def _bucket_by_norm(
    vectors: DataFrame, bucket_rows: int
) -> tuple[DataFrame, list[float]]:
    """Assign a ``bucket`` of about ``bucket_rows`` vectors by descending norm, and return each bucket's maximum norm.

    Norms within 1% share a bin, so there are only a few thousand bins. Bins occupy consecutive position ranges, and
    each vector is hashed to a position within its bin. This avoids skew however many vectors are identical.
    """
    binned = vectors.withColumn(
        "class", F.floor(F.log1p("length") / math.log(_NORM_BIN_RATIO))
    )
    bin_stats = sorted(
        binned.groupBy("class").agg(F.count("*"), F.max("length")).collect(),
        reverse=True,
    )
    bin_ranges, max_norms = [], []
    for (bin_id, size, max_norm), end in zip(
        bin_stats, accumulate(size for _, size, _ in bin_stats)
    ):
        bin_ranges.append({"class": bin_id, "start": end - size, "size": size})
        max_norms += [max_norm] * (math.ceil(end / bucket_rows) - len(max_norms))
    bin_table = pa.Table.from_pylist(
        bin_ranges, pa.schema(dict.fromkeys(["class", "start", "size"], pa.int64()))
    )
    joined = binned.join(
        F.broadcast(vectors.sparkSession.createDataFrame(bin_table)), "class"
    )
    position = F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")
    return (
        joined.select(
            "vec_id",
            "vector",
            F.floor(position / bucket_rows).cast("int").alias("bucket"),
        ),
        max_norms,
    )


def _filter_active_queries(
    queries: DataFrame, top_k: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Keep queries whose top k could still change given ``max_norm``, and attach their current k-th best result."""
    kth_best = top_k.filter(F.col("rank") == k).select(
        "query", F.col("score").alias("floor"), F.col("vec_id").alias("last")
    )
    score_bound = F.col("length") * max_norm * (1 + _TOLERANCE)
    return queries.join(kth_best, "query", "left").filter(
        F.col("floor").isNull() | (score_bound >= F.col("floor"))
    )


def _search_round(
    queries: DataFrame,
    vectors: DataFrame,
    bucket_ids: range,
    num_blocks: int,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Cogroup every query block with every bucket in the round, returning at most ``k`` rows per query and bucket."""

    def explode_range(values: range) -> Column:
        return F.explode(F.sequence(F.lit(values.start), F.lit(values.stop - 1)))

    def search(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_block) and len(candidates):
            results += _search_bucket(query_block, candidates, k, skip_own_id)
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query", "vec_id", "score"]
        )

    left = queries.select(
        "*",
        F.pmod(F.hash("query"), F.lit(num_blocks)).alias("block"),
        explode_range(bucket_ids).alias("bucket"),
    )
    round_vectors = vectors.filter(
        F.col("bucket").between(bucket_ids.start, bucket_ids.stop - 1)
    )
    right = round_vectors.withColumn("block", explode_range(range(num_blocks)))
    return (
        left.groupBy("bucket", "block")
        .cogroup(right.groupBy("bucket", "block"))
        .applyInArrow(search, _SCORES_SCHEMA)
    )


def _search_bucket(
    query_block: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> Iterator[np.ndarray]:
    """Yield stacked (query, candidate id, score) arrays for candidates that outrank a query's current k-th best."""
    queries, vectors = _to_padded_matrices(query_block["vector"], candidates["vector"])
    query_keys = query_block["query"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    thresholds, kth_ids = (
        query_block[name].fill_null(np.iinfo(np.int64).min).to_numpy()
        for name in ("floor", "last")
    )
    for row, indices, scores in Bucket(vectors).products(queries, thresholds):
        match_ids = candidate_ids[indices]
        qualifies = (scores > thresholds[row]) | (match_ids < kth_ids[row])
        if skip_own_id:
            qualifies &= match_ids != query_ids[row]
        if np.count_nonzero(qualifies) > k:
            qualifies &= scores >= np.partition(scores[qualifies], -k)[-k]
        match_ids = match_ids[qualifies]
        scores = scores[qualifies]
        order = np.lexsort([match_ids, -scores])[:k]
        yield np.stack(
            [np.full(len(order), query_keys[row]), match_ids[order], scores[order]]
        )


class Bucket:
    """Vectors sorted by norm, with a lazily built sorted index on each normalized coordinate."""

    def __init__(self, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        self._places = np.argsort(-norms)
        self._vectors, self._lengths = vectors[self._places], norms[self._places]
        self.products_computed = 0

    def products(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's row index with the indices and exact scores of all vectors that meet its threshold."""
        query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        min_norms = np.maximum(thresholds, 0) / query_norms * (1 - _TOLERANCE)
        scan_limits = np.searchsorted(-self._lengths, -min_norms, "right")
        min_cosines = min_norms / max(self._lengths[0], 1)
        score_bound = query_norms.max() * self._lengths[0]
        exact_dtype = (
            np.float64
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )
        vectors = self._vectors.astype(exact_dtype)

        def score_candidates(
            rows: np.ndarray | list[int], candidates: np.ndarray | slice
        ) -> Iterator[tuple]:
            indices = self._places[candidates]
            scores = queries[rows].astype(exact_dtype) @ vectors[candidates].T
            self.products_computed += scores.size
            if exact_dtype is object:
                scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
            for row, row_scores in zip(rows, scores.astype(np.int64)):
                matches = np.flatnonzero(row_scores >= thresholds[row])
                yield row, indices[matches], row_scores[matches]

        # Coordinate pruning can eliminate most directions only if the feasible range excludes zero.
        is_selective = (min_cosines > 0) & (
            min_cosines**2 + (np.abs(queries).max(axis=1) / query_norms) ** 2 > 1
        )
        use_norm_scan = scan_limits > 0
        for row in np.flatnonzero(use_norm_scan & is_selective):
            candidates = self._by_coordinates(
                queries[row] / query_norms[row], min_cosines[row], scan_limits[row]
            )
            if candidates is not None:
                use_norm_scan[row] = False
                yield from score_candidates([row], candidates)
        rows = np.flatnonzero(use_norm_scan)[np.argsort(scan_limits[use_norm_scan])]
        for start in range(0, len(rows), _QUERIES_PER_BATCH):
            batch_rows = rows[start : start + _QUERIES_PER_BATCH]
            yield from score_candidates(batch_rows, slice(scan_limits[batch_rows[-1]]))

    @cached_property
    def _coordinates(self) -> tuple[np.ndarray, np.ndarray]:
        directions = (self._vectors / np.maximum(self._lengths, 1)[:, None]).T.copy()
        return directions, np.argsort(directions, axis=1)

    def _by_coordinates(
        self, direction: np.ndarray, min_cosine: float, scan_limit: int
    ) -> np.ndarray | None:
        """Prune candidates on the query's largest-magnitude coordinates, or return None if a norm scan is cheaper.

        If a vector is within a given angle of the query, their angles to any axis differ by at most that angle.
        """
        directions, sort_indices = self._coordinates
        axes = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        axis_angles = np.arccos(np.clip(direction[axes], -1, 1))
        max_angle = np.arccos(min(min_cosine, 1)) + _TOLERANCE
        low, high = (
            np.cos(np.clip(axis_angles + delta, 0, np.pi))
            for delta in (max_angle, -max_angle)
        )
        low, high = low - _TOLERANCE, high + _TOLERANCE
        start, end = np.searchsorted(
            directions[axes[0]], [low[0], high[0]], sorter=sort_indices[axes[0]]
        )
        if (end - start) * _RANDOM_ACCESS_COST >= scan_limit:
            return None
        candidates = sort_indices[axes[0], start:end]
        values = directions[axes[:, None], candidates]
        return candidates[
            ((values >= low[:, None]) & (values <= high[:, None])).all(axis=0)
            & (candidates < scan_limit)
        ]


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert list columns to zero-padded matrices of equal width."""
    list_arrays = [column.combine_chunks() for column in columns]
    sizes = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(1, *map(np.max, sizes))
    for vectors, row_sizes in zip(list_arrays, sizes):
        matrix = np.zeros((len(row_sizes), width), np.int64)
        matrix[np.arange(width) < row_sizes[:, None]] = vectors.flatten().to_numpy()
        yield matrix
