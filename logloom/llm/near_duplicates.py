"""Near-duplicate detection by weighted Jaccard similarity of TF-IDF shingles.

Rare passages get higher weights, so common boilerplate does not cause false positives. Small edits are weighted like
the surrounding words, however many near-duplicates a text has. Candidates come from LSH banding of improved consistent
weighted samples (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010), and every link is
verified on the full weighted sets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    band_keys,
    list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_seeds,
)
from logloom.llm.linking import BLOCK_ITEMS, cluster_items
from logloom.llm.selection import keep_representatives
from logloom.llm.shingle_weights import (
    COMMON_DOC_FREQUENCY,
    ShingleWeights,
    count_shingles,
)
from logloom.llm.texts import (
    select_id_and_text,
    sanitize_text,
    slice_bounds,
    slice_batches,
)
from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.session import Scratch, materialize, get_shuffle_partitions

_WEIGHTED_FEATURE_DTYPE = np.dtype([("feature", np.int64), ("weight", np.float64)])
_FEATURES_PER_BATCH = 512
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default bands give 99.96% recall for pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_rows: int = 5


def near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_items: int = BLOCK_ITEMS,
    common_texts: int = COMMON_DOC_FREQUENCY,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the group's smallest id), ``group_size``, ``kept`` and ``text_key`` per row.

    Case and punctuation are ignored. Identical texts, identified by their 64-bit ``text_key`` and a checksum, always
    share a group and count once towards document frequencies, so removing exact duplicates first does not change any
    link. A text shorter than a shingle is treated as one shingle. A text without words is grouped only with its exact
    duplicates; null is treated as empty.

    Every input row produces one output row and counts towards its group's size. Null ids sort last, and if several
    texts share the smallest id, the one with the smallest key is kept. ``block_items`` and ``common_texts`` only
    affect the execution plan.
    """
    texts = select_id_and_text(documents, id_column, text_column).withColumns(
        {
            "node": _text_key(F.col("text")),
            "checksum": F.crc32("text"),
            "bytes": F.octet_length("text"),
        }
    )
    with Scratch(documents.sparkSession) as scratch:
        doc_keys = scratch.store(texts.drop("text")).withColumn(
            "text_key", F.col("node")
        )
        node_stats, corpus_stats = _count_exact_duplicates(doc_keys, scratch)
        while corpus_stats["clashes"]:
            collisions, _ = sized_for_join(
                node_stats.filter("clashes").select("node", "clashes")
            )
            texts, doc_keys = _resolve_hash_collisions(
                texts, collisions
            ), _resolve_hash_collisions(doc_keys, collisions)
            node_stats, corpus_stats = _count_exact_duplicates(doc_keys, scratch)
        unique_texts = _deduplicate_texts(texts.select("node", "text"), node_stats)
        shingle_counts, weights = count_shingles(
            unique_texts,
            corpus_stats["texts"],
            corpus_stats["bytes"],
            similarity.shingle_words,
            scratch,
            common_texts,
        )
        candidates = _filter_candidates(
            shingle_counts, unique_texts, weights, similarity.threshold
        )
        sketch_batches = partial(
            _compute_sketches, weights=weights, similarity=similarity
        )
        items = scratch.store(
            candidates.mapInArrow(
                sketch_batches, "node bigint, buckets array<bigint>, payload binary"
            )
        )
        components = cluster_items(
            items, partial(_WeightedSets, similarity.threshold), scratch, block_items
        )
        return materialize(_build_dedup_decisions(doc_keys, node_stats, components))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, preserving all columns."""
    decisions = near_duplicates(documents, similarity, id_column, text_column)
    return keep_representatives(
        documents,
        decisions,
        F.col(id_column),
        _text_key(sanitize_text(F.col(text_column))),
    )


def weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a weighted MinHash signature. Two sets match on a hash with probability equal to their weighted Jaccard."""
    salts = hash_seeds(2 * num_hashes).reshape(2, 1, num_hashes)
    columns = np.arange(num_hashes)
    min_costs = np.full(num_hashes, np.inf, np.float32)
    signature = np.zeros(num_hashes, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_BATCH):
        keys = features[start : start + _FEATURES_PER_BATCH].view(np.uint64)
        log_weights = np.log(weights[start : start + _FEATURES_PER_BATCH, None]).astype(
            np.float32
        )
        gamma_bits, shift_bits = (
            mix64(keys[:, None] ^ salts)
            .view(np.uint16)
            .reshape(2, len(keys), 4, num_hashes)
        )
        uniform = (gamma_bits + np.float32(0.5)) / np.float32(1 << 16)
        step = -np.log(uniform[:, 0] * uniform[:, 1])
        scale = -np.log(uniform[:, 2] * uniform[:, 3])
        shift = shift_bits[:, 0] / np.float32(1 << 16)
        levels = np.floor(log_weights / step + shift)
        costs = np.log(scale) - step * (levels - shift + 1)
        rows = costs.argmin(axis=0)
        improved = costs[rows, columns] < min_costs
        min_costs[improved] = costs[rows, columns][improved]
        signature[improved] = (
            keys[rows] ^ mix64(levels[rows, columns].astype(np.int64).view(np.uint64))
        )[improved]
    return signature


class _WeightedSets:
    """Exact weighted Jaccard similarity between the texts in a tile."""

    def __init__(self, threshold: float, payloads: Sequence[bytes]):
        entries = np.frombuffer(b"".join(payloads), _WEIGHTED_FEATURE_DTYPE)
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._sizes = np.array(
            [len(payload) // _WEIGHTED_FEATURE_DTYPE.itemsize for payload in payloads]
        )
        self._offsets = lengths_to_offsets(self._sizes)
        self._weights = entries["weight"].copy()
        self._totals = np.add.reduceat(self._weights, self._offsets[:-1])
        unique_features, self._codes = np.unique(
            entries["feature"], return_inverse=True
        )
        self._dense = np.zeros(len(unique_features))

    def similar(
        self, item: int, candidates: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Return similar candidates, testing one per group first and skipping the rest of the group if it matches."""
        item_slice = slice(self._offsets[item], self._offsets[item + 1])
        self._dense[self._codes[item_slice]] = self._weights[item_slice]
        _, first_idx, group_idx = np.unique(
            groups, return_index=True, return_inverse=True
        )
        passed = self._passes(item, candidates[first_idx])
        pending = ~passed[group_idx]
        pending[first_idx] = False
        matches = np.concatenate(
            [
                candidates[first_idx][passed],
                candidates[pending][self._passes(item, candidates[pending])],
            ]
        )
        self._dense[self._codes[item_slice]] = 0
        return matches

    def _passes(self, item: int, candidates: np.ndarray) -> np.ndarray:
        indices = concat_ranges(self._offsets[candidates], self._sizes[candidates])
        min_weights = np.minimum(
            self._dense[self._codes[indices]], self._weights[indices]
        )
        intersection = np.add.reduceat(
            min_weights, lengths_to_offsets(self._sizes[candidates])[:-1]
        )
        return intersection >= self._threshold * (
            self._totals[item] + self._totals[candidates] - intersection
        )


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def _count_exact_duplicates(
    doc_keys: DataFrame, scratch: Scratch
) -> tuple[DataFrame, dict]:
    """Materialize per-node statistics and return them with corpus totals. ``clashes`` flags hash collisions."""
    node_stats = doc_keys.groupBy("node").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.max("bytes").alias("bytes"),
        (F.min("checksum") != F.max("checksum")).alias("clashes"),
    )
    return scratch.store_measured(
        node_stats,
        texts=F.count("*"),
        bytes=F.coalesce(F.sum("bytes"), F.lit(0)),
        clashes=F.count_if("clashes"),
    )


def _resolve_hash_collisions(df: DataFrame, collisions: DataFrame) -> DataFrame:
    """Rehash colliding node ids with the checksum. A few 64-bit collisions are expected among billions of texts."""
    node = F.when(F.col("clashes"), F.xxhash64("node", "checksum")).otherwise(
        F.col("node")
    )
    return df.join(collisions, "node", "left").withColumn("node", node).drop("clashes")


def _deduplicate_texts(texts: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Return one row per distinct text. Only duplicated texts are grouped, so the rest need no shuffle."""
    duplicate_nodes, count = sized_for_join(
        node_stats.filter("copies > 1").select("node")
    )
    if not count:
        return texts
    singletons, duplicates = (
        texts.join(duplicate_nodes, "node", how) for how in ("left_anti", "left_semi")
    )
    return singletons.unionByName(duplicates.dropDuplicates(["node"]))


def _filter_candidates(
    counts: DataFrame, texts: DataFrame, weights: ShingleWeights, threshold: float
) -> DataFrame:
    """Return the shingle counts and ``text`` of nodes whose shared weight could reach ``threshold``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_bounds(batch["shingle"])
        ):
            yield chunk.select(["node"]).filter(
                weights.most_shared(chunk) >= threshold - _ROUNDING_TOLERANCE
            )

    nodes, _ = sized_for_join(counts.mapInArrow(filter_batches, "node bigint"))
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    counts, texts = (
        df.join(nodes, "node", "left_semi").repartition(num_partitions, "node")
        for df in (counts, texts)
    )
    return counts.join(texts, "node")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch],
    weights: ShingleWeights,
    similarity: SimilarityConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield LSH band keys and weighted sets, skipping texts that share too little weight with the corpus to match."""
    num_hashes = similarity.bands * similarity.band_rows
    for batch in slice_batches(batches):
        rows, signatures, payloads = [], [], []
        for row, (features, feature_weights) in enumerate(weights.of(batch)):
            if (
                1 - feature_weights[-1] / feature_weights.sum()
                >= similarity.threshold - _ROUNDING_TOLERANCE
            ):
                rows.append(row)
                signatures.append(
                    weighted_minhash(features, feature_weights, num_hashes)
                )
                payloads.append(
                    np.rec.fromarrays(
                        [features, feature_weights], _WEIGHTED_FEATURE_DTYPE
                    ).tobytes()
                )
        if rows:
            keys = (
                band_keys(np.stack(signatures), similarity.band_rows)
                .view(np.int64)
                .ravel()
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(rows),
                    "buckets": list_column(
                        keys, similarity.bands * np.arange(len(rows) + 1)
                    ),
                    "payload": pa.array(payloads, pa.binary()),
                }
            )


def _build_dedup_decisions(
    doc_keys: DataFrame, node_stats: DataFrame, components: DataFrame
) -> DataFrame:
    nodes = node_stats.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    representative = F.min(
        F.struct(F.col("first_id").isNull(), "first_id", "node")
    ).alias("winner")
    groups = nodes.groupBy("component").agg(
        representative, F.sum("copies").alias("group_size")
    )
    joined = null_safe_join(
        doc_keys,
        null_safe_join(nodes.select("node", "component"), groups, ["component"]),
        ["node"],
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("winner.first_id")) & (
        F.col("node") == F.col("winner.node")
    )
    return joined.select(
        "doc_id",
        F.col("winner.first_id").alias("class_id"),
        "group_size",
        is_representative.alias("kept"),
        "text_key",
    )
