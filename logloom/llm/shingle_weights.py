"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

A corpus has about as many shingles as words, far too many for one row each. They are shuffled as packed arrays: first
by shingle hash for counting, then back by text. The second shuffle includes only shingles that occur in multiple
texts. The contribution of the others is derived from each text's total.

Changing one word in a text with many near-duplicates introduces rare shingles among common ones. Weighted by their own
document frequencies, they would dominate, increasingly so as the number of duplicates grows. A shingle is therefore
treated as rare only if it lies in a *passage* (a sliding window of shingles) that is equally rare throughout. A small
edit is then weighted like its context, while a text's unique passages still outweigh boilerplate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import binary_column, flat_bytes, mix64, lengths_to_offsets
from logloom.llm.texts import shingles, slice_batches
from logloom.session import Scratch, get_shuffle_partitions

COMMON_DOC_FREQUENCY = 1024

_PASSAGE_WIDTHS = 4
_TEXT_BYTES_PER_PARTITION = 6 << 20
_PARTS_IN_ONE_PASS = 512
_SLICE_BYTES = 2 << 20
_COMMON_SHINGLE_SAMPLE_HITS = 8
_MAX_COMMON_SHINGLES = 1 << 20
_TOTAL_KEY = 0
_DEFERRED_COUNT = 0
_DTYPES = {
    "node": np.int64,
    "shingle": np.int64,
    "frequency": np.float64,
    "texts": np.int64,
}
_POSTINGS_SCHEMA = "part bigint, node binary, shingle binary, frequency binary"
_TEXT_SHINGLES_SCHEMA = "node bigint, shingle binary, frequency binary, texts binary"
_SHINGLE_COUNTS_SCHEMA = "shingle bigint, texts bigint"


@dataclass(frozen=True)
class ShingleWeights:
    """Converts the rows stored by :func:`count_shingles` into weighted feature sets."""

    text_count: int
    common: pd.Series
    width: int

    def most_shared(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return an upper bound on the fraction of each text's weight shared with others. ``text`` is not required."""
        features, term_freqs, doc_freqs, offsets = self._counted(batch)
        shared_freqs = np.where(features == _TOTAL_KEY, 0, term_freqs)
        starts = offsets[:-1]
        unshared_totals = term_freqs[features == _TOTAL_KEY] - np.add.reduceat(
            shared_freqs, starts
        )
        max_shared_weights = np.add.reduceat(
            shared_freqs * self._rarity(doc_freqs), starts
        )
        return max_shared_weights / (
            max_shared_weights
            + unshared_totals * self._rarity(np.maximum.reduceat(doc_freqs, starts))
        )

    def of(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the features and TF-IDF weights of each row. Requires the ``text`` column.

        A shingle's weight is ``(1 + ln occurrences) * (1 + ln((1 + text_count) / (1 + doc_freq)))``. A passage takes
        the maximum document frequency of its shingles, and a shingle takes the minimum over the passages containing
        it. The last feature aggregates all shingles unique to the text, which preserves weighted Jaccard similarity.
        """
        features, _, doc_freqs, offsets = self._counted(batch)
        hashes, hash_offsets = _shingle_keys(batch["text"], self.width)
        for row, unshared_feature in enumerate(
            mix64(batch["node"].to_numpy().view(np.uint64)).view(np.int64)
        ):
            feature_indices = offsets[row] + np.flatnonzero(
                features[offsets[row] : offsets[row + 1]] != _TOTAL_KEY
            )
            unique_hashes, codes = np.unique(
                hashes[hash_offsets[row] : hash_offsets[row + 1]], return_inverse=True
            )
            shared_indices = np.searchsorted(unique_hashes, features[feature_indices])
            raw_doc_freqs = np.ones_like(unique_hashes)
            passage_doc_freqs = np.full_like(unique_hashes, self.text_count)
            raw_doc_freqs[shared_indices] = doc_freqs[feature_indices]
            np.minimum.at(
                passage_doc_freqs,
                codes,
                _passage_doc_frequencies(
                    raw_doc_freqs[codes], _PASSAGE_WIDTHS * self.width
                ),
            )
            weights = (1 + np.log(np.bincount(codes))) * self._rarity(passage_doc_freqs)
            unshared_weight = max(np.delete(weights, shared_indices).sum(), 1e-12)
            yield np.append(features[feature_indices], unshared_feature), np.append(
                weights[shared_indices], unshared_weight
            )

    def _counted(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingles, their log-scaled term frequencies, their document frequencies and the row offsets."""
        features, term_freqs, doc_freqs = (
            _unpack(batch, name) for name in ("shingle", "frequency", "texts")
        )
        deferred_indices = np.flatnonzero(
            (doc_freqs == _DEFERRED_COUNT) & (features != _TOTAL_KEY)
        )
        doc_freqs[deferred_indices] = self.common.to_numpy()[
            self.common.index.get_indexer(features[deferred_indices])
        ]
        return (
            features,
            term_freqs,
            doc_freqs,
            flat_bytes(batch["shingle"])[1] // features.itemsize,
        )

    def _rarity(self, doc_freqs: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + self.text_count) / (1 + doc_freqs))


def count_shingles(
    texts: DataFrame,
    text_count: int,
    text_bytes: int,
    width: int,
    scratch: Scratch,
    common_doc_freq: int = COMMON_DOC_FREQUENCY,
) -> tuple[DataFrame, ShingleWeights]:
    """Store one row per text (``node``, ``text``) that shares a shingle, and return the rows and their weighting model.

    A shingle in roughly ``common_doc_freq`` or more texts is a hot key that would skew its partition. Such shingles
    are partitioned by text instead and counted by partial aggregation. They are detected by sampling, which affects
    only the partitioning, never the result.

    With many partitions, a text's key rarely repeats within one and no longer compresses. The partitions are then
    counted in two passes, so that only half of the shingles are on disk at a time.
    """
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_PARTITION),
    )
    hot_keys = np.append(_common_shingles(texts, width, common_doc_freq), _TOTAL_KEY)

    def emit_postings(
        num_passes: int, pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            postings = _build_postings(batch, width)
            partition_keys = np.where(
                pd.Index(postings["shingle"]).isin(hot_keys),
                postings["node"],
                postings["shingle"],
            )
            selected = (
                np.flatnonzero(
                    partition_keys % num_partitions % num_passes == pass_index
                )
                if num_passes > 1
                else slice(None)
            )
            yield _partition_postings(
                {name: values[selected] for name, values in postings.items()},
                partition_keys[selected] % num_partitions,
            )

    def count_doc_freqs(part: pa.Table) -> pa.Table:
        hashes = _unpack(part, "shingle")
        codes, unique_hashes = pd.factorize(hashes)
        doc_freqs = np.where(
            pd.Index(unique_hashes).isin(hot_keys), _DEFERRED_COUNT, np.bincount(codes)
        )[codes]
        shared_indices = np.flatnonzero(doc_freqs != 1)
        postings = {
            name: _unpack(part, name)[shared_indices]
            for name in ("node", "shingle", "frequency")
        }
        return pa.table(
            _partition_postings(
                postings | {"texts": doc_freqs[shared_indices]},
                postings["node"] % num_partitions,
            )
        )

    def build_count_pass(num_passes: int, pass_index: int) -> DataFrame:
        postings_df = texts.mapInArrow(
            partial(emit_postings, num_passes, pass_index), _POSTINGS_SCHEMA
        )
        return postings_df.groupBy("part").applyInArrow(
            count_doc_freqs, f"{_POSTINGS_SCHEMA}, texts binary"
        )

    if num_partitions <= _PARTS_IN_ONE_PASS:
        counted_postings = build_count_pass(1, 0)
    else:
        counted_postings = scratch.store(build_count_pass(2, 0)).union(
            scratch.store(build_count_pass(2, 1))
        )
    text_shingles = scratch.store(
        counted_postings.groupBy("part").applyInArrow(
            _group_postings_by_text, _TEXT_SHINGLES_SCHEMA
        )
    )
    partial_counts = text_shingles.select("shingle", "texts").mapInArrow(
        _count_deferred_shingles, _SHINGLE_COUNTS_SCHEMA
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("texts").alias("texts")).toArrow()
    )
    hot_key_counts = pd.Series(totals["texts"].to_numpy(), totals["shingle"].to_numpy())
    return text_shingles, ShingleWeights(text_count, hot_key_counts, width)


def _passage_doc_frequencies(doc_freqs: np.ndarray, window_size: int) -> np.ndarray:
    """Return the lowest document frequency of any passage covering each position.

    A passage spans ``window_size`` shingles. A shorter text is treated as a single passage.
    """
    window_size = min(window_size, len(doc_freqs))
    passage_doc_freqs = sliding_window_view(doc_freqs, window_size).max(axis=1)
    return sliding_window_view(
        np.pad(passage_doc_freqs, window_size - 1, "edge"), window_size
    ).min(axis=1)


def _shingle_keys(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in order, as signed integers other than ``_TOTAL_KEY``, and the per-text offsets."""
    hashes, offsets = shingles(texts, width)
    return np.maximum(hashes, _TOTAL_KEY + 1).view(np.int64), offsets


def _common_shingles(texts: DataFrame, width: int, common_doc_freq: int) -> np.ndarray:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _count_hashes(_build_postings(batch, width)["shingle"])

    sample = texts.where(
        F.pmod("node", F.lit(max(1, common_doc_freq // _COMMON_SHINGLE_SAMPLE_HITS)))
        == 0
    )
    sample_counts = (
        sample.mapInArrow(count_per_batch, _SHINGLE_COUNTS_SCHEMA)
        .groupBy("shingle")
        .agg(F.sum("texts").alias("seen"))
    )
    most_common = (
        sample_counts.where(F.col("seen") >= _COMMON_SHINGLE_SAMPLE_HITS)
        .orderBy(F.desc("seen"))
        .limit(_MAX_COMMON_SHINGLES)
    )
    return most_common.toArrow()["shingle"].to_numpy()


def _build_postings(batch: pa.RecordBatch, width: int) -> dict[str, np.ndarray]:
    """Return each text's distinct shingles with log-scaled term frequencies, plus their sum under ``_TOTAL_KEY``."""
    hashes, offsets = _shingle_keys(batch["text"], width)
    has_words = np.diff(offsets) > 0
    nodes = batch["node"].to_numpy()[has_words]
    starts = offsets[:-1][has_words]
    for text_hashes in np.split(hashes, starts[1:]):
        text_hashes.sort()
    is_run_start = np.diff(hashes, prepend=_TOTAL_KEY) != 0
    is_run_start[starts] = True
    run_starts = np.flatnonzero(is_run_start)
    term_freqs = 1 + np.log(np.diff(run_starts, append=len(hashes)))
    starts = np.searchsorted(run_starts, starts)
    return {
        "node": np.concatenate(
            [nodes.repeat(np.diff(starts, append=len(run_starts))), nodes]
        ),
        "shingle": np.concatenate(
            [hashes[run_starts], np.full(len(nodes), _TOTAL_KEY)]
        ),
        "frequency": np.concatenate([term_freqs, np.add.reduceat(term_freqs, starts)]),
    }


def _partition_postings(
    postings: dict[str, np.ndarray], partition_ids: np.ndarray
) -> pa.RecordBatch:
    """Group postings into one row of packed arrays per partition."""
    codes, unique_ids = pd.factorize(partition_ids)
    order = np.argsort(codes.astype(np.min_scalar_type(len(unique_ids))), kind="stable")
    offsets = lengths_to_offsets(np.bincount(codes))
    packed = {
        name: binary_column(values[order], offsets) for name, values in postings.items()
    }
    return pa.record_batch({"part": unique_ids} | packed)


def _unpack(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    chunks = rows[name].chunks if isinstance(rows, pa.Table) else [rows[name]]
    return np.concatenate([flat_bytes(chunk)[0] for chunk in chunks]).view(
        _DTYPES[name]
    )


def _group_postings_by_text(part: pa.Table) -> pa.Table:
    """Return one row per text with sorted shingles. Texts with only a total entry share none and are dropped."""
    nodes = _unpack(part, "node")
    order = np.lexsort([_unpack(part, "shingle"), nodes])
    unique_nodes, counts = np.unique(nodes, return_counts=True)
    names = ("shingle", "frequency", "texts")
    packed = {
        name: binary_column(_unpack(part, name)[order], lengths_to_offsets(counts))
        for name in names
    }
    return pa.table({"node": unique_nodes} | packed).filter(counts > 1)


def _count_deferred_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _count_hashes(
            _unpack(batch, "shingle")[_unpack(batch, "texts") == _DEFERRED_COUNT]
        )


def _count_hashes(hashes: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(hashes[hashes != _TOTAL_KEY], return_counts=True)),
        names=["shingle", "texts"],
    )
