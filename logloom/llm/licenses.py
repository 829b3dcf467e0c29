"""Detect license notices, including slightly modified ones, anywhere in a document.

Each text is scanned in sliding windows with 50% overlap. MinHash LSH retrieves candidate notices for a window, and
each candidate is verified by exact containment: the fraction of its shingles found in the window. A short notice would
rarely collide with a long window, so notices are grouped by length, and each group has its own window size and bands.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.llm.arrays import band_keys, mix64, concat_ranges, hash_seeds
from logloom.llm.license_notices import NOTICES
from logloom.llm.texts import select_id_and_text, shingles, slice_batches

_BAND_ROWS = 2
_MAX_PASSAGE_RATIO = 1.5
_HASHES_PER_BATCH = 1 << 20
_MATCHES_SCHEMA = "doc_id bigint, matches array<struct<license string, containment double, first_word bigint, words bigint>>"


class _Notice(NamedTuple):
    license: str
    shingles: np.ndarray
    needed: int


class _Match(NamedTuple):
    notice: _Notice
    contained: int
    places: list[int]


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` and their ``matches`` in text order, without a shuffle.

    Case and punctuation are ignored. A passage of up to 1.5 times a notice's length that contains ``min_containment``
    of its shingles is missed with probability at most ``miss_probability``. Overlapping matches resolve to the
    best-fitting notice, with ties broken by license name. A match's ``first_word`` is zero-based.

    Returns one row per input row, including duplicates and null ids. Null and empty texts have no matches.
    """
    indexes = _index_notices(notices, shingle_words, min_containment, miss_probability)
    schema = StructType.fromDDL(_MATCHES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    notice_shingles = np.concatenate(
        [np.empty(0, np.uint64), *(index.known for index in indexes)]
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = shingles(batch["text"], shingle_words)
            hit_positions = np.flatnonzero(pd.Index(hashes).isin(notice_shingles))
            matches_by_row = [[] for _ in range(len(batch))]
            for index in indexes:
                for row, match in index.search(hashes, offsets, hit_positions):
                    matches_by_row[row].append(match)
            matches = [
                _resolve_overlaps(row_matches, shingle_words)
                for row_matches in matches_by_row
            ]
            yield pa.record_batch([batch["doc_id"], matches], schema=arrow_schema)

    scanned = select_id_and_text(documents, id_column, text_column).mapInArrow(
        scan_batches, schema
    )
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def bands_needed(similarity: float, band_rows: int, miss_probability: float) -> int:
    """Return the number of LSH bands that keeps the miss rate at this Jaccard similarity within ``miss_probability``."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**band_rows)))


class _BandIndex:
    """MinHash LSH index of the notices that fit in ``stride`` shingles. Windows span two strides."""

    def __init__(self, notices: list[_Notice], stride: int, miss_probability: float):
        self._notices, self._stride = notices, stride
        self.known = np.unique(np.concatenate([notice.shingles for notice in notices]))
        # Lower bound on the Jaccard similarity between a full window and a notice it contains.
        similarity = min(
            notice.needed / (2 * stride + len(notice.shingles) - notice.needed)
            for notice in notices
        )
        self._bands = bands_needed(similarity, _BAND_ROWS, miss_probability)
        self._seeds = hash_seeds(self._bands * _BAND_ROWS)
        keys = np.concatenate(
            [self._keys_of(notice.shingles[None]) for notice in notices]
        )
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], order // self._bands

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray, hit_positions: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        """Yield ``(row index, match)`` for each verified match."""
        windows = self._windows(
            offsets, hit_positions[np.isin(hashes[hit_positions], self.known)]
        )
        batch_size = max(1, _HASHES_PER_BATCH // (2 * self._stride * len(self._seeds)))
        for batch_start in range(0, len(windows), batch_size):
            rows, starts, ends = windows[batch_start : batch_start + batch_size].T
            keys = self._keys_of(
                hashes[
                    np.minimum(
                        starts[:, None] + np.arange(2 * self._stride), ends[:, None] - 1
                    )
                ]
            )
            low, high = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            window_ids = (np.arange(len(keys)) // self._bands).repeat(high - low)
            for pair in np.unique(
                window_ids * len(self._notices)
                + self._owners[concat_ranges(low, high - low)]
            ).tolist():
                window_id, notice_id = divmod(pair, len(self._notices))
                notice = self._notices[notice_id]
                window_hashes = hashes[starts[window_id] : ends[window_id]]
                positions = np.flatnonzero(np.isin(window_hashes, notice.shingles))
                if (
                    num_matched := len(set(window_hashes[positions].tolist()))
                ) >= notice.needed:
                    text_positions = (
                        positions + starts[window_id] - offsets[rows[window_id]]
                    )
                    yield rows[window_id], _Match(
                        notice, num_matched, text_positions.tolist()
                    )

    def _windows(self, offsets: np.ndarray, hit_positions: np.ndarray) -> np.ndarray:
        """Return ``(row, start, end)`` for each window with enough indexed shingles to be worth hashing."""
        rows = np.searchsorted(offsets, hit_positions, "right") - 1
        stride_starts = hit_positions - (hit_positions - offsets[rows]) % self._stride
        starts = np.unique(
            np.concatenate(
                [stride_starts, np.maximum(stride_starts - self._stride, offsets[rows])]
            )
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(starts + 2 * self._stride, offsets[rows + 1])
        hit_counts = np.searchsorted(hit_positions, ends) - np.searchsorted(
            hit_positions, starts
        )
        return np.column_stack([rows, starts, ends])[
            hit_counts >= min(notice.needed for notice in self._notices)
        ]

    def _keys_of(self, shingle_sets: np.ndarray) -> np.ndarray:
        signatures = mix64(shingle_sets[:, :, None] ^ self._seeds).min(axis=1)
        return band_keys(signatures, _BAND_ROWS).ravel()


def _index_notices(
    notices: Mapping[str, Sequence[str]],
    shingle_words: int,
    min_containment: float,
    miss_probability: float,
) -> list[_BandIndex]:
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1."
        )
    by_stride = defaultdict(list)
    for name, texts in notices.items():
        all_hashes, offsets = shingles(pa.array(texts, pa.string()), shingle_words)
        for hashes in filter(len, np.split(all_hashes, offsets[1:-1])):
            distinct = np.unique(hashes)
            min_hits = math.ceil(round(min_containment * len(distinct), 9))
            by_stride[
                1 << math.ceil(math.log2(_MAX_PASSAGE_RATIO * len(hashes)))
            ].append(_Notice(name, distinct, min_hits))
    return [
        _BandIndex(group, stride, miss_probability)
        for stride, group in sorted(by_stride.items())
    ]


def _resolve_overlaps(matches: list[_Match], shingle_words: int) -> list[tuple]:
    """Drop matches mostly covered by higher-scoring ones. A matched shingle scores +1 and a missing shingle -2."""

    def sort_key(match: _Match) -> tuple:
        num_missing = len(match.notice.shingles) - match.contained
        return (
            2 * num_missing - match.contained,
            match.notice.license,
            match.places[0],
            -len(match.places),
        )

    covered_positions, selected = set(), []
    for notice, num_matched, positions in sorted(matches, key=sort_key):
        if 2 * len(covered_positions.intersection(positions)) <= len(positions):
            covered_positions.update(positions)
            num_words = positions[-1] - positions[0] + shingle_words
            selected.append(
                (
                    notice.license,
                    num_matched / len(notice.shingles),
                    positions[0],
                    num_words,
                )
            )
    return sorted(selected, key=lambda match: match[2])
