"""Vectorized text normalization, word tokenization and shingling."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    flat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    text_column,
)

SLICE_BYTES = 4 << 20
_SPACE = ord(" ")
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_HEADROOM_BYTES = 256 << 10


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python, unless the session already sets a limit.

    At the default of 64 MB, in-flight batches in the JVM and Python use more memory than processing them does.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES - _BATCH_HEADROOM_BYTES)


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, and limit the Arrow batch size for a Python UDF."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(F.col(text_column)).alias("text"),
    )


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices covering at most ``max_bytes`` of text to bound memory use. An oversized text gets its own slice."""
    _, offsets = flat_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in slice_bounds(batch["text"], max_bytes)
    )


def normalize(texts: pa.Array, keep_digits: bool = True) -> pa.Array:
    """Normalize texts to single-spaced lowercase words. A word is a run of letters, marks and, optionally, digits."""
    non_word_pattern = (
        r"[^\x00-\x7f\pL\pM\pN]" if keep_digits else r"[^\x00-\x7f\pL\pM]"
    )
    data, offsets = flat_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), non_word_pattern, " ")
    )
    is_word_char = bytes.isalnum if keep_digits else bytes.isalpha
    translation_table = bytes(
        byte if byte > 127 or is_word_char(bytes([byte])) else _SPACE
        for byte in range(256)
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    extra_spaces = np.flatnonzero((data[1:] == _SPACE) & (data[:-1] == _SPACE))
    return pc.ascii_trim(
        text_column(
            np.delete(data, extra_spaces),
            offsets - np.searchsorted(extra_spaces, offsets),
        ),
        " ",
    )


def split_words(texts: pa.Array, keep_digits: bool = True) -> Words:
    """Normalize each text and split it into words."""
    normalized = normalize(texts, keep_digits)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )
    words = word_lists.flatten().dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for each shingle of ``width`` words, in order, and the per-text offsets.

    A text with fewer than ``width`` words produces one shingle containing all of them. A text with no words has none.
    """
    words = split_words(texts)
    word_bytes = words.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.codes]
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    # Zero-pad between texts so that shingles never cross a text boundary.
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[position : position + len(rolling_hashes)]
    return mix64(
        rolling_hashes[concat_ranges(starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
