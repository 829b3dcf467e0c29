"""Pack documents in id order into training sequences, preferring to cut at document and sentence boundaries.

The ordered documents form one token stream. Dynamic programming chooses the cut points, trading off padding against
a penalty for splitting a document and a larger one for truncating a sentence. The stream is processed in blocks of
several megabytes, and the last sequence of each block may be short. Block boundaries depend only on the data, so the
result is independent of the input partitioning.
"""

from collections import deque
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import lengths_to_offsets
from logloom.llm.bpe import PrefixTables
from logloom.llm.texts import select_id_and_text, slice_bounds
from logloom.llm.vocabulary import Vocabulary
from logloom.operators.core.groups import map_sorted_groups

BLOCK_BYTES = 8 << 20

_SAMPLES_PER_RANGE = 16
_MAX_SAMPLES = 1 << 20
_ROW_BYTES = 32
_ENCODE_BATCH_SIZE = 2 << 20
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens; cuts between documents have no penalty."""

    sequence_length: int = 1024
    end_id: int = 0
    split_penalty: int = 8
    truncation_penalty: int = 40

    def __post_init__(self):
        if (
            self.sequence_length < 1
            or not 0 <= self.split_penalty <= self.truncation_penalty
        ):
            raise ValueError(
                "Sequences need room for a token, and truncating must cost at least as much as splitting."
            )


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, pack the tokens into sequences and return one row per document piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in its sequence. ``ids`` holds the token ids as little-endian unsigned 32-bit integers. ``sequence_id``
    increases along the stream, with gaps between blocks. The texts are shuffled once.

    A null or empty text encodes to just the end id, and special token names are treated as ordinary text. Every row
    is packed, including duplicates. Null ids sort first, and rows with the same id are ordered by a hash of their text.
    """
    keyed = select_id_and_text(documents, id_column, text_column).withColumns(
        {
            "place": F.coalesce("doc_id", F.lit(np.iinfo(np.int64).min)),
            "tie": F.xxhash64("text"),
        }
    )

    def pack_range(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        sentence_detector = _SentenceBoundaryDetector(vocabulary)
        num_sequences = 0
        for block in _iter_blocks(sorted_rows, 3 * block_bytes // 2):
            range_ids, doc_ids, _, texts = zip(*block)
            first_sequence_id = (range_ids[0] << 32) + num_sequences
            num_sequences += yield from _pack_block(
                doc_ids, texts, first_sequence_id, vocabulary, sentence_detector, config
            )

    with_range_ids = keyed.select(
        _range_partition_id(keyed, block_bytes).alias("range"), "doc_id", "tie", "text"
    )
    return map_sorted_groups(
        with_range_ids, ["range"], ["doc_id", "tie"], pack_range, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its number of ``tokens``, and ``ids`` padded to ``sequence_length``.

    A sequence whose length is a power of two is not padded.
    """
    ordered_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), ordered_ids
    )
    padded_ids = F.rpad(
        "ids", 4 * sequence_length, F.lit(padding_id.to_bytes(4, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


def choose_cuts(
    boundaries: Iterable[tuple[int, int]], sequence_length: int, truncation_penalty: int
) -> list[int]:
    """Return the sequence end positions that minimize total cost, in linear time.

    ``boundaries`` holds ``(position, penalty)`` pairs in ascending order; the last marks the end of the stream.

    Padding is total sequence capacity minus the token count, so each sequence is charged its full capacity. The best
    preceding cut is then the cheapest one within ``sequence_length``: the front of a monotonic queue. Between
    boundaries, only the farthest position reachable from a cut needs to be considered.
    """
    queue = deque([(0, 0, None)])

    def push_cut(position: int, penalty: int) -> None:
        cheapest = queue[0]
        cost = cheapest[0] + sequence_length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, cheapest))

    for position, penalty in boundaries:
        while (max_end := queue[0][1] + sequence_length) < position:
            if max_end > queue[-1][1]:
                push_cut(max_end, truncation_penalty)
            queue.popleft()
        push_cut(position, penalty)

    cuts, (_, position, predecessor) = [], queue[-1]
    while predecessor:
        cuts.append(position)
        _, position, predecessor = predecessor
    return cuts[::-1]


class _SentenceBoundaryDetector:
    """Detect sentence ends after a newline or ideographic full stop, or between terminal punctuation and whitespace."""

    def __init__(self, vocabulary: Vocabulary):
        def match_tokens(pattern: str) -> np.ndarray:
            return (
                pc.match_substring_regex(vocabulary.spellings, pattern)
                .fill_null(False)
                .to_numpy(False)
            )

        self._breaks = match_tokens(r"(\n|\xe3\x80\x82)$")
        self._stops = match_tokens(r"""[.!?]["')\]]*$""")
        self._opens = match_tokens(r"^[ \t]")

    def positions(self, ids: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(
                self._breaks[ids[:-1]] | self._stops[ids[:-1]] & self._opens[ids[1:]]
            )
            + 1
        )


def _range_partition_id(df: DataFrame, range_bytes: int) -> Column:
    """Assign rows to consecutive ranges of roughly equal size, like ``repartitionByRange`` but deterministically.

    Rows are sampled by hash with probability proportional to their size, and every sixteenth sample becomes a range
    boundary. The sample size is capped, so in a larger corpus the ranges grow and hold several blocks.
    """
    uniform = F.pmod(F.xxhash64("place", "tie"), F.lit(1 << 53)) / (1 << 53)
    scored = df.select(
        "place", "tie", (uniform / (F.octet_length("text") + _ROW_BYTES)).alias("draw")
    )
    samples = scored.filter(F.col("draw") < _SAMPLES_PER_RANGE / range_bytes).distinct()
    samples = samples.orderBy("draw", "place", "tie").limit(_MAX_SAMPLES).toArrow()
    range_bounds = np.sort(_keys(samples["place"], samples["tie"]))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ].copy()

    @F.arrow_udf("bigint")
    def lookup_range_id(sort_ids: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(range_bounds, _keys(sort_ids, tiebreakers), "right")
        )

    return lookup_range_id("place", "tie")


def _keys(sort_ids: pa.Array, tiebreakers: pa.Array) -> np.ndarray:
    return np.rec.fromarrays(
        [sort_ids.to_numpy(), tiebreakers.to_numpy()], formats="i8,i8"
    )


def _iter_blocks(rows: Iterator[tuple], max_characters: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in rows:
        if size >= max_characters:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row[-1]) + _ROW_BYTES
    yield block


def _pack_block(
    doc_ids: tuple,
    texts: tuple,
    first_sequence_id: int,
    vocabulary: Vocabulary,
    sentence_detector: _SentenceBoundaryDetector,
    config: PackingConfig,
) -> Generator[tuple, None, int]:
    """Yield the pieces of a block and return its sequence count."""
    token_ids, sentence_ends = zip(
        *_encode(
            pa.array(texts, pa.string()), vocabulary, sentence_detector, config.end_id
        )
    )
    doc_offsets = lengths_to_offsets(list(map(len, token_ids)))

    def iter_boundaries() -> Iterator[tuple[int, int]]:
        for doc_sentence_ends, (start, end) in zip(
            sentence_ends, pairwise(doc_offsets.tolist())
        ):
            yield from zip(
                (start + doc_sentence_ends).tolist(), repeat(config.split_penalty)
            )
            yield end, 0

    cuts = np.array(
        [
            0,
            *choose_cuts(
                iter_boundaries(), config.sequence_length, config.truncation_penalty
            ),
        ]
    )
    bounds = np.union1d(cuts, doc_offsets)
    starts = bounds[:-1]
    doc_idx, seq_idx = (
        np.searchsorted(offsets, starts, "right") - 1 for offsets in (doc_offsets, cuts)
    )
    columns = (
        doc_idx,
        starts - doc_offsets[doc_idx],
        np.diff(bounds),
        first_sequence_id + seq_idx,
        starts - cuts[seq_idx],
    )
    for row, start, length, sequence_id, offset in zip(
        *(column.tolist() for column in columns)
    ):
        tokens = token_ids[row]
        yield doc_ids[row], start, length, len(tokens), sequence_id, offset, tokens[
            start : start + length
        ].tobytes()
    return len(cuts) - 1


def _encode(
    texts: pa.Array,
    vocabulary: Vocabulary,
    sentence_detector: _SentenceBoundaryDetector,
    end_id: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's token ids, with ``end_id`` appended, and the positions of its internal sentence boundaries."""
    for row_slice in slice_bounds(texts, _ENCODE_BATCH_SIZE):
        encoded = PrefixTables(texts[row_slice], vocabulary).ids()
        offsets = encoded.offsets.to_numpy()
        sentence_ends = sentence_detector.positions(encoded.values.to_numpy())
        lows = np.searchsorted(sentence_ends, offsets[:-1], "right")
        highs = np.searchsorted(sentence_ends, offsets[1:])
        for tokens, start, low, high in zip(encoded, offsets, lows, highs):
            yield np.append(tokens.values.to_numpy(), end_id).astype(
                "<u4"
            ), sentence_ends[low:high] - start
        pa.default_memory_pool().release_unused()
