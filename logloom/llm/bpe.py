"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Removing the last token from a BPE encoding leaves the encoding of the remaining bytes. A prefix table that stores
the last token of the prefix ending at each byte therefore describes the encodings of all prefixes. Each entry
depends only on earlier entries of the same pre-tokenized piece, so appends are exact and edits stay local.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from logloom.llm.arrays import (
    binary_column,
    flat_bytes,
    list_column,
    lengths_to_offsets,
    text_column,
)
from logloom.llm.texts import select_id_and_text, sanitize_text, slice_batches
from logloom.llm.vocabulary import NO_TOKEN, Vocabulary

# Pre-tokenizes text into pieces: contractions, letters, numbers, symbols and whitespace. Merges never cross pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_FAST_SPLITTER = regex.compile(SPLIT_PATTERN)
_TOKENIZER_SPLITTER = Split(Regex(SPLIT_PATTERN), "isolated")
_SLICE_BYTES = 8 << 20
_LONG_PIECE_BYTES = 96
_ROWS_PER_DECODE = 512


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    editable: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each text, without truncation, special tokens or a shuffle.

    With ``editable``, also return the ``text`` and its prefix table ``last_tokens``, which :func:`apply_edits` needs.
    Each input row yields one output row, including duplicates and null ids. A null or empty text has no token ids.
    """
    schema = (
        "doc_id bigint, ids array<int>"
        + ", text string, last_tokens array<int>" * editable
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            tables = PrefixTables(batch["text"], vocabulary)
            edit_state = (
                {"text": batch["text"], "last_tokens": tables.last_tokens()}
                if editable
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": tables.ids()} | edit_state
            )

    return select_id_and_text(documents, id_column, text_column).mapInArrow(
        encode_batches, schema
    )


def apply_edits(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    removed: Column,
    inserted: Column,
) -> DataFrame:
    """In each editable text, replace ``removed`` characters at the 0-based offset ``start`` with ``inserted``.

    The result equals an editable encoding of the new texts, but prefix table entries are recomputed only from the
    edit to the end of its word. A null ``start`` means the end of the text, a null ``removed`` is 0, and a null
    ``inserted`` is empty. Out-of-range positions are clamped to the bounds of the text.
    """
    edits = encoded.select(
        "doc_id",
        "text",
        "last_tokens",
        F.greatest(F.least(start, F.length("text")), F.lit(0)).alias("start"),
        F.greatest(removed, F.lit(0)).alias("removed"),
        sanitize_text(inserted).alias("inserted"),
    )

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = vocabulary.lengths.tolist()
        list_type = pa.list_(pa.int32())
        for batch in slice_batches(batches):
            edit_rows = batch.select(
                ["text", "start", "removed", "inserted"]
            ).to_pylist()
            old_tables = (table.values.to_numpy() for table in batch["last_tokens"])
            texts, tables = zip(
                *(
                    _apply_edit(vocabulary, table, **edit)
                    for table, edit in zip(old_tables, edit_rows)
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pa.array(
                        [
                            table[_token_ends(table.tolist(), lengths)]
                            for table in tables
                        ],
                        list_type,
                    ),
                    "text": pa.array(texts, pa.string()),
                    "last_tokens": pa.array(tables, list_type),
                }
            )

    return edits.mapInArrow(
        edit_batches,
        "doc_id bigint, ids array<int>, text string, last_tokens array<int>",
    )


def append(encoded: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Append ``suffix`` to each editable text, correctly merging tokens that span the boundary."""
    return apply_edits(encoded, vocabulary, F.length("text"), F.lit(0), suffix)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""

    def decode_slice(id_lists: pa.ListArray) -> pa.Array:
        tokens = id_lists.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(tokens, 0), pc.less(tokens, vocabulary.size)
        )
        token_bytes = vocabulary.spellings.take(pc.if_else(in_vocabulary, tokens, None))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        invalid_indices = np.flatnonzero(
            token_bytes.is_null().to_numpy(zero_copy_only=False)
        )
        is_decodable = pc.and_(
            id_lists.is_valid(),
            pa.array(np.diff(np.searchsorted(invalid_indices, offsets)) == 0),
        )
        data, byte_offsets = flat_bytes(token_bytes.fill_null(b""))
        return pc.if_else(
            is_decodable, binary_column(data, byte_offsets[offsets]), None
        )

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _ROWS_PER_DECODE)
        return pa.concat_arrays(
            [decode_slice(id_lists.slice(start, _ROWS_PER_DECODE)) for start in starts]
        )

    return decoded(ids)


class PrefixTables:
    """The last token of every prefix of every piece in a batch of texts, computed once per distinct piece."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        words, text_offsets = _split_into_words(texts)
        pieces, word_offsets = _split_into_pieces(words.dictionary)
        self._nesting = [(pieces.indices, word_offsets), (words.indices, text_offsets)]
        data, self._offsets = flat_bytes(pieces.dictionary)
        self._table = _build_prefix_tables(vocabulary, data, self._offsets)

    def last_tokens(self) -> pa.ListArray:
        """Return the prefix table of each text, with one entry per byte."""
        return self._per_text(self._table, self._offsets)

    def ids(self) -> pa.ListArray:
        """Return the token ids of each text by backtracking through the table from the end of each piece."""
        is_token_end = np.zeros(len(self._table), bool)
        starts = self._offsets[:-1]
        positions = self._offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._vocabulary.lengths[self._table[positions]]
            in_bounds = positions >= starts
            starts = starts[in_bounds]
            positions = positions[in_bounds]
        return self._per_text(
            self._table[is_token_end], lengths_to_offsets(is_token_end)[self._offsets]
        )

    def _per_text(self, values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        lists = list_column(values.astype(np.int32), offsets)
        for indices, group_offsets in self._nesting:
            expanded = lists.take(indices)
            lists = list_column(
                expanded.values, expanded.offsets.to_numpy()[group_offsets]
            )
        return lists


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries that no piece can span: before a space or newline not preceded by whitespace, and
    between an ASCII letter and a following ASCII non-letter.
    """
    data, offsets = flat_bytes(texts)
    spaces = [
        char.encode() for char in regex.findall(r"\s", "".join(map(chr, range(0x3001))))
    ]
    is_space_suffix = np.zeros((256, 256), bool)
    for space in spaces:
        is_space_suffix[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), False)
    indices = np.flatnonzero(is_boundary)
    is_boundary[indices] = ~is_space_suffix[
        data.take(indices - 2, mode="clip"), data.take(indices - 1, mode="clip")
    ]
    is_letter = (data | 32) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return text_column(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _split_into_pieces(words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pieces and the offsets of each word. Most words contain only letters and need no splitting."""
    is_mixed = ~pc.match_substring_regex(words, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    matches = list(map(_split, words.filter(is_mixed).to_numpy(zero_copy_only=False)))
    counts = np.ones(len(words), np.int64)
    counts[is_mixed] = list(map(len, matches))
    slots = words.take(np.arange(len(words)).repeat(counts))
    pieces = pc.replace_with_mask(
        slots,
        is_mixed.repeat(counts),
        pa.array(chain.from_iterable(matches), pa.string()),
    )
    return pieces.dictionary_encode(), lengths_to_offsets(counts)


def _split(text: str) -> list[str]:
    """Pre-tokenize ``text`` with ``SPLIT_PATTERN``.

    ``regex`` recognizes newer Unicode letters that tokenizers still treat as symbols. Python considers those
    non-printable, so text that may contain one falls back to the slower regex engine of ``tokenizers``.
    """
    if text.isascii() or text.lstrip().isprintable():
        return _FAST_SPLITTER.findall(text)
    return [piece for piece, _ in _TOKENIZER_SPLITTER.pre_tokenize_str(text)]


def _extend_prefix_table(
    vocabulary: Vocabulary, table: list[int], suffix: bytes
) -> list[int]:
    """Extend the prefix table of one piece in place, with one entry per byte of ``suffix``.

    Each new token starts as a single byte and merges leftwards. At any point during merging, its left neighbour is
    the preceding table entry or one of that entry's right descendants in the merge tree. The token merges with the
    earliest candidate whose merge ranks before the merge that would otherwise consume that candidate.
    """
    merges = vocabulary.merges
    token_length = vocabulary.lengths.item
    right_part = vocabulary.right_parts.item
    for token in vocabulary.byte_tokens[np.frombuffer(suffix, np.uint8)].tolist():
        while (left_index := len(table) - token_length(token)) >= 0:
            left_token = table[left_index]
            rank_limit = vocabulary.size
            best_merge = NO_TOKEN
            while left_token != NO_TOKEN:
                if (merged := merges.get((left_token, token), rank_limit)) < rank_limit:
                    best_merge = merged
                left_token, rank_limit = right_part(left_token), left_token
            if best_merge == NO_TOKEN:
                break
            token = best_merge
        table.append(token)
    return table


def _build_prefix_tables(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build the prefix tables of all pieces. Short pieces use a vectorized form of :func:`_extend_prefix_table`."""
    table = vocabulary.byte_tokens[data]
    starts, lengths = offsets[:-1], np.diff(offsets)
    is_long = lengths > _LONG_PIECE_BYTES
    for start, end in zip(starts[is_long], offsets[1:][is_long]):
        table[start:end] = _extend_prefix_table(
            vocabulary, [], data[start:end].tobytes()
        )
    starts = starts[~is_long]
    lengths = lengths[~is_long]
    for byte_index in range(1, lengths.max(initial=0)):
        starts = starts[lengths > byte_index]
        lengths = lengths[lengths > byte_index]
        positions = starts + byte_index
        while len(positions):
            tokens = table[positions]
            merged = _merge_left(
                vocabulary, table[positions - vocabulary.lengths[tokens]], tokens
            )
            table[positions] = merged
            positions = positions[
                (merged != tokens) & (vocabulary.lengths[merged] <= byte_index)
            ]
    return table


def _merge_left(
    vocabulary: Vocabulary, left_tokens: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Apply the first leftward merge of each token, leaving it unchanged if no merge applies."""
    result = tokens.copy()
    rows = np.arange(len(tokens))
    rank_limits = vocabulary.size
    while len(rows):
        merged = vocabulary.merge(left_tokens, tokens[rows])
        applicable = np.flatnonzero(merged < rank_limits)
        result[rows[applicable]] = merged[applicable]
        right_parts = vocabulary.right_parts[left_tokens]
        active = np.flatnonzero(right_parts != NO_TOKEN)
        rows = rows[active]
        rank_limits = left_tokens[active]
        left_tokens = right_parts[active]
    return result


def _apply_edit(
    vocabulary: Vocabulary,
    table: np.ndarray,
    text: str,
    start: int,
    removed: int,
    inserted: str,
) -> tuple[str, np.ndarray]:
    """Return the edited text and its prefix table, re-splitting only the words affected by the edit."""
    head, tail = text[:start], text[start + removed :]
    left_boundary = regex.search(r"(?r)\S\s", head)
    right_boundary = regex.search(r"\S\s", tail)
    left = head[left_boundary.start() + 1 :] if left_boundary else head
    right = tail[: right_boundary.start() + 1] if right_boundary else tail
    region_start = len(head.encode()) - len(left.encode())
    old_tables, offset = {}, region_start
    for piece in _split(left + text[start : start + removed] + right):
        end = offset + len(piece.encode())
        old_tables[offset] = table[
            offset : min(end, region_start + len(left.encode()))
        ].tolist()
        offset = end
    entries = []
    for piece in map(str.encode, _split(left + inserted + right)):
        reusable_prefix = old_tables.get(region_start + len(entries), [])[: len(piece)]
        entries += _extend_prefix_table(
            vocabulary, reusable_prefix, piece[len(reusable_prefix) :]
        )
    return head + inserted + tail, np.concatenate(
        [table[:region_start], np.array(entries, np.int32), table[offset:]]
    )


def _token_ends(table: list[int], lengths: list[int]) -> list[int]:
    ends, position = [], len(table) - 1
    while position >= 0:
        ends.append(position)
        position -= lengths[table[position]]
    return ends[::-1]
