import zlib
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from logloom.llm.packing import PackingConfig, assemble_sequences, choose_cuts, pack
from logloom.llm.queries import packed_pieces
from logloom.llm.vocabulary import Vocabulary, tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
)

MODEL_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tokenizer_json(tokenizer_file(MODEL_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(MODEL_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def sort_by_stream_position(pieces_df, sequence_length):
    rows = pieces_df.orderBy("sequence_id", "offset").collect()
    for _, sequence in groupby(rows, lambda row: row.sequence_id):
        token_count = 0
        for piece in sequence:
            assert piece.offset == token_count and piece.length > 0
            token_count += piece.length
        assert token_count <= sequence_length
    return rows


@pytest.mark.parametrize("seed", range(40))
def test_cut_cost_matches_exhaustive_search(seed):
    rng = Random(seed)
    sequence_length = rng.randint(1, 25)
    truncation_penalty = rng.randint(4, 30)
    total_tokens = rng.randint(1, 200)
    penalties = {
        position: rng.choice([0, 4])
        for position in range(1, total_tokens)
        if rng.random() < seed / 150
    } | {total_tokens: 0}

    def compute_cost(start, stop):
        return (
            sequence_length - (stop - start) + penalties.get(stop, truncation_penalty)
        )

    min_costs = [0]
    for stop in range(1, total_tokens + 1):
        min_costs.append(
            min(
                min_costs[start] + compute_cost(start, stop)
                for start in range(max(0, stop - sequence_length), stop)
            )
        )
    windows = list(
        pairwise(
            [0, *choose_cuts(penalties.items(), sequence_length, truncation_penalty)]
        )
    )
    assert windows[-1][1] == total_tokens and all(
        0 < stop - start <= sequence_length for start, stop in windows
    )
    assert sum(compute_cost(*window) for window in windows) == min_costs[total_tokens]


def test_prefers_small_padding_over_sentence_truncation(spark, vocabulary):
    docs_df = create_documents_df(
        spark, [(1, "One two three. Four five six seven."), (2, "Yes")]
    )
    pieces_df = pack(docs_df, vocabulary, PackingConfig(sequence_length=7))
    assert_same_rows(
        pieces_df.drop("ids"),
        [(1, 0, 4, 10, 0, 0), (1, 4, 6, 10, 1, 0), (2, 0, 2, 2, 2, 0)],
    )
    sequences_df = assemble_sequences(pieces_df, sequence_length=7).selectExpr(
        "tokens", "length(ids) div 4"
    )
    assert_same_rows(sequences_df, [(4, 4), (6, 7), (2, 2)])


def test_preserves_token_ids_and_order_regardless_of_partitioning(
    spark, vocabulary, expected_ids
):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(1, 60_000)),
    ]
    rows += [
        (10**12 * seed, f"{generate_text(seed, seed % 40)}.") for seed in range(1, 400)
    ]
    config = PackingConfig(sequence_length=64)
    pieces_df = pack(
        create_documents_df(spark, rows), vocabulary, config, block_bytes=4000
    )
    sorted_pieces = sort_by_stream_position(pieces_df, 64)
    assert len({row.sequence_id >> 32 for row in sorted_pieces}) > 3
    expected_bytes = b"".join(expected_ids(text).tobytes() for _, text in rows)
    assert b"".join(row.ids for row in sorted_pieces) == expected_bytes
    sequences = assemble_sequences(pieces_df, 64).orderBy("sequence_id").collect()
    assert b"".join(row.ids[: 4 * row.tokens] for row in sequences) == expected_bytes
    assert [
        (row.doc_id, row.doc_tokens) for row in sorted_pieces if row.start == 0
    ] == [(doc_id, len(expected_ids(text))) for doc_id, text in rows]
    assert_same_rows(
        pack(
            create_documents_df(spark, rows[::-1]).repartition(3),
            vocabulary,
            config,
            block_bytes=4000,
        ),
        pieces_df,
    )
    assert pack(create_documents_df(spark, []), vocabulary).isEmpty()


def test_packs_sample_corpus_losslessly_with_low_padding(
    spark, medium_data, expected_ids
):
    token_ids_by_doc = {
        row["doc_id"]: expected_ids(row["text"])
        for row in read_table_rows(medium_data, "documents")
    }
    sorted_pieces = sort_by_stream_position(packed_pieces(spark, medium_data), 1024)
    packed_counts = dict.fromkeys(token_ids_by_doc, 0)
    for piece in sorted_pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert sum(packed_counts.values()) >= 0.98 * 1024 * len(
        {piece.sequence_id for piece in sorted_pieces}
    )
