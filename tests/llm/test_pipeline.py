import pytest

import corpus_pipeline
from tests.llm.corpus import (
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)

FIRST = generate_text(1, 300, "abcdefgh")
SECOND = generate_text(2, 300, "ijklmnop")
ROWS = [
    (1, None, "aa"),
    (2, "", "aa"),
    (3, "404 !", None),
    (4, FIRST, "aa"),
    (5, FIRST, None),
    (6, replace_random_words(FIRST, 1, 1), "aa"),
    (7, SECOND, "bb"),
    (7, SECOND, "bb"),
    (8, generate_text(3, 50_000, "ijklmnop"), "bb"),
    (None, generate_text(4, 20, "abcdefgh"), "aa"),
]


def create_corpus_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )


def test_each_stage_filters_expected_documents(spark, tmp_path):
    docs_df, retained_ids_by_stage = create_corpus_df(spark, ROWS), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        retained_ids_by_stage.append(
            [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
        )
    assert retained_ids_by_stage == [
        [None, 4, 5, 6, 7, 7, 8],
        [None, 5, 6, 7, 8],
        [None, 5, 7, 8],
    ]


@pytest.mark.parametrize(
    ("rows", "packed"), [(ROWS, {None, 5, 7, 8}), (ROWS[:3], set()), ([], set())]
)
def test_packs_all_tokens_of_retained_documents(spark, tmp_path, rows, packed):
    create_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert token_counts.keys() == packed and sum(
        len(piece.ids) for piece in pieces
    ) == 4 * sum(token_counts.values())
