import pytest
from pyspark.sql import functions as F

from logloom.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from logloom.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_corpus_sql,
)

LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + i, "hot" if i % 3 else f"text {i % 50}") for i in range(900)),
    *[(-1, LONG_TEXT), (-2, LONG_TEXT), (-3, f"{LONG_TEXT} "), (-4, "Hot")],
    *[
        (None, "hot"),
        (None, "only null"),
        (2000, "repeated"),
        (2000, "repeated"),
        (2000, "same id"),
    ],
]


def get_duplicate_ids(text):
    return [doc_id for doc_id, doc_text in ROWS if (doc_text or "") == (text or "")]


def get_retained_id(text):
    return max(
        (doc_id for doc_id in get_duplicate_ids(text) if doc_id is not None),
        default=None,
    )


@pytest.mark.parametrize("salts", [1, 3, 1024])
@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: F.substring(text, 1, 1)],
    ids=["sha256", "colliding"],
)
def test_groups_by_full_text_despite_hash_collisions(
    spark, many_partitions, salts, digest
):
    result_df = find_exact_duplicates(
        create_documents_df(spark, ROWS).repartition(7), salts=salts, digest=digest
    )
    expected = [
        (
            doc_id,
            get_retained_id(text),
            len(get_duplicate_ids(text)),
            doc_id == get_retained_id(text),
        )
        for doc_id, text in ROWS
    ]
    assert_same_rows(result_df.drop("digest"), expected)


def test_deduplication_keeps_one_full_row_per_text(spark):
    retained_rows = {
        (doc_id, text) for doc_id, text in ROWS if doc_id == get_retained_id(text)
    }
    assert_same_rows(
        drop_exact_duplicates(create_documents_df(spark, ROWS)),
        create_documents_df(spark, retained_rows),
    )
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_input_is_scanned_once(spark):
    documents_df = create_documents_df(spark, ROWS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        len(
            find_exact_duplicates(
                documents_df.mapInArrow(count_rows, documents_df.schema)
            ).collect()
        )
        == rows_read.value
        == len(ROWS)
    )


def test_sample_corpus_groups_match_reference_sql(spark, medium_data):
    assert_same_rows(
        exact_duplicate_groups(spark, medium_data),
        run_corpus_sql(EXACT_DUPLICATE_GROUPS_SQL, medium_data),
    )
