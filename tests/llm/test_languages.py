import zlib

import pytest
from pyspark.sql import functions as F

from logloom.llm.languages import (
    MAX_LANGUAGES,
    filter_by_language_score,
    language_mixture,
    train_language_model,
)
from logloom.llm.queries import document_languages, read_corpus
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnöé", "dd": "абвгдежз"}


def labelled(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 500, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(8)
    ]
    return train_language_model(
        labelled(spark, [*rows, (None, "unlabelled"), ("aa", None), ("mute", "12 !")])
    )


def identify_languages(spark, model, texts):
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", language_mixture(F.col("text"), model).alias("found")
    )
    return [row.found for row in predictions_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    "words",
    [
        {"aa": 300},
        {"bb": 210, "aa": 90},
        {"dd": 250, "cc": 150, "aa": 100},
        {"cc": 150_000, "bb": 50_000},
    ],
)
def test_estimates_language_mixture_proportions(spark, model, words):
    text = " ".join(
        generate_text(99, count, ALPHABETS[lang])
        for lang, count in reversed(words.items())
    )
    [prediction] = identify_languages(spark, model, [text])
    assert [component.lang for component in prediction.mixture] == list(
        words
    ) and prediction.lang_pred == next(iter(words))
    expected_shares = [count / sum(words.values()) for count in words.values()]
    assert [component.share for component in prediction.mixture] == pytest.approx(
        expected_shares, abs=0.03
    )
    assert prediction.score == pytest.approx(expected_shares[0], abs=0.03)


def test_single_foreign_word_does_not_add_language_to_mixture(spark, model):
    [prediction] = identify_languages(
        spark, model, [generate_text(5, 400, ALPHABETS["aa"]) + " жезагв"]
    )
    assert prediction.mixture == [("aa", 1.0)]


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\u0301", "a", "a"]
    assert model.languages == tuple(ALPHABETS)
    for text, prediction in zip(
        texts, identify_languages(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang_pred in ALPHABETS and 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0.0, [])


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        labelled(spark, [("y", "same words"), ("x", "same words")])
    )
    assert identify_languages(spark, tied_model, ["same"])[0][:2] == ("x", 0.5)


def test_filter_keeps_full_rows_with_dominant_language(spark, model):
    multilingual_text = " ".join(
        generate_text(1, 50, alphabet) for alphabet in ALPHABETS.values()
    )
    monolingual_text = generate_text(2, 30, ALPHABETS["bb"])
    documents_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, "404"),
            (3, multilingual_text),
            (4, monolingual_text),
            (4, monolingual_text),
            (None, monolingual_text),
        ],
    )
    assert_same_rows(
        filter_by_language_score(documents_df, model),
        documents_df.filter(F.col("text") == monolingual_text),
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = train_language_model(labelled(spark, []))
    assert (
        identify_languages(spark, empty_model, ["words"]) == [("und", 0.0, [])]
        and identify_languages(spark, empty_model, []) == []
    )
    assert (
        filter_by_language_score(
            create_documents_df(spark, [(1, "words"), (2, "7"), (3, None)]), empty_model
        ).count()
        == 1
    )


def test_training_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_model(
            labelled(spark, [(str(i), "text") for i in range(MAX_LANGUAGES + 1)])
        )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, medium_data, tmp_path
):
    documents_df = read_corpus(spark, medium_data, "documents")
    predictions_df = document_languages(spark, medium_data)
    rows = predictions_df.join(documents_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(held_out_correct) / len(held_out_correct) >= 0.95

    corrupted_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "wrong"
    ).otherwise(F.col("lang"))
    documents_df.withColumn("lang", corrupted_label).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(document_languages(spark, str(tmp_path)), predictions_df)
