import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.operators.learning import classifiers
from logloom.operators.learning.hours import score_hours
from logloom.operators.learning.topics import cluster_topics
from logloom.plans import training
from logloom.queries import learning
from logloom.queries.summaries import latest_counts
from logloom.queries.verdicts import current_verdicts
from logloom.sources.tables import read_table
from tests.awkward_tables import read_table_rows
from tests.comparing import assert_same_rows

CLASSIFIERS = [learning.learn_template_severity, learning.learn_triage_labels]


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_holdout_accuracy_beats_majority_class_baseline(spark, large_data, query):
    holdout_rows = query(spark, large_data).filter(F.col("split") == "test").collect()
    correct_count = sum(row.label == row.predicted for row in holdout_rows)
    majority_count = max(Counter(row.label for row in holdout_rows).values())
    assert len(holdout_rows) >= 100
    assert (correct_count - majority_count) / len(holdout_rows) >= 0.15


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_every_edge_case_template_gets_a_split_and_a_prediction(
    spark, awkward_data, query
):
    rows = query(spark, awkward_data).collect()
    assert rows and len({row[0] for row in rows}) == len(rows)
    for key, split, label, predicted in rows:
        is_holdout = hashlib.sha256(key.encode()).hexdigest()[0] in "0123"
        assert split == (
            "unlabelled" if label is None else "test" if is_holdout else "train"
        )
        assert predicted is not None


def test_severity_model_ignores_test_labels_and_predicts_the_same_after_reload(
    spark, medium_data, tmp_path
):
    templates_df = latest_counts(spark, medium_data)
    verdicts_df = current_verdicts(spark, medium_data)
    predictions_df = training.train_severity(
        templates_df, verdicts_df, str(tmp_path / "a")
    )
    corrupted_labels_df = predictions_df.dropna().select(
        "template",
        F.when(F.col("split") == "test", "ERROR")
        .otherwise(F.col("label"))
        .alias("level"),
    )
    expected_df = predictions_df.select("template", "predicted")
    retrained_df = training.train_severity(
        templates_df, corrupted_labels_df.repartition(5), str(tmp_path / "b")
    )
    assert_same_rows(retrained_df.select("template", "predicted"), expected_df)
    assert_same_rows(
        training.predict_severity(
            predictions_df.select("template"), str(tmp_path / "a")
        ),
        expected_df,
    )


def test_triage_model_predicts_the_same_after_reload(spark, medium_data, tmp_path):
    rows_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("past_rows", "triage_labels")
    )
    predictions_df = training.train_triage(rows_df, labels_df, str(tmp_path / "model"))
    assert_same_rows(
        training.predict_triage(rows_df, str(tmp_path / "model")),
        predictions_df.select("template_id", "predicted"),
    )


def assert_topics_converged(rows, share, topic_count, least_used):
    word_sets = [
        frozenset(
            map(
                str.lower,
                re.findall("[A-Za-z]{3,}", re.sub(r"<:[A-Z*]+:>", " ", row.template)),
            )
        )
        for row in rows
    ]
    assert all(
        (row.topic is None) == (not words) for row, words in zip(rows, word_sets)
    )
    assignments = [(words, row.topic) for row, words in zip(rows, word_sets) if words]
    assert len(set(assignments)) == len(dict(assignments))

    word_index = {word: i for i, word in enumerate(frozenset().union(*word_sets))}
    vectors = np.zeros((len(assignments), len(word_index)))
    topics = np.array([topic for _, topic in assignments])
    for vector, (words, _) in zip(vectors, assignments):
        vector[[word_index[word] for word in words]] = len(words) ** -0.5
    used_topics, topic_indices = np.unique(topics, return_inverse=True)
    centroids = np.stack(
        [vectors[topics == topic].mean(axis=0) for topic in used_topics]
    )
    distances = (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
    assert (
        np.mean(
            distances[np.arange(len(topic_indices)), topic_indices]
            <= distances.min(axis=1) + 1e-9
        )
        >= share
    )
    assert set(used_topics) <= set(range(topic_count)) and len(used_topics) >= min(
        least_used, len(dict(assignments))
    )


@pytest.mark.parametrize("tables", ["large_data", "awkward_data"])
def test_templates_are_assigned_to_nearest_topic_centroid(spark, request, tables):
    rows = learning.cluster_template_topics(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert_topics_converged(rows, share=0.95, topic_count=16, least_used=12)


def test_topics_fully_converge_with_zero_tolerance(spark, small_data):
    rows = cluster_topics(
        latest_counts(spark, small_data), topics=4, unsettled=0
    ).collect()
    assert_topics_converged(rows, share=1, topic_count=4, least_used=4)


def test_topics_do_not_depend_on_partitioning(spark, small_data, configure):
    templates_df = latest_counts(spark, small_data)
    expected = cluster_topics(templates_df, topics=4).collect()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(cluster_topics(templates_df.repartition(5), topics=4), expected)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_hour_scores_match_dense_svd_reconstruction_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = [
        row
        for row in read_table_rows(data_dir, "past_rows")
        if row["ts"] and row["template_id"] is not None
    ]
    counts = Counter(
        (row["ts"].replace(minute=0, second=0, microsecond=0), row["template_id"])
        for row in rows
    )
    hours, template_ids = (sorted(set(values)) for values in zip(*counts))
    count_matrix = np.array(
        [[counts[hour, template_id] for template_id in template_ids] for hour in hours]
    )
    centred = np.log1p(count_matrix) - np.log1p(count_matrix).mean(axis=0)
    top_components = np.linalg.svd(centred, full_matrices=False)[2][:3]
    expected_scores = (
        (centred - centred @ top_components.T @ top_components) ** 2
    ).sum(axis=1)
    scores_df = score_hours(read_table(spark, data_dir, "past_rows"))
    assert_same_rows(
        scores_df,
        zip(hours, count_matrix.sum(axis=1).tolist(), expected_scores.tolist()),
    )


def test_single_hour_has_zero_anomaly_score(spark):
    df = spark.sql("SELECT 't' AS template_id, timestamp_seconds(5) AS ts")
    assert score_hours(df).first().score == pytest.approx(0)


def test_score_hours_raises_when_max_hours_is_exceeded(spark):
    df = spark.range(11).selectExpr(
        "'t' AS template_id", "timestamp_seconds(3600 * id) AS ts"
    )
    with pytest.raises(ValueError, match="11 hours"):
        score_hours(df, max_hours=10)


def test_rare_term_determines_prediction_despite_many_common_terms(spark):
    common_terms = [f"word{i}" for i in range(25_000)]
    rows = [(label, "train", common_terms) for label in ("INFO", "ERROR") * 3]
    rows += [("ERROR", "train", ["meltdown"]), ("INFO", "train", ["fine"])]
    model = classifiers.train(
        spark.createDataFrame(rows, "label string, split string, terms array<string>")
    )
    input_df = spark.createDataFrame(
        [(1, ["meltdown", "word1"]), (2, ["fine", "unseen"])],
        "id int, terms array<string>",
    )
    assert_same_rows(
        classifiers.predict(model, input_df, "INFO"), [(1, "ERROR"), (2, "INFO")]
    )
