"""Tests for matching against a catalogue that is too large to broadcast. All log lines are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from logloom.operators.core.joins import sized_for_join
from logloom.operators.mining import catalogue, matching
from logloom.operators.mining.parameters import with_parameters
from tests.comparing import assert_same_rows, rows_shuffled

FILLER = " ".join(["word"] * 60)


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        matching,
        "TemplateMatcher",
        partial(matching.TemplateMatcher, broadcast_bytes=0),
    )
    monkeypatch.setattr(
        matching, "sized_for_join", partial(sized_for_join, max_bytes=0)
    )


@pytest.fixture
def lines(spark):
    raw_col = F.format_string(
        f"job u%d %s {FILLER}",
        "id",
        F.when(F.col("id") % 2 == 0, "done").otherwise("lost"),
    )
    return spark.range(400).select(F.col("id").alias("line_id"), raw_col.alias("raw"))


@pytest.fixture
def saved(spark):
    rows = [
        (1, f"job <:*:> done {FILLER}", 5),
        (2, f"job u4 done {FILLER}", 1),
        (3, "other <:*:>", 7),
    ]
    return spark.createDataFrame(
        rows, "cluster_id bigint, template string, line_count bigint"
    )


def test_catalogue_update_shuffles_lines_not_tokens(spark, saved, lines):
    with rows_shuffled(spark) as shuffle_counts:
        updated_df = catalogue.update_catalogue(saved, lines.filter("line_id % 2 = 0"))
        assert_same_rows(
            updated_df.select("cluster_id", "added", "line_count"),
            [(1, 199, 204), (2, 1, 2), (3, 0, 7)],
        )
    assert 200 <= max(shuffle_counts) < 2 * 200


def test_extracts_parameters_without_shuffling_tokens(spark, saved, lines):
    expected = [
        (line_id, [] if line_id == 4 else [f"u{line_id}"])
        for line_id in range(0, 400, 2)
    ]
    with rows_shuffled(spark) as shuffle_counts:
        matched_df = catalogue.label_known(lines, saved).dropna(subset="cluster_id")
        assert_same_rows(
            with_parameters(matched_df).select("line_id", "parameters"), expected
        )
    assert 200 <= max(shuffle_counts) < 2 * 400


def test_labels_duplicate_and_unmatched_lines_without_shuffling_tokens(
    spark, saved, lines
):
    expected = [
        (line_id, None if line_id % 2 else 1 + (line_id == 4)) for line_id in range(400)
    ]
    with rows_shuffled(spark) as shuffle_counts:
        labelled_df = catalogue.label_known(lines.union(lines), saved, keep=["line_id"])
        assert_same_rows(labelled_df.drop("template"), 2 * expected)
    assert 400 <= max(shuffle_counts) < 2 * 800
