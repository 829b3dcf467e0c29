import math
import re
from fractions import Fraction
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from logloom.operators.core.components import connected_components
from logloom.operators.core.groups import map_sorted_groups
from logloom.operators.core.joins import null_safe_join, sized_for_join, salted_join
from logloom.operators.core.ordering import (
    exact_quantiles,
    with_preceding_aggregates,
    number_rows,
)
from logloom.session import Scratch
from tests.comparing import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("hot_rows", [1, 40, 10**6])
def test_preceding_aggregates_match_reference_for_any_hot_key_threshold(
    spark, hot_rows
):
    rng = Random(1)
    keys = ["hot"] * 300 + [None] * 200 + [f"k{i % 20}" for i in range(60)]
    rows = [
        (key, i, rng.choice([None, 1, 5]), rng.choice([None] * 70 + ["x", "y"]))
        for i, key in enumerate(keys)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), lambda row: row[0]
    ):
        total, latest = 0, None
        for row in group:
            expected.append((*row, total, latest))
            total = total + (row[2] or 0)
            latest = row[3] or latest

    df = spark.createDataFrame(rows, "key string, turn int, amount int, note string")
    result_df = with_preceding_aggregates(
        df,
        ["key"],
        [-F.col("turn")],
        {"total": F.col("amount")},
        {"latest": F.col("note")},
        hot_rows,
    )
    assert_same_rows(result_df, expected)


def test_row_numbering_is_consecutive_and_avoids_single_partition(spark):
    numbered_df = number_rows(spark.range(1000), [-F.col("id")])
    assert_same_rows(numbered_df, [(i, 1000 - i) for i in range(1000)])
    assert "SinglePartition" not in get_physical_plan(numbered_df)


@pytest.mark.parametrize("hot_rows", [1, 10**6])
def test_exact_quantiles(spark, hot_rows):
    rng = Random(2)
    groups = {
        key: sorted(rng.randrange(60) for _ in range(size))
        for key, size in {"a": 1, "b": 4, None: 501}.items()
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value int",
    )
    counts_df = df.groupBy("key", "value").agg(F.count("*").alias("occurrences"))
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (
            key,
            len(values),
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(counts_df, ["key"], "value", quantiles, hot_rows), expected
    )


@pytest.mark.parametrize("edges_per_task", [3, 10**6])
def test_connected_components_of_long_chain_star_and_pair(spark, edges_per_task):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(5000, 5001), (5001, 5000)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(summary_df, [(0, 200, 201), (1000, 1099, 100), (5000, 5001, 2)])


def test_size_estimates_stay_bounded_across_iterative_joins(spark, capsys):
    df = spark.range(3)
    with Scratch(spark) as scratch:
        for _ in range(6):
            df = scratch.store(df.join(df, "id"))
        df.explain("cost")
    assert re.search(r"sizeInBytes=[0-9.]+ (B|KiB)", capsys.readouterr().out)


def test_group_can_span_multiple_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def concat_ids(rows):
        yield ("".join(str(row_id) for _, row_id in rows),)

    df = spark.range(60).select(F.nullif(F.col("id") % 3, F.lit(0)).alias("key"), "id")
    expected = [("".join(map(str, range(start, 60, 3))),) for start in range(3)]
    assert_same_rows(
        map_sorted_groups(df, ["key"], ["id"], concat_ids, "text string"), expected
    )


def test_skew_join_applies_when_other_side_is_aggregated(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 50 == 0, F.col("id"))
    )
    joined_df = null_safe_join(
        facts_df, facts_df.groupBy("key").count(), ["key"], "left"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_broadcasts_only_when_measured_size_is_within_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for max_bytes, expect_broadcast in ((10**6, True), (100, False)):
        right_df, row_count = sized_for_join(spark.range(100), max_bytes)
        assert row_count == 100
        assert (
            "Broadcast" in get_physical_plan(spark.range(10).join(right_df, "id"))
        ) == expect_broadcast


def test_salted_join_returns_each_pair_once(spark):
    left, right = (
        spark.range(12).select((F.col("id") % 2).alias("key"), F.col("id").alias(name))
        for name in "ab"
    )
    assert_same_rows(
        salted_join(left, right, "key", F.col("key") * 4 + 1, F.col("a")),
        left.join(right, "key"),
    )
