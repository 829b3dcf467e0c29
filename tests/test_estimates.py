"""Tests that compare sketches and samples with exact results."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC

import pytest
from pyspark.sql import functions as F

from logloom.operators.parameter_values import find_heavy_hitters
from logloom.operators.trends import sample_per_template
from logloom.queries import parameters, statistics
from tests.awkward_tables import read_table_rows
from tests.brute_force import parse_event
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_values_by_day_and_service(data_dir, field, allowed_types):
    groups = defaultdict(list)
    for event in (
        parse_event(row["raw"]) for row in read_table_rows(data_dir, "raw_lines")
    ):
        if event.get("ts") and type(event.get(field)) in allowed_types:
            groups[event["ts"].astimezone(UTC).date(), event["service"]].append(
                event[field]
            )
    return groups


def test_finds_all_heavy_hitters_within_error_bounds(spark, data_dir):
    values = (
        value
        for row in read_table_rows(data_dir, "past_rows")
        for value in row["parameters"] or []
    )
    exact_counts = Counter(
        value
        for value in values
        if value is not None and not re.fullmatch("[-+]?[0-9]+", value)
    )
    estimates = dict(parameters.approx_heavy_parameters(spark, data_dir).collect())
    total = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert (
            exact_counts[value] >= 0.004 * total
            and abs(estimate - exact_counts[value]) <= 0.001 * total
        )


def test_finds_heavy_hitter_in_long_tailed_distribution(spark):
    value_col = F.when(F.col("id") % 200 == 0, "heavy").otherwise(
        F.concat(F.lit("v"), "id")
    )
    df = spark.range(0, 1_000_000, 1, 2).select(F.array(value_col).alias("parameters"))
    assert_same_rows(find_heavy_hitters(df), [("heavy", 5000)])


def test_samples_have_expected_size_weight_and_distribution(spark, data_dir):
    rows = [
        (row["template_id"], row["ts"], row["service"], row["message"])
        for row in read_table_rows(data_dir, "past_rows")
    ]
    group_sizes = Counter(row[0] for row in rows)
    sample = collect_sorted_rows(statistics.sample_rows_per_template(spark, data_dir))
    assert Counter(row[0] for row in sample) == {
        key: min(size, 10) for key, size in group_sizes.items()
    }
    assert Counter(row[:4] for row in sample) <= Counter(rows)
    assert all(
        row[4] == group_sizes[row[0]] / min(group_sizes[row[0]], 10) for row in sample
    )

    expected = Counter()
    observed = Counter(
        row[1] and row[1].date() for row in sample if group_sizes[row[0]] > 10
    )
    for template_id, ts, *_ in rows:
        expected[ts and ts.date()] += (
            10 / group_sizes[template_id] if group_sizes[template_id] > 10 else 0
        )
    assert all(
        abs(observed[day] - expected[day]) <= 2 * math.sqrt(observed.total())
        for day in expected
    )


def test_sampling_treats_duplicates_as_separate_rows_and_ignores_row_order(spark):
    index_in_group = F.col("id") % 40
    df = spark.range(40_000).select(
        F.floor(F.col("id") / 40).alias("template_id"),
        F.when(index_in_group >= 30, index_in_group).alias("message"),
    )
    sample_df = sample_per_template(df)
    duplicate_counts = [
        row["count"]
        for row in sample_df.filter(F.col("message").isNull())
        .groupBy("template_id")
        .count()
        .collect()
    ]
    mean = sum(duplicate_counts) / 1000
    # Expect the hypergeometric mean and variance for sampling 10 of 40 rows, 30 of which are duplicates.
    assert mean == pytest.approx(7.5, abs=0.15)
    assert sum(
        (count - mean) ** 2 for count in duplicate_counts
    ) / 1000 == pytest.approx(10 * 0.75 * 0.25 * 30 / 39, abs=0.25)
    assert_same_rows(
        sample_per_template(df.orderBy(F.desc("id")).repartition(3)), sample_df
    )
    assert collect_sorted_rows(sample_per_template(df, seed=2)) != collect_sorted_rows(
        sample_df
    )
