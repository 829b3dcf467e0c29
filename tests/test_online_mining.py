from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from logloom.operators.mining.online import OnlineMiner, label_online, sweep_settings
from logloom.queries import mining
from logloom.settings import Settings
from logloom.sources.tables import read_table
from tests.awkward_tables import read_table_rows
from tests.brute_force import (
    WILDCARD,
    SequentialMiner,
    head,
    mine_each_file,
    split,
    tokenize,
)
from tests.comparing import assert_same_rows

WORKED_EXAMPLE = [
    ("job alpha done on east", "job alpha done on east"),
    ("job beta done on east", "job <:*:> done on east"),
    ("job beta done on west", "job <:*:> done on <:*:>"),
    ("job queue is now full", "job queue is now full"),
    ("job queue was just purged", "job queue <:*:> <:*:> <:*:>"),
    (" _ ", ""),
    (None, None),
    ("job alpha done on east", "job <:*:> done on <:*:>"),
]


def test_assigns_point_in_time_templates_independently_per_file(spark):
    rows = [
        (line_id, file_path, line)
        for line_id, (line, _) in enumerate(WORKED_EXAMPLE)
        for file_path in ("a", None)
    ]
    lines_df = spark.createDataFrame(
        rows[::-1], "line_id bigint, file_path string, raw string"
    )
    assert_same_rows(
        label_online(lines_df), [(*row, WORKED_EXAMPLE[row[0]][1]) for row in rows]
    )


@hypothesis_settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    words=st.sampled_from([3, 6, 20]),
    percent=st.sampled_from([20, 40, 60, 100]),
    max_templates=st.sampled_from([1, 5, 40, 1024]),
    max_heads=st.sampled_from([1, 3, 100]),
    jaccard=st.booleans(),
)
def test_miner_matches_reference_across_save_and_restore(
    seed, words, percent, max_templates, max_heads, jaccard
):
    rng = Random(seed)
    vocabulary = [*"abcdefghijklmnopqrst"[:words], "v1", WILDCARD]
    similarity = "jaccard" if jaccard else "position"
    settings = Settings(
        similarity=similarity,
        threshold=percent / 100,
        max_templates=max_templates,
        max_heads=max_heads,
    )
    miner = OnlineMiner(settings)
    reference = SequentialMiner(
        Fraction(percent, 100), max_templates, max_heads, jaccard
    )
    lines = [
        " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 5, 5, 5, 6])))
        for _ in range(120)
    ]
    for line in rng.choices(lines, k=250):
        if rng.random() < 0.02:
            miner = OnlineMiner(settings, miner.save())
        assert miner.add(line, head(tokenize(line))) == reference.add(line)
    assert (miner.started, miner.forgotten) == (
        reference.started,
        reference.started - len(reference.templates),
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_labels_match_sequential_mining(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected, _ = mine_each_file(read_table_rows(data_dir, "raw_lines"))
    assert_same_rows(mining.label_lines_online(spark, data_dir), expected.items())


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_jaccard_counts_match_sequential_mining(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = read_table_rows(data_dir, "raw_lines")
    templates, _ = mine_each_file(rows, jaccard=True)
    paths_by_template = defaultdict(list)
    for row in rows:
        paths_by_template[templates[row["line_id"]]].append(row["file_path"])
    expected = [
        (template, len(paths), len(set(paths)))
        for template, paths in paths_by_template.items()
    ]
    assert_same_rows(mining.mine_templates_jaccard(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
def test_sweep_matches_six_sequential_runs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for percent in (40, 60, 80):
        for max_templates in (64, 1024):
            templates, miners = mine_each_file(
                read_table_rows(data_dir, "raw_lines"),
                threshold=Fraction(percent, 100),
                max_templates=max_templates,
            )
            token_counts = Counter(
                token for template in templates.values() for token in split(template)
            )
            num_created = sum(miner.started for miner in miners)
            num_retained = sum(len(miner.templates) for miner in miners)
            wildcard_ratio = (
                token_counts[WILDCARD] / token_counts.total() if token_counts else None
            )
            expected.append(
                (
                    percent,
                    max_templates,
                    num_created,
                    num_created - num_retained,
                    len(set(templates.values())),
                    wildcard_ratio,
                )
            )
    assert_same_rows(mining.miner_settings_sweep(spark, data_dir), expected)
    lines_df = read_table(spark, data_dir, "raw_lines")
    assert_same_rows(
        sweep_settings(lines_df, (40, 60, 80), (64, 1024), hot_rows=100), expected
    )
