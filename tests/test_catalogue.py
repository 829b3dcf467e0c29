from collections import Counter, defaultdict
from functools import partial
from pathlib import Path
from random import Random

import pytest

from logloom.operators.mining.catalogue import (
    extend_catalogue,
    assign_final_templates,
    mine_templates,
    update_catalogue,
)
from logloom.operators.mining.evaluation import evaluate_against_known_templates
from logloom.queries import lines as line_queries
from logloom.queries import mining
from logloom.settings import Settings
from logloom.sources.tables import read_table
from tests.awkward_tables import read_table_rows
from tests.brute_force import (
    WILDCARD,
    assert_templates_dissimilar,
    assert_mining_invariants,
    covers,
    fill_template,
    head,
    split,
    tokenize,
)
from tests.comparing import assert_same_rows

LINES_SCHEMA = "line_id bigint, file_path string, raw string"


def create_lines_df(spark, texts, first_id=0):
    return spark.createDataFrame(
        [(first_id + i, "f", text) for i, text in enumerate(texts)], LINES_SCHEMA
    )


def read_sorted_lines(data_dir):
    return sorted(
        read_table_rows(data_dir, "raw_lines"),
        key=lambda row: (row["file_path"], row["line_id"]),
    )


def generate_single_bucket_lines(seed, num_lines, num_tokens, vocab_size):
    """Generate mostly dissimilar lines in one bucket, plus duplicates that make up a third of the result."""
    rng = Random(seed)
    vocabulary = [f"w{i}x" for i in range(vocab_size)]
    lines = [
        " ".join(["go", *rng.choices(vocabulary, k=num_tokens - 1)])
        for _ in range(num_lines)
    ]
    return lines + lines[:1] * (num_lines // 2)


def assert_update_invariants(saved: dict, texts: list[str], updated_rows: list) -> None:
    assert len({row.cluster_id for row in updated_rows}) == len(updated_rows)
    assert {
        row.cluster_id: (row.old_template, row.line_count - row.added)
        for row in updated_rows
        if row.cluster_id in saved
    } == saved
    lines_by_bucket = defaultdict(list)
    rows_by_bucket = defaultdict(list)
    for tokens in map(tokenize, texts):
        lines_by_bucket[len(tokens), head(tokens)].append(tokens)
    for row in updated_rows:
        rows_by_bucket[len(split(row.template)), head(split(row.template))].append(row)
    for bucket in lines_by_bucket.keys() | rows_by_bucket.keys():
        rows, templates = rows_by_bucket[bucket], [
            split(row.template) for row in rows_by_bucket[bucket]
        ]
        assert sum(row.added for row in rows) == len(lines_by_bucket[bucket])
        assert all(
            any(covers(template, tokens) for template in templates)
            for tokens in set(lines_by_bucket[bucket])
        )
        assert_templates_dissimilar(
            templates,
            exempt={i for i, row in enumerate(rows) if row.cluster_id in saved},
        )
        for row, template in zip(rows, templates):
            assert (row.old_template is None) == (row.cluster_id not in saved)
            assert row.added <= sum(
                covers(template, tokens) for tokens in lines_by_bucket[bucket]
            )
            if row.template != row.old_template:
                assert row.added and (
                    5 * template.count(WILDCARD) <= 3 * len(template)
                    or template in lines_by_bucket[bucket]
                )
                assert row.old_template is None or covers(
                    template, split(row.old_template)
                )


def test_mines_expected_templates_with_blank_and_null_lines(spark):
    texts = [
        "job alpha done on east",
        "job beta done on west",
        "job queue is now full",
        "job queue was just purged",
    ]
    expected = [
        ("job <:*:> done on <:*:>", 3),
        ("job queue <:*:> <:*:> <:*:>", 2),
        ("", 2),
        (None, 1),
    ]
    assert_same_rows(
        mine_templates(create_lines_df(spark, [*texts, texts[0], "", "__", None])),
        expected,
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_labels_satisfy_invariants_and_match_catalogue(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = read_sorted_lines(data_dir)
    labelled_rows = mining.label_lines_final(spark, data_dir).collect()
    template_by_line_id = dict(labelled_rows)
    assert len(labelled_rows) == len(rows)
    assert_mining_invariants(
        [(row["raw"], template_by_line_id[row["line_id"]]) for row in rows]
    )
    assert_same_rows(
        mining.mine_templates(spark, data_dir),
        Counter(template_by_line_id.values()).items(),
    )


@pytest.mark.parametrize(
    ("texts", "bytes_per_group"),
    [
        (generate_single_bucket_lines(1, 600, 6, 3), 4000),
        (generate_single_bucket_lines(2, 400, 7, 40), 4000),
        (generate_single_bucket_lines(3, 60, 24, 4), 8000),
    ],
    ids=["shards suffice", "short one-off lines", "long one-off lines"],
)
def test_oversized_bucket_satisfies_invariants(
    spark, many_partitions, texts, bytes_per_group
):
    texts = [*texts, "another bucket", "another pail"]
    labelled_rows = (
        assign_final_templates(
            create_lines_df(spark, texts), bytes_per_group=bytes_per_group
        )
        .orderBy("line_id")
        .collect()
    )
    assert [row.raw for row in labelled_rows] == texts
    assert_mining_invariants([(row.raw, row.template) for row in labelled_rows])
    for larger_limit in (3 * bytes_per_group, 10**9):
        templates_df = mine_templates(
            create_lines_df(spark, texts[::-1]).repartition(5),
            bytes_per_group=larger_limit,
        )
        assert_same_rows(
            templates_df, Counter(row.template for row in labelled_rows).items()
        )


@pytest.mark.parametrize(
    ("similarity", "bytes_per_group"),
    [("position", 160_000), ("position", 40_000), ("jaccard", 160_000)],
)
def test_templates_do_not_depend_on_task_size(
    spark, medium_data, similarity, bytes_per_group
):
    mine = partial(
        mine_templates, read_table(spark, medium_data, "raw_lines"), example="line_id"
    )
    settings = Settings(similarity=similarity)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert_same_rows(
        mine(settings=settings, bytes_per_group=bytes_per_group),
        mine(settings=settings),
    )
    assert not list(checkpoint_dir.glob("step*"))


def test_head_tokens_beyond_max_heads_share_a_bucket(spark):
    texts = [f"{name} signed out now" for name in ("zed", "yan", "abe", "bob")]
    expected = [
        ("zed signed out now", 1),
        ("yan signed out now", 1),
        ("<:*:> signed out now", 2),
    ]
    assert_same_rows(
        mine_templates(create_lines_df(spark, texts), settings=Settings(max_heads=3)),
        expected,
    )


def test_jaccard_similarity_ignores_token_order(spark):
    lines_df = create_lines_df(spark, ["go a b c d", "go d c a b"])
    assert mine_templates(lines_df).count() == 2
    assert_same_rows(
        mine_templates(lines_df, settings=Settings(similarity="jaccard")),
        [("go" + " <:*:>" * 4, 2)],
    )


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_mines_templates_per_service_and_level(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events_df = line_queries.parse_events(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/raw_lines.parquet"), "line_id"
    )
    groups = defaultdict(list)
    line_ids_by_cluster = defaultdict(list)
    for row in (
        assign_final_templates(events_df, "message", by=["service", "level"])
        .orderBy("file_path", "line_id")
        .collect()
    ):
        groups[row.service, row.level].append((row.message, row.template))
        line_ids_by_cluster[row.service, row.level, row.template].append(row.line_id)
    for labelled_messages in groups.values():
        assert_mining_invariants(labelled_messages)
    expected = [
        (*cluster, len(ids), min(ids)) for cluster, ids in line_ids_by_cluster.items()
    ]
    assert_same_rows(mining.mine_messages_by_service(spark, data_dir), expected)


def test_evaluation_distinguishes_recovered_split_and_merged_templates(spark):
    messages = {
        "whole": ["up a b", "up a c"],
        "split": ["one", "one", "two x"],
        "m1": ["disk is full"] * 3,
        "m2": ["disk is ok"],
    }
    rows = [(key, text) for key, texts in messages.items() for text in texts] + [
        (None, "one"),
        ("whole", None),
    ]
    expected = [
        ("whole", 2, 1, "up a <:*:>", 1.0, 1.0),
        ("split", 3, 2, "one", 2 / 3, 1.0),
        ("m1", 3, 1, "disk is <:*:>", 1.0, 0.75),
        ("m2", 1, 1, "disk is <:*:>", 1.0, 0.25),
    ]
    assert_same_rows(
        evaluate_against_known_templates(
            spark.createDataFrame(rows, "template_id string, message string")
        ),
        expected,
    )


def test_most_known_templates_are_recovered_from_their_messages(spark, medium_data):
    rows = mining.mining_agreement(spark, medium_data).collect()
    assert sum(row.completeness == row.purity == 1 for row in rows) > len(rows) / 2


def test_most_frequent_messages_are_sorted_by_descending_count(spark, small_data):
    top_counts = [
        row["count"]
        for row in mining.most_frequent_messages(spark, small_data).collect()
    ]
    all_counts = [
        row["count"]
        for row in mining.most_frequent_messages(
            spark, small_data, limit=10**6
        ).collect()
    ]
    assert top_counts == sorted(all_counts, reverse=True)[:20]
    assert sum(all_counts) == len(read_table_rows(small_data, "raw_lines"))


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_catalogue_update_satisfies_invariants(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    saved = {
        row["cluster_id"]: (row["template"], row["line_count"])
        for row in read_table_rows(data_dir, "template_snapshot")
    }
    assert_update_invariants(
        saved,
        [row["raw"] for row in read_sorted_lines(data_dir)],
        mining.update_catalogue(spark, data_dir).collect(),
    )


def test_catalogue_update_handles_oversized_bucket_of_saved_templates(
    spark, many_partitions
):
    saved = {
        cluster_id: (text, 1)
        for cluster_id, text in enumerate(generate_single_bucket_lines(4, 150, 7, 30))
    }
    texts = generate_single_bucket_lines(5, 150, 7, 30)
    saved_df = spark.createDataFrame(
        [(key, *values) for key, values in saved.items()],
        "cluster_id bigint, template string, line_count bigint",
    )
    updated_rows = update_catalogue(
        saved_df, create_lines_df(spark, texts), bytes_per_group=4000
    ).collect()
    assert_update_invariants(saved, texts, updated_rows)
    assert_same_rows(
        update_catalogue(saved_df, create_lines_df(spark, texts)), updated_rows
    )


def test_extend_catalogue_preserves_head_tokens_and_reports_generalized_templates(
    spark,
):
    settings = Settings(max_heads=2)
    first = extend_catalogue(
        None,
        create_lines_df(spark, ["zed left at noon", "abe left at noon"], first_id=10),
        settings=settings,
    )
    second = extend_catalogue(
        first.catalogue,
        create_lines_df(spark, ["bob left at noon", "zed left at noon"]),
        settings=settings,
    )
    assert_same_rows(
        second.catalogue.select("template", "line_count"),
        [("zed left at noon", 2), ("<:*:> left at noon", 2)],
    )
    assert_same_rows(second.changes, [("abe left at noon", "<:*:> left at noon")])
    assert_same_rows(
        second.labelled.select("line_id", "template"),
        [(0, "<:*:> left at noon"), (1, "zed left at noon")],
    )
    assert_same_rows(
        second.counts, [("<:*:> left at noon", 1), ("zed left at noon", 1)]
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_structured_rows_satisfy_invariants_and_round_trip_messages(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    processed_df = mining.processed_rows_job(spark, data_dir)
    event_cols = ["line_id", "ts", "service", "level", "message"]
    assert_same_rows(
        processed_df.select(*event_cols),
        line_queries.parse_events(spark, data_dir).select(*event_cols),
    )
    rows_by_id = {row["line_id"]: row for row in processed_df.toArrow().to_pylist()}
    assert_mining_invariants(
        [
            (
                rows_by_id[line["line_id"]]["message"],
                rows_by_id[line["line_id"]]["template_text"],
            )
            for line in read_sorted_lines(data_dir)
        ]
    )
    for row in rows_by_id.values():
        assert split(fill_template(row["template_text"], row["parameters"])) == split(
            row["message"]
        )
        assert [row["year"], row["month"], row["day"]] == (
            f"{row['ts']:%Y %m %d}".split() if row["ts"] else [None] * 3
        )
    id_text_pairs = {
        (row["template_id"], row["template_text"]) for row in rows_by_id.values()
    }
    assert (
        len(id_text_pairs)
        == len(dict(id_text_pairs))
        == len({text for _, text in id_text_pairs})
    )
