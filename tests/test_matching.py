from random import Random

import pytest
from pyspark.sql import functions as F

from logloom.functions.tokens import split_tokens
from logloom.operators.mining.matching import BROADCAST_CATALOGUE_BYTES, TemplateMatcher
from logloom.operators.mining.parameters import (
    extract_standard_parameters,
    extract_parameters_by_replay,
    with_parameters,
)
from logloom.operators.patterns import with_pattern
from logloom.queries import mining
from logloom.settings import MaskRule, Settings
from tests.awkward_tables import read_table_rows
from tests.brute_force import WILDCARD, covers, fill_template, split
from tests.comparing import assert_same_rows
from tests.test_masking import LINE_FRAGMENTS


@pytest.mark.parametrize(
    "broadcast_bytes", [0, BROADCAST_CATALOGUE_BYTES], ids=["by joins", "by broadcast"]
)
@pytest.mark.parametrize(
    ("prefer", "sign"), [("fewest_wildcards", 1), ("most_wildcards", -1)]
)
def test_matcher_agrees_with_brute_force(spark, broadcast_bytes, prefer, sign):
    rng = Random(3)

    def generate_text(tokens):
        return " ".join(rng.choices(tokens, k=rng.randint(1, 5)))

    catalogue = [
        (template_id, generate_text(["a", "b", "c", "", WILDCARD]))
        for template_id in range(120)
    ]
    catalogue.append((120, f"{WILDCARD} {WILDCARD}"))
    patterns = [generate_text(["a", "b", "c", "d", "", WILDCARD]) for _ in range(500)]
    expected = [(None, None, None)]
    for pattern in patterns:
        candidates = [
            entry
            for entry in catalogue
            if covers(entry[1].split(" "), pattern.split(" "))
        ]
        best_match = min(
            candidates,
            key=lambda entry: (sign * entry[1].count(WILDCARD), entry[0]),
            default=(None, None),
        )
        expected.append((pattern, *best_match))

    catalogue_df = spark.createDataFrame(
        [*catalogue, (-1, None)], "number bigint, template string"
    )
    matcher = TemplateMatcher(
        catalogue_df, [prefer, "number"], broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(
        matcher.match(
            spark.createDataFrame(
                [(pattern,) for pattern in [*patterns, None]], "pattern string"
            )
        ),
        expected,
    )


def test_parameters_preserve_original_text(spark):
    expected = [
        ("try_3 by u-42", "try <:NUM:> by <:*:>", ["3", "u-42"]),
        ("pool [-1/+20]", "pool [<:NUM:>/<:NUM:>]", ["-1", "+20"]),
        ('executed cmd "nap 5_s" ok', "executed cmd <:CMD:> ok", ['"nap 5_s"']),
        ("is 00aa11 22bb33 44cc55 (ok)", "is <:*:>", ["00aa11 22bb33 44cc55 (ok)"]),
        (
            "-10.0.0.1 aa:bb:cc:dd-5",
            "-<:IP:> <:ID:><:NUM:>",
            ["10.0.0.1", "aa:bb:cc:dd", "-5"],
        ),
        ("😀 <:NUM:>=7　<:*:>", "😀 <:NUM:>=<:NUM:> <:*:>", ["<:NUM:>", "7", "<:*:>"]),
        ("all constant", "all constant", []),
        ("", "", []),
        ("unknown", None, None),
    ]
    lines_df = spark.createDataFrame(
        [row[:2] for row in expected], "raw string, template string"
    )
    assert_same_rows(with_parameters(lines_df), expected)


def test_native_extraction_matches_replay_and_handles_most_typical_lines(
    spark, medium_data
):
    rng = Random(1)
    fragments = [
        *LINE_FRAGMENTS,
        "1.2.3.4",
        "0x1F",
        "aa:bb:cc:dd",
        "abcdef " * 3,
        "ABCD " * 4,
        "<:NUM:>",
        "<:*:>",
        "é😀",
    ]
    fuzzed_lines = [
        ("".join(rng.choices(fragments, k=rng.randint(0, 8))), False)
        for _ in range(30_000)
    ]
    lines = [
        (row["raw"], True) for row in read_table_rows(medium_data, "raw_lines")
    ] + fuzzed_lines
    patterns_df = with_pattern(
        spark.createDataFrame(lines, "raw string, ordinary boolean")
    )

    def maybe_replace_with_wildcard(token, index):
        return F.when(F.hash("raw", index) % 3 == 0, WILDCARD).otherwise(token)

    input_cols = F.col("raw"), F.array_join(
        F.transform(split_tokens(F.col("pattern")), maybe_replace_with_wildcard), " "
    )
    rows = patterns_df.select(
        "raw",
        "ordinary",
        extract_standard_parameters(*input_cols),
        extract_parameters_by_replay(*input_cols),
    ).collect()
    assert [row for row in rows if row[2] is not None and row[2] != row[3]] == []
    assert sum(row[2] is None for row in rows if row.ordinary) < 0.1 * sum(
        row.ordinary for row in rows
    )


def test_extracts_parameters_when_rule_matches_earlier_placeholder(spark):
    settings = Settings(rules=(MaskRule("N", "[0-9]+"), MaskRule("PEER", "peer <:N:>")))
    lines_df = spark.createDataFrame(
        [("to peer 77 port 8", "to <:PEER:> port <:N:>")], "raw string, template string"
    )
    assert with_parameters(lines_df, settings=settings).first().parameters == [
        "peer 77",
        "8",
    ]


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_template_and_parameters_reconstruct_matched_lines(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines_by_id = {
        row["line_id"]: row["raw"] for row in read_table_rows(data_dir, "raw_lines")
    }
    templates_by_id = {
        row["cluster_id"]: row["template"]
        for row in read_table_rows(data_dir, "template_snapshot")
    }
    extracted_df = mining.extract_parameters(spark, data_dir)
    assert_same_rows(
        extracted_df.drop("parameters"),
        mining.match_known_templates(spark, data_dir).dropna().drop("template"),
    )
    for row in extracted_df.collect():
        assert split(
            fill_template(templates_by_id[row.cluster_id], row.parameters)
        ) == split(lines_by_id[row.line_id])
