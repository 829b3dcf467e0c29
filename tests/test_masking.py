import time
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.functions.masking import apply_in_python, apply_rule, mask
from logloom.operators.mining.parameters import with_parameters
from logloom.operators.patterns import (
    rules_from_table,
    with_masked,
    with_rule_hits,
    with_tokens,
)
from logloom.settings import DEFAULTS, OPTIONAL_RULES, MaskRule, Settings, load_settings
from tests import brute_force
from tests.awkward_tables import TEXTS
from tests.comparing import assert_same_rows

EXAMPLES = {
    "nic 0a:1b:2c:3d:4e:5f up": "nic <:ID:> up",
    "nic aa:bb:cc:dd:eez": "nic <:ID:>:eez",
    "at 10:20:30": "at <:NUM:>:<:NUM:>:<:NUM:>",
    "peer 172.16.0.9:8080": "peer <:IP:>:<:NUM:>",
    "v 999.1.1.1": "v <:IP:>",
    "sum abcdef 123abc fedcba ok": "sum <:SEQ:> ok",
    "sum abcdef 123abc fedcba (ok)": "sum <:SEQ:>(ok)",
    "sha 0123456789abcdef01 ok": "sha <:SEQ:> ok",
    "key AB12 CD34 EF56 0A0B.": "key <:SEQ:>.",
    "ptr 0x1F": "ptr <:HEX:>",
    "t=-5 u-42": "t=<:NUM:> u-<:NUM:>",
    "cost 12.50": "cost <:NUM:>.<:NUM:>",
    "r-00ab r-0012 p99 try_3 ٣": "r-00ab r-<:NUM:> p99 try_<:NUM:> ٣",
    "2024-01-02T03:04:05.678Z": "<:NUM:>-<:NUM:>-02T03:<:NUM:>:<:NUM:>.678Z",
    'executed cmd "sleep 5" ok': "executed cmd <:CMD:> ok",
    'executed cmd "a\u2028b"': "executed cmd <:CMD:>",
    None: None,
}

LINE_FRAGMENTS = [
    "abcdef",
    "123456",
    "abc",
    "1",
    "12",
    "ABCD",
    "1234",
    "AB",
    "0x",
    *'   :.-+_z"',
]
LINE_STRATEGY = st.lists(
    st.sampled_from(
        [*LINE_FRAGMENTS, "aa:", "1.", "abcdef ", "ABCD ", "executed cmd "]
    ),
    max_size=16,
).map("".join)


def create_lines_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "raw string")


def test_standard_rules(spark):
    assert dict(with_masked(create_lines_df(spark, EXAMPLES)).collect()) == EXAMPLES
    assert (
        dict(
            create_lines_df(spark, EXAMPLES).select("raw", mask(F.col("raw"))).collect()
        )
        == EXAMPLES
    )


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(LINE_STRATEGY, min_size=1, max_size=50), st.randoms(use_true_random=True)
)
def test_possessive_rules_match_backtracking_reference(spark, texts, rng):
    texts += [
        "".join(rng.choices([*LINE_FRAGMENTS, "aa:", "1.", "abcdef ", "ABCD "], k=14))
        for _ in range(3000)
    ]
    assert dict(with_masked(create_lines_df(spark, texts)).collect()) == {
        text: brute_force.mask(text) for text in texts
    }


def test_masks_large_hex_dumps_within_time_limit(spark):
    near_miss = "a" * 300_000 + "z"
    expected = {
        "abcdef " * 50_000 + "end": "<:SEQ:> end",
        "AB12 " * 50_000 + "end": "<:SEQ:> end",
        "AB12" * 50_000: "<:SEQ:>",
        "0a:" * 100_000 + "0a": "<:ID:>",
        near_miss: near_miss,
    }
    start_time = time.monotonic()
    assert dict(with_masked(create_lines_df(spark, expected)).collect()) == expected
    assert time.monotonic() - start_time < 30


def test_custom_rule_with_repeated_group_handles_long_line(spark):
    settings = Settings(rules=(MaskRule("$X\\", "(ab|c)+"),))
    masked_df = with_rule_hits(
        create_lines_df(spark, ["abc" * 100_000 + "!", "abc!", "!"]), settings=settings
    )
    assert [row[1:] for row in masked_df.collect()] == [
        ("<:$X\\:>!", 1),
        ("<:$X\\:>!", 1),
        ("!", 0),
    ]


@pytest.mark.parametrize(
    ("pattern", "unit", "masked", "values"),
    [
        ("([a-z&&[^b]]x)+", "axcx bx ", "<:M:> bx ", ["axcx"]),
        (r"(\p{L}+-)+", "é-ß-7 ", "<:M:>7 ", ["é-ß-"]),
        (r"\p{L}+", "éß7 ", "<:M:>7 ", ["éß"]),
        (r"(?i)(k\d)+\b", "K1k2é k٣ ", "<:M:>é k٣ ", ["K1k2"]),
        (r"(?<=a+)b", "aab b ", "aa<:M:> b ", ["b"]),
    ],
)
def test_rule_is_consistent_across_line_lengths(spark, pattern, unit, masked, values):
    settings = Settings(rules=(MaskRule("M", pattern),))
    repeats = (1, 60_000 // len(unit))
    masked_df = with_masked(
        create_lines_df(spark, [unit * count for count in repeats]), settings=settings
    )
    result_df = with_parameters(
        masked_df.withColumn("template", F.trim("masked")), settings=settings
    )
    assert_same_rows(
        result_df.select("masked", "parameters"),
        [(masked * count, values * count) for count in repeats],
    )


@pytest.mark.parametrize(
    ("pattern", "unit"), [("(ab|c){1,50000}", "abc"), (".{1,50000}", "a😀")]
)
def test_bounded_quantifier_does_not_overflow_stack(spark, pattern, unit):
    settings = Settings(rules=(MaskRule("M", pattern),))
    assert (
        with_masked(create_lines_df(spark, [unit * 20_000]), settings=settings)
        .first()
        .masked
        == "<:M:>"
    )


def test_empty_match_does_not_split_surrogate_pair(spark):
    settings = Settings(rules=(MaskRule("M", "b*"),))
    assert (
        with_masked(create_lines_df(spark, ["😀"]), settings=settings).first().masked
        == "<:M:>😀<:M:>"
    )


def test_jvm_and_python_regex_engines_agree(spark):
    patterns = [
        r"\w+\b",
        r"[^\W\d]\B",
        r"\s|.$",
        r"[]a-c[x-z]]+?",
        r"(?i)[é-ûK]",
        r"\P{Lu}{2}",
        r"\x41|\u00e9",
    ]
    texts = [
        "".join(chars) for chars in product("aAbKkÉé1٣_ ]\r\n\x1c\u212a😀", repeat=3)
    ]
    rules = [MaskRule("$\\1", pattern) for pattern in patterns]
    raw_col = F.col("raw")
    mismatches = [
        apply_rule(raw_col, rule) != apply_in_python(raw_col, [rule])["masked"]
        for rule in rules
    ]
    assert all(rule.expression.java for rule in [*rules, *DEFAULTS.rules])
    assert create_lines_df(spark, texts).filter(F.greatest(*mismatches)).collect() == []


@pytest.mark.parametrize(
    "pattern",
    [r"(a)\1", "(?P<x>a)", "[[:alpha:]]", r"\Qa\E", "a{,2}", "(a", "[a", r"(?i)\p{L}"],
)
def test_mask_rule_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError):
        MaskRule("M", pattern)


def test_applies_large_rule_set(spark):
    rows = [(rule_no, f"w{rule_no}x", f"R{rule_no}") for rule_no in range(1001)]
    rules = rules_from_table(
        spark.createDataFrame(
            rows, "rule_no bigint, regex_pattern string, mask_with string"
        )
    )
    masked_df = with_rule_hits(
        create_lines_df(spark, ["w0x w500x w1000x w1001x"]),
        settings=Settings(rules=rules),
    )
    assert masked_df.first()[1:] == ("<:R0:> <:R500:> <:R1000:> w1001x", 3)


def test_tokens_and_heads(spark):
    for row in with_tokens(
        create_lines_df(spark, [*TEXTS, "a\x1cb\x85c\u200bd", "p99 x"])
    ).collect():
        tokens = brute_force.tokenize(row.raw)
        assert (tuple(row.tokens), row.token_count, row.head) == (
            tokens,
            len(tokens),
            brute_force.head(tokens),
        )


def test_custom_affixes_delimiters_and_depth(spark):
    settings = Settings(
        rules=(OPTIONAL_RULES["timestamp"],),
        prefix="${",
        suffix="}",
        delimiters=("=", "->"),
        leading_tokens=3,
    )
    row = with_tokens(
        create_lines_df(spark, ["2026-03-09T10:00:00.5Z a=b7->c_d"]), settings=settings
    ).first()
    assert (row.tokens, row.head) == (["${TS}", "a", "b7", "c_d"], "${TS} a ${*}")


def test_packaged_settings_file_matches_defaults():
    assert load_settings() == DEFAULTS


def test_settings_file_overrides_some_keys(tmp_path):
    path = tmp_path / "own.ini"
    rules = '[\n  "ip",\n  {"regex_pattern": "\\\\d+%", "mask_with": "P"}\n  ]'
    path.write_text(f"[A]\nmasking = {rules}\n[B]\nsim_th = 0.7\ndepth = 5\n")
    assert load_settings(str(path)) == Settings(
        rules=(DEFAULTS.rules[1], MaskRule("P", r"\d+%")),
        threshold=0.7,
        leading_tokens=2,
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"threshold": 0},
        {"similarity": "cosine"},
        {"max_templates": 0},
        {"leading_tokens": -1},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
