"""Mask variable values in a text column and normalize it into the pattern used for template mining."""

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.masking import apply_in_python, apply_rule
from logloom.functions.tokens import (
    count_tokens,
    routing_prefix,
    split_tokens,
    to_pattern,
)
from logloom.operators.core.projection import with_columns_no_pushdown
from logloom.settings import DEFAULTS, MaskRule, Settings

# Each JVM rule adds a level to the query plan. Rules beyond this limit run in one Python step with the same semantics.
_MAX_RULES_PER_PLAN = 48


def with_masked(
    df: DataFrame, column: str = "raw", settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``masked`` by applying all masking rules in order, regardless of text length."""
    return _apply_rules(
        df.withColumn("masked", F.col(column)), settings, count_hits=False
    )


def with_rule_hits(
    df: DataFrame, column: str = "raw", settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``masked`` and ``rules_hit``, the number of rules that matched when applied in order."""
    return _apply_rules(
        df.withColumns({"masked": F.col(column), "rules_hit": F.lit(0)}),
        settings,
        count_hits=True,
    )


def with_pattern(
    df: DataFrame, column: str = "raw", settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``pattern``: the tokens of the masked text, joined by single spaces. Null input produces null."""
    masked = with_masked(df, column, settings)
    return with_columns_no_pushdown(
        masked, {"pattern": to_pattern(F.col("masked"), settings)}
    ).drop("masked")


def with_bucket_keys(patterns: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the bucket keys ``token_count`` and ``head``, which determine which patterns are compared."""
    pattern = F.col("pattern")
    return patterns.withColumns(
        {
            "token_count": count_tokens(pattern),
            "head": routing_prefix(pattern, settings),
        }
    )


def with_tokens(
    df: DataFrame, column: str = "raw", settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``tokens``, ``token_count`` and ``head``, derived from the masked text."""
    patterns = with_pattern(df, column, settings).withColumn(
        "tokens", split_tokens(F.col("pattern"))
    )
    return with_bucket_keys(patterns, settings).drop("pattern")


def rules_from_table(rules: DataFrame) -> tuple[MaskRule, ...]:
    """Collect rows of ``rule_no``, ``regex_pattern`` and ``mask_with`` as masking rules to embed in the query plan."""
    return tuple(
        MaskRule(row.mask_with, row.regex_pattern)
        for row in rules.orderBy("rule_no").collect()
    )


def _apply_rules(df: DataFrame, settings: Settings, count_hits: bool) -> DataFrame:
    def runs_in_jvm(index: int) -> bool:
        return (
            index < _MAX_RULES_PER_PLAN
            and settings.rules[index].expression.java is not None
        )

    for in_jvm, indices in groupby(range(len(settings.rules)), runs_in_jvm):
        rules = [settings.rules[index] for index in indices]
        if in_jvm:
            for rule in rules:
                df = (
                    _apply_rule_and_count_hits(df, rule, settings)
                    if count_hits
                    else _apply_rule(df, rule, settings)
                )
        else:
            result = apply_in_python(F.col("masked"), rules, settings)
            hit_columns = (
                {"rules_hit": F.col("rules_hit") + result["rules_hit"]}
                if count_hits
                else {}
            )
            df = df.withColumns({"masked": result["masked"]} | hit_columns)
    return df


def _apply_rule(df: DataFrame, rule: MaskRule, settings: Settings) -> DataFrame:
    text = F.col("masked")
    replaced = apply_rule(text, rule, settings)
    return df.withColumn(
        "masked",
        (
            F.when(text.rlike(rule.hint), replaced).otherwise(text)
            if rule.hint
            else replaced
        ),
    )


def _apply_rule_and_count_hits(
    df: DataFrame, rule: MaskRule, settings: Settings
) -> DataFrame:
    # A match can only leave the text unchanged if the text already contains the rule's placeholder.
    text = F.col("masked")
    possible_noop_match = text.contains(settings.placeholder(rule.name)) & text.rlike(
        rule.expression.java
    )
    hit = F.when((F.col("_next") != text) | possible_noop_match, 1).otherwise(0)
    df = df.withColumn("_next", apply_rule(text, rule, settings))
    return df.withColumns(
        {"rules_hit": F.col("rules_hit") + hit, "masked": F.col("_next")}
    ).drop("_next")
