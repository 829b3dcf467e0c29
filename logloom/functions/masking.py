"""Column expressions for masking. Each rule uses one engine for all rows: the JVM if safe, otherwise Python."""

import re
from collections.abc import Sequence
from functools import reduce

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.settings import DEFAULTS, MaskRule, Settings


def apply_rule(text: Column, rule: MaskRule, settings: Settings = DEFAULTS) -> Column:
    """Replace a rule's matches with its placeholder. Any ``$`` or backslash in the rule name is treated literally."""
    if rule.expression.java is None:
        return apply_in_python(text, [rule], settings)["masked"]
    return F.regexp_replace(
        text,
        rule.expression.java,
        re.sub(r"[\\$]", r"\\\g<0>", settings.placeholder(rule.name)),
    )


def apply_in_python(
    text: Column, rules: Sequence[MaskRule], settings: Settings = DEFAULTS
) -> Column:
    """Apply the rules in a single pandas UDF. Return a struct of the ``masked`` text and the ``rules_hit`` count."""
    substitutions = [
        (rule.expression.python, settings.placeholder(rule.name).replace("\\", r"\\"))
        for rule in rules
    ]

    @F.pandas_udf("masked string, rules_hit int")
    def apply_all(texts: pd.Series) -> pd.DataFrame:
        compiled_rules = [
            (regex.compile(pattern).subn, replacement)
            for pattern, replacement in substitutions
        ]

        def mask_value(value: str | None) -> tuple[str | None, int]:
            rules_hit = 0
            for replace, replacement in () if value is None else compiled_rules:
                value, match_count = replace(replacement, value)
                rules_hit += match_count > 0
            return value, rules_hit

        return pd.DataFrame(map(mask_value, texts), columns=["masked", "rules_hit"])

    return apply_all(text)


def mask(text: Column, settings: Settings = DEFAULTS) -> Column:
    """Apply a short rule list in order. For whole tables, ``operators.patterns.with_masked`` is about twice as fast."""
    return reduce(
        lambda masked, rule: apply_rule(masked, rule, settings), settings.rules, text
    )
