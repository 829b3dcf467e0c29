"""Extract the original values of the placeholders in a log line's template.

Most lines take a fast path in the JVM, which parses each value from left to right based on its placeholder type.
However, a mask can span several tokens or consume another mask. For those lines, the masking rules are replayed while
tracking each character's source offset. Spark's regex functions do not expose offsets, so this fallback runs in Python.
"""

import re
from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.tokens import to_pattern
from logloom.operators.core.projection import with_columns_no_pushdown
from logloom.settings import DEFAULTS, Settings

# Python's \S also excludes four control characters that are not Unicode whitespace.
_TOKEN = re.compile(r"[\S\x1c-\x1f]+")
_TEMPLATE_CACHE_SIZE = 10_000

# The fast path copies the rest of the line for each value, so it is only faster up to a certain line length.
_MAX_FAST_PATH_LENGTH = 2000
_PLACEHOLDER = r"<:(\*|ID|IP|SEQ|HEX|NUM|CMD):>"
# Matches a placeholder name followed by the text at its position. The capture group is the parameter value.
_NAMED_VALUE = (
    r"^(?:\*|NUM|IP|HEX|ID)((?<=\*)[^ ]++|(?<=NUM)[-+]?[0-9]++|(?<=IP)[0-9]++(?:\.[0-9]++){3}"
    r"|(?<=HEX)0x[0-9a-fA-F]++|(?<=ID)[0-9a-f]++(?::[0-9a-f]{2,}+(?![A-Za-z0-9]))++)"
)


def with_parameters(
    df: DataFrame,
    column: str = "raw",
    template_column: str = "template",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``parameters``, with one value per placeholder from left to right. The template must match the line."""
    line = F.col(column)
    fast_path_values = F.col("parameters")
    mask_defaults = {
        name: getattr(DEFAULTS, name)
        for name in ("rules", "prefix", "suffix", "delimiters")
    }
    if settings != replace(settings, **mask_defaults):
        return df.withColumn(
            "parameters",
            extract_parameters_by_replay(line, F.col(template_column), settings),
        )
    df = with_columns_no_pushdown(
        df, {"parameters": extract_standard_parameters(line, F.col(template_column))}
    )
    fallback_inputs = (
        F.when(fast_path_values.isNull(), F.col(name))
        for name in (column, template_column)
    )
    return df.withColumn(
        "parameters",
        F.coalesce(
            fast_path_values, extract_parameters_by_replay(*fallback_inputs, settings)
        ),
    )


def extract_standard_parameters(line: Column, template: Column) -> Column:
    """Extract parameter values in the JVM, assuming the default masking rules.

    Return null for lines with a hex sequence, a command or anything else the fast path does not support.
    """

    def parse_slot(state: Column, slot: Column) -> Column:
        def consume_value(value: Column) -> Column:
            rest = F.when(
                value != "", F.substr(state["rest"], slot["skip"] + F.length(value) + 1)
            )
            return F.struct(
                rest.alias("rest"),
                F.array_append(state["values"], value).alias("values"),
            )

        value = F.regexp_extract(
            F.concat(slot["name"], F.substr(state["rest"], slot["skip"] + 1)),
            _NAMED_VALUE,
            1,
        )
        return F.transform(F.array(value), consume_value)[0]

    constants = F.split(template, _PLACEHOLDER)
    names = F.regexp_extract_all(template, F.lit(_PLACEHOLDER))
    slots = F.zip_with(
        constants,
        names,
        lambda text, name: F.struct(F.length(text).alias("skip"), name.alias("name")),
    )
    values = F.aggregate(
        F.filter(slots, lambda slot: slot["name"].isNotNull()),
        F.struct(
            to_pattern(line).alias("rest"),
            F.array().cast("array<string>").alias("values"),
        ),
        parse_slot,
        lambda state: F.when(
            state["rest"] == F.element_at(constants, -1), state["values"]
        ),
    )
    # A hex sequence mask can consume a trailing space, which is undetectable if another separator follows.
    may_consume_space = line.rlike(r"(?U) (?<=[0-9A-Fa-f]{4} )(?:[\s_]|\z)")
    is_supported = (
        (F.octet_length(line) <= _MAX_FAST_PATH_LENGTH)
        & ~line.contains(DEFAULTS.wildcard)
        & ~may_consume_space
    )
    return F.when(is_supported, values)


def extract_parameters_by_replay(
    line: Column, template: Column, settings: Settings = DEFAULTS
) -> Column:
    """Extract parameter values for arbitrary masking rules by replaying the rules in a pandas UDF."""

    @F.pandas_udf("array<string>")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        extractor = _ParameterExtractor(settings)
        for lines, templates in batches:
            yield pd.Series(map(extractor.values, lines, templates), dtype=object)

    return extract(line, template)


class _ParameterExtractor:
    def __init__(self, settings: Settings):
        self._settings = settings
        self._rules = [
            (
                re.compile(rule.hint or ""),
                regex.compile(rule.expression.python),
                settings.placeholder(rule.name),
            )
            for rule in settings.rules
        ]
        placeholders = [
            settings.wildcard,
            *(placeholder for _, _, placeholder in self._rules),
        ]
        self._placeholder = re.compile("|".join(map(re.escape, placeholders)))
        self._slots_of = lru_cache(_TEMPLATE_CACHE_SIZE)(self._find_slots)

    def values(self, line: str | None, template: str | None) -> list[str] | None:
        if line is None or template is None:
            return None
        slots = self._slots_of(template)
        if not slots:
            return []
        masked, source_offsets = self._mask(line)
        for delimiter in self._settings.delimiters:
            masked = masked.replace(delimiter, " " * len(delimiter))
        tokens = list(_TOKEN.finditer(masked))
        values = []
        for token_index, relative_span in slots:
            start, end = tokens[token_index].span()
            if relative_span:
                start, end = start + relative_span[0], start + relative_span[1]
            values.append(line[source_offsets[start] : source_offsets[end]])
        return values

    def _find_slots(self, template: str) -> list[tuple[int, tuple[int, int] | None]]:
        """Return each placeholder's token index and its span within the token (None for a whole-token wildcard)."""
        return [
            (token_index, None if token == self._settings.wildcard else match.span())
            for token_index, token in enumerate(template.split(" "))
            for match in self._placeholder.finditer(token)
        ]

    def _mask(self, text: str) -> tuple[str, list[int]]:
        """Return the masked text and a mapping from its offsets to offsets in the original text."""
        source_offsets = list(range(len(text) + 1))
        for hint, pattern, placeholder in self._rules:
            if not hint.search(text):
                continue
            segments, new_offsets, last_end = [], [], 0
            for match in pattern.finditer(text):
                start, end = match.span()
                segments.append(text[last_end:start])
                new_offsets += source_offsets[last_end : start + 1]
                new_offsets += [source_offsets[end]] * (len(placeholder) - 1)
                last_end = end
            if segments:
                text = placeholder.join([*segments, text[last_end:]])
                source_offsets = new_offsets + source_offsets[last_end:]
        return text, source_offsets
