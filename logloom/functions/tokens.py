"""Tokenization and pattern helpers. A *pattern* is the tokens of a masked line joined by single spaces."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.settings import DEFAULTS, Settings


def to_pattern(masked: Column, settings: Settings = DEFAULTS) -> Column:
    """Collapse each run of Unicode whitespace and configured delimiters into one space, and trim the result."""
    for delimiter in settings.delimiters:
        masked = F.replace(masked, F.lit(delimiter), F.lit(" "))
    return F.trim(F.regexp_replace(masked, r"(?U)\s+", " "))


def split_tokens(pattern: Column) -> Column:
    """Split a pattern into tokens. An empty pattern yields an empty array."""
    return F.array_remove(F.split(pattern, " "), "")


def count_tokens(pattern: Column) -> Column:
    """Count the tokens in a pattern without splitting it."""
    space_count = F.octet_length(pattern) - F.octet_length(
        F.replace(pattern, F.lit(" "), F.lit(""))
    )
    return F.when(pattern == "", 0).otherwise(space_count + 1)


def routing_prefix(pattern: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the leading tokens used for routing. Tokens with digits are likely variables, so they become wildcards."""
    prefix = F.substring_index(pattern, " ", settings.leading_tokens)
    return F.regexp_replace(
        prefix, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", re.escape(settings.wildcard)
    )


def template_id(template: Column) -> Column:
    """Return a deterministic 128-bit key derived only from the template text."""
    return F.substring(F.sha2(template, 256), 1, 32)


def fingerprint(text: Column) -> Column:
    """Return a collision-resistant digest to use as a join or grouping key in place of long text."""
    return F.unhex(template_id(text))


def extract_words(
    template: Column, shortest: int = 2, settings: Settings = DEFAULTS
) -> Column:
    """Extract lowercased words of at least ``shortest`` ASCII letters, preserving order and skipping placeholders."""
    placeholder_regex = (
        rf"{re.escape(settings.prefix)}(?:\*|\w++){re.escape(settings.suffix)}"
    )
    normalized = F.translate(
        F.regexp_replace(template, placeholder_regex, " "),
        ascii_uppercase,
        ascii_lowercase,
    )
    return F.regexp_extract_all(normalized, F.lit(f"[a-z]{{{shortest},}}"), 0)
