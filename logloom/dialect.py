r"""The regex dialect for masking rules, translated so that patterns behave the same on the JVM and in Python.

A rule may contain literals, ``.``, ``^``, ``$``, alternation, quantifiers (greedy, lazy or possessive), groups
(capturing, ``(?:``, ``(?>`` and lookarounds), character classes (including nesting and ``&&`` intersection),
``\p{..}`` and ``\P{..}`` with a Unicode general category, ``\t \n \r \f \xHH \uHHHH``, and the ASCII-only
``\d \w \s \b`` and their negations. A leading ``(?i)`` makes ASCII letters case-insensitive. Line feed is the only
line terminator. Any other syntax is rejected.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import regex

_WORD = "[0-9A-Za-z_]"
_SHORTHANDS = {
    r"\d": "[0-9]",
    r"\D": "[^0-9]",
    r"\w": _WORD,
    r"\W": "[^0-9A-Za-z_]",
    r"\s": r"[ \t-\r]",
    r"\S": r"[^ \t-\r]",
    r"\b": f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))",
    r"\B": f"(?:(?<={_WORD})(?={_WORD})|(?<!{_WORD})(?!{_WORD}))",
}
_ESCAPE = r"\\(?:[dDwWsStnrf]|x[0-9A-Fa-f]{2}|u(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4}|[pP]\{[CLMNPSZ][a-z]?\}|[^0-9A-Za-z])"
_TOKEN = (
    r"(?s)(?P<open>\((?:\?(?:[:>=!]|<[=!]))?+(?![?*]))|(?P<close>\))"
    r"|(?P<repeat>(?:[*+?]|\{(?P<least>[0-9]+)(?:,(?P<most>[0-9]*))?\})(?P<manner>[?+]?))"
    rf"|(?P<set>\[\^?+\]?+(?:{_ESCAPE}|(?!\[:\w+:\])(?&set)|(?!--|\|\||~~)[^\\\[\]])*+\])"
    rf"|\\[bB]|{_ESCAPE}|[^\\\[{{(]"
)
_SAFE_DEPTH = 200


class RulePattern(NamedTuple):
    """A rule's pattern for each regex engine. ``java`` is None if the pattern is unsafe on the JVM for some inputs."""

    java: str | None
    python: str


def translate(pattern: str) -> RulePattern:
    """Validate a pattern and translate it for both engines. Raise ValueError on invalid or unsupported syntax."""
    ignore_case = pattern.startswith("(?i)")
    body = pattern.removeprefix("(?i)")
    tokens = []
    pos = 0
    while pos < len(body):
        if not (token := regex.compile(_TOKEN).match(body, pos)):
            raise ValueError(
                f"Masking rules cannot use {body[pos : pos + 8]!r}, in {pattern!r}."
            )
        tokens.append(token)
        pos = token.end()
    if ignore_case and {"p", "P"} & set(regex.findall(r"(?s)\\(.)", body)):
        raise ValueError(
            f"A masking rule cannot combine (?i) with a Unicode category: {pattern!r}."
        )

    expanded = regex.sub(
        r"(?s)\\.", lambda escape: _SHORTHANDS.get(escape[0], escape[0]), body
    )
    python_pattern = f"(?V1{'ai' * ignore_case}){expanded}"
    try:
        regex.compile(python_pattern)
    except regex.error as error:
        raise ValueError(f"{pattern!r} is no regular expression: {error}") from error
    is_jvm_safe = not (
        _may_overflow_stack(tokens)
        or _has_unsafe_lookbehind(tokens)
        or _can_match_empty(tokens)
    )
    return RulePattern(
        f"(?d{'i' * ignore_case}){expanded}" if is_jvm_safe else None, python_pattern
    )


def _may_overflow_stack(tokens: list) -> bool:
    """Check whether the pattern could overflow the JVM stack, which kills the executor. The JVM recurses once per
    repetition of a group, or of anything with a counted quantifier, unless the quantifier is possessive.
    """
    group_depth = 1
    for prev_token, token in pairwise(tokens):
        if token["repeat"] and token["manner"] != "+" and token["repeat"][0] != "?":
            upper_bound = token["least"] if token["most"] is None else token["most"]
            max_repeats = int(upper_bound) if upper_bound else math.inf
            if prev_token["close"]:
                group_depth *= max(max_repeats, 1)
            elif _SAFE_DEPTH < max_repeats < math.inf:
                return True
    return group_depth > _SAFE_DEPTH


def _has_unsafe_lookbehind(tokens: list) -> bool:
    """Check whether a lookbehind contains a quantifier or can match arbitrary characters.

    Both are unsafe because the JVM looks behind by a fixed number of UTF-16 code units.
    """
    lookbehind_tokens = (
        token
        for token, groups in _with_enclosing_groups(tokens)
        if {"(?<=", "(?<!"} & groups
    )
    return any(
        token["repeat"] or regex.search(r"^\.|\[\^|\\[pPDWS]", token[0])
        for token in lookbehind_tokens
    )


def _can_match_empty(tokens: list) -> bool:
    """Check whether the pattern can produce a zero-length match.

    After such a match the JVM advances by one UTF-16 code unit, which can split a surrogate pair.
    """
    outer_tokens = (
        token[0]
        for token, groups in _with_enclosing_groups(tokens)
        if not {"(?=", "(?!", "(?<=", "(?<!"} & groups
    )
    consuming = (
        regex.sub(
            r"^\(\?<?[=!]", "(", "()" if text in ("^", "$", r"\b", r"\B") else text
        )
        for text in outer_tokens
    )
    return regex.match("(?V1)" + "".join(consuming), "") is not None


def _with_enclosing_groups(tokens: list) -> Iterator[tuple]:
    """Yield each token with the set of opening delimiters of its enclosing groups."""
    group_stack = []
    for token in tokens:
        if token["close"]:
            group_stack.pop()
        yield token, set(group_stack)
        if token["open"]:
            group_stack.append(token["open"])
