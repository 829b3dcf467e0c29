"""Brute-force reference implementations of masking, mining and parsing, plus catalogue invariant checks."""

import json
import re
from collections import defaultdict
from datetime import datetime
from fractions import Fraction
from itertools import combinations

import regex

WILDCARD = "<:*:>"

# The standard masks as unoptimized, backtracking regexes.
_BOUNDED_MASKS = [
    ("ID", r"([0-9a-f]{2,}:){3,}[0-9a-f]{2,}"),
    ("IP", r"[0-9]{1,3}(\.[0-9]{1,3}){3}"),
    ("SEQ", r"([0-9a-f]{6,} ?){3,}"),
    ("SEQ", r"([0-9A-F]{4} ?){4,}"),
    ("HEX", r"0x[0-9a-fA-F]+"),
    ("NUM", r"[-+]?[0-9]+"),
]
_PLACEHOLDER = re.compile(r"<:(?:\*|ID|IP|SEQ|HEX|NUM|CMD):>")


def mask(text: str) -> str:
    for name, pattern in _BOUNDED_MASKS:
        text = re.sub(
            f"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])", f"<:{name}:>", text
        )
    return re.sub(r'(?<=executed cmd )".+?"', "<:CMD:>", text)


def split(text: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[^\p{White_Space}_]+", text))


def tokenize(text: str) -> tuple[str, ...]:
    return split(mask(text))


def head(tokens) -> str:
    return (
        "" if not tokens else WILDCARD if re.search("[0-9]", tokens[0]) else tokens[0]
    )


def count_matching_tokens(template, tokens) -> int:
    return sum(
        template_token == token != WILDCARD
        for template_token, token in zip(template, tokens)
    )


def covers(template, tokens) -> bool:
    return len(template) == len(tokens) and all(
        template_token in (WILDCARD, token)
        for template_token, token in zip(template, tokens)
    )


def derive_template(lines) -> tuple[str, ...]:
    return tuple(
        column[0] if len(set(column)) == 1 else WILDCARD
        for column in zip(*lines, strict=True)
    )


def fill_template(template: str, parameters: list[str]) -> str:
    assert len(_PLACEHOLDER.findall(template)) == len(parameters)
    values = iter(parameters)
    return _PLACEHOLDER.sub(lambda _: next(values), template)


def parse_event(line: str) -> dict:
    """Parse a JSON log line, converting ``ts`` to a timezone-aware datetime or None.

    Return an empty dict if the line is not a JSON object.
    """
    try:
        fields = json.loads(line)
    except ValueError:
        return {}
    if not isinstance(fields, dict):
        return {}
    try:
        ts = datetime.fromisoformat(fields.get("ts"))
    except (TypeError, ValueError):
        ts = None
    string_fields = {
        key: fields[key] if isinstance(fields.get(key), str) else None
        for key in ("service", "target_service", "user_id")
    }
    return fields | string_fields | {"ts": ts if ts and ts.tzinfo else None}


class SequentialMiner:
    """Online template miner backed by a single list, ordered from least to most recently used."""

    def __init__(
        self,
        threshold=Fraction(2, 5),
        max_templates=1024,
        max_heads=100,
        jaccard=False,
        mask=mask,
    ):
        self.mask = mask
        self.threshold = threshold
        self.max_templates = max_templates
        self.max_heads = max_heads
        self.jaccard = jaccard
        self.templates = []
        self.heads = defaultdict(list)
        self.started = 0

    def score(self, template, tokens) -> Fraction:
        if not self.jaccard:
            return Fraction(count_matching_tokens(template, tokens), len(tokens))
        constants = set(template) - {WILDCARD}
        return Fraction(len(constants & set(tokens)), len(constants | set(tokens)))

    def add(self, line: str | None) -> str | None:
        if line is None:
            return None
        tokens = split(self.mask(line))
        if not tokens:
            return ""
        known_heads = self.heads[len(tokens)]
        if (
            head(tokens) not in (WILDCARD, *known_heads)
            and len(known_heads) < self.max_heads - 1
        ):
            known_heads.append(head(tokens))
        bucket = len(tokens), head(tokens) if head(tokens) in known_heads else WILDCARD
        candidates = [
            (self.score(template, tokens), template.count(WILDCARD), -cluster_id, index)
            for index, (template_bucket, cluster_id, template) in enumerate(
                self.templates
            )
            if template_bucket == bucket
        ]
        if candidates and max(candidates)[0] >= self.threshold:
            _, cluster_id, template = self.templates.pop(max(candidates)[3])
            tokens = derive_template([template, tokens])
        else:
            cluster_id, self.started = self.started, self.started + 1
        self.templates = [*self.templates, (bucket, cluster_id, tokens)][
            -self.max_templates :
        ]
        return " ".join(tokens)


def mine_each_file(
    rows: list[dict], **settings
) -> tuple[dict[int, str], list[SequentialMiner]]:
    miners = defaultdict(lambda: SequentialMiner(**settings))
    sorted_rows = sorted(rows, key=lambda row: row["line_id"])
    return {
        row["line_id"]: miners[row["file_path"]].add(row["raw"]) for row in sorted_rows
    }, list(miners.values())


def assert_templates_dissimilar(templates, exempt=()) -> None:
    """Assert that each pair of templates matches at under 40% of positions, unless both indices are in ``exempt``."""
    for (i, left), (j, right) in combinations(enumerate(templates), 2):
        assert (i in exempt and j in exempt) or 5 * count_matching_tokens(
            left, right
        ) < 2 * len(left), (left, right)


def assert_mining_invariants(
    labelled_lines: list[tuple[str, str]], max_heads: int = 100
) -> None:
    """Assert the mining invariants for ``(line, final template)`` pairs given in input order."""
    heads = defaultdict(list)
    cluster_members = defaultdict(set)
    template_by_tokens = {}
    for line, template in labelled_lines:
        tokens = tokenize(line)
        known_heads = heads[len(tokens)]
        if (
            head(tokens) not in (WILDCARD, *known_heads)
            and len(known_heads) < max_heads - 1
        ):
            known_heads.append(head(tokens))
        cluster_members[
            len(tokens),
            head(tokens) if head(tokens) in known_heads else WILDCARD,
            template,
        ].add(tokens)
        assert template_by_tokens.setdefault(tokens, template) == template
    assert len(cluster_members) == len(
        set(template_by_tokens.values())
    ), "a cluster spans buckets"

    buckets = defaultdict(list)
    for (token_count, head_token, template), lines in cluster_members.items():
        assert split(template) == derive_template(lines)
        assert len(lines) == 1 or 5 * split(template).count(WILDCARD) <= 3 * token_count
        buckets[token_count, head_token].append(split(template))
    for templates in buckets.values():
        assert_templates_dissimilar(templates)
