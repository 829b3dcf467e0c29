"""Masking rules, template miner settings and settings file parsing."""

import configparser
import json
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path

from logloom.dialect import RulePattern, translate
from logloom.sources.folders import resolve_arrow_path


@dataclass(frozen=True)
class MaskRule:
    """Replace every match of ``pattern`` with the placeholder ``name``.

    The pattern must conform to :mod:`logloom.dialect` and is validated on construction. ``hint`` is an optional,
    cheaper prefilter regex that must find a match in every string the rule can change.
    """

    name: str
    pattern: str
    hint: str | None = None
    expression: RulePattern = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "expression", translate(self.pattern))


_LEFT_BOUNDARY = "(?<![A-Za-z0-9])"
_RIGHT_BOUNDARY = "(?![A-Za-z0-9])"
# Equivalent to _LEFT_BOUNDARY, but placed after the leading sign or digit so that it is evaluated far less often.
_LEFT_BOUNDARY_AFTER_FIRST_CHAR = "(?<![A-Za-z0-9][+-9])"
_LOWER_HEX_WORD = "[0-9a-f]{6,}+" + _RIGHT_BOUNDARY
_UPPER_HEX_WORD = "(?:[0-9A-F]{4})++" + _RIGHT_BOUNDARY

# The default masking rules, in the order they are applied. The first six match only when not immediately
# preceded or followed by an ASCII letter or digit.
#
#   ID   ([0-9a-f]{2,}:){3,}[0-9a-f]{2,}
#   IP   [0-9]{1,3}(\.[0-9]{1,3}){3}
#   SEQ  ([0-9a-f]{6,} ?){3,}
#   SEQ  ([0-9A-F]{4} ?){4,}
#   HEX  0x[0-9a-fA-F]+
#   NUM  [-+]?[0-9]+
#   CMD  ".+?" directly after "executed cmd "
#
# The rules below match exactly the same text, but use possessive quantifiers: backtracking takes minutes
# on a hex dump that nearly matches, and overflows the JVM stack on a long one.
STANDARD_RULES = {
    "id": MaskRule(
        "ID",
        _LEFT_BOUNDARY + "[0-9a-f]{2,}+(?::[0-9a-f]{2,}+" + _RIGHT_BOUNDARY + "){3,}+",
        ":[0-9a-f]++:[0-9a-f]++:",
    ),
    "ip": MaskRule(
        "IP",
        "[0-9]"
        + _LEFT_BOUNDARY_AFTER_FIRST_CHAR
        + r"[0-9]{0,2}(?:\.[0-9]{1,3}){3}"
        + _RIGHT_BOUNDARY,
        r"\.[0-9]++\.[0-9]",
    ),
    "lower_hex_sequence": MaskRule(
        "SEQ",
        _LEFT_BOUNDARY
        + "(?:[0-9a-f]{6}(?:[0-9a-f]*+ )??){2}"
        + f"{_LOWER_HEX_WORD}(?: {_LOWER_HEX_WORD})*+(?: {_RIGHT_BOUNDARY})?",
        "[0-9a-f][0-9a-f ]{17}",
    ),
    "upper_hex_sequence": MaskRule(
        "SEQ",
        _LEFT_BOUNDARY
        + "(?:[0-9A-F]{4} ?){3}"
        + f"{_UPPER_HEX_WORD}(?: {_UPPER_HEX_WORD})*+(?: {_RIGHT_BOUNDARY})?",
        "[0-9A-F][0-9A-F ]{15}",
    ),
    "hex": MaskRule("HEX", _LEFT_BOUNDARY + "0x[0-9a-fA-F]++" + _RIGHT_BOUNDARY, "0x"),
    "number": MaskRule(
        "NUM",
        "[-+0123456789]"
        + _LEFT_BOUNDARY_AFTER_FIRST_CHAR
        + "[0-9]*(?<![-+])"
        + _RIGHT_BOUNDARY,
    ),
    "command": MaskRule("CMD", r'(?<=executed cmd )"[^\n]+?"', "executed cmd "),
}

# Built in, but disabled by default. The standard rules leave the day and hour of an ISO-8601 timestamp unmasked.
OPTIONAL_RULES = {
    "timestamp": MaskRule(
        "TS", r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]{5,}+(?:Z|[-+][0-9]{2}:?[0-9]{2})?"
    ),
}


@dataclass(frozen=True)
class Settings:
    """Settings for masking, tokenizing and clustering log lines. See ``mining.ini`` for details of each value."""

    rules: tuple[MaskRule, ...] = tuple(STANDARD_RULES.values())
    prefix: str = "<:"
    suffix: str = ":>"
    delimiters: tuple[str, ...] = ("_",)
    similarity: str = "position"
    threshold: float = 0.4
    leading_tokens: int = 1
    max_heads: int = 100
    max_templates: int = 1024

    def __post_init__(self):
        if self.similarity not in ("position", "jaccard"):
            raise ValueError(f"Unknown similarity: {self.similarity}")
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1.")
        if self.leading_tokens < 0 or self.max_heads < 1 or self.max_templates < 1:
            raise ValueError(
                "The depth must be at least 3, and both limits at least 1."
            )

    def placeholder(self, name: str) -> str:
        return f"{self.prefix}{name}{self.suffix}"

    @property
    def wildcard(self) -> str:
        """The template token that matches any single token."""
        return self.placeholder("*")


DEFAULTS = Settings()


def load_settings(path: str | None = None) -> Settings:
    """Load settings from a path or URI, defaulting to the packaged ``mining.ini``. Section names are ignored."""
    parser = configparser.ConfigParser(interpolation=None)
    parser.read_string(_read_file(path).decode())
    options = {
        key: value for section in parser.values() for key, value in section.items()
    }
    return Settings(
        **{
            name: convert(options[key])
            for key, (name, convert) in _FILE_KEYS.items()
            if key in options
        }
    )


def _read_file(path: str | None) -> bytes:
    if not path or ":/" not in path:
        return (
            Path(path) if path else resources.files(__package__) / "mining.ini"
        ).read_bytes()
    fs, fs_path = resolve_arrow_path(path)
    with fs.open_input_stream(fs_path) as stream:
        return stream.read()


def _parse_rules(text: str) -> tuple[MaskRule, ...]:
    builtin_rules = STANDARD_RULES | OPTIONAL_RULES
    return tuple(
        (
            builtin_rules[entry]
            if isinstance(entry, str)
            else MaskRule(entry["mask_with"], entry["regex_pattern"])
        )
        for entry in json.loads(text)
    )


# Maps each settings file key to its Settings field and value converter.
_FILE_KEYS = {
    "masking": ("rules", _parse_rules),
    "mask_prefix": ("prefix", str),
    "mask_suffix": ("suffix", str),
    "engine": (
        "similarity",
        lambda name: "jaccard" if "jaccard" in name.lower() else "position",
    ),
    "sim_th": ("threshold", float),
    "depth": ("leading_tokens", lambda depth: int(depth) - 3),
    "max_children": ("max_heads", int),
    "max_clusters": ("max_templates", int),
    "extra_delimiters": ("delimiters", lambda text: tuple(json.loads(text))),
}
