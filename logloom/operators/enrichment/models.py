"""Language model backends. A model is any picklable callable that takes a prompt and returns the reply text."""

import json
import logging
import os
import pkgutil
import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus

from pyspark.sql import SparkSession

from logloom.functions.levels import SEVERITIES
from logloom.operators.enrichment.prompts import INSTRUCTIONS

Model = Callable[[str], str]

MODEL_SETTING = "spark.logloom.model"

_TEMPLATE_LINE = re.compile(r"\ncount=(\S+) length=(\d+) template=")

# Keyword-to-severity rules for the offline model. The first matching rule applies.
_KEYWORD_LEVELS = (("fatal", "CRITICAL"), ("fail", "ERROR"), ("slow", "WARNING"))


class ThrottlingException(Exception):
    """Raised when a call is rate limited. Any error whose type or message contains this class name is retried."""


def load_model(spark: SparkSession, name: str | None = None) -> Model:
    """Create a model from the ``package.module:factory`` path given in ``name`` or ``spark.logloom.model``."""
    name = name or spark.conf.get(MODEL_SETTING, None)
    if name:
        return pkgutil.resolve_name(name)()
    logging.getLogger(__name__).warning(
        "%s is not set; answering with the offline keyword model", MODEL_SETTING
    )
    return keyword_model


def model_name(spark: SparkSession) -> str:
    """Return the display name of the model that ``load_model`` loads by default."""
    return spark.conf.get(MODEL_SETTING, None) or "offline keyword stand-in"


@dataclass(frozen=True)
class MessagesEndpoint:
    """HTTP client for a hosted chat model that returns its reply in ``content[0].text``.

    ``secret_headers`` maps header names to executor environment variables, keeping API keys out of tasks and logs.
    """

    url: str
    request_fields: Mapping[str, object] = field(
        default_factory=lambda: {"max_tokens": 4000}
    )
    secret_headers: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 300
    send: Callable = urllib.request.urlopen

    def __call__(self, prompt: str) -> str:
        body = json.dumps(
            {**self.request_fields, "messages": [{"role": "user", "content": prompt}]}
        )
        headers = {
            name: os.environ[env_var] for name, env_var in self.secret_headers.items()
        }
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json", **headers}
        )
        try:
            with self.send(request, timeout=self.timeout_seconds) as response:
                return json.load(response)["content"][0]["text"]
        except urllib.error.HTTPError as error:
            if error.code == HTTPStatus.TOO_MANY_REQUESTS:
                raise ThrottlingException(str(error)) from error
            raise


def keyword_model(prompt: str) -> str:
    """Answer any task with fixed rules. This offline stub exercises the jobs but performs no real analysis."""
    task = next(
        name for name, prefix in INSTRUCTIONS.items() if prompt.startswith(prefix)
    )
    body = prompt[len(INSTRUCTIONS[task]) :]
    if task == "patterns":
        return json.dumps(
            {
                "patterns": [
                    _make_pattern(template) for template, _ in _parse_templates(body)
                ]
            }
        )
    if task == "analysis":
        return json.dumps(
            [
                _make_analysis(template, count)
                for template, count in _parse_templates(body)
            ]
        )
    items = [json.loads(line) for line in body.split("\n") if line]
    return json.dumps(
        {"actions": list(map(_make_action, items))}
        if task == "actions"
        else list(map(_make_label, items))
    )


def _parse_templates(body: str) -> Iterator[tuple[str, int | None]]:
    end = 0
    while match := _TEMPLATE_LINE.match(body, end):
        end = match.end() + int(match[2])
        yield body[match.end() : end], json.loads(match[1])


def _infer_level(text: str) -> str:
    levels = (
        level
        for keyword, level in _KEYWORD_LEVELS
        if re.search(keyword, text, re.ASCII | re.IGNORECASE)
    )
    return next(levels, "INFO")


def _make_title(template: str) -> str:
    return " ".join(re.findall(r'\b[a-z]{3,}\b(?!":)', template)[:5]) or "untitled"


def _make_pattern(template: str) -> dict:
    return {
        "name": _make_title(template),
        "description": f"Messages whose wording suggests the level {_infer_level(template)}",
        "examples": [template],
        "questions": [
            "When did it start?",
            "Which services log it?",
            "What changed just before?",
        ],
    }


def _make_analysis(template: str, count: int | None) -> dict:
    defaults = dict.fromkeys(
        ("possibleRootCause", "impact", "relationships"),
        "Not judged: rated by keyword only",
    )
    return {
        "patternName": _make_title(template),
        "level": _infer_level(template),
        "count": count,
        "template": template,
    } | defaults


def _make_action(analysis: dict) -> dict:
    return {
        "patternName": analysis.get("patternName") or _make_title(analysis["template"]),
        "template": analysis["template"],
        "priority": len(SEVERITIES) - SEVERITIES.index(analysis["level"]),
        "immediateActions": (
            []
            if analysis["level"] == "INFO"
            else ["Read the latest lines of this template"]
        ),
        "longTermFixes": ["Remove the cause, or stop logging the message"],
        "resources": ["The team that owns the service"],
        "successCriteria": "The template's daily count falls",
    }


def _make_label(stats: dict) -> dict:
    if _infer_level(stats.get("template_text", "")) in ("CRITICAL", "ERROR"):
        label = "IMPORTANT"
    else:
        label = "SUSPICIOUS" if 2 * stats["cnt_24h"] > stats["cnt_7d"] else "NOISE"
    return {"template_id": stats["template_id"], "label": label}
