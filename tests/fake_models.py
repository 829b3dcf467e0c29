"""Fake models for tests. All responses and errors are synthetic."""

import uuid
from dataclasses import dataclass
from pathlib import Path

from logloom.operators.enrichment.calls import Caller, CallPolicy
from logloom.operators.enrichment.models import keyword_model
from logloom.operators.enrichment.prompts import INSTRUCTIONS


@dataclass(frozen=True)
class RecordingModel:
    """Keyword model wrapper that records prompts in ``folder`` and raises on ``task`` prompts containing ``poison``."""

    folder: Path
    poison: str | None = None
    task: str = "analysis"
    error: str = "service unavailable"

    def __call__(self, prompt: str) -> str:
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(prompt)
        if (
            self.poison
            and self.poison in prompt
            and prompt.startswith(INSTRUCTIONS[self.task])
        ):
            raise RuntimeError(self.error)
        return keyword_model(prompt)

    def prompts(self, task: str | None = None) -> list[str]:
        recorded_prompts = [path.read_text() for path in self.folder.glob("*")]
        return [
            prompt
            for prompt in recorded_prompts
            if prompt.startswith(INSTRUCTIONS.get(task, ""))
        ]


def make_caller_without_backoff(model, **policy_kwargs) -> Caller:
    return Caller(model, CallPolicy(pause=lambda seconds: None, **policy_kwargs))
