"""Staged commits that apply file changes exactly once, even if a job fails and is retried at any point."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrameWriter

from logloom.sources.folders import Location, OwnedFolder


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Set append mode with a new attempt ID, so the commit does not pick up task files left by a killed run."""
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )


def stage_and_publish(
    journal: Location,
    step: str,
    stage: Callable[[str], None],
    publish: Callable[[Location], None],
) -> bool:
    """Write a step's output to a new staging directory with ``stage``, then commit it with ``publish``.

    An empty marker file in ``journal`` records that staging is complete. After a failure, the staged output is
    republished rather than recomputed from partially updated files, so ``publish`` must be idempotent.
    Returns False if the step was already staged. Only one process may use a journal at a time.
    """
    if recover(journal, step, publish):
        return False
    staging_dir = OwnedFolder(journal / "staged", f"{step}.{uuid.uuid4().hex}")
    stage(str(staging_dir))
    (journal / f"pending/{staging_dir.name}").touch()
    _commit_attempt(journal, staging_dir.name, publish)
    staging_dir.remove()
    return True


def recover(journal: Location, step: str, publish: Callable[[Location], None]) -> bool:
    """Publish any output left pending by an interrupted process and return whether ``step`` is committed."""
    for marker in journal.glob("pending/*"):
        _commit_attempt(journal, marker.name, publish)
    return (journal / f"done/{step}").exists()


def _commit_attempt(
    journal: Location, attempt_id: str, publish: Callable[[Location], None]
) -> None:
    publish(journal / f"staged/{attempt_id}")
    step, _, _ = attempt_id.rpartition(".")
    (journal / f"pending/{attempt_id}").move_to(journal / f"done/{step}")
