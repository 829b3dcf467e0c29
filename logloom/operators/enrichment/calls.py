"""Call a model in parallel from executors, with backoff and checkpointing to avoid paying for duplicate calls."""

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.operators.core.groups import map_sorted_groups, python_values
from logloom.operators.core.ordering import top_per_group
from logloom.operators.enrichment.models import Model
from logloom.operators.enrichment.replies import THROTTLED
from logloom.session import materialize
from logloom.sources.folders import Location, resolve_arrow_path

_RESULT_SCHEMA = (
    "outcome string, attempts int, backoff_seconds int, reply string, error_text string"
)


@dataclass(frozen=True)
class CallPolicy:
    """Retry, concurrency and checkpoint settings for model calls.

    ``concurrency`` is the number of in-flight calls across the cluster. Replies are checkpointed roughly every
    ``calls_per_save`` calls, which limits how many calls an interrupted job has to pay for again.
    """

    max_attempts: int = 5
    first_pause_seconds: int = 2
    concurrency: int = 8
    calls_per_save: int = 200
    pause: Callable[[float], None] = time.sleep


class CallResult(NamedTuple):
    """The result of a model call. ``outcome`` is ok, failed, or exhausted (every attempt was throttled)."""

    outcome: str
    attempts: int
    backoff_seconds: int
    reply: str | None
    error_text: str | None


def call_with_backoff(call: Callable[[], str], policy: CallPolicy) -> CallResult:
    """Run ``call`` and return its outcome, retrying throttled attempts with exponential backoff."""
    delays: list[int] = []
    while True:
        try:
            return CallResult("ok", len(delays) + 1, sum(delays), call(), None)
        except Exception as error:
            error_text = f"{type(error).__name__}: {error}"
        if THROTTLED not in error_text:
            return CallResult("failed", len(delays) + 1, sum(delays), None, error_text)
        delays.append(2 * delays[-1] if delays else policy.first_pause_seconds)
        policy.pause(delays[-1])
        if len(delays) >= policy.max_attempts:
            return CallResult("exhausted", len(delays), sum(delays), None, error_text)


@dataclass(frozen=True)
class Caller:
    """Sends each row's ``prompt`` to a model.

    Calls are billed and non-deterministic, so replies are materialized before any downstream use.
    If a ``log`` directory is set, each task also checkpoints its replies there for reuse by task or job retries.
    """

    model: Model
    policy: CallPolicy = CallPolicy()
    log: str | None = None

    def ask(self, prompts: DataFrame) -> DataFrame:
        """Replace ``prompt`` with the ``CallResult`` fields in one pass. A failed call affects only its own row."""
        model = self.model
        policy = self.policy
        result_schema = StructType.fromDDL(_RESULT_SCHEMA)
        task_log = self.log and _TaskLog(
            str(Location(prompts.sparkSession, self.log)), uuid.uuid4().hex
        )
        arrow_schema = to_arrow_schema(result_schema)
        chunk_size = max(1, policy.calls_per_save // policy.concurrency)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cached_results = task_log.of_earlier_attempts() if task_log else {}
            for chunk in (
                batch.slice(start, chunk_size)
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                texts, chunk = python_values(chunk["prompt"]), chunk.drop_columns(
                    "prompt"
                )
                keys = [hashlib.sha256(text.encode()).digest() for text in texts]
                calls = (partial(model, text) for text in texts)
                results = [
                    cached_results.get(key) or call_with_backoff(call, policy)
                    for key, call in zip(keys, calls)
                ]
                for field, values in zip(arrow_schema, zip(*results)):
                    chunk = chunk.append_column(
                        field, pa.array(map(_sanitize_utf8, values), field.type)
                    )
                if task_log:
                    task_log.save(chunk.append_column("prompt_key", pa.array(keys)))
                yield chunk

        schema = StructType([*prompts.drop("prompt").schema, *result_schema])
        return materialize(
            prompts.repartition(policy.concurrency, "prompt").mapInArrow(
                process_partition, schema
            )
        )

    def earlier_calls(self, batches: DataFrame) -> DataFrame | None:
        """Read the call log using a schema derived from ``batches``, or return None if there is no log."""
        spark = batches.sparkSession
        if self.log is None or not Location(spark, self.log).exists():
            return None
        fields = [
            *batches.select("batch_id", "sent").schema,
            *StructType.fromDDL(f"task string, {_RESULT_SCHEMA}"),
        ]
        return spark.read.schema(StructType(fields)).parquet(self.log)

    def logging_to(self, log_dir: str) -> "Caller":
        return replace(self, log=log_dir)


@dataclass(frozen=True)
class _TaskLog:
    """Per-task Parquet call logs for one pass. Files are written under a hidden name and renamed when complete."""

    uri: str
    pass_id: str

    def save(self, calls: pa.RecordBatch) -> None:
        (fs, log_dir), filename = (
            resolve_arrow_path(self.uri),
            f"{self._prefix()}{uuid.uuid4().hex}.parquet",
        )
        fs.create_dir(log_dir)
        pq.write_table(pa.table(calls), f"{log_dir}/.{filename}", filesystem=fs)
        fs.move(f"{log_dir}/.{filename}", f"{log_dir}/{filename}")

    def of_earlier_attempts(self) -> dict[bytes, CallResult]:
        """Load results saved by earlier attempts of this task (e.g. on a lost executor), keyed by prompt hash."""
        if not TaskContext.get().attemptNumber():
            return {}
        fs, log_dir = resolve_arrow_path(self.uri)
        files = fs.get_file_info(FileSelector(log_dir, allow_not_found=True))
        task_paths = (
            file.path for file in files if file.base_name.startswith(self._prefix())
        )
        tables = (
            pq.read_table(
                path, columns=["prompt_key", *CallResult._fields], filesystem=fs
            )
            for path in task_paths
        )
        return {
            row.pop("prompt_key"): CallResult(**row)
            for table in tables
            for row in table.to_pylist()
        }

    def _prefix(self) -> str:
        return f"{self.pass_id}-{TaskContext.get().partitionId()}-"


def replay_recorded(calls: DataFrame, policy: CallPolicy = CallPolicy()) -> DataFrame:
    """Replay recorded calls through the retry policy without sleeping. Batches awaiting a retry are ``pending``."""
    policy = replace(policy, pause=lambda seconds: None)

    def replay_batch(rows: Iterator[tuple]) -> Iterator[tuple]:
        recorded_calls = list(rows)
        errors = (error_text for _, _, error_text, _ in recorded_calls)

        def replay_next_attempt() -> str:
            if (error_text := next(errors)) is not None:
                raise RuntimeError(error_text)
            return ""

        result = call_with_backoff(replay_next_attempt, policy)
        batch_id, call_id, _, attempts = recorded_calls[: result.attempts][-1]
        outcome = result.outcome if attempts == result.attempts else "pending"
        yield batch_id, outcome, attempts, call_id, result.backoff_seconds

    outcomes = calls.select("batch_id", "call_id", "error_text")
    first_attempts = top_per_group(
        outcomes, ["batch_id"], ["call_id"], policy.max_attempts
    )
    schema = "batch_id bigint, outcome string, attempts int, last_call_id bigint, backoff_seconds int"
    return map_sorted_groups(
        first_attempts, ["batch_id"], ["call_id"], replay_batch, schema
    )


def _sanitize_utf8(value: object) -> object:
    """Encode strings as UTF-8, replacing lone surrogates so that a truncated reply cannot fail the whole task."""
    return value.encode(errors="replace") if isinstance(value, str) else value
