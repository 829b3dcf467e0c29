"""Online mining: one miner per file or sender labels each line with its point-in-time template.

A miner evicts its least recently used template, so its lines must be processed sequentially. Masking, which is
most of the work, is distributed evenly across the cluster beforehand. The lines are then streamed through the
miner in sorted order, so memory usage depends on the template limit and not on the size of the group.
"""

import json
import zlib
from collections import Counter, OrderedDict, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from logloom.functions.tokens import routing_prefix, split_tokens
from logloom.operators.core.groups import map_sorted_groups, python_values
from logloom.operators.core.joins import null_safe_join
from logloom.operators.core.ordering import HOT_GROUP_ROWS, find_hot_keys
from logloom.operators.mining.buckets import get_fallback_head
from logloom.operators.mining.scoring import Bucket
from logloom.operators.patterns import with_pattern
from logloom.session import materialize, estimate_task_count
from logloom.settings import DEFAULTS, Settings

_LINES_PER_CHUNK = 20_000
_ALL_TRIALS = -1
_OVERHEAD_PER_LINE = 128


class OnlineMiner:
    """Mines templates from one sequence of lines, subject to ``max_heads`` and ``max_templates``."""

    def __init__(self, settings: Settings, saved_state: bytes | None = None):
        self._settings = settings
        self._shared_head = get_fallback_head(settings)
        self._buckets = defaultdict(lambda: {self._shared_head: Bucket(settings)})
        self._recent = OrderedDict()
        self.started = 0
        if saved_state:
            self._restore(saved_state)

    @property
    def forgotten(self) -> int:
        return self.started - len(self._recent)

    def add(self, pattern: str | None, head: str | None) -> str | None:
        """Mine one pattern and return its template; a null or empty pattern is a no-op."""
        if not pattern:
            return pattern
        tokens = pattern.split(" ")
        buckets = self._buckets[len(tokens)]
        if head not in buckets:
            if len(buckets) < self._settings.max_heads:
                buckets[head] = Bucket(self._settings)
            else:
                head = self._shared_head
        bucket = buckets[head]

        if template := bucket.absorb(tokens):
            self._recent.move_to_end(template)
            return template.text
        self._recent[bucket.start(tokens, self.started)] = head
        self.started += 1
        if len(self._recent) > self._settings.max_templates:
            evicted, evicted_head = self._recent.popitem(last=False)
            self._buckets[len(evicted.tokens)][evicted_head].forget(evicted)
        return pattern

    def save(self) -> bytes:
        """Serialize the full miner state as compressed JSON."""
        state = {
            "started": self.started,
            "heads": [
                (token_count, head)
                for token_count, buckets in self._buckets.items()
                for head in buckets
            ],
            "templates": [
                (template.serial, head, template.text)
                for template, head in self._recent.items()
            ],
        }
        return zlib.compress(json.dumps(state).encode())

    def _restore(self, saved_state: bytes) -> None:
        state = json.loads(zlib.decompress(saved_state))
        self.started = state["started"]
        for token_count, head in state["heads"]:
            self._buckets[token_count][head] = Bucket(self._settings)
        for serial, head, text in state["templates"]:
            tokens = text.split(" ")
            self._recent[self._buckets[len(tokens)][head].start(tokens, serial)] = head


def label_online(
    lines: DataFrame,
    scope: str = "file_path",
    order: Sequence[str] | None = ("line_id",),
    keep: Sequence[str] | None = None,
    column: str = "raw",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the columns in ``keep`` (all by default) and each line's ``template`` immediately after it was mined.

    Pass ``order=None`` only if each scope is already sorted within a single partition, as when reading a gzip
    file. This avoids the shuffle entirely.
    """
    keep = list(lines.columns if keep is None else keep)
    patterns = _with_pattern_and_head(lines, column, settings).withColumn(
        "_scope", F.col(scope)
    )
    if order is not None:
        patterns = patterns.repartition("_scope").sortWithinPartitions("_scope", *order)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        miner, current_scope = None, None
        for batch in batches:
            templates = []
            for scope_key, pattern, head in zip(
                *(python_values(batch[name]) for name in ("_scope", "pattern", "head"))
            ):
                if miner is None or scope_key != current_scope:
                    miner = OnlineMiner(settings)
                    current_scope = scope_key
                templates.append(miner.add(pattern, head))
            yield batch.append_column(
                "template", pa.array(templates, pa.string())
            ).select([*keep, "template"])

    schema = StructType(
        [*(lines.schema[name] for name in keep), StructField("template", StringType())]
    )
    return patterns.select(*keep, "_scope", "pattern", "head").mapInArrow(
        label_batches, schema
    )


def resume_online(
    lines: DataFrame,
    states: DataFrame | None,
    scope: str,
    order: Sequence[str],
    key: str,
    column: str = "raw",
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Resume mining from saved ``states`` (``scope`` and ``state``).

    Returns the ``key``, ``scope`` and ``template`` of every line, and the updated states for the next call.
    """
    patterns = _with_pattern_and_head(lines, column, settings).select(
        scope,
        F.lit(None).cast("binary").alias("state"),
        "pattern",
        "head",
        *dict.fromkeys([key, *order]),
    )
    if states is not None:
        patterns = patterns.unionByName(states, allowMissingColumns=True)

    def mine_group(rows: Iterator[tuple]) -> Iterator[tuple]:
        scope_key, miner, saved_state = None, None, None
        for scope_key, state, pattern, head, line_key, *_ in rows:
            if state is not None:
                saved_state = state
                continue
            miner = miner or OnlineMiner(settings, saved_state)
            yield line_key, scope_key, miner.add(pattern, head), None
        yield None, scope_key, None, miner.save() if miner else saved_state

    result_fields = [
        StructField("template", StringType()),
        StructField("state", BinaryType()),
    ]
    schema = StructType([lines.schema[key], lines.schema[scope], *result_fields])
    is_line = F.col("state").isNull()
    mined = materialize(
        map_sorted_groups(patterns, [scope], [is_line, *order], mine_group, schema)
    )
    return mined.filter(is_line).drop("state"), mined.filter(~is_line).select(
        scope, "state"
    )


def sweep_settings(
    lines: DataFrame,
    threshold_percents: Sequence[int],
    template_limits: Sequence[int],
    scope: str = "file_path",
    order: Sequence[str] = ("line_id",),
    settings: Settings = DEFAULTS,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Compare a grid of thresholds and template limits by the templates they create, evict and assign.

    Lines are masked once. Most are also shuffled once and run through all trials in one task; a very large file
    gets one task per trial instead. The task count scales with the input size to keep each task's input small.
    """
    trials = [
        (percent, limit) for percent in threshold_percents for limit in template_limits
    ]

    def run_trials(rows: Iterator[tuple]) -> Iterator[tuple]:
        _, _, trial_idx, *_ = first_row = next(rows)
        miners = {
            (percent, limit): OnlineMiner(
                replace(settings, threshold=percent / 100, max_templates=limit)
            )
            for percent, limit in (
                trials if trial_idx == _ALL_TRIALS else [trials[trial_idx]]
            )
        }
        for chunk in batched(chain([first_row], rows), _LINES_PER_CHUNK):
            for trial, miner in miners.items():
                template_counts = Counter(miner.add(row[0], row[1]) for row in chunk)
                yield from (
                    (*trial, template, count, 0, 0)
                    for template, count in template_counts.items()
                )
        for trial, miner in miners.items():
            yield *trial, None, 0, miner.started, miner.forgotten

    hot_keys = find_hot_keys(lines, [scope], hot_rows)[0].withColumn(
        "trials", F.lit(list(range(len(trials))))
    )
    trial = F.explode(F.coalesce("trials", F.lit([_ALL_TRIALS]))).alias("trial")
    with_trials = null_safe_join(lines, hot_keys, [scope], "left")
    line_bytes = (F.octet_length("raw") + _OVERHEAD_PER_LINE).cast(
        "bigint"
    ) * F.coalesce(F.array_size("trials"), F.lit(1))
    num_tasks = estimate_task_count(
        lines.sparkSession, with_trials.agg(F.sum(line_bytes)).first()[0]
    )
    schema = "threshold_pct int, max_templates int, template string, lines bigint, started bigint, forgotten bigint"
    exploded = _with_pattern_and_head(with_trials, "raw", settings).select(
        "pattern", "head", trial, scope, *order
    )
    mined = map_sorted_groups(
        exploded, [scope, "trial"], order, run_trials, schema, num_tasks
    )
    zero_counts = F.array(
        *(F.struct(*map(F.lit, (*params, None, 0, 0, 0))) for params in trials)
    )
    counts = mined.union(
        lines.sparkSession.range(0, 1, 1, 1).select(F.inline(zero_counts))
    )
    counts = counts.repartition(num_tasks, "threshold_pct", "max_templates", "template")
    tokens = split_tokens(F.col("template"))
    token_count = F.array_size(tokens)
    constant_count = F.array_size(F.array_remove(tokens, settings.wildcard))
    return counts.groupBy("threshold_pct", "max_templates").agg(
        F.sum("started").alias("started"),
        F.sum("forgotten").alias("forgotten"),
        F.count_distinct("template").alias("distinct_templates"),
        F.try_divide(
            F.sum((token_count - constant_count) * F.col("lines")),
            F.sum(token_count * F.col("lines")),
        ).alias("wildcard_share"),
    )


def _with_pattern_and_head(
    lines: DataFrame, column: str, settings: Settings
) -> DataFrame:
    return with_pattern(lines, column, settings).withColumn(
        "head", routing_prefix(F.col("pattern"), settings)
    )
