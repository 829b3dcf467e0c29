"""Cluster the distinct patterns of a table, including buckets too large for a single task.

The result is defined by a first-fit pass over each bucket in content hash order: a pattern joins the first similar
cluster and generalizes its template, or else starts a new cluster. The resulting templates retain at least the threshold
fraction of constant tokens and are pairwise dissimilar. Data size affects only the execution strategy, not the result.

A bucket that fits in one task is clustered in a single pass. A larger one is processed iteratively, in generations:

1. Its earliest patterns, as many as fit in one task, initialize the generation's clusters.
2. All later patterns are compared with those clusters in parallel. A pattern with no similar cluster is deferred to
   the next generation. One that already matches the template of its first similar cluster is assigned to it,
   regardless of intervening updates, and leaves the template unchanged.
3. The few remaining patterns may generalize a template. The earliest are applied in order and the rest re-evaluated.

If a generation fails to halve a bucket, the bucket consists mostly of one-off lines. It is then partitioned so that
similar patterns always share a partition (``_part``), and each partition is processed as a separate bucket.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.functions.tokens import fingerprint
from logloom.operators.core.components import connected_components
from logloom.operators.core.groups import map_sorted_groups
from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.operators.mining.first_fit import Clusters
from logloom.session import Scratch, materialize, get_shuffle_partitions
from logloom.settings import DEFAULTS, Settings

BYTES_PER_GROUP = 16 << 20
_OVERHEAD_PER_TOKEN = 16
_MAX_TASKS = 100_000

_SORT_COLUMNS = ["_rank", "seed", "pattern"]
_WORKING_COLUMNS = ["pattern", "seed", "_part", "_rank"]
_ASSIGNMENT_SCHEMA = "_state string, _founder binary, template string"
_AGGREGATE_FUNCTIONS = {"sum": sum, "min": min, "max": max}


@dataclass(frozen=True)
class Clusterer:
    """Clusters *items*: distinct rows of the ``by`` columns, ``token_count``, ``head``, ``pattern`` and ``seed``.

    An item with a non-null ``seed`` is a template from a previous run. Seeds sort first, and each starts a cluster.
    ``bytes_per_group`` limits the input size of a task and does not affect the result.
    """

    by: Sequence[str] = ()
    settings: Settings = DEFAULTS
    bytes_per_group: int = BYTES_PER_GROUP

    def assign(self, items: DataFrame) -> DataFrame:
        """Replace ``pattern`` with the final ``template``, and ``seed`` with ``cluster``, the cluster's seed."""
        return self._cluster(items, {})

    def summarize(self, items: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
        """Return one row per cluster. ``aggregations`` maps column names to "sum", "min" or "max"."""
        return self._cluster(items, aggregations)

    def _cluster(self, items: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
        bucket_key = F.to_json(F.struct(*self.by, "token_count", "head"))
        rank = F.shiftrightunsigned(
            F.xxhash64("pattern", "seed"), 12
        ) / 2**52 - F.col("seed").isNotNull().cast("int")
        payload_cols = items.drop("pattern", "seed").columns
        items = items.withColumns({"_part": bucket_key, "_rank": rank}).select(
            *_WORKING_COLUMNS, *payload_cols
        )
        num_tasks, large_count = self._measure(items)
        if not large_count:
            return self._pass_through(items, aggregations, num_tasks)

        with Scratch(items.sparkSession) as scratch:
            results, stall_count, should_split = [], 0, False
            while large_count:
                oversized_keys, _ = sized_for_join(
                    self._sizes(items).filter("_shards > 1").select("_part")
                )
                small, large = (
                    items.join(oversized_keys, "_part", how)
                    for how in ("left_anti", "left_semi")
                )
                results.append(
                    self._pass_through(
                        small.select(*items.columns), aggregations, num_tasks
                    )
                )
                if should_split:
                    deferred = self._split(large, scratch)
                else:
                    assigned, deferred = self._generation(
                        large.select(*items.columns), scratch
                    )
                    results.append(_aggregate_members(assigned, aggregations))
                items, previous_count = (
                    scratch.store(deferred.select(*items.columns)),
                    large_count,
                )
                num_tasks, large_count = self._measure(items)
                stalled = not should_split and 2 * large_count > previous_count
                stall_count += stalled
                should_split = stalled and stall_count.bit_count() == 1
            results.append(self._pass_through(items, aggregations, num_tasks))
            return materialize(reduce(DataFrame.unionByName, results))

    def _sizes(self, items: DataFrame) -> DataFrame:
        """Return each partition's item count (``_items``), task count (``_shards``) and one-task rank cutoff (``_cut``)."""
        seed_bytes = F.sum(
            F.when(F.col("seed").isNotNull(), _estimate_item_bytes()).otherwise(0)
        )
        total_bytes = F.sum(_estimate_item_bytes())
        min_rank = F.min("_rank")
        min_new_rank = F.greatest(min_rank, F.lit(0.0))
        cutoff = (
            F.when(total_bytes <= self.bytes_per_group, 1.0)
            .when(
                seed_bytes >= self.bytes_per_group,
                min_rank - min_rank * self.bytes_per_group / seed_bytes,
            )
            .otherwise(
                min_new_rank
                + (1 - min_new_rank)
                * (self.bytes_per_group - seed_bytes)
                / (total_bytes - seed_bytes)
            )
        )
        num_shards = F.ceil(total_bytes / self.bytes_per_group)
        return items.groupBy("_part").agg(
            F.count("*").alias("_items"),
            num_shards.alias("_shards"),
            cutoff.alias("_cut"),
        )

    def _measure(self, items: DataFrame) -> tuple[int, int]:
        """Return the task count for partitions that fit in one task, and the item count of the oversized ones."""
        sizes = items.groupBy("_part").agg(
            F.count("*").alias("items"), F.sum(_estimate_item_bytes()).alias("bytes")
        )
        fits_in_task = F.col("bytes") <= self.bytes_per_group
        small_bytes, large_count = sizes.agg(
            F.sum(F.when(fits_in_task, F.col("bytes"))),
            F.sum(F.when(~fits_in_task, F.col("items"))),
        ).first()
        num_tasks = min((small_bytes or 0) // self.bytes_per_group, _MAX_TASKS)
        return (
            max(items.sparkSession.sparkContext.defaultParallelism, num_tasks)
            if small_bytes
            else 1
        ), large_count or 0

    def _pass_through(
        self, items: DataFrame, aggregations: Mapping[str, str], num_tasks: int
    ) -> DataFrame:
        """Cluster each partition in one task. The output omits patterns and, with ``aggregations``, is per cluster."""
        settings = self.settings
        payload_schema = items.drop(*_WORKING_COLUMNS).schema
        combiners = [
            _AGGREGATE_FUNCTIONS.get(aggregations.get(name))
            for name in payload_schema.names
        ]

        def cluster_group(rows: Iterator[tuple]) -> Iterator[tuple]:
            clusters, members = Clusters(settings), {}
            for row in rows:
                tokens = (row[0] or "").split(" ")
                if (
                    row[1] is None
                    and (cluster_idx := clusters.first_similar(tokens)) is not None
                ):
                    clusters.widen(cluster_idx, tokens)
                    members[cluster_idx].append(row)
                else:
                    members[clusters.start(tokens)] = [row]
            payloads = defaultdict(list)
            for cluster_idx, member_rows in members.items():
                pattern, seed = member_rows[0][:2]
                template = None if pattern is None else clusters.template(cluster_idx)
                payloads[template, seed] += (
                    row[len(_WORKING_COLUMNS) :] for row in member_rows
                )
            for cluster_key, values in payloads.items():
                yield from (
                    (*row, *cluster_key)
                    for row in (
                        [_combine(values, combiners)] if aggregations else values
                    )
                )

        schema = StructType(
            [*payload_schema, *StructType.fromDDL("template string, cluster bigint")]
        )
        return map_sorted_groups(
            items, ["_part"], _SORT_COLUMNS, cluster_group, schema, num_tasks
        )

    def _generation(
        self, items: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Run one generation. Return the assigned items, with ``template`` and ``cluster``, and the deferred items."""
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(_ASSIGNMENT_SCHEMA)
        ]
        item_id = fingerprint(F.to_json(F.struct("_part", "pattern", "seed")))
        undecided = items.select(*null_cols, "*")
        num_tasks = get_shuffle_partitions(items.sparkSession)
        columns = undecided.columns
        founders = undecided.limit(0)
        results = []
        is_first = True
        while True:
            sizes, partition_count = sized_for_join(self._sizes(undecided))
            if not partition_count:
                break
            with_sizes = undecided.join(sizes, "_part")
            in_batch = F.col("_rank") <= F.col("_cut")
            update = partial(
                _assign_cluster_states,
                self.settings,
                may_start=is_first,
                may_widen=True,
            )
            batch = founders.unionByName(
                with_sizes.filter(in_batch)
                .withColumn("_founder", item_id)
                .select(*columns)
            )
            updated = scratch.store(
                map_sorted_groups(
                    batch, ["_part"], _SORT_COLUMNS, update, batch.schema, num_tasks
                )
            )
            founders = updated.filter("_state = 'founder'")

            shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
            replicas = founders.join(sizes, "_part").select(
                *columns, shard_ids.alias("_shard")
            )
            remaining = with_sizes.filter(~in_batch).select(
                *columns, F.pmod(F.xxhash64("_rank"), "_shards").alias("_shard")
            )
            classify = partial(
                _assign_cluster_states, self.settings, may_start=False, may_widen=False
            )
            classified = map_sorted_groups(
                replicas.union(remaining),
                ["_part", "_shard"],
                _SORT_COLUMNS,
                classify,
                remaining.schema,
                num_tasks,
            )
            classified = scratch.store(
                classified.drop("_shard").filter("_state != 'founder'")
            )
            results += [updated.filter("_state != 'founder'"), classified]
            undecided = classified.filter("_state = 'undecided'")
            is_first = False

        combined = reduce(DataFrame.union, results)
        members = (
            combined.filter("_state = 'member'")
            .union(founders)
            .drop("_state", "template", *_WORKING_COLUMNS)
        )
        templates = founders.select(
            "_founder", "template", F.col("seed").alias("cluster")
        )
        return null_safe_join(members, templates, ["_founder"]).drop(
            "_founder"
        ), combined.filter("_state = 'waiting'")

    def _split(self, items: DataFrame, scratch: Scratch) -> DataFrame:
        """Split partitions into connected components without separating any similar pair.

        Two items with k features in common share one outside the k - 1 most frequent of each (prefix filtering).
        Items are connected through those rarer features, and an item without any gets its own partition.
        """
        by_position = self.settings.similarity == "position"
        tokens = F.split("pattern", " ")
        if not by_position:
            tokens = F.array_remove(F.array_distinct(tokens), self.settings.wildcard)
        min_overlap = F.ceil(
            F.array_size(tokens) * self.settings.threshold - 1e-9
        ).cast("int")
        nodes = items.withColumn("node", F.xxhash64("_part", "pattern", "seed"))
        features = (
            nodes.select(
                "node", "_part", min_overlap.alias("needed"), F.posexplode(tokens)
            )
            .filter(F.col("col") != self.settings.wildcard)
            .select(
                "node",
                "needed",
                F.xxhash64("_part", *["pos"] * by_position, "col").alias("feature"),
            )
        )
        shared_features = (
            features.groupBy("feature")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("holders", "feature")))[
            "feature"
        ].alias("features")
        ranked = (
            null_safe_join(features, shared_features, ["feature"])
            .groupBy("node", "needed")
            .agg(rarest_first)
        )
        prefix = F.slice(
            "features",
            1,
            F.greatest(F.array_size("features") - F.col("needed") + 1, F.lit(0)),
        )
        components = scratch.store(
            connected_components(
                ranked.select(F.col("node").alias("a"), F.explode(prefix).alias("b"))
            )
        )
        partition_key = F.md5(
            F.concat_ws(" ", "_part", F.coalesce("component", "node"))
        )
        return nodes.join(components, "node", "left").withColumn("_part", partition_key)


def _estimate_item_bytes() -> Column:
    """Estimate an item's size in bytes, as counted towards ``bytes_per_group``."""
    return F.octet_length("pattern") + _OVERHEAD_PER_TOKEN * (F.col("token_count") + 1)


def _assign_cluster_states(
    settings: Settings, rows: Iterator[tuple], may_start: bool, may_widen: bool
) -> Iterator[tuple]:
    """Label each sorted row as founder (the first item of a cluster), member, waiting or undecided.

    Clusters from previous passes are restored from their founder rows.
    """
    clusters, founders = Clusters(settings), []
    for state, item_id, template, pattern, seed, *rest in rows:
        tokens = pattern.split(" ")
        cluster_idx = (
            clusters.first_similar(tokens)
            if state != "founder" and seed is None
            else None
        )
        if cluster_idx is None and (may_start or state == "founder"):
            clusters.widen(clusters.start(tokens), (template or pattern).split(" "))
            founders.append((item_id, pattern, seed, *rest))
        elif cluster_idx is None:
            yield "waiting", item_id, None, pattern, seed, *rest
        elif may_widen or clusters.covers(cluster_idx, tokens):
            if may_widen:
                clusters.widen(cluster_idx, tokens)
            yield "member", founders[cluster_idx][0], None, None, seed, *rest
        else:
            yield "undecided", item_id, None, pattern, seed, *rest
    for cluster_idx, (item_id, *rest) in enumerate(founders):
        yield "founder", item_id, clusters.template(cluster_idx), *rest


def _combine(rows: list[tuple], combiners: list) -> Iterator:
    for values, combine in zip(zip(*rows), combiners):
        non_null = [value for value in values if value is not None] if combine else None
        yield combine(non_null) if non_null else values[0]


def _aggregate_members(
    members: DataFrame, aggregations: Mapping[str, str]
) -> DataFrame:
    if not aggregations:
        return members
    agg_exprs = (
        F.call_function(func_name, F.col(name)).alias(name)
        for name, func_name in aggregations.items()
    )
    return members.groupBy(*members.drop(*aggregations).columns).agg(*agg_exprs)
