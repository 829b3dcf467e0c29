"""Mine a catalogue of final templates from a batch of log lines, and update it incrementally across runs."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.tokens import fingerprint
from logloom.operators.core.joins import null_safe_join
from logloom.operators.core.ordering import number_rows
from logloom.operators.mining.buckets import LINE_ORDER, limit_heads
from logloom.operators.mining.clustering import BYTES_PER_GROUP, Clusterer
from logloom.operators.mining.matching import build_most_specific_matcher
from logloom.operators.patterns import with_pattern, with_bucket_keys
from logloom.session import materialize, materialize_with_metrics
from logloom.settings import DEFAULTS, Settings


class CatalogueExtension(NamedTuple):
    """The full updated catalogue, the labelled new lines, their counts per template, and the generalized templates."""

    catalogue: DataFrame
    labelled: DataFrame
    counts: DataFrame
    changes: DataFrame


def mine_templates(
    lines: DataFrame,
    column: str = "raw",
    by: Sequence[str] = (),
    order: Sequence[str] = LINE_ORDER,
    example: str | None = None,
    settings: Settings = DEFAULTS,
    bytes_per_group: int = BYTES_PER_GROUP,
) -> DataFrame:
    """Return one row per ``by`` group and final ``template``, with its ``line_count``.

    ``order`` only determines which heads appear early enough to get a dedicated bucket. ``example`` names a
    column whose minimum value per cluster is also returned.
    """
    example_cols = [example] if example else []
    example_aggs = [F.min(name).alias(name) for name in example_cols]
    patterns = with_pattern(lines, column, settings)
    items = _assign_buckets(
        _deduplicate_patterns(patterns, by, order, settings, *example_aggs),
        by,
        settings,
    )
    aggregations = {"line_count": "sum"} | dict.fromkeys(example_cols, "min")
    return (
        Clusterer(by, settings, bytes_per_group)
        .summarize(items, aggregations)
        .select(*by, "template", *aggregations)
    )


def assign_final_templates(
    lines: DataFrame,
    column: str = "raw",
    by: Sequence[str] = (),
    order: Sequence[str] = LINE_ORDER,
    keep: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
    bytes_per_group: int = BYTES_PER_GROUP,
) -> DataFrame:
    """Return the columns in ``keep`` (all by default) and the final ``template`` of each line's cluster."""
    keep = lines.columns if keep is None else keep
    required_cols = dict.fromkeys([*keep, *by, *order, "pattern"])
    patterns = materialize(with_pattern(lines, column, settings).select(*required_cols))
    items = _assign_buckets(
        _deduplicate_patterns(patterns, by, order, settings), by, settings
    ).drop("line_count")
    assigned = Clusterer(by, settings, bytes_per_group).assign(_with_digest(items))
    return _attach_templates(patterns, assigned, by).select(*keep, "template")


def label_known(
    lines: DataFrame,
    catalogue: DataFrame,
    column: str = "raw",
    keep: Sequence[str] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the columns in ``keep`` and the ``cluster_id`` and ``template`` of the most specific catalogue match.

    Both are null for lines that match no template or have no tokens.
    """
    keep = lines.columns if keep is None else keep
    patterns = with_pattern(lines, column, settings).select(
        *keep, F.nullif("pattern", F.lit("")).alias("pattern")
    )
    matcher = build_most_specific_matcher(
        catalogue.select("cluster_id", "template"), "cluster_id", settings
    )
    return matcher.match(patterns).drop("pattern")


def extend_catalogue(
    catalogue: DataFrame | None,
    lines: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    settings: Settings = DEFAULTS,
    column: str = "raw",
) -> CatalogueExtension:
    """Merge new lines into the catalogue returned by a previous call, or into an empty one.

    The catalogue records each template's bucket, so heads with a dedicated bucket keep it. A line that matches
    an existing template is counted towards it and leaves the template unchanged.
    """
    patterns = materialize(with_pattern(lines, column, settings))
    items = _deduplicate_patterns(patterns, (), order, settings)
    if catalogue is not None:
        min_sort_key = F.struct(*(F.lit(None).alias(name) for name in order))
        existing = catalogue.withColumnRenamed("template", "pattern")
        items = items.unionByName(
            existing.withColumns({"seed": F.lit(0), "first_line": min_sort_key})
        )
    old_template = F.when(F.col("seed").isNotNull(), F.col("pattern"))
    items = _with_digest(_assign_buckets(items, (), settings)).withColumn(
        "old_template", old_template
    )
    assign = (
        Clusterer(settings=settings).assign
        if catalogue is None
        else partial(_cluster_unmatched, settings=settings)
    )
    assigned = materialize(assign(items))
    is_seed = F.col("old_template").isNotNull()
    return CatalogueExtension(
        catalogue=assigned.groupBy("token_count", "head", "template").agg(
            F.sum("line_count").alias("line_count")
        ),
        labelled=_attach_templates(patterns, assigned.filter(~is_seed), ()).select(
            *lines.columns, "template"
        ),
        counts=assigned.filter(~is_seed)
        .groupBy("template")
        .agg(F.sum("line_count").alias("count")),
        changes=assigned.filter(F.col("old_template") != F.col("template")).select(
            "old_template", "template"
        ),
    )


def update_catalogue(
    catalogue: DataFrame,
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    bytes_per_group: int = BYTES_PER_GROUP,
) -> DataFrame:
    """Merge lines into existing clusters (``cluster_id``, ``template``, ``line_count``) that may overlap or repeat.

    A line that matches an existing template is counted towards it and leaves the template unchanged. Unmatched
    lines generalize a similar template or form new clusters, whose ids are greater than all existing ones. Returns
    ``cluster_id``, ``old_template``, ``template``, the number of lines ``added`` and the updated ``line_count``.
    """
    seeds = with_bucket_keys(
        catalogue.select(
            F.col("cluster_id").alias("seed"), F.col("template").alias("pattern")
        ),
        settings,
    )
    pattern_counts = (
        with_pattern(lines, "raw", settings)
        .groupBy("pattern")
        .agg(F.count("*").alias("added"))
    )
    new_items = with_bucket_keys(pattern_counts, settings)

    labelled = _with_matching_seed(new_items, seeds, "seed", settings)
    seed_counts = (
        labelled.filter(F.col("seed").isNotNull())
        .groupBy("seed")
        .agg(F.sum("added").alias("added"))
    )
    items = labelled.filter(F.col("seed").isNull()).unionByName(
        seeds.join(seed_counts, "seed", "left").fillna({"added": 0})
    )

    clusterer = Clusterer(settings=settings, bytes_per_group=bytes_per_group)
    clusters, metrics = materialize_with_metrics(
        clusterer.summarize(items, {"added": "sum"}), last=F.max("cluster")
    )
    numbered = number_rows(
        clusters.filter(F.col("cluster").isNull()), ["template", "head"], "cluster"
    )
    new_clusters = numbered.withColumn(
        "cluster", F.col("cluster") + (metrics["last"] or 0)
    )
    existing = catalogue.select(
        "cluster_id", F.col("template").alias("old_template"), "line_count"
    )
    return (
        clusters.filter(F.col("cluster").isNotNull())
        .unionByName(new_clusters)
        .withColumnRenamed("cluster", "cluster_id")
        .join(existing, "cluster_id", "left")
        .withColumn("line_count", F.col("added") + F.coalesce("line_count", F.lit(0)))
        .select("cluster_id", "old_template", "template", "added", "line_count")
    )


def _with_matching_seed(
    items: DataFrame, seeds: DataFrame, seed_col: str, settings: Settings
) -> DataFrame:
    """Add ``seed_col`` from the most specific seed that matches each item.

    The head is prepended as a constant token so that a template only matches lines in its own bucket.
    """
    prefixed_pattern = F.concat(
        F.lit("head="), F.translate("head", " ", "\t"), F.lit(" "), "pattern"
    )
    matcher = build_most_specific_matcher(
        seeds.select(prefixed_pattern.alias("template"), seed_col), seed_col, settings
    )
    return materialize(
        matcher.match(items.withColumn("headed", prefixed_pattern), "headed").drop(
            "headed", "template"
        )
    )


def _cluster_unmatched(items: DataFrame, settings: Settings) -> DataFrame:
    """Cluster only the seeds and the items that match no seed. Matched items inherit their seed's assignment."""
    seeds = items.filter(F.col("seed").isNotNull())
    new_items = _with_matching_seed(
        items.filter(F.col("seed").isNull()).drop("old_template"),
        seeds,
        "old_template",
        settings,
    )
    has_seed = F.col("old_template").isNotNull()
    clustered = materialize(
        Clusterer(settings=settings).assign(
            seeds.unionByName(new_items.filter(~has_seed))
        )
    )
    seed_results = clustered.filter(has_seed).select(
        "old_template", "template", "cluster"
    )
    matched = null_safe_join(
        new_items.filter(has_seed), seed_results, ["old_template"]
    ).withColumn("old_template", F.lit(None))
    return clustered.union(matched.select(*clustered.columns))


def _deduplicate_patterns(
    patterns: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    settings: Settings,
    *extra_aggs: Column
) -> DataFrame:
    """Aggregate duplicate patterns before the shuffle, so each reaches the miner as a single item."""
    first_line = F.min(F.struct(*order)) if order else F.lit(0)
    pattern_counts = patterns.groupBy(*by, "pattern").agg(
        F.count("*").alias("line_count"), first_line.alias("first_line"), *extra_aggs
    )
    return with_bucket_keys(pattern_counts, settings).withColumn(
        "seed", F.lit(None).cast("bigint")
    )


def _assign_buckets(
    items: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    return limit_heads(materialize(items), by, settings).drop("first_line")


def _with_digest(patterns: DataFrame) -> DataFrame:
    return patterns.withColumn("_digest", fingerprint(F.col("pattern")))


def _attach_templates(
    patterns: DataFrame, assigned: DataFrame, by: Sequence[str]
) -> DataFrame:
    join_keys = [*by, "_digest"]
    return null_safe_join(
        _with_digest(patterns),
        assigned.select(*join_keys, "template"),
        join_keys,
        "left",
    ).drop("_digest")
