"""Cluster templates into topics using k-means on their words.

The vocabulary grows with the logs, so centroids are stored as a table with one row per word instead of dense vectors.
Sums use fixed-point arithmetic, which makes the result deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.tokens import fingerprint, extract_words
from logloom.operators.core.joins import BROADCAST_BYTES, null_safe_join
from logloom.session import Scratch, materialize, materialize_with_metrics

_FIXED_POINT_SCALE = 1 << 28


def cluster_topics(
    templates: DataFrame, topics: int = 16, unsettled: float = 0.03
) -> DataFrame:
    """Return each ``template`` with its ``topic``, which is null for a template without words.

    Iterates until the fraction of templates that would be reassigned is at most ``unsettled``. Convergence is
    guaranteed because every iteration reduces the total distance from the templates to their centroids.
    """
    words = F.array_sort(F.array_distinct(extract_words(F.col("template"), shortest=3)))
    word_set_key = fingerprint(F.array_join("words", " "))
    tokenized = materialize(
        templates.select("template", words.alias("words")).withColumn(
            "word_set", word_set_key
        )
    )
    word_sets = materialize(
        tokenized.filter(F.array_size("words") > 0)
        .groupBy(
            "word_set",
            F.transform("words", lambda word: F.xxhash64(word)).alias("words"),
        )
        .agg(
            F.count("*").alias("weight"),
            F.lit(None).cast("int").alias("topic"),
            F.lit(0.0).alias("misfit"),
        )
    )
    with Scratch(templates.sparkSession) as scratch:
        assignments = materialize(
            _run_kmeans(word_sets, topics, unsettled, scratch).select(
                "word_set", "topic"
            )
        )
    return null_safe_join(tokenized, assignments, ["word_set"], "left").select(
        "template", "topic"
    )


def _run_kmeans(
    word_sets: DataFrame, topics: int, unsettled: float, scratch: Scratch
) -> DataFrame:
    sizes = [0] * topics
    while True:
        if not all(sizes):
            word_sets, sizes = _seed_empty_topics(word_sets, sizes)
        is_unchanged = F.col("nearest").eqNullSafe(F.col("topic"))
        assigned, metrics = scratch.store_measured(
            _with_nearest_centroid(word_sets, sizes),
            sizes=_sizes("nearest", topics),
            moving=F.sum(F.when(~is_unchanged, F.col("weight"))),
        )
        all_assigned = sum(sizes) == sum(metrics["sizes"])
        if all_assigned and (metrics["moving"] or 0) <= unsettled * sum(sizes):
            return word_sets
        word_sets = assigned.drop("topic").withColumnRenamed("nearest", "topic")
        sizes = metrics["sizes"]


def _sizes(column: str, topics: int) -> Column:
    """Count the templates in each topic, as an array indexed by topic."""
    size_exprs = (
        f"coalesce(sum(if({column} = {topic}, weight, 0)), 0)"
        for topic in range(topics)
    )
    return F.array(*map(F.expr, size_exprs))


def _seed_empty_topics(
    word_sets: DataFrame, sizes: list[int]
) -> tuple[DataFrame, list[int]]:
    """Seed empty topics with the word sets farthest from their centroids. The initial seeds are pseudo-random."""
    empty_topics = [topic for topic, size in enumerate(sizes) if not size]
    farthest = (
        word_sets.orderBy(F.desc("misfit"), "word_set")
        .select("word_set")
        .take(len(empty_topics))
    )
    seeds = (
        F.when(F.col("word_set") == F.lit(row.word_set), topic)
        for row, topic in zip(farthest, empty_topics)
    )
    seeded = word_sets.withColumn("topic", F.coalesce(*seeds, "topic"))
    return seeded, seeded.agg(_sizes("topic", len(sizes))).first()[0]


def _with_nearest_centroid(word_sets: DataFrame, sizes: list[int]) -> DataFrame:
    """Add the topic with the closest centroid as ``nearest``, and the squared distance to it as ``misfit``."""
    active_topics = [topic for topic, size in enumerate(sizes) if size] or [0]
    entries = word_sets.selectExpr(
        "word_set",
        "weight",
        "topic",
        f"bigint({_FIXED_POINT_SCALE} / sqrt(size(words))) AS value",
        "explode(words) AS word",
    )
    mean_exprs = [
        f"sum(if(topic = {topic}, value * weight, 0)) div {max(sizes[topic], 1)} AS c{topic}"
        for topic in active_topics
    ]
    centroids, metrics = materialize_with_metrics(
        entries.filter(F.col("topic").isNotNull())
        .groupBy("word")
        .agg(*map(F.expr, mean_exprs)),
        words=F.count("*"),
        norms=F.expr(
            f"array({', '.join(f'coalesce(sum(c{topic} * c{topic}), 0)' for topic in active_topics)})"
        ),
    )
    if metrics["words"] * 8 * (len(active_topics) + 1) <= BROADCAST_BYTES:
        centroids = F.broadcast(centroids)
    distances = ", ".join(
        f"struct(1 + ({norm}L - 2 * value * coalesce(sum(c{topic}), 0)) / {_FIXED_POINT_SCALE**2}D AS distance,"
        f" NOT topic <=> {topic} AS moves, {topic} AS number)"
        for topic, norm in zip(active_topics, metrics["norms"])
    )
    return (
        null_safe_join(entries, centroids, ["word"], "left")
        .groupBy("word_set", "weight", "topic", "value")
        .agg(
            F.collect_list("word").alias("words"),
            F.expr(f"array_min(array({distances}))").alias("best"),
        )
        .selectExpr(
            "word_set",
            "words",
            "weight",
            "topic",
            "best.number AS nearest",
            "best.distance AS misfit",
        )
    )
