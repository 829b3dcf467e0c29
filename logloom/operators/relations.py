"""Text-based relationships between templates: generalization, clustering and near-duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.tokens import fingerprint, split_tokens
from logloom.operators.core.components import connected_components
from logloom.operators.core.joins import (
    null_safe_join,
    sized_for_join,
    salted_join,
    with_group_aggregates,
)
from logloom.operators.core.projection import with_columns_no_pushdown
from logloom.operators.mining.matching import build_most_general_matcher
from logloom.session import materialize, materialize_with_metrics
from logloom.settings import DEFAULTS, Settings

SKEWED_BLOCK_THRESHOLD = 256
_MAX_TOKENS_PER_KEY = 4
_PAIRS_PER_TILE = 1_000_000
_FLOAT_TOLERANCE = 1e-9


def consolidate_templates(
    counts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each template to the most general template that matches it, and sum the counts for each group."""
    matcher = build_most_general_matcher(counts.select("template"), settings)
    matches = matcher.match(counts.select(F.col("template").alias("pattern"), "count"))
    mapping = matches.toDF("template", "count", "general_template")
    return with_group_aggregates(
        mapping, ["general_template"], general_count=_total_count()
    ).drop("count")


def remap_to_generalized_templates(
    logs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Remap log rows to the most general matching ``template_text`` in the table and that template's smallest ID.

    A template gets a new ID whenever it gains a wildcard. Remapping lets downstream statistics use its full
    history instead of reporting it as new and rare. Rows without a template ID or text are left unchanged.
    """
    templated_logs = logs.filter(
        F.col("template_id").isNotNull() & (F.col("template_text") != "")
    )
    template_ids = templated_logs.select(
        F.col("template_text").alias("template"), "template_id"
    ).distinct()
    templates = materialize(
        template_ids.groupBy("template").agg(F.min("template_id").alias("widest_id"))
    )
    original_texts = templates.select(F.col("template").alias("template_text"))
    mapping, _ = sized_for_join(
        build_most_general_matcher(templates, settings).match(
            original_texts, "template_text"
        )
    )
    should_remap = F.col("template_id").isNotNull() & F.col("template").isNotNull()
    new_keys = {
        "template_id": F.when(should_remap, F.col("widest_id")).otherwise(
            F.col("template_id")
        ),
        "template_text": F.when(should_remap, F.col("template")).otherwise(
            F.col("template_text")
        ),
    }
    return (
        null_safe_join(logs, mapping, ["template_text"], "left")
        .withColumns(new_keys)
        .select(*logs.columns)
    )


def group_template_families(counts: DataFrame, min_tokens: int = 4) -> DataFrame:
    """Group templates transitively linked by single-token differences, labeling each family with its smallest template.

    Templates that differ at only one position share a key for that position. Each is linked only to the smallest
    node with that key, so a key shared by n templates produces n edges instead of n squared.
    """
    templates = materialize(
        counts.select("template", "count", fingerprint(F.col("template")).alias("node"))
    )
    keys = _build_leave_one_out_keys(templates, min_tokens)
    hubs = (
        keys.groupBy("key")
        .agg(F.min("node").alias("b"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    components = connected_components(
        null_safe_join(keys, hubs, ["key"]).withColumnRenamed("node", "a")
    )
    labeled = templates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return with_group_aggregates(
        labeled,
        ["component"],
        family=F.min("template"),
        family_size=F.count("*"),
        family_count=_total_count(),
    ).select("template", "family", "family_size", "family_count")


def find_similar_pairs(
    templates: DataFrame,
    threshold: float = 0.8,
    settings: Settings = DEFAULTS,
    crowded: int = SKEWED_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find all template pairs whose sets of constant tokens have a Jaccard similarity of at least ``threshold``.

    This is an exact prefix-filter join (Xiao, Wang, Lin and Yu, WWW 2008). With tokens sorted by ascending frequency,
    similar sets must overlap within their first few tokens, so only templates sharing a prefix token are compared.
    If more than ``crowded`` templates share that token, the block is split on the next shared token.
    """
    tokens = F.array_remove(
        F.array_distinct(split_tokens(F.col("template"))), settings.wildcard
    )
    texts = materialize(
        templates.select("template", fingerprint(F.col("template")).alias("id"))
    )
    members = _build_prefix_blocks(
        _sort_tokens_by_frequency(texts.withColumn("tokens", tokens)),
        threshold,
        crowded,
    )

    member = F.struct("size", "id", "skipped", "ranked")
    smaller_sets = members.filter("leads").select("block", "tiles", member.alias("a"))
    larger_sets = members.select("block", "tiles", member.alias("b"))
    a = F.col("a")
    b = F.col("b")
    overlap = F.col("shared")
    min_overlap = (a["size"] + b["size"]) * (
        threshold / (1 + threshold)
    ) - _FLOAT_TOLERANCE
    candidates = (
        salted_join(smaller_sets, larger_sets, "block", F.col("tiles"), a["id"])
        .filter(F.struct(a["size"], a["id"]) < F.struct(b["size"], b["id"]))
        .filter(
            F.least(a["size"] - a["skipped"], b["size"] - b["skipped"]) >= min_overlap
        )
    )
    similarity = overlap / (a["size"] + b["size"] - overlap)
    pairs = (
        with_columns_no_pushdown(
            candidates,
            {"shared": F.array_size(F.array_intersect(a["ranked"], b["ranked"]))},
        )
        .filter(similarity >= threshold)
        .select(
            a["id"].alias("id_a"), b["id"].alias("id_b"), similarity.alias("similarity")
        )
        .distinct()
    )
    for side in "ab":
        pairs = null_safe_join(
            pairs, texts.toDF(f"text_{side}", f"id_{side}"), [f"id_{side}"]
        )
    first = F.least("text_a", "text_b")
    second = F.greatest("text_a", "text_b")
    return pairs.select(
        first.alias("template_a"), second.alias("template_b"), "similarity"
    )


def _total_count() -> Column:
    return F.coalesce(F.sum("count"), F.lit(0))


def _build_leave_one_out_keys(templates: DataFrame, min_tokens: int) -> DataFrame:
    """For each token position, compute a 128-bit hash of the other tokens. Runs in time linear in template length."""

    def hash_token(position: Column, token: Column) -> list[Column]:
        return [F.xxhash64(F.lit(half), position, token) for half in (0, 1)]

    def hash_all_tokens(half: int) -> Column:
        token_hashes = F.transform(
            "tokens", lambda token, position: hash_token(position, token)[half]
        )
        return F.aggregate(
            token_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    exploded_tokens = (
        templates.select("node", F.split("template", " ").alias("tokens"))
        .filter(F.array_size("tokens") >= min_tokens)
        .withColumn("whole", F.array(hash_all_tokens(0), hash_all_tokens(1)))
        .select("node", "whole", F.posexplode("tokens"))
    )
    token_hash = hash_token(F.col("pos"), F.col("col"))
    blank_hash = hash_token(F.col("pos"), F.lit(" "))
    key_halves = (
        F.col("whole")[half].bitwiseXOR(token_hash[half]).bitwiseXOR(blank_hash[half])
        for half in (0, 1)
    )
    return exploded_tokens.select("node", F.struct(*key_halves).alias("key"))


def _sort_tokens_by_frequency(templates: DataFrame) -> DataFrame:
    tokens = templates.select("id", F.explode("tokens").alias("token")).withColumn(
        "token", F.xxhash64("token")
    )
    frequencies = tokens.groupBy("token").agg(F.count("*").alias("holders"))
    ranked = F.sort_array(F.collect_list(F.struct("holders", "token")))["token"]
    return (
        null_safe_join(tokens, frequencies, ["token"])
        .groupBy("id")
        .agg(ranked.alias("ranked"), F.count("*").alias("size"))
    )


def _build_prefix_blocks(
    token_sets: DataFrame, threshold: float, crowded: int
) -> DataFrame:
    """Assign token sets to prefix-filter blocks, with a row for each ``block`` a set belongs to.

    ``skipped`` is the number of tokens skipped. ``leads`` is true if the set can be the smaller set of a pair.
    """

    def max_skipped_tokens(overlap_ratio: float) -> Column:
        return (
            F.col("size") - F.ceil(F.col("size") * overlap_ratio - _FLOAT_TOLERANCE)
        ).cast("int")

    pending = token_sets.withColumns(
        {"block": F.lit(0).cast("bigint"), "skipped": F.lit(0)}
    )
    result = None
    for depth in range(_MAX_TOKENS_PER_KEY):
        # An out-of-range index returns null, so two sets with no shared tokens left still get the same block key.
        assignments = materialize(
            pending.withColumn(
                "skipped",
                F.explode(F.sequence("skipped", max_skipped_tokens(threshold))),
            ).select(
                *token_sets.columns,
                "skipped",
                F.xxhash64("block", F.get("ranked", F.col("skipped") + depth)).alias(
                    "block"
                ),
                (
                    F.col("skipped")
                    <= max_skipped_tokens(2 * threshold / (1 + threshold))
                ).alias("leads"),
            )
        )
        block_sizes = assignments.groupBy("block").agg(
            F.count("*").alias("members"), F.count_if("leads").alias("leaders")
        )
        blocks, metrics = materialize_with_metrics(
            block_sizes.filter((F.col("members") > 1) & (F.col("leaders") > 0)).select(
                "block",
                F.ceil(F.col("members") * F.col("leaders") / _PAIRS_PER_TILE).alias(
                    "tiles"
                ),
                (
                    (F.col("leaders") > crowded)
                    & F.lit(depth + 1 < _MAX_TOKENS_PER_KEY)
                ).alias("divide"),
            ),
            to_divide=F.count_if("divide"),
        )
        members = null_safe_join(assignments, blocks, ["block"])
        finalized = members.filter(~F.col("divide"))
        pending = members.filter("divide")
        result = finalized if result is None else result.unionByName(finalized)
        if not metrics["to_divide"]:
            break
    return result
