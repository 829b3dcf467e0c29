"""Train classifiers on past LLM labels, so that new templates can be classified without an LLM call.

Both classifiers are naive Bayes over *terms*. The model is a table of counts applied with a join, so the vocabulary
size is not capped. Scores are summed in fixed point, which makes them deterministic regardless of partitioning.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.levels import LOG_LEVELS, label_to_rank
from logloom.functions.tokens import fingerprint, extract_words
from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.operators.verdicts import deduplicate_daily_labels

MODEL_SCHEMA = "term string, label string, count bigint"

_SMOOTHING = 0.3
_FIXED_POINT_SCALE = 1 << 24


def with_train_test_split(df: DataFrame, key: str) -> DataFrame:
    """Add ``split``, holding out a quarter of the labelled rows as the test set based only on a hash of ``key``."""
    is_test = F.substring(F.sha2(key, 256), 1, 1) <= "3"
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return df.withColumn("split", split)


def extract_text_terms(text: Column) -> Column:
    """Extract a template's unigrams and bigrams. Bigrams distinguish "no failures" from "failures"."""
    words = extract_words(F.coalesce(text, F.lit("")))
    next_words = F.slice(words, 2, F.array_size(words))
    return F.array_union(
        words,
        F.zip_with(
            words, next_words, lambda word, next_word: F.concat_ws(" ", word, next_word)
        ),
    )


def build_severity_examples(templates: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return ``template``, ``label``, ``split`` and ``terms`` for every template in either input."""
    labels = verdicts.select("template", F.col("level").alias("label"))
    labelled = templates.select("template").join(labels, "template", "full")
    return with_train_test_split(labelled, "template").withColumn(
        "terms", extract_text_terms(F.col("template"))
    )


def extract_triage_terms(logs: DataFrame) -> DataFrame:
    """Build ``terms`` for each ``template_id`` from its text, most frequent log level and log-scaled line count."""
    level = F.coalesce(label_to_rank(LOG_LEVELS, F.col("level")), F.lit(0))
    level_counts = (
        logs.filter(F.col("template_id").isNotNull())
        .groupBy("template_id", "template_text", level.alias("level"))
        .count()
    )
    templates = level_counts.groupBy("template_id").agg(
        F.min("template_text").alias("text"),
        F.max(F.struct(F.col("level") > 0, "count", "level"))["level"].alias("level"),
        F.floor(F.log(3.0, F.sum("count"))).alias("volume"),
    )
    metadata_terms = F.array(
        F.format_string("level=%s", "level"),
        F.format_string("level=%s volume=%s", "level", "volume"),
    )
    return templates.select(
        "template_id",
        F.concat(extract_text_terms(F.col("text")), metadata_terms).alias("terms"),
    )


def build_triage_examples(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``template_id``, the latest ``label``, ``split`` and ``terms`` for every template in the log table."""
    latest_labels = (
        deduplicate_daily_labels(labels)
        .groupBy("template_id")
        .agg(F.max_by("label", "label_date").alias("label"))
    )
    return with_train_test_split(
        extract_triage_terms(logs).join(latest_labels, "template_id", "left"),
        "template_id",
    )


def train(examples: DataFrame) -> DataFrame:
    """Count training examples per ``term`` and ``label``. The null term holds each label's total example count."""
    terms = F.array_append(F.array_distinct("terms"), F.lit(None).cast("string"))
    train_terms = examples.filter(F.col("split") == "train").select(
        F.explode(terms).alias("term"), "label"
    )
    return train_terms.groupBy("term", "label").count()


def predict(model: DataFrame, df: DataFrame, default_label: str) -> DataFrame:
    """Replace ``terms`` with the ``predicted`` label, falling back to ``default_label`` if the model is empty."""
    is_term = F.col("term").isNotNull()
    label_totals = model.groupBy("label").agg(
        F.sum(F.when(~is_term, F.col("count"))),
        F.sum(F.when(is_term, F.col("count")).otherwise(0)),
    )
    if not (classes := sorted(label_totals.collect())):
        return df.drop("terms").withColumn("predicted", F.lit(default_label))
    vocab_size = model.filter(is_term).select("term").distinct().count()

    def log_likelihood(label: str, total_terms: int) -> Column:
        term_count = F.sum(F.when(F.col("label") == label, F.col("count")).otherwise(0))
        return (
            F.log((term_count + _SMOOTHING) / (total_terms + _SMOOTHING * vocab_size))
            * _FIXED_POINT_SCALE
        ).cast("bigint")

    log_likelihoods = F.array(
        *(log_likelihood(label, total_terms) for label, _, total_terms in classes)
    ).alias("evidence")
    weights, _ = sized_for_join(
        model.filter(is_term).groupBy("term").agg(log_likelihoods)
    )
    scores = (
        F.struct(
            (
                F.coalesce(F.sum(F.col("evidence")[index]), F.lit(0))
                + int(math.log(example_count) * _FIXED_POINT_SCALE)
            ).alias("score"),
            F.lit(label).alias("label"),
        )
        for index, (label, example_count, _) in enumerate(classes)
    )
    fingerprinted = df.withColumn("_terms", fingerprint(F.to_json("terms")))
    terms = (
        fingerprinted.select("_terms", "terms")
        .distinct()
        .select("_terms", F.explode_outer("terms").alias("term"))
    )
    best_label = F.array_max(F.array(*scores))["label"].alias("predicted")
    predictions = (
        null_safe_join(terms, weights, ["term"], "left")
        .groupBy("_terms")
        .agg(best_label)
    )
    return null_safe_join(fingerprinted, predictions, ["_terms"]).drop(
        "terms", "_terms"
    )
