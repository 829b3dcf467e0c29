"""Build per-run template count summaries, and aggregate and compare them across mining runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.json_values import as_integer, as_text
from logloom.functions.tokens import template_id
from logloom.operators.core.joins import sized_for_join
from logloom.operators.core.ordering import with_preceding_aggregates
from logloom.operators.events import with_json_object
from logloom.operators.mining.lineage import with_latest_template
from logloom.session import materialize, materialize_with_metrics
from logloom.sources.log_files import SUMMARY_MARKER

SUMMARY_SCHEMA = "template string, count bigint"


def count_by_template(labelled: DataFrame) -> DataFrame:
    """Count lines per ``template``, treating null as its own group."""
    return labelled.groupBy("template").count()


def get_top_templates(counts: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort templates by descending count, then by text, keeping the top ``limit`` if given."""
    ranked = counts.orderBy(F.desc("count"), "template")
    return ranked if limit is None else ranked.limit(limit)


def parse_summaries(lines: DataFrame) -> DataFrame:
    """Filter to summary file lines and add ``run``, ``template``, ``count`` and ``problem`` (null if valid)."""
    summaries = with_json_object(
        lines.filter(F.col("file_path").contains(SUMMARY_MARKER)),
        "raw",
        ["template", "count"],
    )
    record = F.col("object")
    parsed = summaries.withColumns(
        {
            "run": F.substring_index("file_path", SUMMARY_MARKER, 1),
            "template": as_text(record["template"]),
            "count": as_integer(record["count"]),
        }
    )
    validation_error = (
        F.when(record.isNull(), "malformed")
        .when(F.col("template").isNull(), "no_template")
        .when(F.col("count").isNull(), "no_count")
    )
    return parsed.withColumn("problem", validation_error).drop("object")


def get_invalid_summary_lines(summaries: DataFrame) -> DataFrame:
    return summaries.dropna(subset="problem").select("file_path", "raw", "problem")


def get_latest_template_counts(summaries: DataFrame) -> DataFrame:
    """Return each template's ``count`` from its latest run. Runs reread old logs, so summing would double count."""
    return (
        _sum_counts_per_run(summaries)
        .groupBy("template")
        .agg(
            template_id(F.col("template")).alias("template_id"),
            F.max_by("count", "run").alias("count"),
            F.count("*").alias("run_count"),
            F.min("run").alias("first_run"),
            F.max("run").alias("last_run"),
        )
    )


def sum_template_counts(summaries: DataFrame, changes: DataFrame) -> DataFrame:
    """Sum ``count`` across runs with disjoint inputs, grouped by the latest version of each template."""
    counts = (
        summaries.dropna(subset="template")
        .groupBy("template")
        .agg(F.sum("count").alias("count"))
    )
    return (
        with_latest_template(counts, changes)
        .groupBy("template")
        .agg(F.sum("count").alias("count"))
    )


def rank_templates(counts: DataFrame) -> DataFrame:
    """Return each template's frequency rank (``place``), ``share`` of all lines and ``cumulative_share``."""
    count = F.col("count").cast("decimal(28, 0)")
    valid_counts, metrics = materialize_with_metrics(
        counts.select("template", "count").dropna(), total=F.sum(count)
    )
    total = F.lit(float(metrics["total"] or 0))
    ranked = with_preceding_aggregates(
        valid_counts,
        [],
        [-count, "template"],
        totals={"ahead": F.lit(1), "lines_ahead": count},
    )
    return ranked.select(
        "template",
        "count",
        (F.col("ahead") + 1).alias("place"),
        F.try_divide("count", total).alias("share"),
        F.try_divide((F.col("lines_ahead") + count).cast("double"), total).alias(
            "cumulative_share"
        ),
    )


def diff_consecutive_runs(summaries: DataFrame) -> DataFrame:
    """Compare each run with the previous one and return templates that were added, removed or changed in count."""
    counts = materialize(_sum_counts_per_run(summaries).fillna({"count": 0}))
    runs = with_preceding_aggregates(
        counts.select("run").distinct(),
        [],
        ["run"],
        latest={"earlier_run": F.col("run")},
    )
    run_pairs, _ = sized_for_join(runs.dropna())
    after = counts.join(run_pairs, "run", "left_semi").withColumnRenamed(
        "count", "count_after"
    )
    before = (
        counts.toDF("earlier_run", "template", "count_before")
        .join(run_pairs, "earlier_run")
        .drop("earlier_run")
    )
    change_type = F.when(F.col("count_before").isNull(), "new").when(
        F.col("count_after").isNull(), "gone"
    )
    return (
        after.join(before, ["run", "template"], "full")
        .filter(~F.col("count_before").eqNullSafe(F.col("count_after")))
        .select(
            "run",
            "template",
            change_type.otherwise("changed").alias("change"),
            "count_before",
            "count_after",
        )
    )


def _sum_counts_per_run(summaries: DataFrame) -> DataFrame:
    return (
        summaries.dropna(subset="template")
        .groupBy("run", "template")
        .agg(F.sum("count").alias("count"))
    )
