"""Apply stored model verdicts and triage labels to log rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.levels import (
    SEVERITIES,
    TRIAGE_LABELS,
    label_to_rank,
    rank_to_label,
)
from logloom.functions.times import in_trailing_days, utc_date
from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.operators.core.ordering import number_rows
from logloom.session import materialize


def get_latest_verdicts(analyses: DataFrame) -> DataFrame:
    """Return the latest verdict per template, breaking ties by highest severity, then highest line count."""
    valid_analyses = analyses.withColumn(
        "severity", label_to_rank(SEVERITIES, F.col("level"))
    ).filter(F.col("template").isNotNull() & (F.col("severity") > 0))
    root_cause = F.col("possible_root_cause")
    sort_key = F.struct(
        -F.unix_micros("run_at"),
        -F.col("severity"),
        F.col("line_count").isNull(),
        F.bitwise_not("line_count"),
        root_cause.isNull(),
        root_cause,
    )
    return (
        valid_analyses.groupBy("template")
        .agg(
            F.min_by(
                F.struct("level", "line_count", "run_at", root_cause), sort_key
            ).alias("verdict"),
            F.count("*").alias("verdict_count"),
            (F.min("severity") != F.max("severity")).alias("wavering"),
        )
        .select("template", "verdict.*", "verdict_count", "wavering")
    )


def prioritize_verdicts(verdicts: DataFrame, rows: DataFrame, day: date) -> DataFrame:
    """Rank verdicts across all batches by descending severity, then by volume in the week ending on ``day``."""
    volumes = (
        rows.filter(in_trailing_days(F.col("ts"), day, 7))
        .groupBy(F.col("template_text").alias("template"))
        .agg(
            F.count("*").alias("cnt_7d"),
            F.count_distinct("service").alias("service_count"),
        )
    )
    with_volumes = (
        verdicts.select("template", "level").join(volumes, "template", "left").fillna(0)
    )
    return number_rows(
        materialize(with_volumes),
        [-label_to_rank(SEVERITIES, F.col("level")), -F.col("cnt_7d"), "template"],
    )


def compute_severity_exposure(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate daily volume by service and severity, counting ERROR or CRITICAL lines logged as DEBUG or INFO."""
    volumes = rows.groupBy(
        utc_date(F.col("ts")).alias("event_date"), "service", "template_text"
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("level").isin("DEBUG", "INFO")).alias("harmless"),
    )
    severities = verdicts.select(
        F.col("template").alias("template_text"), F.col("level").alias("severity")
    )
    understated_count = F.when(
        F.col("severity").isin("ERROR", "CRITICAL"), F.col("harmless")
    ).otherwise(0)
    return (
        null_safe_join(volumes, severities, ["template_text"], "left")
        .fillna({"severity": "UNRATED"})
        .groupBy("event_date", "service", "severity")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("template_text").alias("template_count"),
            F.sum(understated_count).alias("understated"),
        )
    )


def deduplicate_daily_labels(labels: DataFrame) -> DataFrame:
    """Keep the highest-priority valid ``label`` per template and ``label_date``."""
    return (
        labels.filter(
            F.col("template_id").isNotNull() & F.col("label").isin(*TRIAGE_LABELS)
        )
        .groupBy("template_id", "label_date")
        .agg(
            rank_to_label(
                TRIAGE_LABELS, F.max(label_to_rank(TRIAGE_LABELS, F.col("label")))
            ).alias("label")
        )
    )


def with_as_of_label(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the latest ``label`` assigned to each row's template strictly before the row's date.

    The as-of lookup runs once per template and date, so the log rows only need an equi-join.
    """
    join_keys = ["template_id", "_date"]
    dated_rows = rows.withColumn("_date", utc_date(F.col("ts")))
    template_dates = dated_rows.select(*join_keys).dropna().distinct()
    daily_labels = deduplicate_daily_labels(labels).withColumnRenamed(
        "label_date", "_date"
    )
    as_of_window = Window.partitionBy("template_id").orderBy(
        "_date", F.asc_nulls_first("label")
    )
    effective_labels, _ = sized_for_join(
        template_dates.unionByName(daily_labels, allowMissingColumns=True)
        .withColumn("in_force", F.last("label", ignorenulls=True).over(as_of_window))
        .filter(F.col("label").isNull() & F.col("in_force").isNotNull())
        .select(*join_keys, F.col("in_force").alias("label"))
    )
    return null_safe_join(dated_rows, effective_labels, join_keys, "left").drop("_date")


def filter_out_noise(labelled: DataFrame) -> DataFrame:
    return labelled.filter(~F.col("label").eqNullSafe("NOISE"))


def compute_noise_savings(labelled: DataFrame) -> DataFrame:
    """Count the rows and message bytes that ``filter_out_noise`` drops for each service."""
    is_noise = F.col("label") == "NOISE"
    return labelled.groupBy("service").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_noise).alias("dropped"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
        F.coalesce(F.sum(F.when(is_noise, F.octet_length("message"))), F.lit(0)).alias(
            "dropped_bytes"
        ),
    )
