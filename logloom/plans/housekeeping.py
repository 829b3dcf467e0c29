"""Retention, quarantine and filtering jobs. Each writes to a new folder and deletes nothing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.enrichment.replies import with_elements, with_reply
from logloom.operators.storage import LifecyclePolicy, with_tiers
from logloom.operators.summaries import get_invalid_summary_lines, parse_summaries
from logloom.operators.verdicts import (
    compute_noise_savings,
    with_as_of_label,
    filter_out_noise,
)


def run_retention(
    listing: DataFrame,
    output_path: str,
    as_of: date,
    policy: LifecyclePolicy = LifecyclePolicy(),
) -> DataFrame:
    """Write the file listing to ``status=retained`` and ``status=expired``, and return it with storage tiers."""
    status = F.when(F.col("tier") == "expired", "expired").otherwise("retained")
    return _write_by_status(
        with_tiers(listing, as_of, policy).withColumn("status", status), output_path
    )


def quarantine_bad_summaries(summary_lines: DataFrame, output_path: str) -> DataFrame:
    """Write invalid summary lines as JSON Lines and return all parsed summary lines."""
    summaries = parse_summaries(summary_lines)
    get_invalid_summary_lines(summaries).write.json(output_path)
    return summaries


def split_recorded_calls(calls: DataFrame, output_path: str) -> DataFrame:
    """Write calls to ``status=usable`` and ``status=failed``, and return the failed calls for resubmission."""
    parsed_calls = with_elements(with_reply(calls)).drop("elements", "body")
    status = F.when(F.col("reason").isNull(), "usable").otherwise("failed")
    return _write_by_status(
        parsed_calls.withColumn("status", status), output_path
    ).filter(F.col("status") == "failed")


def run_noise_filter(rows: DataFrame, labels: DataFrame, output_path: str) -> DataFrame:
    """Write rows with their as-of labels, excluding noise, and return the savings per service."""
    labelled = with_as_of_label(rows, labels)
    filter_out_noise(labelled).write.parquet(output_path)
    return compute_noise_savings(labelled)


def _write_by_status(df: DataFrame, output_path: str) -> DataFrame:
    df.write.partitionBy("status").parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(output_path)
