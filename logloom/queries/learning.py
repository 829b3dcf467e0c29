"""Queries that train models on historical verdicts, labels and log rows."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.learning.hours import score_hours
from logloom.operators.learning.topics import cluster_topics
from logloom.plans.training import train_severity, train_triage
from logloom.queries.summaries import latest_counts
from logloom.queries.verdicts import current_verdicts
from logloom.session import new_workspace_path
from logloom.sources.tables import read_table


def learn_template_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a severity classifier on past verdicts, save it, and predict a level for every template."""
    model_path = new_workspace_path(spark, "severity-model")
    return train_severity(
        latest_counts(spark, data_dir), current_verdicts(spark, data_dir), model_path
    )


def learn_triage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on past triage labels, save it, and predict a label for every template in the log table."""
    rows, labels = (
        read_table(spark, data_dir, name) for name in ("past_rows", "triage_labels")
    )
    return train_triage(rows, labels, new_workspace_path(spark, "triage-model"))


def cluster_template_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster templates into 16 topics by text similarity, so that related ones can be reviewed together."""
    return cluster_topics(latest_counts(spark, data_dir))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each hour based on how far its template distribution deviates from typical ones."""
    return score_hours(read_table(spark, data_dir, "past_rows"))
