"""Daily triage: a language model labels each template based on the day's statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.enrichment.calls import Caller
from logloom.operators.enrichment.prompts import make_batches
from logloom.operators.enrichment.stages import report_unanswered, triage
from logloom.operators.statistics import stats_for_date
from logloom.plans.statistics import get_stats_table
from logloom.session import materialize
from logloom.sources.partitioned import PartitionedTable

TRIAGE_BATCH_SIZE = 25


def run_triage(
    spark: SparkSession, stats_path: str, output_root: str, day: date, caller: Caller
) -> DataFrame:
    """Write and return the labels of ``day`` under ``interesting/date=<day>/``, replacing that date alone.

    Replies are logged in ``calls/<day>/``, and a rerun asks only about statistics that have no valid answer there.
    Templates left without one keep any label they had, and are added to ``unanswered/date=<day>/``.
    """
    stats = stats_for_date(get_stats_table(spark, stats_path).read(), day)
    batches = make_batches(stats, ["template_id"], TRIAGE_BATCH_SIZE)
    labels, unanswered = triage(
        batches, caller.logging_to(f"{output_root}/calls/{day}")
    )
    schema = "date string, template_id string, label string"
    date_filter = F.col("date") == day.isoformat()
    table = PartitionedTable(
        spark, f"{output_root}/interesting", schema, ["date"], "json"
    )
    labels = labels.withColumn("date", F.lit(day.isoformat()))
    if report_unanswered(unanswered, f"{output_root}/unanswered/date={day}"):
        unanswered_ids = unanswered.select(
            F.get_json_object("item", "$.template_id").alias("template_id")
        )
        labels = materialize(
            labels.unionByName(
                table.read()
                .filter(date_filter)
                .join(unanswered_ids, "template_id", "left_semi")
            )
        )
    table.replace_partition(day.isoformat(), labels)
    return table.read().filter(date_filter)
