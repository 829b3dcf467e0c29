"""Label streaming records with templates mined from the landed logs, applying the same masking rules to both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.mining.matching import build_most_specific_matcher
from logloom.operators.patterns import with_pattern
from logloom.plans.mining import label_files
from logloom.settings import DEFAULTS, Settings
from logloom.sources.log_files import read_logs
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.snapshots import SnapshotStore
from logloom.sources.streams import start_batches


def start_live_labelling(
    records: DataFrame,
    landed: str,
    output: str,
    progress: str,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Store each record's most specific matching ``template``, or null if none matches or the record has no tokens.

    The first run mines each file under ``landed`` with a separate online miner and saves the templates in ``output``.
    Later runs reuse that catalogue unchanged. Payloads are matched as raw text, without parsing.
    """
    spark = records.sparkSession
    catalogue = SnapshotStore(spark, f"{output}/catalogue", "template string")
    table = _get_labelled_records_table(spark, output)
    if catalogue.latest() is None:
        templates = label_files(read_logs(spark, landed), settings).select("template")
        catalogue.save(0, templates.filter(F.col("template") != "").distinct())
    matcher = build_most_specific_matcher(catalogue.read(), "template", settings)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pattern = F.nullif("pattern", F.lit("")).alias("pattern")
        patterns = with_pattern(batch, "payload", settings).select("record_id", pattern)
        table.replace_partitions(
            matcher.match(patterns).withColumn("batch", F.lit(batch_id))
        )

    return start_batches(records, process_batch, progress, interval)


def read_labelled_records(spark: SparkSession, output: str) -> DataFrame:
    return _get_labelled_records_table(spark, output).read().drop("batch")


def _get_labelled_records_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        f"{output}/records",
        "record_id bigint, template string, batch bigint",
        ["batch"],
    )
