"""Continuous template mining: stateful miners on the record stream and incremental catalogue updates from new files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.mining.catalogue import extend_catalogue
from logloom.operators.mining.online import resume_online
from logloom.operators.summaries import get_top_templates
from logloom.session import materialize_with_metrics
from logloom.settings import DEFAULTS, Settings
from logloom.sources.log_files import read_log_stream, with_position
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.runs import Run
from logloom.sources.snapshots import SnapshotStore
from logloom.sources.streams import start_batches
from logloom.sources.tables import repartition_if_small

_MOST_UNCOMPRESSED_LINES = 100_000


def start_online_mining(
    records: DataFrame,
    output: str,
    progress: str,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Label each record with its point-in-time template, using one miner per sender and saving state after each batch.

    Batches must be in arrival order. ``applyInPandasWithState`` would have to load all of a sender's records in a
    batch into memory to sort them; here Spark does the sort and the records are streamed through the miner.
    """
    table = _get_mined_records_table(records.sparkSession, output)
    state_store = SnapshotStore(
        records.sparkSession, f"{output}/miners", "sender string, state binary"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_states = state_store.latest(before=batch_id)
        order_by = ["arrived_at", "record_id"]
        labelled, states = resume_online(
            batch, previous_states, "sender", order_by, "record_id", "payload", settings
        )
        table.replace_partitions(labelled.withColumn("batch", F.lit(batch_id)))
        state_store.save(batch_id, states)

    return start_batches(records, process_batch, progress, interval)


def read_mined_records(spark: SparkSession, output: str) -> DataFrame:
    return _get_mined_records_table(spark, output).read().drop("batch")


def start_incremental_mining(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    state_dir: str,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Mine previously unprocessed files into the catalogue stored under ``state_dir``.

    Each batch is a run with its own ``-logs``, ``-template-summary`` and ``-template-changes`` folders.
    ``-template-changes`` maps old templates to new ones, so statistics can track a template as it is generalized.
    ``-logs`` stores each line as both raw text and template, so it is gzipped for runs of more than 100,000 lines.
    """
    snapshots = _get_catalogue_snapshots(spark, state_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if (first_row := batch.select("batch_time").first()) is None:
            return
        lines = repartition_if_small(with_position(batch))
        update = extend_catalogue(
            snapshots.latest(before=batch_id),
            lines,
            ["file_path", "position"],
            settings,
        )
        run = Run(spark, output_root, datetime.fromtimestamp(first_row.batch_time, UTC))
        counts, metrics = materialize_with_metrics(update.counts, lines=F.sum("count"))
        compression = "gzip" if metrics["lines"] > _MOST_UNCOMPRESSED_LINES else None
        run.write(
            f"{batch_id:06d}-logs",
            update.labelled.select("raw", "template"),
            compression,
        )
        run.write(f"{batch_id:06d}-template-changes", update.changes)
        run.write(f"{batch_id:06d}-template-summary", get_top_templates(counts))
        snapshots.save(batch_id, update.catalogue)

    # In a stream, current_timestamp() is the batch's planning time, so a replayed batch writes to the same folders.
    batch_time = F.unix_seconds(F.current_timestamp())
    log_stream = read_log_stream(spark, input_root, bytes_per_batch).withColumn(
        "batch_time", batch_time
    )
    return start_batches(log_stream, process_batch, f"{state_dir}/progress", interval)


def read_catalogue(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return the ``template`` and ``line_count`` of every cluster as of the latest run."""
    return (
        _get_catalogue_snapshots(spark, state_dir)
        .read()
        .select("template", "line_count")
    )


def _get_mined_records_table(spark: SparkSession, output: str) -> PartitionedTable:
    schema = "record_id bigint, sender string, template string, batch bigint"
    return PartitionedTable(spark, f"{output}/records", schema, ["batch"])


def _get_catalogue_snapshots(spark: SparkSession, state_dir: str) -> SnapshotStore:
    return SnapshotStore(
        spark,
        f"{state_dir}/catalogue",
        "token_count int, head string, template string, line_count bigint",
    )
