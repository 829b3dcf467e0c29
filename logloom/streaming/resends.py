"""Deduplicate resent records so they do not inflate template counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import MICROS_PER_SECOND, time_bucket
from logloom.functions.tokens import fingerprint
from logloom.session import materialize_with_metrics
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.snapshots import SnapshotStore
from logloom.sources.streams import start_batches
from logloom.sources.tables import SCHEMAS


def start_dropping_resends(
    records: DataFrame,
    output: str,
    progress: str,
    interval: str | None = None,
    within_seconds: int = 600,
) -> StreamingQuery:
    """Store each record unless its sender sent the same payload at most ``within_seconds`` earlier.

    Batches must be in arrival order. Each duplicate extends the window, so ``dropDuplicatesWithinWatermark`` is not
    suitable. State between batches holds only digests of the payloads seen in the latest window.
    """
    table = _get_deduplicated_records_table(records.sparkSession, output)
    state_store = SnapshotStore(
        records.sparkSession,
        f"{output}/recent",
        "sender string, digest binary, last_arrival bigint",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Only the first copy in a time bucket can be new, so bursts of duplicates are aggregated before the shuffle.
        bucket = time_bucket(F.col("arrived_at"), within_seconds).alias("slot")
        buckets = batch.groupBy(
            "sender", fingerprint(F.col("payload")).alias("digest"), bucket
        ).agg(
            F.min(F.struct("arrived_at", "record_id", "payload")).alias("first"),
            F.max(F.unix_micros("arrived_at")).alias("last_arrival"),
        )
        if (previous_state := state_store.latest(before=batch_id)) is not None:
            buckets = buckets.unionByName(previous_state, allowMissingColumns=True)
        window_spec = Window.partitionBy("sender", "digest").orderBy(
            F.asc_nulls_first("slot")
        )
        gap = F.unix_micros("first.arrived_at") - F.lag("last_arrival").over(
            window_spec
        )
        flag_cols = {
            "is_new": F.col("first").isNotNull()
            & F.coalesce(gap > within_seconds * MICROS_PER_SECOND, F.lit(True)),
            "is_last": F.lead("last_arrival").over(window_spec).isNull(),
        }
        flagged, metrics = materialize_with_metrics(
            buckets.withColumns(flag_cols), now=F.max("last_arrival")
        )
        table.replace_partitions(
            flagged.filter("is_new").select(
                "sender", "first.*", F.lit(batch_id).alias("batch")
            )
        )
        is_recent = (
            F.col("last_arrival")
            >= (metrics["now"] or 0) - within_seconds * MICROS_PER_SECOND
        )
        state_store.save(
            batch_id,
            flagged.filter(F.col("is_last") & is_recent).select(
                "sender", "digest", "last_arrival"
            ),
        )

    return start_batches(records, process_batch, progress, interval)


def read_deduplicated_records(spark: SparkSession, output: str) -> DataFrame:
    return _get_deduplicated_records_table(spark, output).read().drop("batch")


def _get_deduplicated_records_table(
    spark: SparkSession, output: str
) -> PartitionedTable:
    return PartitionedTable(
        spark,
        f"{output}/records",
        f"{SCHEMAS['stream_records']}, batch bigint",
        ["batch"],
    )
