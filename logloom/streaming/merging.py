"""Two strategies for aggregating micro-batches into a partitioned table: merge on read and merge on write."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.session import materialize
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.streams import start_batches, get_batch_step_name

Transform = Callable[[DataFrame], DataFrame]


class PartialAggregateTable:
    """A table that stores each micro-batch's partial aggregates in separate partitions and merges them on read.

    Write cost depends only on the batch size, not on the size of existing partitions. Filters on the partition
    columns still benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by: Sequence[str],
        combine: Transform,
    ):
        self._summaries = PartitionedTable(
            spark, path, f"{schema}, batch string", [*by, "batch"]
        )
        self._combine = combine

    def read(self) -> DataFrame:
        partial_aggs = self._summaries.read().drop("batch")
        return self._combine(partial_aggs).select(*partial_aggs.columns)

    def start(
        self,
        stream: DataFrame,
        aggregate_batch: Transform,
        progress: str,
        interval: str | None,
    ) -> StreamingQuery:
        """Write each batch's partial aggregates. A replayed batch overwrites its own partitions."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._summaries.replace_partitions(
                aggregate_batch(batch).withColumn(
                    "batch", F.lit(get_batch_step_name(batch, batch_id))
                )
            )

        return start_batches(stream, process_batch, progress, interval)


def start_merging(
    stream: DataFrame,
    table: PartitionedTable,
    progress: str,
    interval: str | None,
    aggregate_batch: Transform,
    combine: Transform,
    get_partitions: Transform = lambda batch_agg: batch_agg,
) -> StreamingQuery:
    """Aggregate each batch and ``combine`` the result with the stored partitions selected by ``get_partitions``."""

    def build_merged_partitions(batch: DataFrame) -> DataFrame:
        if not table.has_partitions():
            return combine(aggregate_batch(batch))
        batch_agg = materialize(aggregate_batch(batch))
        return combine(
            table.read_partitions_of(get_partitions(batch_agg))
            .select(*batch_agg.columns)
            .union(batch_agg)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge_once(
            get_batch_step_name(batch, batch_id), lambda: build_merged_partitions(batch)
        )

    return start_batches(stream, process_batch, progress, interval)
