"""Exact deduplication in three stages, so that no task has to hold a large duplicate group.

Duplicates are pre-aggregated map-side, then aggregated by digest and salt, and finally merged across salts. Every
stage compares full texts, so the digest only determines partitioning.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.selection import keep_representatives
from logloom.llm.texts import limit_arrow_batch_size, slice_batches
from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.session import Scratch, materialize

SALTS = 1024
_LOCAL_BYTES = 16 << 20


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest as a lowercase hex string."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the largest id in its duplicate group), ``group_size``, ``kept`` and ``digest``.

    Identical texts are duplicates, with null treated as empty. Each input row yields one output row and counts
    towards its group size. Null ids rank lowest, and all rows in a group whose id equals ``keep_id`` are ``kept``.
    """
    limit_arrow_batch_size(documents.sparkSession)
    df = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    preaggregated = df.mapInArrow(
        partial(_preaggregate_batches, salts),
        "salt bigint, text string, ids array<bigint>",
    )
    with Scratch(documents.sparkSession) as scratch:
        salted = scratch.store(
            _aggregate_by_salt(
                preaggregated.withColumn("digest", digest(F.col("text")))
            )
        )
        members = null_safe_join(
            salted.drop("text"),
            _merge_across_salts(salted),
            ["digest", "salt", "variant"],
            "left",
        ).select(
            F.explode("ids").alias("doc_id"),
            F.coalesce("winner", "salt_winner").alias("keep_id"),
            F.coalesce("size", "salt_size").alias("group_size"),
            "digest",
        )
        is_representative = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return materialize(
            members.select(
                "doc_id",
                "keep_id",
                "group_size",
                is_representative.alias("kept"),
                "digest",
            )
        )


def drop_exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id per group and preserving all columns."""
    groups = find_exact_duplicates(documents, id_column, text_column).withColumnRenamed(
        "digest", "text_key"
    )
    return keep_representatives(
        documents, groups, F.col(id_column), sha256(F.coalesce(text_column, F.lit("")))
    )


def _preaggregate_batches(
    salts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct text in each batch, so the batch size bounds the length of each id list.

    The salt comes from the partition id, so a retried task salts every id the same way, regardless of batching.
    """
    salt = TaskContext.get().partitionId() % salts
    for batch in slice_batches(batches, _LOCAL_BYTES):
        grouped = (
            pa.table(batch)
            .group_by("text", use_threads=False)
            .aggregate([("doc_id", "list")])
        )
        columns = {
            "salt": pa.repeat(salt, len(grouped)),
            "text": grouped["text"],
            "ids": grouped["doc_id_list"],
        }
        yield from pa.table(columns).to_batches()


def _aggregate_by_salt(preaggregated: DataFrame) -> DataFrame:
    """Rank the distinct texts per digest and salt and count their duplicates. Only one row of each retains the text."""
    salt_window = Window.partitionBy("digest", "salt").orderBy("text")
    text_window = salt_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = preaggregated.withColumns(
        {
            "variant": F.dense_rank().over(salt_window),
            "wins": F.rank().over(salt_window) == F.row_number().over(salt_window),
            "salt_winner": F.max(F.array_max("ids")).over(text_window),
            "salt_size": F.sum(F.size("ids")).over(text_window),
        }
    )
    return ranked.withColumn("text", F.when(F.col("wins"), F.col("text")))


def _merge_across_salts(salted: DataFrame) -> DataFrame:
    """Compute each text's largest id (``winner``) and group ``size`` from at most one row per salt.

    A digest with a single representative is already final. It is not reshuffled as long as the remaining digests
    are few enough to broadcast.
    """
    representatives = salted.filter("wins")
    text_window = Window.partitionBy("digest", "text")
    duplicate_digests, _ = sized_for_join(
        representatives.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return representatives.join(duplicate_digests, "digest", "left_semi").select(
        "digest",
        "salt",
        "variant",
        F.max("salt_winner").over(text_window).alias("winner"),
        F.sum("salt_size").over(text_window).alias("size"),
    )
