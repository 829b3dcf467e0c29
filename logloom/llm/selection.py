"""Deduplicate documents using the results of duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.core.joins import null_safe_join, sized_for_join

_JOIN_KEYS = ["doc_id", "text_key"]


def keep_representatives(
    documents: DataFrame, verdicts: DataFrame, doc_id: Column, text_key: Column
) -> DataFrame:
    """Keep one row per duplicate group. ``verdicts`` has ``doc_id``, ``text_key``, ``group_size`` and ``kept`` per row.

    Rows are joined on both id and text key, so null and duplicate ids are safe. The join includes only keys with rows
    to drop; as long as there are few of them, the documents are not shuffled.
    """
    key_counts = (
        verdicts.filter("group_size > 1")
        .groupBy(*_JOIN_KEYS, "kept")
        .agg(F.count("*").alias("rows"))
    )
    duplicate_keys, _ = sized_for_join(
        key_counts.filter("rows > 1 OR NOT kept").drop("rows")
    )
    keyed = documents.select(doc_id.cast("bigint"), text_key, F.struct("*")).toDF(
        *_JOIN_KEYS, "row"
    )
    deduplicated = null_safe_join(keyed, duplicate_keys, _JOIN_KEYS, "left_anti")
    if not (retained_keys := duplicate_keys.filter("kept")).isEmpty():
        deduplicated = deduplicated.unionByName(
            null_safe_join(
                keyed, retained_keys, _JOIN_KEYS, "left_semi"
            ).dropDuplicates(_JOIN_KEYS)
        )
    return deduplicated.select("row.*")
