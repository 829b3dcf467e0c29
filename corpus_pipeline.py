"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from logloom.llm.exact_duplicates import drop_exact_duplicates
from logloom.llm.languages import filter_by_language_score, train_language_model
from logloom.llm.near_duplicates import drop_near_duplicates
from logloom.llm.queries import pack_with_checksums, read_corpus
from logloom.session import new_workspace_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents; drop texts that are null, lack letters or match no language."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each connected component of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with token ids. Empty input yields no rows."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared workspace."""
    workspace = new_workspace_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{workspace}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{workspace}/{name}")
    return docs
