"""Schemas and readers for the log warehouse tables, stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "raw_lines": "line_id bigint, file_path string, sender string, raw string",
    "stream_records": "record_id bigint, arrived_at timestamp, sender string, payload string",
    "past_rows": (
        "template_id string, template_text string, ts timestamp, service string, level string, message string,"
        " parameters array<string>, run_at timestamp"
    ),
    "summary_lines": "file_path string, raw string",
    "template_snapshot": "cluster_id bigint, template string, line_count bigint",
    "model_calls": (
        "call_id bigint, batch_id bigint, task string, called_at timestamp,"
        " sent array<struct<template string, count bigint>>, error_text string, body string"
    ),
    "past_analyses": (
        "template string, run_at timestamp, pattern_name string, level string, line_count bigint,"
        " possible_root_cause string, impact string, relationships string"
    ),
    "triage_labels": "template_id string, label_date date, label string",
    "stored_objects": "file_path string, store string, size_bytes bigint, created_at timestamp",
    "mask_rules": "rule_no bigint, regex_pattern string, mask_with string",
}

_MIN_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text masking or parsing, repartitioning it if it is small."""
    return repartition_if_small(read_table(spark, data_dir, name))


def has_enough_splits(df: DataFrame) -> bool:
    """Return whether the source files of ``df`` are large enough to give every core an input split."""
    size_bytes = int(
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    return (
        size_bytes
        >= df.sparkSession.sparkContext.defaultParallelism * _MIN_BYTES_PER_CORE
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores; return a large input unchanged.

    Useful before masking or JSON parsing, which cost far more per row than the shuffle.
    """
    return (
        df
        if has_enough_splits(df)
        else df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
