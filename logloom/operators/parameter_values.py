"""Statistics on template parameter values, computed from the ``parameters`` column of the structured log table."""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.core.joins import null_safe_join
from logloom.operators.core.ordering import exact_quantiles
from logloom.session import materialize, materialize_with_metrics

_SLOT_KEYS = ["template_id", "slot"]
_VALUES_PER_COUNTER = 20


def profile_parameters(logs: DataFrame) -> DataFrame:
    """Compute the value count, distinct count, most frequent value and integer range for each template and slot."""
    counts = (
        _explode_parameters(logs)
        .groupBy(*_SLOT_KEYS, "value")
        .agg(F.count("*").alias("occurrences"))
    )
    integer_value = _as_integer(F.col("value"), max_digits=18)
    return counts.groupBy(*_SLOT_KEYS).agg(
        F.sum("occurrences").alias("value_count"),
        F.count("*").alias("distinct_values"),
        F.min(F.struct(-F.col("occurrences"), "value"))["value"].alias("commonest"),
        F.max("occurrences").alias("commonest_count"),
        F.min(integer_value).alias("min_integer"),
        F.max(integer_value).alias("max_integer"),
    )


def find_parameter_outliers(
    logs: DataFrame, min_samples: int = 20, iqr_multiplier: int = 10
) -> DataFrame:
    """Find integers more than ``iqr_multiplier`` interquartile ranges above the third quartile of their slot."""
    integers = (
        _explode_parameters(logs)
        .withColumn("value", _as_integer(F.col("value"), max_digits=15))
        .dropna(subset="value")
    )
    counts = materialize(
        integers.groupBy(*_SLOT_KEYS, "value").agg(F.count("*").alias("occurrences"))
    )
    quartiles = exact_quantiles(
        counts, _SLOT_KEYS, "value", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    q1, q3 = F.col("q1"), F.col("q3")
    return (
        null_safe_join(
            counts, quartiles.filter(F.col("size") >= min_samples), _SLOT_KEYS
        )
        .filter(F.col("value") > q3 + iqr_multiplier * (q3 - q1))
        .select(*_SLOT_KEYS, F.col("value").alias("outlier"), "occurrences", q1, q3)
    )


def find_heavy_hitters(
    logs: DataFrame, min_support: float = 0.005, max_error: float = 0.0001
) -> DataFrame:
    """Find non-numeric values that make up at least ``min_support`` of all such values, without shuffling the long tail.

    Uses lossy counting: each task counts one chunk at a time and emits only values whose relative frequency in the
    chunk exceeds ``max_error``. As a result, ``occurrences`` undercounts by at most ``max_error`` times the total
    value count, and there are no false negatives.
    """
    values = logs.select(F.explode("parameters").alias("parameter")).filter(
        ~F.col("parameter").rlike(r"^[-+]?\d++\z")
    )
    chunk_size = _VALUES_PER_COUNTER / max_error

    def count_frequent_values(chunk: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        chunk_total = sum(map(len, chunk))
        counts = pc.value_counts(pa.chunked_array(chunk))
        parameters, occurrences = counts.filter(
            pc.greater(counts.field("counts"), max_error * chunk_total)
        ).flatten()
        yield pa.record_batch(
            {"parameter": parameters.cast(pa.string()), "occurrences": occurrences}
        )
        yield pa.record_batch(
            {"parameter": pa.nulls(1, pa.string()), "occurrences": [chunk_total]}
        )

    def count_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch["parameter"].cast(pa.large_string()))
            if sum(map(len, chunk)) >= chunk_size:
                yield from count_frequent_values(chunk)
                chunk = []
        if chunk:
            yield from count_frequent_values(chunk)

    # The row with a null parameter is a sentinel that holds the total value count.
    partial_counts = values.mapInArrow(
        count_by_chunk, "parameter string, occurrences bigint"
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("parameter").agg(
            F.sum("occurrences").alias("occurrences")
        ),
        total=F.max("occurrences"),
    )
    return counts.dropna().filter(
        F.col("occurrences") >= (min_support - max_error) * (metrics["total"] or 0)
    )


def _explode_parameters(logs: DataFrame) -> DataFrame:
    return (
        logs.filter(F.col("template_id").isNotNull())
        .select("template_id", F.posexplode("parameters"))
        .select(
            "template_id", (F.col("pos") + 1).alias("slot"), F.col("col").alias("value")
        )
        .dropna(subset="value")
    )


def _as_integer(value: Column, max_digits: int) -> Column:
    return F.when(
        value.rlike(rf"^[-+]?\d{{1,{max_digits}}}\z"), value.try_cast("bigint")
    )
