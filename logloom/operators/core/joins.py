"""Join helpers for nullable keys, skewed keys and inputs of unknown size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.session import materialize, materialize_with_metrics

BROADCAST_BYTES = 32 << 20
_MAX_BLOOM_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal.

    Unless one side is broadcast, both sides are shuffled, even if one was just grouped by the same keys.
    This plan shape lets adaptive query execution (AQE) split skewed partitions.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Uses a join because a window would process a large group in one task."""
    df = materialize(rows)
    return null_safe_join(
        df,
        df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggregates.items())),
        keys,
    )


def sized_for_join(
    rows: DataFrame, max_bytes: int = BROADCAST_BYTES, otherwise: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a typically small join input and add a broadcast hint if it fits within ``max_bytes``.

    Measuring up front avoids shuffling the other side. Larger inputs get the ``otherwise`` hint, if provided.
    Returns the DataFrame and its row count.
    """
    df, metrics = materialize_with_metrics(
        rows,
        rows_stored=F.count("*"),
        bytes_stored=F.sum(F.octet_length(F.to_json(F.struct(*rows.columns)))),
    )
    hint = "broadcast" if (metrics["bytes_stored"] or 0) <= max_bytes else otherwise
    return df.hint(hint) if hint else df, metrics["rows_stored"]


class BloomFilter:
    """A Bloom filter on join keys that drops most unmatched rows before the shuffle, with no false negatives.

    The filter is stored as a DataFrame of bounded size, so it can always be broadcast.
    """

    def __init__(self, build_df: DataFrame, key: str, count: int):
        key_hash = F.xxhash64(key)
        self._word = F.pmod(key_hash, F.lit(min(count + 1, _MAX_BLOOM_WORDS)))
        bit_positions = (
            F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63)
            for i in range(_BLOOM_BITS_PER_KEY)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
            for pos in bit_positions
        )
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        self._words = materialize(
            build_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def sift(self, rows: DataFrame) -> DataFrame:
        might_contain = (self._word == F.col("_word")) & (
            self._bits.bitwiseAND(F.col("_bits")) == self._bits
        )
        return rows.join(F.broadcast(self._words), might_contain, "left_semi")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, num_buckets: Column, salt: Column
) -> DataFrame:
    """Perform a many-to-many join, spreading each key across ``num_buckets`` salt buckets.

    ``num_buckets`` must have the same value for a given key on both sides. Left rows are assigned to one bucket
    by hashing ``salt``; right rows are replicated to every bucket.
    """
    salted = left.withColumn("_tile", F.pmod(F.xxhash64(salt), num_buckets))
    replicated = right.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))
    )
    replicated = replicated.drop(*(name for name in left.columns if name != key))
    return salted.join(replicated, [key, "_tile"]).drop("_tile")
