"""Running totals, previous values, ranks and quantiles that avoid sorting a large group in one task.

A window function processes each group in a single task. These operators instead range-partition large groups
into roughly equal parts, apply a window to each range, and use one summary row per range to propagate results
across range boundaries. They scan their input more than once, so pass a materialized DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.session import materialize_with_metrics

HOT_GROUP_ROWS = 50_000
_HOT_GROUP_SAMPLE_HITS = 50


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group. ``order_by`` must be ascending and have no ties.

    ``totals`` defines columns that hold running sums (0 if no rows precede), and ``latest`` defines columns that
    hold the last non-null value. If ``keys`` is empty, the whole DataFrame is one group.
    """
    totals, latest = totals or {}, latest or {}
    df = df.withColumns({**totals, **latest})

    def accumulate(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: F.coalesce(F.sum(name).over(preceding), F.lit(0)) for name in totals}
            | {name: F.last(name, ignorenulls=True).over(preceding) for name in latest}
        )

    if not keys:
        return _accumulate_by_range(
            df, keys, order_by, accumulate, list(totals), list(latest)
        )
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    hot_keys, hot_key_count = find_hot_keys(df, keys, hot_rows)
    if not hot_key_count:
        return accumulate(df, group_window)
    regular_df, skewed_df = (
        null_safe_join(df, hot_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return accumulate(regular_df, group_window).unionByName(
        _accumulate_by_range(
            skewed_df, keys, order_by, accumulate, list(totals), list(latest)
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], name: str = "place"
) -> DataFrame:
    """Add consecutive global row numbers starting at 1, sorted by ``order_by`` ascending."""
    return with_preceding_aggregates(
        df, [], order_by, totals={name: F.lit(1)}
    ).withColumn(name, F.col(name) + 1)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per group with row numbers. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Return each group's ``size`` and, for each quantile q, the value at rank ceil(q * size).

    ``counts`` has one row per group and value, with the value's frequency in ``occurrences``.
    """
    sizes = counts.groupBy(*keys).agg(F.sum("occurrences").alias("size"))
    ranked = with_preceding_aggregates(
        counts,
        keys,
        [value_col],
        totals={"smaller": F.col("occurrences")},
        hot_rows=hot_rows,
    )
    cumulative_count = F.col("smaller") + F.col("occurrences")
    quantile_exprs = [
        F.min(
            F.when(
                cumulative_count * q.denominator >= F.col("size") * q.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        null_safe_join(ranked, sizes, keys).groupBy(*keys, "size").agg(*quantile_exprs)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_GROUP_ROWS
) -> tuple[DataFrame, int]:
    """Return the keys estimated to have at least ``hot_rows`` rows, and the number of such keys.

    The estimate is based on a sample, so use it only to choose between plans that give exact results.
    """
    fraction = min(1.0, _HOT_GROUP_SAMPLE_HITS / hot_rows)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_seen"))
    )
    return sized_for_join(
        sample_counts.filter(F.col("_seen") >= fraction * hot_rows).select(*keys)
    )


def _accumulate_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    accumulate: Callable[[DataFrame, WindowSpec], DataFrame],
    totals: list[str],
    latest: list[str],
) -> DataFrame:
    # Spark samples range boundaries randomly, so materialize to give both branches the same partitioning.
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        cuts=F.max("_range"),
    )
    partial_results = accumulate(
        partitioned, Window.partitionBy("_range", *keys).orderBy(*order_by)
    )
    if not metrics["cuts"]:
        return partial_results.drop("_range")

    summaries = partitioned.groupBy("_range", *keys).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by))).alias(
                name
            )
            for name in latest
        ),
    )
    # A group has one summary per range, and at most one group carries over into each range. Both this window and
    # the broadcast below are therefore bounded by the number of shuffle partitions.
    summary_window = Window.partitionBy(F.col("_range") >= 0, *keys).orderBy("_range")
    carryover_df = (
        accumulate(
            summaries.withColumn("_continues", F.row_number().over(summary_window) > 1),
            summary_window,
        )
        .filter("_continues")
        .select("_range", *keys, F.struct(*totals, *latest).alias("_carried"))
    )
    carryover = F.col("_carried")
    return (
        null_safe_join(
            partial_results, F.broadcast(carryover_df), ["_range", *keys], "left"
        )
        .withColumns(
            {
                name: F.col(name) + F.coalesce(carryover[name], F.lit(0))
                for name in totals
            }
            | {name: F.coalesce(name, carryover[name]) for name in latest}
        )
        .drop("_range", "_carried")
    )
