"""Compute hourly anomaly scores from how far each hour's template counts deviate from the usual distribution.

This is the PCA anomaly detector of Xu, Huang, Fox, Patterson and Jordan (SOSP 2009). There can be millions of
templates but far fewer hours, so the components are computed from the hour-by-hour Gram matrix. The matrix is never
materialized: the executors compute its product with sixteen columns at a time, summing over templates.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import HOUR, time_bucket_start, time_bucket
from logloom.operators.trends import filter_rows_with_time_and_template
from logloom.session import materialize, materialize_counted

MAX_HOURS = 200_000
_BLOCK_SIZE = 16
_MAX_BASIS_SIZE = 12 * _BLOCK_SIZE
_MAX_ITERATIONS = 500
_CELLS_PER_CHUNK = 1 << 20


def score_hours(
    df: DataFrame, num_components: int = 3, max_hours: int = MAX_HOURS
) -> DataFrame:
    """Return ``hour_start``, ``line_count`` and ``score``, the squared residual of the centred, log-scaled counts.

    Each non-empty hour uses 3 KB of driver memory, so exceeding ``max_hours`` (default: 22 years) raises an error.
    """
    counts = materialize(
        filter_rows_with_time_and_template(df)
        .groupBy("template_id", time_bucket(F.col("ts"), HOUR).alias("hour"))
        .count()
    )
    log_count = F.log1p("count")
    hourly_stats, hour_count = materialize_counted(
        counts.groupBy("hour").agg(
            F.sum("count").alias("line_count"),
            F.sum(log_count * log_count).alias("square"),
        )
    )
    if hour_count > max_hours:
        raise ValueError(
            f"The rows fall into {hour_count} hours. Remove those with wrong clocks, or raise max_hours."
        )
    hours = np.sort(hourly_stats.select("hour").toArrow()["hour"].to_numpy())
    explained = np.zeros(len(hours))
    if len(hours):
        series = counts.groupBy("template_id").agg(
            F.collect_list(F.struct("hour", log_count.alias("value"))).alias("cells")
        )
        series = materialize(series.select("cells"))
        initial_block = np.random.default_rng(0).normal(size=(len(hours), _BLOCK_SIZE))
        explained = _compute_explained_squared_norms(
            lambda block: _multiply_gram_matrix(series, hours, block),
            initial_block,
            num_components,
        )

    explained_df = df.sparkSession.createDataFrame(
        pa.table({"hour": hours, "explained": explained})
    )
    score = F.greatest(F.col("square") - F.col("explained"), F.lit(0.0))
    hour_start = time_bucket_start(F.col("hour"), HOUR).alias("hour_start")
    return hourly_stats.join(explained_df, "hour").select(
        hour_start, "line_count", score.alias("score")
    )


def _compute_explained_squared_norms(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    initial_block: np.ndarray,
    num_components: int,
) -> np.ndarray:
    """Compute the part of each hour's squared norm explained by the mean and the top principal components.

    Uses a restarted block Krylov iteration. If ``initial_block`` spans all hours, the first iteration is exact.
    """
    basis = np.linalg.qr(initial_block)[0]
    hour_count = len(basis)
    initial_product = gram_matmul(
        np.column_stack([np.full(hour_count, 1 / hour_count), _centre_columns(basis)])
    )
    dot_with_mean, gram_basis = initial_product[:, 0], _centre_columns(
        initial_product[:, 1:]
    )
    for _ in range(_MAX_ITERATIONS):
        eigenvalues, eigenvectors = (
            np.flip(part, -1) for part in np.linalg.eigh(basis.T @ gram_basis)
        )
        basis, gram_basis = (
            basis @ eigenvectors[:, :_MAX_BASIS_SIZE],
            gram_basis @ eigenvectors[:, :_MAX_BASIS_SIZE],
        )
        residual = (
            gram_basis[:, :_BLOCK_SIZE]
            - basis[:, :_BLOCK_SIZE] * eigenvalues[:_BLOCK_SIZE]
        )
        if np.linalg.norm(residual[:, :num_components]) <= 1e-11 * max(
            eigenvalues[0], dot_with_mean.sum()
        ):
            return (
                2 * dot_with_mean
                - dot_with_mean.mean()
                + basis[:, :num_components] ** 2 @ eigenvalues[:num_components]
            )
        next_block = np.linalg.qr(np.column_stack([basis, residual]))[0][
            :, basis.shape[1] :
        ]
        basis, gram_basis = np.column_stack([basis, next_block]), np.column_stack(
            [gram_basis, _centre_columns(gram_matmul(_centre_columns(next_block)))]
        )
    raise ArithmeticError("The principal components did not converge.")


def _centre_columns(block: np.ndarray) -> np.ndarray:
    return block - block.mean(axis=0)


def _multiply_gram_matrix(
    series: DataFrame, hours: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix by ``block``, summing the contribution of each template in ``series``."""
    broadcast_inputs = series.sparkSession.sparkContext.broadcast((hours, block))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hours, block = broadcast_inputs.value
        product = np.zeros(block.shape)
        chunk_size = max(1, _CELLS_PER_CHUNK // len(hours))
        for chunk in (
            batch["cells"].slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        ):
            cell_hours, cell_values = (
                field.to_numpy() for field in chunk.flatten().flatten()
            )
            hour_indices, col_indices = np.unique(
                np.searchsorted(hours, cell_hours), return_inverse=True
            )
            dense = np.zeros((len(chunk), len(hour_indices)))
            dense[
                np.repeat(np.arange(len(chunk)), chunk.value_lengths().to_numpy()),
                col_indices,
            ] = cell_values
            product[hour_indices] += dense.T @ (dense @ block[hour_indices])
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                "sums": pa.array(list(product[nonzero_rows]), pa.list_(pa.float64())),
            }
        )

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sums")))
    partial_sums = series.mapInArrow(
        multiply_partition, "row bigint, sums array<double>"
    )
    totals = partial_sums.groupBy("row").agg(vector_sum.alias("sums")).toArrow()
    broadcast_inputs.unpersist()
    product = np.zeros(block.shape)
    product[totals["row"].to_numpy()] = (
        totals["sums"].combine_chunks().flatten().to_numpy().reshape(-1, block.shape[1])
    )
    return product
