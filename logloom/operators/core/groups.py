"""Process sorted groups sequentially without loading an entire group into memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 4096


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Strings go through NumPy, which is much faster than ``to_pylist``."""
    if pa.types.is_string(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return (
        [None] * len(column) if column.null_count == len(column) else column.to_pylist()
    )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str | StructType,
    num_partitions: int | None = None,
) -> DataFrame:
    """Call ``func`` on an iterator of each group's rows, sorted by ``order_by``, and return the rows it yields.

    Spark handles sorting and spilling. Unlike ``applyInPandas``, Python holds one Arrow batch at a time, and
    millions of tiny groups cost no more than a few large ones. Set ``num_partitions`` if ``func`` is
    compute-intensive, since Spark otherwise chooses the partition count from the data size.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    get_key = itemgetter(*(df.columns.index(key) for key in keys))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = chain.from_iterable(
            zip(*map(python_values, batch.columns)) for batch in batches
        )
        output_rows = chain.from_iterable(
            func(group) for _, group in groupby(input_rows, get_key)
        )
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    partitioned = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )
