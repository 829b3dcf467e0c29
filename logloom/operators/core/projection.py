"""Projection helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so later filters do not recompute them.

    Catalyst inlines an expression into every filter it pushes down, including null checks inferred from joins.
    For JSON parsing and masking, that multiplies the cost of a job. A generator acts as a pushdown barrier,
    and a single-row generator still supports whole-stage code generation.
    """
    temp_names = {name: f"_new_{name}" for name in columns}
    record = F.struct(*(expr.alias(temp_names[name]) for name, expr in columns.items()))
    projected = df.select("*", F.inline(F.array(record))).drop(*columns)
    return projected.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
