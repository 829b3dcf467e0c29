"""Track the lineage of templates that were generalized by later runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.core.joins import null_safe_join, sized_for_join
from logloom.session import Scratch


def resolve_latest_templates(changes: DataFrame) -> DataFrame:
    """Resolve each ``old_template`` to its ``latest`` version by following the chain of ``template`` changes.

    Uses pointer jumping, which doubles the path length on each iteration. Generalization is irreversible, so a
    cycle in the changes raises a ``ValueError``.
    """
    grouped_changes = changes.filter(
        F.col("old_template") != F.col("template")
    ).groupBy("old_template")
    with Scratch(changes.sparkSession) as scratch:
        mapping, template_count = scratch.store_counted(
            grouped_changes.agg(F.min("template").alias("latest"))
        )
        updated_count, iteration = template_count, 0
        while updated_count:
            if iteration > template_count.bit_length():
                raise ValueError("The template changes form a loop.")
            joined = null_safe_join(
                mapping, mapping.toDF("latest", "further"), ["latest"], "left"
            )
            joined, metrics = scratch.store_measured(joined, moved=F.count("further"))
            mapping = joined.select(
                "old_template", F.coalesce("further", "latest").alias("latest")
            )
            updated_count, iteration = metrics["moved"], iteration + 1
        return sized_for_join(mapping)[0]


def with_latest_template(
    df: DataFrame, changes: DataFrame, column: str = "template"
) -> DataFrame:
    """Replace each template in ``column`` with its latest version, and flag changed templates as ``widened``."""
    joined = null_safe_join(
        df, resolve_latest_templates(changes).toDF(column, "_latest"), [column], "left"
    )
    latest = F.col("_latest")
    return joined.withColumns(
        {column: F.coalesce(latest, column), "widened": latest.isNotNull()}
    ).drop("_latest")
