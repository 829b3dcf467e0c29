"""Queries over template parameter values in the structured log table."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import parameter_values
from logloom.sources.tables import read_table

_SLOTS_SQL = """
    SELECT template_id, generate_subscripts(parameters, 1)::INT AS slot, unnest(parameters) AS value
    FROM past_rows WHERE template_id IS NOT NULL
"""


def parameter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each template parameter: cardinality, most frequent value and numeric range."""
    return parameter_values.profile_parameters(read_table(spark, data_dir, "past_rows"))


PARAMETER_PROFILE_SQL = f"""
    SELECT template_id, slot, sum(seen)::BIGINT AS value_count, count(*) AS distinct_values,
        first(value ORDER BY seen DESC, value) AS commonest, max(seen) AS commonest_count,
        min(number) AS min_integer, max(number) AS max_integer
    FROM (
        SELECT template_id, slot, value, count(*) AS seen,
            try_cast(regexp_extract(value, '^[-+]?[0-9]{{1,18}}$') AS BIGINT) AS number
        FROM ({_SLOTS_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2, 3
    ) GROUP BY template_id, slot
"""


def parameter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric outliers, such as very long wait times, in the parameters of otherwise normal templates."""
    return parameter_values.find_parameter_outliers(
        read_table(spark, data_dir, "past_rows")
    )


PARAMETER_OUTLIERS_SQL = f"""
    WITH numbers AS (
        SELECT template_id, slot, try_cast(value AS BIGINT) AS number FROM ({_SLOTS_SQL})
        WHERE regexp_full_match(value, '[-+]?[0-9]{{1,15}}')
    ), quartiles AS (
        SELECT template_id, slot, list(number ORDER BY number) AS sorted,
            sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
        FROM numbers GROUP BY 1, 2 HAVING count(*) >= 20
    )
    SELECT template_id, slot, number AS outlier, count(*) AS occurrences, q1, q3
    FROM numbers JOIN quartiles USING (template_id, slot) WHERE number > q3 + 10 * (q3 - q1) GROUP BY ALL
"""


def approx_heavy_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter parameter values, such as a single address or tenant, across all templates."""
    return parameter_values.find_heavy_hitters(read_table(spark, data_dir, "past_rows"))
