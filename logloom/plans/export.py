"""Run a user's SQL query and export the result as CSV files that round-trip losslessly."""

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


class ExportResult(NamedTuple):
    folder: str
    schema: StructType


def export_query(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object],
    output_root: str,
) -> ExportResult:
    """Save the result in a new folder under ``results/``. Spark binds ``:name`` parameters as values, never as SQL."""
    result = spark.sql(statement, dict(parameters))
    folder = f"{output_root}/results/{uuid.uuid4()}"
    result.write.options(**_CSV_OPTIONS).csv(folder)
    return ExportResult(folder, result.schema)


def read_export(spark: SparkSession, export: ExportResult) -> DataFrame:
    # The default nullValue is empty, which would make the reader parse quoted empty strings as null too.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel
    ).csv(export.folder, export.schema)
