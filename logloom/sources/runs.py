"""Read and write a run's JSON Lines output under ``yyyy/MM/dd/<yyyy-MM-ddTHH-mm-ss>-<kind>``."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.sources.folders import Location
from logloom.sources.log_files import read_logs
from logloom.sources.staging import configure_append
from logloom.sources.tables import empty_table


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read JSON Lines. Null fields are omitted on write, so pass a schema to guarantee every column is present."""
    return spark.read.json(path, schema)


def read_template_changes(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``old_template`` to ``template`` mappings from all runs under ``root``."""
    lines = read_logs(spark, root).filter(
        F.col("file_path").contains("-template-changes")
    )
    return lines.select(
        F.inline(F.array(F.from_json("raw", "old_template string, template string")))
    )


def append_missing_rows(
    path: str, df: DataFrame, key: str, mark_complete: bool
) -> DataFrame:
    """Append rows whose ``key`` is not yet stored at ``path`` and return all stored rows.

    The ``_SUCCESS`` marker is written only if ``mark_complete`` is set.
    """
    spark = df.sparkSession
    new_rows = df
    if Location(spark, path).glob("part-*"):
        new_rows = df.join(
            read_json_lines(spark, path, df.schema), key, "left_anti"
        ).select(*df.columns)
    configure_append(new_rows.write).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_complete
    ).json(path)
    return read_json_lines(spark, path, df.schema)


@dataclass(frozen=True)
class Run:
    """A job run, identified by its start time. Naive datetimes are treated as UTC."""

    spark: SparkSession
    root: str
    started_at: datetime

    def folder(self, kind: str) -> str:
        start_utc = (
            self.started_at.astimezone(UTC)
            if self.started_at.tzinfo
            else self.started_at
        )
        return f"{self.root.strip().rstrip('/')}/{start_utc:%Y/%m/%d/%Y-%m-%dT%H-%M-%S}-{kind}"

    def has(self, kind: str) -> bool:
        return Location(self.spark, self.folder(kind)).is_complete()

    def write(self, kind: str, df: DataFrame, compression: str | None = None) -> None:
        """Append ``df`` to the run's output folder, unless a previous attempt already committed that folder."""
        if self.has(kind):
            return
        if Location(self.spark, self.folder(kind)).glob("part-*"):
            raise FileExistsError(
                f"{self.folder(kind)} was left half committed; start a run with a new time"
            )
        configure_append(df.write).json(self.folder(kind), compression=compression)

    def read(self, kind: str, schema: str | StructType | None = None) -> DataFrame:
        """Read the ``kind`` output. If a schema is given and nothing was committed, return an empty DataFrame."""
        if schema is not None and not self.has(kind):
            return empty_table(self.spark, schema)
        return read_json_lines(self.spark, self.folder(kind), schema)
