"""Tables with Hive-style ``column=value`` partitions and partition-level writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.operators.core.joins import null_safe_join
from logloom.sources.folders import Location
from logloom.sources.staging import configure_append, recover, stage_and_publish
from logloom.sources.tables import empty_table

_MAX_PARTITIONS_IN_FILTER = 10_000


class PartitionedTable:
    """A partitioned table with an explicit schema. Reads return an empty DataFrame until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by: Sequence[str],
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.by = list(by)
        self.file_format = file_format
        self.schema = StructType.fromDDL(schema)

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def has_partitions(self) -> bool:
        return bool(Location(self.spark, self.path).glob(f"{self.by[0]}=*"))

    def read(self) -> DataFrame:
        if not self.exists():
            return empty_table(self.spark, self.schema)
        return self.spark.read.load(self.path, self.file_format, self.schema).select(
            *self.schema.names
        )

    def read_partitions_of(
        self, df: DataFrame, max_filter_partitions: int = _MAX_PARTITIONS_IN_FILTER
    ) -> DataFrame:
        """Read only the partitions whose values appear in ``df``.

        Up to ``max_filter_partitions`` partitions are listed in a filter to enable partition pruning. Bad timestamps
        can affect any number of partitions, so a semi join is used above that limit.
        """
        if not self.exists():
            return self.read()
        partition_key = F.to_json(F.struct(*self.by))
        affected_partitions = df.select(*self.by).distinct()
        keys = [
            key
            for (key,) in affected_partitions.select(partition_key).take(
                max_filter_partitions + 1
            )
        ]
        if len(keys) > max_filter_partitions:
            return null_safe_join(
                self.read(), affected_partitions, self.by, "left_semi"
            )
        return self.read().filter(partition_key.isin(keys))

    def append(self, df: DataFrame) -> None:
        configure_append(self._writer(self._clustered(df))).save(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self._replace(self._clustered(df))

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite the partition for ``value`` with ``df``, even if ``df`` is empty."""
        partition_dir = Location(self.spark, self.path) / f"{self.by[0]}={value}"
        if partition_dir.exists() and df.isEmpty():
            df.to(self.schema).drop(*self.by).write.save(
                str(partition_dir), self.file_format, mode="overwrite"
            )
        else:
            self.replace_partitions(df)

    def merge_once(
        self, step: str, build_merged_partitions: Callable[[], DataFrame]
    ) -> bool:
        """Overwrite partitions with data derived from their current contents, exactly once per ``step``.

        Returns False, without double counting, if the step was already merged or staged.
        """

        def stage(staging_dir: str) -> None:
            self._clustered(build_merged_partitions()).write.parquet(staging_dir)

        return stage_and_publish(self._journal(), step, stage, self._publish)

    def has_merged(self, step: str) -> bool:
        """Recover any interrupted merge and return whether ``step`` has been committed."""
        return recover(self._journal(), step, self._publish)

    def register(self, name: str) -> None:
        """Register the table and all its partitions in the catalog as the external table ``name``.

        An external table with the same name but a different location is dropped, leaving its files in place.
        A managed table is never replaced.
        """
        catalog = self.spark.catalog
        sql_args = {"name": name, "path": str(Location(self.spark, self.path))}
        if catalog.tableExists(name):
            description = self.spark.sql(
                "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", sql_args
            )
            metadata = {row.col_name: row.data_type for row in description.collect()}
            if metadata.get("Type") != "EXTERNAL":
                raise ValueError(f"{name} is already a view or a managed table")
            if metadata["Location"].replace(":///", ":/") != sql_args["path"]:
                self.spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING {self.file_format}"
            f" PARTITIONED BY ({', '.join(self.by)}) LOCATION :path",
            sql_args,
        )
        catalog.recoverPartitions(name)

    def _journal(self) -> Location:
        return Location(self.spark, self.path) / "_merges"

    def _publish(self, staging_dir: Location) -> None:
        self._replace(self.spark.read.schema(self.schema).parquet(str(staging_dir)))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance on the partition columns to avoid small files; AQE still splits large partitions across tasks."""
        return df.to(self.schema).hint("rebalance", *self.by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).partitionBy(*self.by)

    def _replace(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
