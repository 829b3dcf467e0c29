"""Spark session setup and helpers for storing intermediate results in the checkpoint directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.sources.folders import Location, OwnedFolder

_BYTES_PER_TASK = 32 << 20


def get_session(
    app_name: str = "logloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, sizing and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # The jobs repeat many short queries in every micro-batch. These three settings keep planning and
        # code generation overhead from dominating execution time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark setting. A streaming query started inside the block keeps the override."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="logloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass."""
    return _store_with_metrics(materialize, rows, metric_exprs)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_stored=F.count("*"))
    return materialized_df, metrics["rows_stored"]


class Scratch:
    """Context manager for temporary Parquet tables, whose directory is deleted on exit.

    The tables are stored under the checkpoint directory, so they survive executor loss. Any result needed after
    the ``with`` block must be materialized or written before it exits.

    Iterative algorithms need these tables too. A checkpoint inherits its plan's size estimate and every join
    multiplies it, so query planning stalls after about twenty iterations. A table's estimate comes from its files.
    """

    def __init__(self, spark: SparkSession):
        self._folder = OwnedFolder(
            Location(spark, get_checkpoint_dir(spark)), f"steps-{uuid.uuid4().hex}"
        )
        self._tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary table and read it back. Upstream shuffle files are cleaned up immediately."""
        spark = rows.sparkSession
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with temporary_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def store_measured(
        self, rows: DataFrame, **metric_exprs: Column
    ) -> tuple[DataFrame, dict]:
        """Store ``rows`` and collect aggregate metrics in the same pass."""
        return _store_with_metrics(self.store, rows, metric_exprs)

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Store ``rows`` and count them in the same pass."""
        stored_df, metrics = self.store_measured(rows, rows_stored=F.count("*"))
        return stored_df, metrics["rows_stored"]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, size_bytes: int | None) -> int:
    """Estimate the number of tasks needed to use every core and keep each task's share of ``size_bytes`` small.

    Spark would use the compressed size, but log lines take many times more space when a task sorts or groups them.
    """
    return max(
        spark.sparkContext.defaultParallelism, -(-(size_bytes or 0) // _BYTES_PER_TASK)
    )


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metric_exprs: dict[str, Column],
) -> tuple[DataFrame, dict]:
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    return store_fn(observed_df), observation.get
