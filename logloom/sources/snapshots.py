"""Persist streaming state between micro-batches as compressed Parquet snapshots."""

import uuid
from collections import deque

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.folders import Location, OwnedFolder
from logloom.sources.tables import empty_table

_RETAINED_VERSIONS = 3


class SnapshotStore:
    """Versioned table snapshots. Batch n reads the version before n, so a replayed batch starts from the same state.

    Old versions are deleted only if this instance wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._written: deque[OwnedFolder] = deque()

    def latest(self, before: float = float("inf")) -> DataFrame | None:
        """Return the latest committed snapshot with a version below ``before``, or None."""
        committed = [marker.parent for marker in self._root.glob("version-*/_SUCCESS")]
        candidates = [
            folder for folder in committed if int(folder.name.split("-")[1]) < before
        ]
        return (
            self._spark.read.schema(self._schema).parquet(max(map(str, candidates)))
            if candidates
            else None
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if there is none."""
        snapshot = self.latest()
        return empty_table(self._spark, self._schema) if snapshot is None else snapshot

    def save(self, version: int, df: DataFrame) -> None:
        folder = OwnedFolder(self._root, f"version-{version:012d}-{uuid.uuid4().hex}")
        df.write.parquet(str(folder), compression="zstd")
        self._written.append(folder)
        if len(self._written) > _RETAINED_VERSIONS:
            self._written.popleft().remove()
