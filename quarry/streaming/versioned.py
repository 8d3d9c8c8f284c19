"""Tables published once per micro-batch, for exactly-once results from ``foreachBatch``.

Version ``n`` of a table is written by micro-batch ``n`` (overwriting any partial attempt) and
then recorded in a small commit log.  A micro-batch always derives its version from the latest
version committed *before* it, so re-running a batch after a failure reproduces the same
output, and readers only ever see committed versions.

``ChangeTable`` is for tables too large to write again with every batch: batches are appended as
they come, and which row of a key counts is settled on reading.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import dedupe_last


class VersionedTable:
    """A Parquet table with one directory per committed version under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/_commits")
        except AnalysisException:
            return None

    def latest_version(self, before: int | None = None) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("version") < before)
        row = commits.agg(F.max("version")).first()
        return None if row is None or row[0] is None else int(row[0])

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the latest committed one (an empty table before the first)."""
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v}")

    def read_before(self, version: int) -> DataFrame:
        """The latest version committed before ``version``."""
        v = self.latest_version(before=version)
        return self.read(v) if v is not None else self.spark.createDataFrame([], self.schema)

    def publish(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self.spark.createDataFrame([(int(version),)], "version long").write.mode("append").parquet(f"{self.path}/_commits")


class ChangeTable:
    """A table of one row per ``key``, the one greatest by ``order``, kept as a base and later changes.

    Every ``compact_every`` batches the changes are merged into a new base, so reading never has to
    settle more batches than that.  Older bases and changes stay, for readers that began with them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, order: str, compact_every: int = 16):
        self.path = path.rstrip("/")
        self.base = VersionedTable(spark, f"{self.path}/base", schema)
        self.key, self.order, self.compact_every = key, order, compact_every

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of micro-batch ``batch_id``, in place of those of an earlier attempt at it."""
        dedupe_last(batch, self.key, self.order).write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.base.publish(self._resolved(self.base.latest_version(before=batch_id)), batch_id)

    def read(self) -> DataFrame:
        """The current row of every key."""
        return self._resolved(self.base.latest_version())

    def _resolved(self, version: int | None) -> DataFrame:
        base = self.base.read(version) if version is not None else self.base.spark.createDataFrame([], self.base.schema)
        try:
            changes = self.base.spark.read.schema(self.base.schema).parquet(f"{self.path}/changes")
        except AnalysisException:  # no batch yet
            return base
        later = changes.where(F.col("batch") > (-1 if version is None else version)).select(*base.columns)
        return dedupe_last(base.unionByName(later), self.key, self.order).select(*base.columns)
