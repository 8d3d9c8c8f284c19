"""Session helpers: shared scratch space and lineage cuts.

Jobs never pick a storage location of their own.  Intermediate tables, streaming checkpoints
and reports written by a job without an explicit output path go below the folder the session
names in ``spark.checkpoint.dir``; on a cluster that is a shared file system every executor
can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist intermediate state need a "
            "shared folder for it"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of recomputing the
    plan) and lets several outputs of a job share one computation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bucketed_table(df: DataFrame, name: str, key: str, buckets: int | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` below the checkpoint folder as a table bucketed by ``key`` and read it back.

    Scans of a bucketed table report hash partitioning on ``key``, so the repeated joins and
    aggregations on ``key`` of an iterative job reuse this layout instead of shuffling the table
    again on every pass.  The rows are dealt to the buckets first, so there is one file for each.
    Returns the table and its catalog name (for ``drop_table``).
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_buckets(df.repartition(n, key), name, key, n)


def write_buckets(df: DataFrame, name: str, key: str, buckets: int) -> tuple[DataFrame, str]:
    """``bucketed_table`` for rows that ``repartition(buckets, key)`` has dealt before: they are not shuffled again."""
    spark = df.sparkSession
    table = "quarry_" + "".join(c if c.isalnum() else "_" for c in name) + "_" + uuid.uuid4().hex
    df.write.bucketBy(buckets, key).option("path", scratch_path(spark, name)).saveAsTable(table)
    return spark.table(table), table


def drop_table(spark: SparkSession, table: str) -> None:
    """Remove the catalog entry made by ``bucketed_table``; the files stay with the checkpoints."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
