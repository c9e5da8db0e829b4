"""Session helpers: where a job may write intermediate tables, and how it reads named tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; an already configured SparkContext
    checkpoint directory wins. Only when neither is set does the job fall back to a folder
    under the warehouse directory, which is shared storage by configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def make_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def read_rows(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Rows of a Parquet table that jobs add to. A table that nothing was written to yet has no rows."""
    make_folder(spark, path)
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    Cuts the lineage of iterative jobs (k-means sweeps, repeated fits) so that a lost
    executor recomputes from the written table instead of from the raw input.
    """
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least the cluster's default parallelism before a fan-out step.

    A small input stored as one file is one task; when each row then generates thousands of
    rows (replicate draws, grids), that task would do all the work alone. Inputs that already
    have enough partitions are returned unchanged, so large tables pay no extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
