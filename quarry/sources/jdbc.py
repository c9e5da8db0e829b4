"""Relational databases over JDBC.

Reads are projected (only the named columns travel) and can be split into parallel range
scans on a numeric column. Writes append, creating the table with declared column types when
it is absent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Projected scan of ``table``. With a partition column and bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one."""
    source = f"(SELECT {', '.join(columns)} FROM {table}) q" if columns else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    if properties:
        reader = reader.options(**properties)
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Append ``df`` to ``table`` (created with ``column_types`` when absent), in batches and
    over at most ``max_connections`` parallel connections."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if properties:
        writer = writer.options(**properties)
    writer.save()
