"""Rows that must meet many other rows, in blocks.

One side of a comparison is held in memory, block by block, while the other side streams past it. The
work is cut into numbered tiles and dealt over a fixed number of partitions, so neither the partitions nor a
task's memory grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_past(
    held: DataFrame, streamed: DataFrame, meet: Callable[[pd.DataFrame, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str
) -> DataFrame:
    """``meet(held rows, batches of streamed rows)`` for every tile.

    Both tables name each row's tile in ``_tile``, numbered from 0; rows that belong to several tiles are repeated.
    A tile without held rows is skipped. Columns that only one table has are null in the rows of the other."""
    both = held.withColumn("_streams", F.lit(False)).unionByName(streamed.withColumn("_streams", F.lit(True)), allowMissingColumns=True)
    partitions = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = both.withColumn("_tile", F.col("_tile").cast("long")).repartitionById(partitions, (F.col("_tile") % partitions).cast("int"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (part for batch in batches for part in batch.groupby(["_tile", "_streams"]))
        for _, tile in groupby(parts, lambda part: part[0][0]):
            own, others = [], iter(())
            for (_, streams), part in tile:
                if streams:
                    others = chain([part], (p for _, p in tile))
                    break
                own.append(part)
            if own:
                yield from meet(pd.concat(own), others)

    return rows.sortWithinPartitions("_tile", "_streams").mapInPandas(run, schema)
