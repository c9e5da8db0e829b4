"""Token counts of documents through a cache of counts by content.

Corpora hold many copies, and the same corpus is counted again whenever it grows. A count
depends only on the text and the tokenizer, so counts are stored under a digest of both: a run
encodes only texts that no earlier run has seen, each of them once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokenizer import default_tokenizer, encoder, share_tokenizer
from quarry.runtime import read_table, scratch_path

#: Texts are encoded in groups of about this many characters, which bounds the ids in memory.
GROUP_CHARS = 4_000_000


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row of ``docs``, in place of the text.

    ``cache_path`` is a folder on shared storage; it may be new. Counts that this run had to make
    are appended to it. A null text counts as empty: no bytes, no tokens. Repeated rows all come
    back. Columns of ``docs`` that have the names of added ones are replaced.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_path)
    own = f"{cache_path.rstrip('/')}/tokenizer={shared.value['version']}"
    content = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    texts = docs.select(digest.alias("_digest"), content.alias("_text"))
    known = _read_cache(spark, own)
    if known is not None:
        texts = texts.join(known.select("_digest"), "_digest", "left_anti")
    # The aggregation keeps one row of each text in every task before anything is shuffled.
    misses = texts.dropDuplicates(["_digest"])
    misses.mapInArrow(lambda batches: _encode(batches, shared), "_digest binary, _tokens long").write.mode("append").parquet(own)

    # Runs that overlap may have stored a text twice, with the same count.
    counts = _read_cache(spark, own).groupBy("_digest").agg(F.max("_tokens").alias("_tokens"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens")]
    keyed = docs.select(*kept, F.octet_length(content).cast("long").alias("n_bytes"), digest.alias("_digest"))
    return keyed.join(counts, "_digest", "left").drop("_digest").withColumnRenamed("_tokens", "n_tokens")


def _read_cache(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("_digest binary, _tokens long").parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _encode(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    encode = encoder(shared)
    for batch in batches:
        texts, counts, group, chars = batch.column(1), [], [], 0
        for text in texts:
            group.append(text.as_py())
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                counts += map(len, encode(group))
                group, chars = [], 0
        counts += map(len, encode(group))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(counts, np.int64))], names=["_digest", "_tokens"])


def run_token_counts(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """Tokens of every document with the default tokenizer, and whether they exceed a context
    of ``limit`` tokens. Starts from an empty cache."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, default_tokenizer(), scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
