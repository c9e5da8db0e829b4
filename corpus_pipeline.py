"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's result to
the cluster's shared folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.benchmark_overlap import mark_overlaps
from quarry.llm.language_id import UNDETERMINED, predict, train
from quarry.llm.line_quality import assess_lines
from quarry.llm.near_duplicates import find_near_duplicates
from quarry.llm.token_stream import pack_stream
from quarry.llm.tokenizer import default_tokenizer
from quarry.runtime import materialize, read_table

#: Least probability of a document's language.
LEAST_SCORE = 0.5


def _same_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language is unclear. The languages are
    learned from the labelled documents; without any, no document counts as unclear."""
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The prediction's columns are added to copies, as documents may have columns of these names.
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")
    judged = predict(own, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return _same_columns(judged.select("row.*", "text"), docs)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that are no prose, and drops documents that fail the quality rules or lose too much text."""
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")
    judged = assess_lines(own).where("kept").select("row.*", F.col("clean_text").alias("text"))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _same_columns(judged, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the least id."""
    found = find_near_duplicates(docs)
    dropped = materialize(found.where("not kept").select("doc_id").distinct(), spark, "dropped-documents")
    # Both tables of ids grow with the corpus, so they are shuffled and never gathered in Spark's driver.
    left = docs.join(dropped.hint("merge"), "doc_id", "left_anti")
    # Rows that repeat an id are one document if they repeat its text, too.
    repeated = materialize(found.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), spark, "repeated-ids").hint("merge")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return _same_columns(left.join(repeated, "doc_id", "left_anti").unionByName(once), docs)


def drop_benchmark_overlaps(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")
    marked = mark_overlaps(own, read_table(spark, sf_dir, "benchmark"))
    return _same_columns(marked.where("n_hit = 0").select("row.*", "text"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents' tokens into sequences of 2,048."""
    return pack_stream(docs, default_tokenizer())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language identification", identify_languages),
    ("line quality", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_overlaps),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result has a row for each packed piece."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
