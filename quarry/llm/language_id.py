"""Language identification with naive Bayes over hashed character n-grams.

Training counts n-grams by language over all labelled documents: each task counts its own rows
into fixed-size tables, and Spark adds the tables up. The resulting matrix of log-probabilities
has a fixed number of columns, so it can be broadcast, and scoring is one array operation for
each block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.runtime import read_table

#: n-grams of 1 to this many characters, hashed into so many columns.
LONGEST, COLUMNS = 3, 1 << 15
#: Added to every n-gram count.
SMOOTHING = 0.5
#: Bounds the broadcast matrix at 64 MB.
MOST_LANGUAGES = 512
#: What texts without a letter are called.
UNDETERMINED = "und"
#: Characters handled at a time.
BLOCK_CHARS = 1 << 19

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: Digits, punctuation and white space of ASCII all count as the same separator.
_FOLDED = np.array([ord(chr(i).lower()) if chr(i).isalpha() else 0x20 for i in range(128)], np.uint32)


class Model(NamedTuple):
    """``weights[n-gram column, language]`` and ``priors[language]`` are natural log-probabilities."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def ngram_columns(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of each text, one after the other, and the texts' starts among them.
    A separator stands before and after every text, so no n-gram reaches into the next."""
    lowered = [t.lower() for t in texts]
    chars = np.frombuffer((" " + " ".join(lowered) + " " * LONGEST).encode("utf-32-le", "surrogatepass"), "<u4").copy()
    ascii_ = chars < 128
    chars[ascii_] = _FOLDED[chars[ascii_]]
    # Runs of separators count once.
    starts = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 0x20) | (chars[:-1] != 0x20)
    keep[starts] = True
    starts = (np.cumsum(keep) - 1)[starts]
    chars = np.concatenate([chars[keep], np.full(LONGEST, 0x20, np.uint32)])
    found = np.empty((starts[-1], LONGEST), np.uint32)
    hashed = np.zeros(starts[-1], np.uint32)
    for n in range(LONGEST):
        hashed = (hashed + chars[n : n + len(hashed)] + np.uint32(1)) * _MULTIPLIERS[n]
        found[:, n] = (hashed ^ (hashed >> np.uint32(15))) & np.uint32(COLUMNS - 1)
    return found, starts


def _blocks(texts: pa.Array, most: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    first, held, chars = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= most:
            yield first, held
            first, held, chars = i + 1, [], 0
    if held:
        yield first, held


def train(labelled: DataFrame, label_col: str = "lang", text_col: str = "text") -> Model:
    """Fit on every row with a text and a label. Without such rows the model knows no language."""
    rows = labelled.select(F.col(label_col).cast("string"), F.col(text_col)).where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    # At most COLUMNS + 1 rows for each language and task; column -1 counts documents.
    parts = rows.mapInArrow(_count, "language string, column int, n long")
    totals = parts.groupBy("language", "column").agg(F.sum("n").alias("n"))
    languages = [r[0] for r in totals.where("column = -1").select("language").orderBy("language").limit(MOST_LANGUAGES + 1).collect()]
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MOST_LANGUAGES} values")
    counts, priors = np.full((COLUMNS, len(languages)), SMOOTHING), np.ones(len(languages))
    if languages:
        table = totals.toArrow()
        language = np.searchsorted(np.array(languages, object), table["language"].to_numpy())
        column, n = table["column"].to_numpy(), table["n"].to_numpy()
        counts[column[column >= 0], language[column >= 0]] += n[column >= 0]
        priors[language[column < 0]] += n[column < 0]
    return Model(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(priors / priors.sum()))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for first, texts in _blocks(batch.column(1)):
            found, starts = ngram_columns(texts)
            labels = np.array(batch.column(0).slice(first, len(texts)).to_pylist(), object)
            for label in set(labels.tolist()):
                own = np.repeat(labels == label, np.diff(starts))
                table = counts.setdefault(label, np.zeros(COLUMNS + 1, np.int64))
                table[:-1] += np.bincount(found[own].ravel(), minlength=COLUMNS)
                table[-1] += (labels == label).sum()
    for label, table in counts.items():
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(used), pa.string()), pa.array(np.where(used == COLUMNS, -1, used).astype(np.int32)), pa.array(table[used])],
            names=["language", "column", "n"])


def predict(docs: DataFrame, model: Model, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability among the model's languages, to every row.

    Texts that are null or have no letter are ``und`` with score 0, and so is everything if the
    model knows no language. Of languages that tie, the first by name is taken; repeated rows are
    treated alike. Columns of ``docs`` with these two names are replaced.
    """
    added = ("lang_pred", "score")
    kept = [c for c in docs.columns if c not in added and (keep_text or c != text_col)]
    lettered: Column = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    rows = docs.select(lettered.alias("_lettered"), *(F.col(f"`{c}`") for c in kept))
    out = T.StructType([*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return rows.mapInArrow(lambda batches: _score(batches, shared), out)


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    languages, weights, priors = shared.value
    for batch in batches:
        for first, texts in _blocks(batch.column(0), max(1, BLOCK_CHARS * 4 // max(4, len(languages)))):
            known = ~np.asarray(batch.column(0).slice(first, len(texts)).is_null()) & bool(languages)
            names, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if known.any():
                found, starts = ngram_columns(texts)
                joint = np.zeros((len(texts), len(languages)))
                for n in range(LONGEST):
                    joint += np.add.reduceat(weights[found[:, n]], starts[:-1], axis=0, dtype=np.float64)
                joint += priors
                joint -= joint.max(axis=1, keepdims=True)
                best = joint.argmax(axis=1)
                names[known] = np.array(languages, object)[best[known]]
                score[known] = 1 / np.exp(joint[known]).sum(axis=1)
            own = [c.slice(first, len(texts)) for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([*own, pa.array(names, pa.string()), pa.array(score)], names=[*batch.schema.names[1:], "lang_pred", "score"])


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model, keep_text=False)
