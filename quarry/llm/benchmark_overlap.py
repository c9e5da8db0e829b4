"""Benchmark passages in training documents, found by winnowing.

A test item leaks if a run of its words stands in a document. Comparing every run would move the
whole corpus, so each text is reduced to fingerprints: of all hashes of ``k`` consecutive words,
the least in each window of ``w`` neighbours. Two texts that share ``k + w - 1`` words in a row
share a window, and so its least hash. Joined fingerprints name the candidates, and extending
them word by word gives the exact overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import ALPHANUMERIC, Words, hashed_words, mixed, word_runs
from quarry.runtime import materialize, read_table

#: Shared words in a row that count as an overlap. A shorter item must occur as a whole.
SPAN_WORDS = 10


def least_in_windows(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Winnowed fingerprints that find every shared run of ``span`` words: for each window, its
    least hash of ``k`` words; then the windows' starts by text, and ``k``."""
    k = (span + 1) // 2
    hashes, starts = word_runs(words, k)
    windows = np.maximum(np.diff(starts) - (span - k), 0)
    first = np.concatenate([[0], np.cumsum(windows)])
    if not first[-1]:
        return np.zeros(0, np.uint64), first, k
    least = hashes[: len(hashes) - (span - k)].copy()
    for i in range(1, span - k + 1):
        np.minimum(least, hashes[i : len(hashes) - (span - k) + i], out=least)
    own = np.arange(first[-1]) + np.repeat(starts[:-1] - first[:-1], windows)
    return mixed(least[own] ^ np.uint64(span)), first, k


def _fingerprints(batches: Iterator[pa.RecordBatch], spans: list[int] | None) -> Iterator[pa.RecordBatch]:
    """The first column of each row, its number of words and its distinct fingerprints for each of
    ``spans`` (None: for the row's own span, which is all its words up to SPAN_WORDS)."""
    for batch in batches:
        for words in hashed_words(batch.column(1), ALPHANUMERIC):
            n = np.diff(words.starts)
            found: list[list[np.ndarray]] = [[] for _ in n]
            for span in range(1, SPAN_WORDS + 1) if spans is None else spans:
                least, first, _ = least_in_windows(words, span)
                for i in np.flatnonzero(np.diff(first)):
                    if spans is not None or min(n[i], SPAN_WORDS) == span:
                        found[i].append(np.unique(least[first[i] : first[i + 1]]))
            lengths = [sum(map(len, x)) for x in found]
            flat = np.concatenate([np.zeros(0, np.uint64), *(y for x in found for y in x)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(words.first, len(n)), pa.array(n.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]).astype(np.int32)), pa.array(flat)),
            ], names=["key", "n", "fingerprints"])


def mark_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add each document's overlaps with benchmark items to its row.

    Words are runs of letters and digits, in lower case for A-Z. Added columns: ``n_words``,
    ``spans`` (start and end of each overlapping run, in words, in order and apart from each
    other), ``n_hit`` (words in them) and ``items`` (ids, as sorted strings, of the items that occur). Null texts and
    texts without words overlap with nothing; nor do such items. Items without an id count as
    hits but are not named; repeated rows are treated alike. Columns of ``docs`` with the names
    of added ones are replaced. ``keep_text`` tells whether the text stays in the rows.
    """
    spark = docs.sparkSession
    keyed = "key long, n long, fingerprints array<bigint>"
    numbered = materialize(benchmark.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).cast("string").alias("id"),
                                            F.col(item_text).alias("words")).where("words is not null"), spark, "benchmark-items")
    prints = materialize(numbered.select("item", "words").mapInArrow(lambda b: _fingerprints(b, None), keyed), spark, "benchmark-fingerprints")
    # At most SPAN_WORDS numbers, whatever the size of the benchmark.
    spans = sorted(r[0] for r in prints.where("n > 0").select(F.least("n", F.lit(SPAN_WORDS))).distinct().collect())

    digest = F.unhex(F.sha2(F.col(text_col), 256))
    of_docs = docs.select(digest.alias("key"), F.col(text_col)).where(F.col(text_col).isNotNull())
    of_docs = of_docs.mapInArrow(lambda b: _fingerprints(b, spans), keyed.replace("key long", "key binary"))
    shared = of_docs.select("key", F.explode("fingerprints").alias("print")).join(
        prints.select(F.col("key").alias("item"), F.explode("fingerprints").alias("print")), "print")
    candidates = shared.select("key", "item").distinct().join(numbered, "item")
    candidates = materialize(candidates.groupBy("key").agg(F.collect_list(F.struct("id", "words")).alias("_items")), spark, "overlap-candidates")

    added = T.StructType.fromDDL("n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>")
    kept = [c for c in docs.columns if c not in added.names and c != text_col]
    rows = docs.select(F.col(f"`{text_col}`"), *(F.col(f"`{c}`") for c in kept), digest.alias("_key"))
    # The candidates grow with the corpus, so both sides are shuffled whatever their size today.
    rows = rows.join(candidates.withColumnRenamed("key", "_key").hint("merge"), "_key", "left").drop("_key")
    out = T.StructType([*(docs.schema[c] for c in ([text_col] if keep_text else []) + kept), *added])
    marked = rows.mapInArrow(lambda b: _extend(b, keep_text), out)
    return marked.select(*(F.col(f"`{c}`") for c in docs.columns if c in out.names and c not in added.names), *added.names)


def _runs_on_diagonals(doc: np.ndarray, item: np.ndarray, anchors: np.ndarray, span: int) -> list[tuple[int, int]]:
    """Runs of at least ``span`` equal words where the item starts at one of ``anchors`` in the document."""
    found = []
    for d in anchors.tolist():
        a, b = max(d, 0), min(d + len(item), len(doc))
        equal = np.concatenate([[False], doc[a:b] == item[a - d : b - d], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        found += [(a + s, a + e) for s, e in zip(edges[::2].tolist(), edges[1::2].tolist()) if e - s >= span]
    return found


def overlaps(doc: np.ndarray, items: list[np.ndarray]) -> list[list[tuple[int, int]]]:
    """Each item's runs in a document; both are given as word hashes."""
    def one(hashes: np.ndarray) -> Words:
        return Words(0, np.array([0, len(hashes)]), hashes)

    found: list[list[tuple[int, int]]] = []
    of_doc: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for item in items:
        span = min(len(item), SPAN_WORDS)
        if not span or len(doc) < span:
            found.append([])
            continue
        k = (span + 1) // 2
        if span not in of_doc:
            hashes = word_runs(one(doc), k)[0]
            order = np.argsort(hashes, kind="stable")
            of_doc[span] = hashes[order], order
        hashes, order = of_doc[span]
        own = word_runs(one(item), k)[0]
        # A shared window's least hash is among the item's, so anchors at these suffice.
        least = np.lib.stride_tricks.sliding_window_view(own, span - k + 1).argmin(axis=1)
        at = np.unique(least + np.arange(len(least)))
        lo, hi = np.searchsorted(hashes, own[at], "left"), np.searchsorted(hashes, own[at], "right")
        anchors = [order[a:b] - q for a, b, q in zip(lo, hi, at) if b > a]
        found.append(_runs_on_diagonals(doc, item, np.unique(np.concatenate(anchors)), span) if anchors else [])
    return found


def _extend(batches: Iterator[pa.RecordBatch], keep_text: bool) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        candidates = batch.column(batch.num_columns - 1)
        for words in hashed_words(batch.column(0), ALPHANUMERIC):
            counts = np.diff(words.starts)
            hits, spans, names = np.zeros(len(counts), np.int64), [], []
            for i in range(len(counts)):
                items = candidates[words.first + i].as_py()
                runs, ids = [], set()
                if items:
                    texts = [None] * len(items)
                    for of_items in hashed_words(pa.array([x["words"] for x in items]), ALPHANUMERIC):
                        for k, (a, b) in enumerate(zip(of_items.starts, of_items.starts[1:])):
                            texts[of_items.first + k] = of_items.hashes[a:b]
                    for item, found in zip(items, overlaps(words.hashes[words.starts[i] : words.starts[i + 1]], texts)):
                        runs += found
                        if found and item["id"] is not None:
                            ids.add(item["id"])
                merged: list[dict] = []
                for a, b in sorted(runs):
                    if merged and a <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], b)
                    else:
                        merged.append({"start": a, "end": b})
                hits[i] = sum(x["end"] - x["start"] for x in merged)
                spans.append(merged)
                names.append(sorted(ids, key=str.encode))
            kept = [batch.column(c).slice(words.first, len(counts)) for c in range(0 if keep_text else 1, batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(counts.astype(np.int64)), pa.array(hits), pa.array(spans, pa.list_(span)), pa.array(names, pa.list_(pa.string()))],
                names=[*batch.schema.names[0 if keep_text else 1 : -1], "n_words", "n_hit", "spans", "items"])


def run_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in a run of ten words from a benchmark item, with a digest of those items' ids."""
    marked = mark_overlaps(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"), keep_text=False)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
