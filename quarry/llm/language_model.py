"""Scores of texts under an n-gram model of the corpus.

Word counts are exact. Counts of word pairs are kept in a log-frequency Bloom filter (Talbot and Osborne,
Smoothed Bloom Filter Language Models): a pair with count ``c`` is entered once for each level up to
``1 + log2(c)``, and probing level after level until one is missing gives the quantised count back. Every pair is
entered, and the filter grows with their number. It is cut into segments by the pairs' hashes, so that no
worker holds all of it: texts send the pairs that they hold to the segments, and get their counts back.

A pair's share of its first word's occurrences is mixed with the word's own probability. How much it counts depends on
how many different words follow the first one (Witten and Bell's smoothing).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import SPACED, hashed_words, mixed
from quarry.runtime import materialize, read_table

#: Tokens whose counts a task adds up before it passes them on. A segment has the pairs of about as many tokens.
GROUP_TOKENS = 4_000_000
#: Bytes of text that are scored together, on average.
BLOCK_BYTES = 12_000_000
#: Bits of the filter for each entry, and how many of them an entry sets.
BITS_PER_ENTRY, PROBES = 10, 5
LEVELS = 64

#: The token after each text's last word.
END = np.uint64(0x5851F42D4C957F2D)


class Model(NamedTuple):
    """``segments`` has the counts of words and the filter of word pairs, by the first ``bits`` bits of their hashes. ``tokens``
    and ``words`` are the sum and the number of the word counts; a word that occurs c times is
    followed by about ``c ** followers`` different ones."""

    segments: DataFrame
    bits: int
    tokens: int
    words: int
    followers: float


def _streams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first one's index, all tokens with END after each text, and the texts' starts."""
    for words in hashed_words(texts, SPACED):
        n = np.diff(words.starts)
        starts = words.starts + np.arange(len(n) + 1)
        tokens = np.full(starts[-1], END, np.uint64)
        tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(len(n)), n)] = words.hashes
        yield words.first, tokens, starts


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it; a text's first word follows END."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _summed(batches: Iterator[pa.RecordBatch], hashes_of) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, n = [], 0
    for batch in batches:
        for _, tokens, _ in _streams(batch.column(0)):
            held.append(hashes_of(tokens))
            n += len(tokens)
            if n >= GROUP_TOKENS:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, n = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes, counts in _summed(batches, lambda tokens: tokens):
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))], names=["word", "c"])


def _deal_pairs(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of pairs, split into 2^bits segments by the first bits of their hashes. A pair is
    stored as the next 40 bits and a count of up to 255; larger counts repeat it."""
    for hashes, counts in _summed(batches, _pairs):
        repeats = (counts + 254) // 255
        hashes = np.repeat(hashes, repeats)
        left = np.repeat(counts, repeats) - 255 * (np.arange(len(hashes)) - np.repeat(np.cumsum(repeats) - repeats, repeats))
        edges = _edges(hashes, bits)
        rest, n = _rest(hashes, bits), np.minimum(left, 255).astype(np.uint8)
        packed = [_packed(rest[a:b]) + n[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << bits, dtype=np.int32)), pa.array(packed, pa.binary())], names=["segment", "pairs"])


def _edges(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each segment begins and ends among sorted hashes."""
    return np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def _packed(rest: np.ndarray) -> bytes:
    """40-bit numbers as bytes: the upper 32 bits of all, then the lower 8."""
    return (rest >> np.uint64(8)).astype("<u4").tobytes() + rest.astype(np.uint8).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, "<u4", n).astype(np.uint64) << np.uint64(8) | np.frombuffer(data, np.uint8, n, 4 * n)


def _rest(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes << np.uint64(bits)) >> np.uint64(24)


def _places(rest: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits of a segment that an entry sets."""
    h = mixed(rest + np.uint64(level << 40))
    step = (h >> np.uint64(32)) | np.uint64(1)
    for _ in range(PROBES):
        yield (h & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        h = h + step


def _build_segment(key: tuple, dealt: pa.Table, counts: pa.Table) -> pa.Table:
    """One segment of the model: its words with their counts, and the filter of its pairs."""
    rests, times = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
    for packed in dealt["pairs"]:
        data = packed.as_py()
        n = len(data) // 6
        rests.append(_unpacked(data, n))
        times.append(np.frombuffer(data, np.uint8, n, 5 * n))
    rest, count = np.concatenate(rests), np.concatenate(times)
    order = np.argsort(rest, kind="stable")
    rest, count = rest[order], count[order]
    first = np.flatnonzero(np.diff(rest, prepend=~rest[:1])) if len(rest) else np.zeros(0, np.int64)
    level = 1 + np.log2(np.add.reduceat(count.astype(np.int64), first)).astype(np.int64) if len(first) else first
    rest = rest[first]
    bits = np.zeros((int(level.sum()) * BITS_PER_ENTRY // 8 + 8) * 8, bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        for place in _places(rest[level >= k], k, len(bits)):
            bits[place] = True
    words = counts["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "distinct_pairs": [len(rest)], "filter": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                     "words": pa.array([words[order].tobytes()], pa.binary()), "counts": pa.array([counts["c"].to_numpy()[order].astype("<i8").tobytes()], pa.binary())})


def pair_levels(rest: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Quantised counts by repeated probing: 0 for pairs that aren't in the filter, k for counts of 2^(k-1) to 2^k - 1."""
    found, live = np.zeros(len(rest), np.uint8), np.arange(len(rest))
    for level in range(1, LEVELS):
        keep = np.ones(len(live), bool)
        for place in _places(rest[live], level, len(segment) * 8):
            keep &= (segment[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1
        live = live[keep]
        if not len(live):
            break
        found[live] = level
    return found


def fit(texts: DataFrame, text_col: str = "text") -> Model:
    """Learn from every row of ``texts``. Null texts are empty: they only add an end. Repeated rows count each time."""
    spark = texts.sparkSession
    rows = texts.select(F.col(text_col).alias("text"))
    counts = materialize(rows.mapInArrow(_count_words, "word long, c long").groupBy("word").agg(F.sum("c").alias("c")), spark, "word-counts")
    levels = counts.groupBy(F.floor(F.log2("c"))).agg(F.count("*").alias("words"), F.sum("c").alias("tokens")).toPandas()
    tokens, words = int(levels["tokens"].sum()), int(levels["words"].sum())

    bits = max(1, int(np.ceil(np.log2(max(1, tokens / GROUP_TOKENS)))))
    dealt = rows.mapInArrow(lambda b: _deal_pairs(b, bits), "segment int, pairs binary")
    of_segment = F.shiftrightunsigned("word", 64 - bits).cast("int").alias("segment")
    built = dealt.groupBy("segment").cogroup(counts.select(of_segment, "word", "c").groupBy("segment")).applyInArrow(
        _build_segment, "segment int, distinct_pairs long, filter binary, words binary, counts binary")
    segments = materialize(built, spark, "pair-filter")

    # The exponent with which the numbers of followers add up to the number of distinct pairs.
    pairs, low, high = segments.agg(F.sum("distinct_pairs")).first()[0] or 0, 0.0, 1.0
    mean = (levels["tokens"] / levels["words"]).astype(float)
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if (levels["words"] * mean**middle).sum() < pairs else (low, middle)
    return Model(segments, bits, tokens, words, high)


def _tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts and where each text begins."""
    tokens, starts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, own, begins in _streams(texts):
        starts.append(begins[1:] + starts[-1][-1])
        tokens.append(own)
    return np.concatenate(tokens), np.concatenate(starts)


def _ask(table: pa.Table, bits: int) -> pa.Table:
    """The distinct words and pairs of a block of texts, for each segment."""
    tokens, _ = _tokens_of(table["text"].combine_chunks())
    words, pairs = np.unique(tokens), np.unique(_pairs(tokens))
    rest, cuts = _rest(pairs, bits), list(zip(*(zip(e, e[1:]) for e in (_edges(words, bits), _edges(pairs, bits)))))
    return pa.table({"segment": np.arange(1 << bits, dtype=np.int32), "_block": pa.array([table["_block"][0].as_py()] * (1 << bits), pa.int32()),
                     "words": pa.array([words[a:b].tobytes() for (a, b), _ in cuts], pa.binary()), "pairs": pa.array([_packed(rest[a:b]) for _, (a, b) in cuts], pa.binary())})


def _answer(model: pa.Table, asked: pa.Table) -> pa.Table:
    """The counts of words and the levels of pairs, in the order of the question."""
    known, counts, segment = (np.frombuffer(model[c][0].as_py() if len(model) else b"", kind) for c, kind in (("words", "<u8"), ("counts", "<i8"), ("filter", np.uint8)))
    out_counts, out_levels = [], []
    for words, pairs in zip(asked["words"], asked["pairs"]):
        own = np.frombuffer(words.as_py(), "<u8")
        at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
        out_counts.append((np.where(known[at] == own, counts[at], 0) if len(known) else np.zeros(len(own), "<i8")).tobytes())
        rest = _unpacked(pairs.as_py(), len(pairs.as_py()) // 5)
        out_levels.append((pair_levels(rest, segment) if len(segment) else np.zeros(len(rest), np.uint8)).tobytes())
    return pa.table({"_block": asked["_block"], "segment": asked["segment"], "counts": pa.array(out_counts, pa.binary()), "levels": pa.array(out_levels, pa.binary())})


def _score(table: pa.Table, answers: pa.Table, total: float, followers: float) -> pa.Table:
    tokens, starts = _tokens_of(table["text"].combine_chunks())
    answers = answers.sort_by("segment")
    counts, levels = (np.frombuffer(b"".join(answers[c].to_pylist()), kind) for c, kind in (("counts", "<i8"), ("levels", np.uint8)))
    own = counts[np.unique(tokens, return_inverse=True)[1]]
    level = levels[np.unique(_pairs(tokens), return_inverse=True)[1]].astype(float)
    before = np.concatenate([own[-1:], own[:-1]])  # the first word follows an end, and the last token is one
    # The middle of a level's counts; no pair is more frequent than its words.
    pair = np.minimum(np.where(level > 1, 1.4, 1.0) * 2.0 ** (level - 1) * (level > 0), np.minimum(before, own))
    weight = before / np.maximum(before + np.maximum(before, 1.0) ** followers, 1)
    word = (own + 0.5) / total
    gain = np.log10(1 - weight + weight * pair / np.maximum(before, 1) / word)
    sums = [np.add.reduceat(x, starts[:-1]) for x in ((own > 0).astype(np.int64), np.log10(word), gain)]
    return pa.table([*table.drop(["text", "_block"]).columns, np.diff(starts), sums[0], sums[1], sums[1] + sums[2]],
                    names=[*table.drop(["text", "_block"]).column_names, "n_tokens", "n_known", "base_score", "score"])


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add the log10 probability of each row's text, in place of the text.

    Added columns: ``n_tokens`` (words and the end), ``n_known`` (tokens with a count),
    ``base_score`` (word counts alone, 0.5 added to each) and ``score`` (with pairs of words).
    Null and empty texts have one token, the end. An untrained model knows nothing, and both
    scores are those of its smoothing. Repeated rows are scored each. Columns of ``docs`` with these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_tokens", "n_known", "base_score", "score", text_col)]
    rows = docs.select(F.col(text_col).alias("text"), *(F.col(f"`{c}`") for c in kept))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    # By content, so that a block has the same rows if its task is repeated.
    hashed = [f"`{f.name}`" for f in rows.schema if not isinstance(f.dataType, T.MapType)]
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*hashed), F.lit(blocks)).cast("int")).repartition(blocks, "_block")
    bits, total, followers = model.bits, model.tokens + 0.5 * (model.words + 1), model.followers
    asked = rows.groupBy("_block").applyInArrow(lambda t: _ask(t, bits), "segment int, _block int, words binary, pairs binary")
    answers = model.segments.groupBy("segment").cogroup(asked.groupBy("segment")).applyInArrow(_answer, "_block int, segment int, counts binary, levels binary")
    out = T.StructType([*rows.schema[1:-1], *T.StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")])
    return rows.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(lambda t, a: _score(t, a, total, followers), out)


def run_language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = fit(docs.where(~F.coalesce(held_out, F.lit(False))))
    scored = score(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
