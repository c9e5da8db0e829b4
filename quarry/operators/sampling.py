"""Reproducible samples and splits by a seeded hash, and resampling studies.

Selections are defined by the order ``(h(seed:key), key)`` and are exact: a sample of n is
exactly n rows, a split puts exactly ``ceil(f * n)`` rows in the test set. None of them
sorts the whole table. :func:`hash_cut` finds, per group, the cut in that order that admits
exactly k rows (a distributed selection); the sample or split is then a row predicate.
Resampling studies filter each replicate on a hash threshold before any shuffle, so only
about the sample size (plus a few standard deviations) of rows per replicate moves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quarry.functions.hashing import HASH_SPACE, paired_hashes, seeded_hash
from quarry.operators.profile import _group_match, order_statistics
from quarry.runtime import materialize, spread

# Pairs of row and replicate that a task hashes at a time, and drawn ones that it gathers before it passes them on.
HASHED_PAIRS, DRAWN_PAIRS = 32_768, 100_000


def with_hash(df: DataFrame, key: str, seed: str = "42", name: str = "_h") -> DataFrame:
    return df.withColumn(name, seeded_hash(seed, F.col(key)))


def hash_cut(
    df: DataFrame, hash_col: str, key: str, quotas: Mapping[tuple, int], by: Sequence[str] = ()
) -> Column:
    """Predicate that is true for exactly the ``quotas[group]`` smallest ``(hash, key)`` rows
    of each group (all rows when the quota reaches the group size, none for a quota of 0)."""
    by = list(by)
    counts = {tuple(r[b] for b in by): r["_n"] for r in df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).collect()}
    hashed = df.select(*by, F.col(hash_col).cast("double").alias("_hd"), F.col(key).alias("_key"))
    wanted = [(g, q - 1) for g, q in quotas.items() if g in counts and 0 < q < counts[g]]
    cuts = order_statistics(hashed, "_hd", by, wanted, counts) if wanted else {}
    # Rows tied with the cut hash (a 52-bit collision) are ordered by key: one aggregate counts the
    # rows strictly below every cut, one small query lists the tied rows.
    h = F.col("_hd")
    cut_groups = [(grp, q) for grp, q in quotas.items() if grp in counts and 0 < q < counts[grp]]
    below, ties = {}, {}
    if cut_groups:
        row = hashed.agg(*[F.count_if(_group_match(by, g) & (h < F.lit(cuts[(g, q - 1)]))).alias(f"c{i}")
                           for i, (g, q) in enumerate(cut_groups)]).first()
        below = {g: row[f"c{i}"] for i, (g, _) in enumerate(cut_groups)}
        tied = F.lit(False)
        for g, q in cut_groups:
            tied = tied | (_group_match(by, g) & (h == F.lit(cuts[(g, q - 1)])))
        for r in hashed.where(tied).select(*by, "_key").collect():
            ties.setdefault(tuple(r[b] for b in by), []).append(r["_key"])
    pred = F.lit(False)
    hd = F.col(hash_col).cast("double")
    for grp, q in quotas.items():
        g = _group_match(by, grp)
        if grp not in counts or q <= 0:
            continue
        if q >= counts[grp]:
            pred = pred | g
            continue
        c = cuts[(grp, q - 1)]
        last_key = sorted(ties[grp])[q - below[grp] - 1]
        pred = pred | (g & ((hd < F.lit(c)) | ((hd == F.lit(c)) & (F.col(key) <= F.lit(last_key)))))
    return pred


def sample_exact(df: DataFrame, n: int, key: str, seed: str = "42") -> DataFrame:
    """Exactly ``min(n, N)`` rows without replacement: the smallest ``(h(seed:key), key)``."""
    hashed = with_hash(df, key, seed)
    return hashed.where(hash_cut(hashed, "_h", key, {(): n})).drop("_h")


def quota_sizes(counts: Mapping[tuple, int], n: int) -> dict[tuple, int]:
    """``round(n * N_g / N)`` per stratum, halves to even, computed exactly."""
    total = sum(counts.values())
    return {g: round(Fraction(n * c, total)) for g, c in counts.items()} if total else {}


def sample_quota(df: DataFrame, stratum: str, n: int, key: str, seed: str = "42") -> DataFrame:
    """Quota sample: each stratum gets its rounded share of n, drawn by the seeded hash."""
    src = df.where(F.col(stratum).isNotNull())
    counts = {(r[stratum],): r["count"] for r in src.groupBy(stratum).count().collect()}
    hashed = with_hash(src, key, seed)
    return hashed.where(hash_cut(hashed, "_h", key, quota_sizes(counts, n), [stratum])).drop("_h")


def split_by_hash(df: DataFrame, key: str, test_fraction: float, seed: str = "42", name: str = "subset") -> DataFrame:
    """Label the ``ceil(test_fraction * n)`` smallest ``(h, key)`` rows 'test', the rest 'train'."""
    n = df.count()
    hashed = with_hash(df, key, seed)
    pred = hash_cut(hashed, "_h", key, {(): math.ceil(test_fraction * n)})
    return hashed.withColumn(name, F.when(pred, F.lit("test")).otherwise(F.lit("train"))).drop("_h")


def largest_remainder(counts: Mapping[tuple, int], total_take: int) -> dict[tuple, int]:
    """Split ``total_take`` over strata in proportion to their sizes: floors first, then one
    each by largest remainder, ties by stratum ascending."""
    n = sum(counts.values())
    base = {g: (total_take * c) // n for g, c in counts.items()}
    rest = total_take - sum(base.values())
    order = sorted(counts, key=lambda g: (-Fraction(total_take * counts[g], n) + base[g], g))
    for g in order[:rest]:
        base[g] += 1
    return base


def stratified_split(df: DataFrame, stratum: str, key: str, test_fraction: float, seed: str = "42",
                     name: str = "subset") -> DataFrame:
    """Stratified split keeping each stratum's share; rows with a NULL stratum are left out."""
    src = df.where(F.col(stratum).isNotNull())
    counts = {(r[stratum],): r["count"] for r in src.groupBy(stratum).count().collect()}
    total = sum(counts.values())
    quotas = largest_remainder(counts, math.ceil(test_fraction * total)) if total else {}
    hashed = with_hash(src, key, seed)
    pred = hash_cut(hashed, "_h", key, quotas, [stratum])
    return hashed.withColumn(name, F.when(pred, F.lit("test")).otherwise(F.lit("train"))).drop("_h")


def _cut_range(q: int, n: int, sigmas: float = 8.0) -> tuple[int, int]:
    """Hashes between which the q-th smallest of n rows lies, up to ``sigmas`` standard deviations."""
    if q >= n:
        return HASH_SPACE, HASH_SPACE
    margin = sigmas * math.sqrt(q) + 32
    return max(0, int((q - margin) / n * HASH_SPACE)), min(HASH_SPACE, math.ceil((q + margin) / n * HASH_SPACE))


def _text_table(texts: Sequence[bytes]) -> np.ndarray:
    """Texts of one length as a table of bytes."""
    return np.frombuffer(b"".join(texts), np.uint8).reshape(len(texts), -1 if texts[0] else 0)


def _by_length(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """The places of the texts of each length."""
    lengths = np.array([len(t) for t in texts])
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def _draw(rows: DataFrame, replicates: Sequence[tuple[int, int]], heads: Sequence[str], limits: Mapping[int, tuple[int, int]]) -> DataFrame:
    """What is drawn of ``rows`` (``_text``, ``_key``, ``_v``) for each ``(size, replicate)``, by the hash ``h(head || _text)``.

    Rows below the size's first limit come summed up, with -1 as hash ``_h`` and without a key; those from there to the second limit come
    one by one. ``n`` counts rows, ``known`` those with a value; ``total`` and ``squares`` are sums of their values and squares."""
    named = np.array(replicates, np.int32).reshape(-1, 2)
    texts = [h.encode() for h in heads]
    low, high = np.array([limits[size] for size, _ in replicates]).T
    schema = T.StructType([*T.StructType.fromDDL("size int, replicate int, _h long").fields, rows.schema["_key"],
                           *T.StructType.fromDDL("n long, known long, total double, squares double").fields])
    schema["_key"].nullable = True

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, keys = np.zeros((len(texts), 4)), None

        def batch_of(rep: np.ndarray, h: np.ndarray, keys: pa.Array, values: np.ndarray) -> pa.RecordBatch:
            counts = values[:, :2].astype(np.int64)
            columns = [named[rep, 0], named[rep, 1], h, keys, *counts.T, *values[:, 2:].T]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=schema.names)

        for batch in batches:
            keys, found, n = batch.column("_key"), [], 0
            value = batch.column("_v").to_numpy(zero_copy_only=False)
            known = ~np.isnan(value)
            value = np.where(known, value, 0)
            values = np.column_stack([np.ones(len(value)), known, value, value**2])
            tails = [t.encode() for t in batch.column("_text").to_pylist()]
            for rows_at in _by_length(tails):
                tail = _text_table([tails[i] for i in rows_at])
                for heads_at in _by_length(texts):
                    step = max(1, HASHED_PAIRS // len(tail))
                    for part in (heads_at[i : i + step] for i in range(0, len(heads_at), step)):
                        h = paired_hashes(_text_table([texts[i] for i in part]), tail)
                        below = h < low[part][:, None]
                        sums[part] += below @ values[rows_at]
                        rep, row = np.nonzero((h < high[part][:, None]) & ~below)
                        found.append((part[rep], rows_at[row], h[rep, row]))
                        n += len(rep)
                        if n >= DRAWN_PAIRS:
                            rep, row, h = (np.concatenate(x) for x in zip(*found))
                            yield batch_of(rep, h, keys.take(pa.array(row)), values[row])
                            found, n = [], 0
            if n:
                rep, row, h = (np.concatenate(x) for x in zip(*found))
                yield batch_of(rep, h, keys.take(pa.array(row)), values[row])
        if (used := np.flatnonzero(sums[:, 0])).size:
            yield batch_of(used, np.full(len(used), -1), pa.nulls(len(used), keys.type), sums[used])

    return rows.mapInArrow(drawn, schema)


def replicate_summaries(
    df: DataFrame,
    key: str,
    value: str,
    designs: Sequence[tuple[int, int]],
    seed: str = "42",
    size_in_seed: bool = True,
) -> DataFrame:
    """Count, mean and population variance of ``value`` in many hash-drawn samples.

    For each ``(size, replicates)`` design and replicate r the sample is the ``min(size, N)``
    rows with the smallest ``(h(seed:size:r:key), key)`` (``h(seed:r:key)`` without
    ``size_in_seed``). Returns ``(size, replicate, n, mean, var_pop)``.

    One map stage hashes every row for every (size, replicate). Rows far below the hash that cuts off
    the sample (eight standard deviations) are summed up there and those far above it are left
    out, so only rows near the cut reach the shuffle, where they are ranked. The small result is
    written once to the checkpoint folder. A replicate whose cut is elsewhere (probability of
    order 1e-15) is then drawn again from all rows.
    """
    n_rows, middle = df.agg(F.count("*"), F.coalesce(F.avg(F.col(value).cast("double")), F.lit(0.0))).first()
    # As in seeded_hash, a missing key adds nothing to the text, not even a colon. Values are measured from their mean, so that squares stay small.
    text = F.coalesce(F.concat(F.lit(":"), F.col(key).cast("string")), F.lit(""))
    src = spread(df.select(text.alias("_text"), F.col(key).alias("_key"), (F.col(value).cast("double") - F.lit(middle)).alias("_v")))
    wanted = [(size, r) for size, reps in designs for r in range(1, reps + 1)]
    quota = F.least("size", F.lit(n_rows))

    def summarise(replicates: Sequence[tuple[int, int]], limits: Mapping[int, tuple[int, int]]) -> DataFrame:
        heads = [f"{seed}:{size}:{r}" if size_in_seed else f"{seed}:{r}" for size, r in replicates]
        place = F.sum("n").over(Window.partitionBy("size", "replicate").orderBy("_h", "_key").rowsBetween(Window.unboundedPreceding, 0))
        # All sums of rows below the first limit come before the ranked rows; together they must fit in the sample.
        ranked = _draw(src, replicates, heads, limits).withColumn("_sampled", place <= quota)
        sums = ranked.groupBy("size", "replicate").agg(
            F.bool_or((F.col("_h") < 0) & ~F.col("_sampled")).alias("_over"), *[F.sum(F.when(F.col("_sampled"), F.col(c))).alias(c) for c in ("n", "known", "total", "squares")])
        mean = F.try_divide("total", "known")
        return sums.select("size", "replicate", "n", (mean + F.lit(middle)).alias("mean"), F.greatest(F.try_divide("squares", "known") - mean * mean, F.lit(0.0)).alias("var_pop"), "_over")

    first = materialize(summarise(wanted, {size: _cut_range(min(size, n_rows), n_rows) for size, _ in designs}), df.sparkSession, "replicate-summaries")
    full = first.where((F.col("n") >= quota) & ~F.col("_over"))
    redo = sorted(set(wanted) - {(r["size"], r["replicate"]) for r in full.select("size", "replicate").collect()})
    if redo and n_rows:
        full = full.unionByName(summarise(redo, {size: (0, HASH_SPACE) for size, _ in designs}))
    return full.drop("_over")
