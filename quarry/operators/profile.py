"""Profiling and descriptive statistics as long tables (one row per column or group).

Moments come from one wide aggregate (a single scan however many columns). Exact quantiles
use a distributed selection instead of collecting a column: an approximate sketch gives cut points
around each wanted order statistic, one pass counts the rows between them, and only the rows
around a wanted one (a bounded slice of the data) are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window


def to_long(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "column_name",
            value: str = "value") -> DataFrame:
    """Unpivot ``cols`` to ``(by..., column_name, value double)``."""
    return df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(by), list(cols), name, value
    )


def _group_match(by, grp) -> Column:
    cond = F.lit(True)
    for b, v in zip(by, grp):
        cond = cond & F.col(b).eqNullSafe(F.lit(v))
    return cond


def order_statistics(
    src: DataFrame,
    x: str,
    by: Sequence[str],
    wanted: Sequence[tuple[tuple, int]],
    counts: dict[tuple, int],
    accuracy: int = 100_000,
) -> dict[tuple[tuple, int], float]:
    """Exact k-th smallest values (0-based ``k``) of column ``x`` per group.

    1. One ``percentile_approx`` sketch per group gives cut points around each wanted rank (rank error at
       most ``n/accuracy``).
    2. Each row finds its place among its group's cut points by binary search, and rows are counted by place.
       That tells which place holds each wanted rank, however many ranks there are.
    3. A rank that falls on a cut point is known then. Else the rows between two cut points are
       ranked, so a task never sorts more than these (about ``4n/accuracy``).

    Returns ``{(group, k): value}``; the result is small and built on the driver.
    """
    by = list(by)
    groups = {grp: i for i, grp in enumerate(dict.fromkeys(grp for grp, _ in wanted))}
    around = {(grp, k): [min(1.0, max(0.0, (k + side * (2 + 2 * counts[grp] / accuracy)) / counts[grp])) for side in (-1, 1)] for grp, k in wanted}
    levels = sorted({level for pair in around.values() for level in pair})
    sketches = {tuple(r[b] for b in by): r["_q"] for r in src.groupBy(*by).agg(F.percentile_approx(x, levels, accuracy).alias("_q")).collect()}
    own_levels = {grp: {level for (g, _), pair in around.items() if g == grp for level in pair} for grp in groups}
    cuts = [np.unique([float(q) for level, q in zip(levels, sketches[grp]) if level in own_levels[grp]]) for grp in groups]

    @pandas_udf("int")
    def place(group: pd.Series, value: pd.Series) -> pd.Series:
        """2 i + 1 on the i-th cut point, 2 i before it."""
        found = np.zeros(len(value), np.int32)
        for g in np.unique(group):
            rows = (group == g).to_numpy()
            found[rows] = sum(np.searchsorted(cuts[g], value[rows], side) for side in ("left", "right"))
        return pd.Series(found)

    number = F.element_at(F.create_map(*[F.lit(v) for grp, i in groups.items() for v in (_group_key_value(grp), i)]), _group_key([F.col(b) for b in by]))
    placed = src.select(number.alias("_g"), F.col(x).alias("_x")).where("_g IS NOT NULL").withColumn("_at", place("_g", "_x"))
    sizes = {(r["_g"], r["_at"]): r["count"] for r in placed.groupBy("_g", "_at").count().collect()}
    known, between = {}, []
    for g, (grp, own) in enumerate(zip(groups, cuts)):
        size = np.array([sizes.get((g, at), 0) for at in range(2 * len(own) + 1)])
        for k in (k for other, k in wanted if other == grp):
            at = int(np.searchsorted(np.cumsum(size), k, "right"))
            if at % 2:
                known[grp, k] = float(own[at // 2])
            else:
                between.append((g, at, k, k - int(size[:at].sum())))
    if between:
        targets = src.sparkSession.createDataFrame(between, "_g int, _at int, k long, rest long")
        # Equal values are counted before they are ranked, so a value that most rows share is one row.
        tied = placed.join(targets.select("_g", "_at").distinct(), ["_g", "_at"]).groupBy("_g", "_at", "_x").agg(F.count("*").alias("_n"))
        ranked = tied.withColumn("_to", F.sum("_n").over(Window.partitionBy("_g", "_at").orderBy("_x")))
        picked = ranked.join(targets, ["_g", "_at"]).where("rest < _to AND rest >= _to - _n").select("_g", "k", "_x").collect()
        names = list(groups)
        known |= {(names[r["_g"]], r["k"]): r["_x"] for r in picked}
    return known


def _group_key(cols: Sequence[Column]) -> Column:
    """Text key of a group (NULL parts kept apart from any text); a constant without groups."""
    if not cols:
        return F.lit("")
    return F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols])


def _group_key_value(grp: tuple) -> str:
    return "\u0001".join("\u0000" if v is None else (str(v).lower() if isinstance(v, bool) else str(v)) for v in grp)


def exact_quantiles(
    df: DataFrame,
    value: str,
    levels: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 100_000,
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (position ``p(n-1)``).

    Returns ``(by..., level, value)`` for every group with at least one non-null value.
    Exact, and distributed: see :func:`order_statistics`.
    """
    by = list(by)
    spark = df.sparkSession
    src = df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    counts = {tuple(r[b] for b in by): r["_n"] for r in src.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).collect()}
    plan, wanted = [], set()
    for grp, n in counts.items():
        for p in levels:
            pos = float(p) * (n - 1)
            k = int(math.floor(pos))
            k1 = min(k + 1, n - 1)
            plan.append((grp, float(p), k, k1, pos - k))
            wanted.update({(grp, k), (grp, k1)})
    stats = order_statistics(src, "_x", by, sorted(wanted, key=lambda t: (str(t[0]), t[1])), counts, accuracy) if wanted else {}
    rows = [(*grp, p, stats[(grp, k)] + frac * (stats[(grp, k1)] - stats[(grp, k)])) for grp, p, k, k1, frac in plan]
    schema = T.StructType([*[T.StructField(b, df.schema[b].dataType) for b in by],
                           T.StructField("level", T.DoubleType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def quantile_columns(df: DataFrame, value: str, levels: Sequence[float], names: Sequence[str],
                     by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles pivoted to one column per level: ``(by..., names...)``."""
    q = exact_quantiles(df, value, levels, by)
    aggs = [F.max(F.when(F.col("level") == F.lit(float(lv)), F.col("value"))).alias(nm) for lv, nm in zip(levels, names)]
    return q.groupBy(*by).agg(*aggs)


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: Spark type name, non-null count, row count and kind of variable.

    All counts come from one aggregate over the table.
    """
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    long = agg.unpivot(["__rows"], df.columns, "column_name", "non_null_count")
    meta = df.sparkSession.createDataFrame(
        [
            (f.name, f.dataType.simpleString(), "quantitative" if isinstance(f.dataType, T.NumericType) else "qualitative")
            for f in df.schema.fields
        ],
        "column_name string, data_type string, kind string",
    )
    return long.join(F.broadcast(meta), on="column_name").select(
        "column_name", "data_type", F.col("non_null_count").cast("bigint").alias("non_null_count"),
        F.col("__rows").cast("bigint").alias("row_count"), "kind"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, from one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return agg.unpivot([], df.columns, "column_name", "null_count")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    long = to_long(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = quantile_columns(long, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by=["column_name"])
    return moments.join(quarts, on="column_name", how="left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def shape_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population skewness ``m3/m2^1.5`` and excess kurtosis ``m4/m2^2 - 3`` with a symmetry class."""
    long = to_long(df, cols).where(F.col("value").isNotNull())
    out = long.groupBy("column_name").agg(
        F.skewness("value").alias("skewness"), F.kurtosis("value").alias("kurtosis")
    )
    a = F.abs(F.col("skewness"))
    return out.withColumn(
        "skew_class",
        F.when(a <= 0.5, "symmetric").when(a <= 1.0, "moderate").when(a.isNotNull(), "high"),
    )


def histogram(df: DataFrame, col: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins from min to max, last bin closed; ``count`` and ``density = count/(n*w)``.

    Every bin appears, empty ones with count 0. Returns ``(by..., bin, bin_start, bin_end,
    count, density)`` with bins numbered from 1.
    """
    by = list(by)
    x = F.col(col).cast("double")
    src = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull())
    rng = src.groupBy(*by).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"), F.count(F.lit(1)).alias("_n"))
    rng = rng.withColumn("_w", (F.col("_max") - F.col("_min")) / F.lit(bins))
    if by:
        binned = src.join(rng, on=by, how="inner")
    else:
        # One statistics row: attach it as literals rather than joining.
        r = rng.first()
        binned = src.withColumns({c: F.lit(r[c]) for c in ("_min", "_max", "_n", "_w")})
    idx = F.when(F.col("_w") <= 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_min")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    )
    counts = binned.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "_min", "_w", "_n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, on=[*by, "bin"], how="left")
    return full.select(
        *by,
        "bin",
        (F.col("_min") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
        (F.col("_min") + F.col("bin") * F.col("_w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.try_divide(F.coalesce(F.col("count"), F.lit(0)).cast("double"), F.col("_n") * F.col("_w")).alias("density"),
    )


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott's bandwidth ``s * n^(-1/5)``.

    A first aggregate gives n, s, min and max. The grid is then ``points`` literal values and
    the density one aggregate with one kernel sum per grid point: a single scan, partial sums
    per task, and no join or row explosion.
    """
    x = F.col(col).cast("double")
    src = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    st = src.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_x").alias("s"), F.min("_x").alias("lo"),
                 F.max("_x").alias("hi")).first()
    spark = df.sparkSession
    if not st["n"] or st["s"] is None or st["s"] == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = st["s"] * st["n"] ** -0.2
    start, stop = st["lo"] - 3 * h, st["hi"] + 3 * h
    grid = [start + i * (stop - start) / (points - 1) for i in range(points)]
    sums = src.agg(*[F.sum(F.exp(-0.5 * F.pow((F.lit(g) - F.col("_x")) / F.lit(h), 2))).alias(f"k{i}")
                     for i, g in enumerate(grid)])
    scale = 1.0 / (st["n"] * h * math.sqrt(2 * math.pi))
    long = sums.unpivot([], [f"k{i}" for i in range(points)], "_k", "_sum")
    return long.select(
        (F.substring(F.col("_k"), 2, 10).cast("int") + 1).alias("point"),
        (F.lit(start) + F.substring(F.col("_k"), 2, 10).cast("int") * F.lit((stop - start) / (points - 1))).alias("x"),
        (F.col("_sum") * F.lit(scale)).alias("density"),
    )


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are non-null; NULL when either is constant there."""
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, a.cast("double"))
    y = F.when(both, b.cast("double"))
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def correlation_pairs(df: DataFrame, cols: Sequence[str], lower_only: bool = True) -> DataFrame:
    """Pearson r for column pairs from one aggregate; ``(col_a, col_b, r)`` with col_a first in order."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]] if lower_only else [
        (a, b) for a in cols for b in cols if a != b
    ]
    aggs = [_safe_r(F.col(a), F.col(b)).alias(f"{i}") for i, (a, b) in enumerate(pairs)]
    row = df.agg(*aggs)
    meta = df.sparkSession.createDataFrame([(str(i), a, b) for i, (a, b) in enumerate(pairs)], "i string, col_a string, col_b string")
    long = row.unpivot([], [str(i) for i in range(len(pairs))], "i", "r")
    return long.join(F.broadcast(meta), on="i").select("col_a", "col_b", "r")


def _safe_r(a: Column, b: Column) -> Column:
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, a.cast("double"))
    y = F.when(both, b.cast("double"))
    sxx = F.var_pop(x)
    syy = F.var_pop(y)
    r = F.covar_pop(x, y) / F.sqrt(sxx * syy)
    # A constant column (zero spread, up to rounding) has no correlation.
    return F.when((sxx > 1e-300) & (syy > 1e-300) & (F.count(x) > 1), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlate_with(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Pearson r of each column with ``target``: ``(column_name, r)``."""
    row = df.agg(*[_safe_r(F.col(c), F.col(target)).alias(c) for c in cols])
    return row.unpivot([], list(cols), "column_name", "r")
