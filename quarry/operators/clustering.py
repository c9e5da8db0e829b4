"""Clustering and nearest-neighbour operators that need many distance computations.

Distances are computed with NumPy inside tasks, which emit only partial aggregates (per-cluster
sums, the k best donors of a row); no pair of rows ever becomes a DataFrame row. Cluster centres
are broadcast. Where rows meet many others, one side is held in blocks of bounded size while the
other one streams past.

- :func:`kmeans_sweep`: Lloyd's algorithm for many models at once (every k and every restart),
  one Spark job for several iterations however many models run.
- :func:`silhouette_by_model`: exact mean Euclidean silhouette for several clusterings.
- :func:`knn_impute`: mean target of the k nearest donor rows, exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quarry.functions.hashing import HASH_SPACE, seeded_hash
from quarry.operators.blocks import stream_past
from quarry.runtime import materialize, spread

# Rows of a block, on average, that a task holds while others stream past.
BLOCK_ROWS = 4_096
# The same where a block may be larger, as only its sums leave a task: one row of them for each row that streams past.
SUMMED_ROWS = 32_768
# Rows of either side whose distances are in memory at once there, so that they stay in the processor's cache.
CACHED_ROWS = 256
# Distances of rows from centres or pivots that are in memory at once.
MEASURED = 262_144
# Copies of rows, one for each group to visit, that a task makes at a time.
VISITS = 50_000
# Donor groups are described to every task, so their number has a bound.
MOST_PIVOTS = 256
# The same for the groups of k-means.
MOST_GROUPS = 1_024
# Rows of a model, about, that may change clusters while its centres take several steps in one task.
OPEN_ROWS = 20_000
# Steps of the last one's length for which such rows are set apart, and first steps, which are long, for which none are.
STEPS_AHEAD, FIRST_STEPS = 32, 5
# Lloyd's algorithm always ends, but the more rows, the later. This only stops a run that rounding keeps moving.
MOST_ITERATIONS = 100_000


@dataclass
class KMeansModel:
    k: int
    restart: int
    centers: np.ndarray
    cost: float
    iterations: int
    converged: bool


def _points(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    return df.select(F.col(key).alias("_key"), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(features)])


def _matrix(pdf: pd.DataFrame, d: int) -> np.ndarray:
    return pdf[[f"_x{i}" for i in range(d)]].to_numpy(dtype=float)


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, its nearest centre and the squared distance from it."""
    # One matrix product orders the centres; measured from their middle, its terms are no larger than they need to be.
    middle = centers.mean(axis=0)
    near = centers - middle
    sizes, idx = (near**2).sum(axis=1), np.zeros(len(x), int)
    step = max(1, MEASURED // len(centers))
    for at in range(0, len(x), step):
        idx[at:at + step] = (sizes - 2 * ((x[at:at + step] - middle) @ near.T)).argmin(axis=1)
    return idx, ((x - centers[idx]) ** 2).sum(axis=1)


def _nearest_margin(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row, its nearest centre, the squared distance from it, and how much farther the next one is, at least."""
    middle = centers.mean(axis=0)
    x, near = x - middle, centers - middle
    own, sizes = (x**2).sum(axis=1), (near**2).sum(axis=1)
    gaps = sizes[:, None] - 2 * (near @ x.T)
    idx, squares, next_squares = np.zeros(len(x), int), gaps[0], np.full(len(x), np.inf)
    for j in range(1, len(centers)):
        idx[gaps[j] < squares] = j
        next_squares = np.minimum(next_squares, np.maximum(squares, gaps[j]))
        squares = np.minimum(squares, gaps[j])
    squares, next_squares = np.maximum(squares + own, 0), np.maximum(next_squares + own, 0)
    if len(centers) == 1:
        return idx, squares, next_squares
    # What rounding may have added is taken off, so that no row seems farther from a border than it is.
    farther = next_squares - squares - 1e-14 * (own + sizes.max())
    return idx, squares, farther / np.maximum(np.sqrt(next_squares) + np.sqrt(squares), 1e-150)


def _first_centers(points: DataFrame, d: int, restarts: int, seed: str) -> dict[int, np.ndarray]:
    """For each restart, the row with the smallest ``h(seed:restart:key)``: one bounded top-1
    query per restart, all in one job."""
    tops = [
        points.withColumn("_rep", F.lit(r)).withColumn("_h", seeded_hash(seed, F.lit(r), F.col("_key")))
        .orderBy("_h", "_key").limit(1)
        for r in range(1, restarts + 1)
    ]
    union = tops[0]
    for t in tops[1:]:
        union = union.unionByName(t)
    return {row["_rep"]: np.array([[row[f"_x{i}"] for i in range(d)]]) for row in union.collect()}


def _seed_centers(points: DataFrame, d: int, max_k: int, restarts: int, seed: str) -> dict[int, np.ndarray]:
    """k-means++ seeding for every restart at once, up to ``max_k`` centres.

    Step j picks, for every restart, the row maximising ``u ** (1 / w)`` where ``w`` is its squared
    distance to the nearest chosen centre and ``u`` a uniform number from the seeded hash of
    (restart, step, key): a D²-weighted draw that is reproducible on any partitioning. Each
    step is one job whose tasks return one candidate per restart.
    """
    chosen = _first_centers(points, d, restarts, seed)
    spark = points.sparkSession
    for step in range(2, max_k + 1):
        bc = spark.sparkContext.broadcast(chosen)

        def best(batches, bc=bc):
            top = {}
            for pdf in batches:
                x = _matrix(pdf, d)
                if not len(x):
                    continue
                for rep, centers in bc.value.items():
                    _, w = _nearest(x, centers)
                    u = pdf[f"_h{rep}"].to_numpy(dtype=float) / HASH_SPACE
                    with np.errstate(divide="ignore"):
                        score = np.where(w > 0, np.log(np.maximum(u, 1e-300)) / np.where(w > 0, w, 1.0), -np.inf)
                    i = int(np.argmax(score))
                    if np.isfinite(score[i]) and (rep not in top or score[i] > top[rep][0]):
                        top[rep] = (float(score[i]), *x[i].tolist())
            rows = [(rep, *vals) for rep, vals in top.items()]
            yield pd.DataFrame(rows, columns=["rep", "score"] + [f"_x{i}" for i in range(d)])

        drawn = points.withColumns({f"_h{rep}": seeded_hash(seed, rep, step, F.col("_key")) for rep in chosen})
        cand = drawn.mapInPandas(best, "rep int, score double, " + ", ".join(f"_x{i} double" for i in range(d)))
        picks = cand.groupBy("rep").agg(F.max_by(F.struct(*[F.col(f"_x{i}") for i in range(d)]), F.col("score")).alias("p")).collect()
        bc.unpersist()
        for row in picks:
            chosen[row["rep"]] = np.vstack([chosen[row["rep"]], [row["p"][f"_x{i}"] for i in range(d)]])
    return chosen


@dataclass
class RowGroups:
    """Rows around pivots: how many, the sums and squares of their offsets from the pivot, and the largest distance from it."""

    pivots: np.ndarray
    n: np.ndarray
    offsets: np.ndarray
    squares: np.ndarray
    radius: np.ndarray

    def margins(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each group's pivot, and by how much it is nearer than all others to every row of the group, at
        least: no row is farther from it, or nearer to another centre, than the pivot by more than the radius."""
        gaps = np.sqrt(((self.pivots[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
        nearest = gaps.argmin(axis=1)
        own = gaps[np.arange(len(gaps)), nearest]
        gaps[np.arange(len(gaps)), nearest] = np.inf
        return nearest, gaps.min(axis=1, initial=np.inf) * (1 - 1e-9) - own - 2 * self.radius


def _group_rows(points: DataFrame, d: int, group_rows: int) -> tuple[DataFrame, RowGroups]:
    """The points with the number of their nearest pivot in ``_group``, cached, and what is known of these groups."""
    most = max(1, min(MOST_GROUPS, points.count() // group_rows))
    pivots = _matrix(points.orderBy(F.xxhash64(*points.columns)).limit(most).toPandas(), d)

    def grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(_group=_nearest(_matrix(rows, d), pivots)[0] if len(rows) else 0)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, radius = np.zeros((len(pivots), 2 + d)), np.zeros(len(pivots))
        for rows in batches:
            group = rows["_group"].to_numpy()
            offsets = _matrix(rows, d) - pivots[group]
            squares = (offsets**2).sum(axis=1)
            total += np.stack([np.bincount(group, w, len(pivots)) for w in (None, squares, *offsets.T)], axis=1)
            np.maximum.at(radius, group, np.sqrt(squares))
        used = np.flatnonzero(total[:, 0])
        yield pd.DataFrame({"g": used, "n": total[used, 0].astype("int64"), "squares": total[used, 1], "radius": radius[used],
                            **{f"s{i}": total[used, 2 + i] for i in range(d)}})

    sums = [f"s{i}" for i in range(d)]
    rows = points.mapInPandas(grouped, T.StructType([*points.schema, T.StructField("_group", T.LongType())])).persist()
    found = rows.mapInPandas(summed, "g long, n long, squares double, radius double, " + ", ".join(f"{c} double" for c in sums)).groupBy("g").agg(
        F.sum("n").alias("n"), F.sum("squares").alias("squares"), F.max("radius").alias("radius"), *[F.sum(c).alias(c) for c in sums])
    table = found.toPandas().set_index("g").reindex(range(len(pivots))).fillna(0)
    return rows, RowGroups(pivots, table["n"].to_numpy(), table[sums].to_numpy(), table["squares"].to_numpy(), table["radius"].to_numpy())


def kmeans_sweep(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    ks: Sequence[int],
    restarts: int = 10,
    seed: str = "42",
    max_iter: int = MOST_ITERATIONS,
    tol: float = 1e-10,
    group_rows: int = 16,
    compared: Accumulator | None = None,
) -> dict[int, KMeansModel]:
    """Fit k-means for every k in ``ks`` and every restart; return the lowest-cost model per k.

    Rows with a NULL feature are left out. Centres are the means of their rows; an empty cluster keeps
    its centre. A model stops when no centre moves by more than ``tol``.

    Each pass over the rows is one job. It sums up the rows that are nearer to their centre than to any other one by more
    than a slack, and sets the others apart for a task per model. While the centres stay within half the slack of where they
    were, only these others can change clusters, so that task takes many steps at once. The slack keeps them to about OPEN_ROWS.

    Rows are grouped once, with ``group_rows`` rows each on average or more. Where a whole group must have the same nearest
    centre, its sums are used as they are, so only rows near the border of two clusters are measured. The result is
    the same. ``compared``, an accumulator, gets the number of distances measured.
    """
    d = len(features)
    spark = df.sparkSession
    # Every iteration scans the points: keep them cached (recomputable from lineage if lost).
    # Their files may be few and small, but each iteration has much to do for a row.
    points, groups = _group_rows(spread(_points(df, key, features).na.drop()), d, group_rows)
    init = _seed_centers(points, d, max(ks), restarts, seed)
    models = [(k, r) for k in ks for r in sorted(init) if len(init[r]) >= k]
    if missing := set(ks) - {k for k, _ in models}:
        raise ValueError(f"there are fewer distinct rows than clusters for k in {sorted(missing)}")
    centers = {(k, r): init[r][:k].copy() for k, r in models}
    active = set(models)
    iterations, slack = dict.fromkeys(models, 0), dict.fromkeys(models, 0.0)
    columns = [f"s{i}" for i in range(d)]
    sums_of = ", ".join(f"{c} double" for c in columns)
    # What the slack may be, from large to small.
    levels = max(1.0, float(np.ptp(groups.pivots, axis=0).max(initial=0))) / 2.0 ** np.arange(40)

    def passed(run: list[tuple[int, int]]) -> dict[tuple[int, int], pd.DataFrame]:
        """For each model: its centres after some steps, with their number, the length of the last one, the cost before the first and the next slack."""
        sides = []
        for m in run:
            nearest, margin = groups.margins(centers[m])
            settled = margin > slack[m]
            c = centers[m][nearest] - groups.pivots
            squares = groups.squares - 2 * (c * groups.offsets).sum(axis=1) + groups.n * (c**2).sum(axis=1)
            table = np.column_stack([groups.n, squares, groups.offsets + groups.n[:, None] * groups.pivots])
            sums = np.stack([table[settled & (nearest == j)].sum(axis=0) for j in range(m[0])])
            within = np.array([groups.n[settled & (margin <= level)].sum() for level in levels])
            sides.append((centers[m], slack[m], max_iter - iterations[m], ~settled, sums, within))
        bc = spark.sparkContext.broadcast(sides)

        def parted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Rows of sums have their cluster, open rows -1, and numbers of rows within each level of slack -2, -3 and so on.
            totals = [np.zeros((len(c), 2 + d)) for c, *_ in bc.value]
            within = np.zeros((len(totals), len(levels)))
            for pdf in batches:
                x, group = _matrix(pdf, d), pdf["_group"].to_numpy()
                for mi, (c, near, _, wanted, _, _) in enumerate(bc.value):
                    own = x[wanted[group]]
                    if not len(own):
                        continue
                    if compared is not None:
                        compared.add(len(own) * len(c))
                    idx, squares, margin = _nearest_margin(own, c)
                    within[mi] += np.searchsorted(np.sort(margin), levels, side="right")
                    fixed = margin > near
                    totals[mi] += np.stack([np.bincount(idx[fixed], w, len(c)) for w in (None, squares[fixed], *own[fixed].T)], axis=1)
                    if not fixed.all():
                        yield table_of(mi, np.full((~fixed).sum(), -1), np.column_stack([np.ones((~fixed).sum()), squares[~fixed], own[~fixed]]))
            for mi, total in enumerate(totals):
                yield table_of(mi, np.arange(len(total)), total)
                yield table_of(mi, -2 - np.arange(len(levels)), np.column_stack([within[mi], np.zeros((len(levels), 1 + d))]))

        def table_of(model: int, cluster: np.ndarray, values: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({"model": model, "cluster": cluster, **dict(zip(["n", "cost", *columns], values.T))})

        def stepped(rows: pd.DataFrame) -> pd.DataFrame:
            mi = int(rows["model"].iloc[0])
            start, near, left, _, sums, within = bc.value[mi]
            cluster, values = rows["cluster"].to_numpy(), rows[["n", "cost", *columns]].to_numpy()
            total, within = sums.copy(), within.astype(float)
            np.add.at(total, cluster[cluster >= 0], values[cluster >= 0])
            np.add.at(within, -2 - cluster[cluster < -1], values[cluster < -1, 0])
            free = values[cluster == -1]
            cost, x, c, steps = total[:, 1].sum() + free[:, 1].sum(), free[:, 2:], start, 0
            while True:
                n, own = total[:, 0], total[:, 2:]
                if len(x):
                    idx = _nearest(x, c)[0]
                    n = n + np.bincount(idx, minlength=len(c))
                    own = own + np.stack([np.bincount(idx, w, len(c)) for w in x.T], axis=1)
                    if compared is not None and steps:
                        compared.add(len(x) * len(c))
                new = np.where(n[:, None] > 0, own / np.maximum(n, 1)[:, None], c)
                moved, c, steps = float(np.abs(new - c).max()), new, steps + 1
                if moved <= tol or steps >= left or 2 * np.sqrt(((c - start) ** 2).sum(axis=1).max()) >= near:
                    break
            usable = levels[(within <= OPEN_ROWS) & (levels <= 2 * STEPS_AHEAD * moved)]
            after = float(usable.max(initial=0))
            return pd.DataFrame({"model": mi, "cluster": np.arange(len(c)), "steps": steps, "moved": moved, "cost": cost,
                                 "slack": after if after > 4 * moved else 0.0, **dict(zip(columns, c.T))})

        # A model's rows are few but take many steps, so the models must not be gathered in few tasks.
        parts = points.mapInPandas(parted, f"model int, cluster int, n double, cost double, {sums_of}").repartition(
            min(len(run), spark.sparkContext.defaultParallelism), "model")
        found = parts.groupBy("model").applyInPandas(stepped, f"model int, cluster int, steps int, moved double, cost double, slack double, {sums_of}").toPandas()
        bc.unpersist()
        return {run[mi]: rows.sort_values("cluster") for mi, rows in found.groupby("model")}

    while active:
        for m, rows in passed(sorted(active)).items():
            centers[m] = rows[columns].to_numpy()
            iterations[m] += int(rows["steps"].iloc[0])
            slack[m] = float(rows["slack"].iloc[0]) if iterations[m] >= FIRST_STEPS else 0.0
            if rows["moved"].iloc[0] <= tol:
                active.discard(m)
            elif iterations[m] >= max_iter:
                raise RuntimeError(f"k-means with k={m[0]} still moves after {max_iter} iterations")
    slack = dict.fromkeys(models, 0.0)
    costs = {m: float(rows["cost"].iloc[0]) for m, rows in passed(sorted(models)).items()}
    points.unpersist()
    best: dict[int, KMeansModel] = {}
    for (k, r) in models:
        cand = KMeansModel(k, r, centers[(k, r)], costs[(k, r)], iterations[(k, r)], iterations[(k, r)] < max_iter)
        # Restarts that end with the same clusters differ by rounding only; the first one counts.
        if k not in best or cand.cost < best[k].cost * (1 - 1e-9):
            best[k] = cand
    return best


def assign_clusters(df: DataFrame, key: str, features: Sequence[str], models: dict[str, np.ndarray]) -> DataFrame:
    """Nearest-centre label of every row with complete features, for each named model:
    ``(key, model, cluster)``."""
    d = len(features)
    points = _points(df, key, features).na.drop()
    bc = df.sparkSession.sparkContext.broadcast(dict(models))

    def label(batches):
        for pdf in batches:
            x = _matrix(pdf, d)
            for name, c in bc.value.items():
                idx, _ = _nearest(x, c) if len(x) else (np.zeros(0, dtype=int), None)
                yield pd.DataFrame({"_key": pdf["_key"], "model": name, "cluster": idx.astype("int32")})

    key_type = points.schema["_key"].dataType.simpleString()
    return points.mapInPandas(label, f"_key {key_type}, model string, cluster int").withColumnRenamed("_key", key)


def _gaps(x: np.ndarray, y: np.ndarray, budget: int = 2_000_000) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Squared distances of all rows of ``x`` from all of ``y``, for some rows of ``x`` at a time, and how many
    features each sum is over: missing ones (NaN) are left out."""
    step = max(1, budget // max(1, len(y)))
    complete = not (np.isnan(x).any() or np.isnan(y).any())
    for at in range(0, len(x), step):
        part = slice(at, at + step)
        total = np.zeros((len(x[part]), len(y)))
        shared = np.full(total.shape, x.shape[1]) if complete else np.zeros(total.shape, int)
        for a, b in zip(x[part].T, y.T):
            gap = a[:, None] - b[None, :]
            if not complete:
                known = ~np.isnan(gap)
                shared += known
                gap[~known] = 0
            total += gap * gap
        yield part, total, shared


def _distance_blocks(x: np.ndarray, y: np.ndarray, budget: int = 65_536) -> Iterator[tuple[slice, np.ndarray]]:
    """Distances of all rows of ``x`` from all of ``y``, for some rows of ``x`` at a time. No feature may be missing.

    A matrix product gives the squares, in blocks that stay in the processor's cache. It rounds near pairs
    too much; these are measured by themselves."""
    middle = y.mean(axis=0)
    x, y = x - middle, y - middle
    own, theirs = (x**2).sum(axis=1), (y**2).sum(axis=1)
    left, right = np.column_stack([x, own, np.ones(len(x))]), np.column_stack([-2 * y, np.ones(len(y)), theirs]).T.copy()
    near = 1e-6 * (own.max(initial=0) + theirs.max(initial=0))
    step = max(1, budget // max(1, len(y)))
    for at in range(0, len(x), step):
        part = slice(at, at + step)
        squares = left[part] @ right
        if squares.min() <= near:
            i, j = np.nonzero(squares <= near)
            squares[i, j] = ((x[part][i] - y[j]) ** 2).sum(axis=1)
        yield part, np.sqrt(squares, out=squares)


def silhouette_by_model(
    df: DataFrame, key: str, features: Sequence[str], labels: DataFrame, block_rows: int = SUMMED_ROWS
) -> DataFrame:
    """Exact mean Euclidean silhouette of each clustering in ``labels`` (``key, model, cluster``).

    For every row, ``a`` is the mean distance to the others of its cluster, ``b`` the smallest mean
    distance to another cluster and ``s = (b - a) / max(a, b)``, or 0 for a row alone in its cluster
    and where there is no other cluster. Returns ``(model, k, silhouette)``.

    Every pair of rows is measured once and counts for both. Rows are dealt into an odd number of blocks in
    a circle, and each block meets the half of the circle that follows it.
    """
    d = len(features)
    spark = df.sparkSession
    found = [(r["model"], r["cluster"]) for r in labels.select("model", "cluster").distinct().orderBy("model", "cluster").collect()]
    models = sorted({m for m, _ in found})
    if not models:
        return spark.createDataFrame([], "model string, silhouette double, k int")
    own = {m: F.col(f"_own{i}") for i, m in enumerate(models)}
    wide = labels.groupBy(F.col(key).alias("_key")).agg(
        *[F.min(F.when(F.col("model") == m, F.col("cluster"))).alias(f"_own{i}") for i, m in enumerate(models)])
    data = _points(df, key, features).na.drop().join(wide, on="_key").withColumn("_row", F.monotonically_increasing_id())
    data = materialize(data, spark, "silhouette-rows")
    sizes = data.agg(F.count("*").alias("n"), *[F.count_if(own[m] == c).alias(f"n{j}") for j, (m, c) in enumerate(found)]).first()
    columns = [f"s{j}" for j in range(len(found))]

    def members(rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack([rows[f"_own{models.index(m)}"].to_numpy() == c for m, c in found]).astype(float)

    def sums(block: pd.DataFrame, others: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, member = _matrix(block, d), members(block)
        total = np.zeros(member.shape)
        for at in range(0, len(x), CACHED_ROWS):
            own = slice(at, at + CACHED_ROWS)
            for part, distance in _distance_blocks(x, x[own]):
                total[part] += distance @ member[own]
        for other in others:
            y, theirs, their_total = _matrix(other, d), members(other), np.zeros((len(other), len(found)))
            for at in range(0, len(y), CACHED_ROWS):
                own = slice(at, at + CACHED_ROWS)
                for part, distance in _distance_blocks(x, y[own]):
                    total[part] += distance @ theirs[own]
                    their_total[own] += distance.T @ member[part]
            yield pd.DataFrame({"_row": other["_row"].to_numpy(), **dict(zip(columns, their_total.T))})
        yield pd.DataFrame({"_row": block["_row"].to_numpy(), **dict(zip(columns, total.T))})

    # Twice as many blocks as tasks at a time, so that all cores end at about the same time.
    half = max(2 * spark.sparkContext.defaultParallelism, -(-sizes["n"] // block_rows)) // 2 + 1
    blocks = 2 * half + 1
    held = data.withColumn("_tile", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    streamed = held.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(half)))).withColumn("_tile", F.pmod(F.col("_tile") - F.col("_ahead"), F.lit(blocks))).drop("_ahead")
    partial = stream_past(held, streamed, sums, "_row long, " + ", ".join(f"{c} double" for c in columns))
    rows = partial.groupBy("_row").agg(*[F.sum(c).alias(c) for c in columns]).join(data.select("_row", *own.values()), "_row")

    def silhouette(m: str):
        mine = [(c, F.col(f"s{j}"), sizes[f"n{j}"]) for j, (model, c) in enumerate(found) if model == m]
        a = F.coalesce(F.lit(None).cast("double"), *[F.when(own[m] == c, s / (n - 1)) for c, s, n in mine if n > 1])
        b = F.array_min(F.array(*[F.when(own[m] != c, s / n) for c, s, n in mine if n]))
        # All distances zero: the row is as near to the other cluster as to its own.
        return F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))

    means = rows.agg(*[F.avg(silhouette(m)).alias(f"m{i}") for i, m in enumerate(models)])
    return means.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"m{i}").alias("silhouette"), F.lit(sum(model == m for model, _ in found)).alias("k"))
        for i, m in enumerate(models)
    ])).alias("_m")).select("_m.*")


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances over the features that both rows have."""
    return np.sqrt(np.concatenate([gaps for _, gaps, _ in _gaps(x, y)] or [np.zeros((0, len(y)))]))


@dataclass
class DonorGroups:
    """What is known of groups of donors without looking at their rows: the pivot in the middle, the largest distance of
    a member from it, the features that no member lacks, and the number of members. ``nearest`` and
    ``farthest`` are the members' distances from every pivot."""

    number: np.ndarray
    pivots: np.ndarray
    size: np.ndarray
    complete: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def home(self, x: np.ndarray, k: int) -> np.ndarray:
        """For each row, the group with the nearest pivot that has k members; without missing features, if two share it."""
        return self.number[np.where(self.size >= k, _distances(x, self.pivots[self.number // 2]), np.inf).argmin(axis=1)]

    def least_distance(self, x: np.ndarray) -> np.ndarray:
        """The least distance from each row that a member of each group can have, by the triangle inequality.

        A distance is over the features that both rows have, scaled up to all of them. These include the features that are
        complete in the group, and are at most those that the row has, which gives a bound for rows that lack
        some. Where nothing is missing, every pivot gives a bound, and the largest one counts."""
        missing = np.isnan(x)
        scale = np.sqrt(x.shape[1] / np.maximum((~missing).sum(axis=1), 1))
        centers = np.where(self.complete, self.pivots[self.number // 2], np.nan)
        least = scale[:, None] * (_distances(x, centers) - self.farthest[np.arange(len(self.number)), self.number // 2])
        rows, groups = np.flatnonzero(~missing.any(axis=1)), np.flatnonzero(self.complete.all(axis=1))
        if len(rows) and len(groups):
            exact = np.full((len(rows), len(groups)), -np.inf)
            for own, low, high in zip(_distances(x[rows], self.pivots).T, self.nearest[groups].T, self.farthest[groups].T):
                np.maximum(exact, np.maximum(own[:, None] - high, low - own[:, None]), out=exact)
            least[np.ix_(rows, groups)] = exact
        return least


def _group_donors(donors: DataFrame, d: int, group_rows: int) -> tuple[DataFrame, DonorGroups]:
    """Donors with their ``_group``: the nearest of some rows drawn as pivots, apart for those that lack a feature."""
    most = max(1, min(MOST_PIVOTS, donors.count() // group_rows))
    pivots = np.nan_to_num(_matrix(donors.orderBy(F.xxhash64("_row"), "_row").limit(most).toPandas(), d)) if most > 1 else np.zeros((1, d))

    def grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = _matrix(rows, d)
            yield rows.assign(_group=2 * _distances(x, pivots).argmin(axis=1) + (np.isnan(x).any(axis=1) if len(pivots) > 1 else 0))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby("_group"):
                x = _matrix(rows, d)
                gaps = _distances(x, pivots)
                yield pd.DataFrame({"_group": group, "pivot": np.arange(len(pivots)), "n": len(rows), "low": gaps.min(axis=0), "high": gaps.max(axis=0),
                                    "complete": [(~np.isnan(x)).all(axis=0).tolist()] * len(pivots)})

    rows = materialize(donors.mapInPandas(grouped, T.StructType([*donors.schema, T.StructField("_group", T.LongType())])), donors.sparkSession, "knn-donors")
    known = rows.mapInPandas(measured, "_group long, pivot int, n long, low double, high double, complete array<boolean>").groupBy("_group", "pivot").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.array(*[F.bool_and(F.get("complete", F.lit(i))) for i in range(d)]).alias("complete"))
    # A row for each pair of group and pivot, at most 2 MOST_PIVOTS^2.
    table = known.orderBy("_group", "pivot").toPandas()
    first = table[table["pivot"] == 0]
    return rows, DonorGroups(first["_group"].to_numpy(), pivots, first["n"].to_numpy(), np.array(first["complete"].tolist(), bool).reshape(-1, d),
                             *(table[c].to_numpy().reshape(-1, len(pivots)) for c in ("low", "high")))


def _copies(rows: pd.DataFrame, at: np.ndarray, group: np.ndarray) -> Iterator[pd.DataFrame]:
    """The rows at the places ``at``, each with its ``_group``. A row may have to visit most groups, so they come in pieces."""
    for start in range(0, len(at), VISITS):
        part = slice(start, start + VISITS)
        yield rows.iloc[at[part]].assign(_group=group[part])


def _compare_groups(queries: DataFrame, donors: DataFrame, groups: DonorGroups, d: int, k: int, compared: Accumulator | None) -> DataFrame:
    """The ``k`` nearest donors of each query in each ``_group`` that it names. Groups with many donors or queries are cut up."""
    visits = {r[0]: r[1] for r in queries.groupBy("_group").count().collect()}
    layout, tiles = [], 0
    for group, size in zip(groups.number.tolist(), groups.size.tolist()):
        pieces, slices = -(-size // BLOCK_ROWS), -(-visits.get(group, 0) // (16 * BLOCK_ROWS))
        if slices:
            layout.append((group, tiles, pieces, slices))
            tiles += pieces * slices
    # At most two rows for each pivot.
    plan = F.broadcast(queries.sparkSession.createDataFrame(layout, "_group long, _first long, _pieces long, _slices long"))

    def dealt(rows: DataFrame, own: str, other: str, tile: str) -> DataFrame:
        placed = rows.join(plan, "_group").withColumn("_own", F.pmod(F.xxhash64("_row"), F.col(own))).withColumn(
            "_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        return placed.withColumn("_tile", F.expr(f"_first + {tile}")).drop("_group", "_first", "_pieces", "_slices", "_own", "_other")

    def best(piece: pd.DataFrame, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece = piece.sort_values(["_key", "_row"])  # equal distances then keep the smallest keys
        y = _matrix(piece, d)
        for rows in batches:
            if compared is not None:
                compared.add(len(rows) * len(piece))
            for part, gaps, shared in _gaps(_matrix(rows, d), y):
                with np.errstate(divide="ignore", invalid="ignore"):
                    distance = np.where(shared > 0, np.sqrt(d / shared * gaps), np.inf)
                order = np.argsort(distance, axis=1, kind="stable")[:, :k]
                row, at = np.repeat(np.arange(len(distance)), order.shape[1]), order.ravel()
                usable = np.isfinite(distance[row, at])
                row, at = row[usable], at[usable]
                yield pd.DataFrame({"_row": rows["_row"].to_numpy()[part][row], "_d": distance[row, at],
                                    "_key": piece["_key"].to_numpy()[at], "_y": piece["_y"].to_numpy()[at]})

    key_type = donors.schema["_key"].dataType.simpleString()
    held = dealt(donors, "_pieces", "_slices", "_own * _slices + _other")
    near = stream_past(held, dealt(queries, "_slices", "_pieces", "_other * _slices + _own"), best, f"_row long, _d double, _key {key_type}, _y double")
    return _least(near, k)


def _least(near: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("_row").orderBy("_d", "_key"))
    return near.withColumn("_r", rank).where(F.col("_r") <= k).drop("_r")


def knn_impute(
    df: DataFrame,
    key: str,
    target: str,
    features: Sequence[str],
    k: int = 5,
    group_rows: int = BLOCK_ROWS,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Fill NULL ``target`` values with the mean target of the k nearest donors (rows with a
    target), ties by key ascending.

    Distance between two rows is ``sqrt(m / s * sum of squared differences)`` over the s of the
    m feature columns that are non-null in both; a pair with s = 0 is not usable. A row with no
    usable donor gets the mean of all targets. Returns ``(key, target)``, one row per row of ``df``.

    The search is exact but skips most donors: they are grouped around pivots, with ``group_rows`` donors each on
    average. A row first meets the group nearest to it; its k-th best distance there rules out all groups that
    can't hold a nearer donor. ``compared``, an accumulator, gets the number of pairs measured.
    """
    d = len(features)
    spark = df.sparkSession
    src = df.select(F.col(key).alias("_key"), F.col(target).cast("double").alias("_y"),
                    *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(features)])
    src = materialize(src.withColumn("_row", F.monotonically_increasing_id()), spark, "knn-rows")
    donors, groups = _group_donors(src.where(F.col("_y").isNotNull()), d, group_rows)
    queries = src.where(F.col("_y").isNull()).drop("_key", "_y")
    if not len(groups.number):
        return src.select(F.col("_key").alias(key), F.col("_y").alias(target))

    def home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(_group=groups.home(_matrix(rows, d), k))

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = _matrix(rows, d)
            own, limit = rows["_group"].to_numpy()[:, None], rows["_limit"].fillna(np.inf).to_numpy()[:, None]
            near = groups.least_distance(x) <= limit + 1e-9 * (1 + np.abs(np.nan_to_num(x)).max(axis=1, initial=0)[:, None])
            row, group = np.nonzero(near & (groups.number != own) & ~np.isnan(x).all(axis=1)[:, None])
            yield from _copies(rows.drop(columns="_limit"), row, groups.number[group])

    schema = T.StructType([*queries.schema, T.StructField("_group", T.LongType())])
    first = queries.mapInPandas(home, schema)
    near = _compare_groups(first, donors, groups, d, k, compared)
    if len(groups.number) > 1:
        near = materialize(near, spark, "knn-first")
        limits = near.groupBy("_row").agg(F.when(F.count("*") == k, F.max("_d")).alias("_limit"))
        more = materialize(first.join(limits, "_row", "left").mapInPandas(others, schema), spark, "knn-visits")
        near = _least(near.unionByName(_compare_groups(more, donors, groups, d, k, compared)), k)
    fills = near.groupBy("_row").agg(F.avg("_y").alias("_fill"))
    overall = donors.agg(F.avg("_y")).first()[0]
    value = F.coalesce(F.col("_y"), F.col("_fill"), F.lit(overall))
    return src.join(fills, "_row", "left").select(F.col("_key").alias(key), value.alias(target))
