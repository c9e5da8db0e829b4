"""Income survey statistics: description, reference laws, sampling studies and tests.

Input is a survey table ``(resp_id, income, gender)``, incomes in thousands. All jobs are
aggregates over the whole table; exact quantiles use the distributed selection of
:mod:`quarry.operators.profile`, samples the seeded-hash selections of
:mod:`quarry.operators.sampling`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import special
from quarry.operators import inference, profile, sampling
from quarry.operators.relational import union_all
from quarry.runtime import read_table

# Levels of the five-number summary with the tails, and of the law comparisons.
SUMMARY_LEVELS = [0.0, 0.025, 0.05, 0.25, 0.5, 0.75, 0.95, 0.975, 1.0]
COMPARE_LEVELS = [0.025, 0.05, 0.25, 0.5, 0.75, 0.95, 0.975]
GROUPS_ALL = "ALL"
SHARE_LIMIT = 50.0
DISCRETE_DIVISOR = 25.0  # discrete laws compare k = floor(income / 25)


def incomes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "incomes")


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("income").isNotNull())


# --- description ---------------------------------------------------------------------


def center_and_spread(df: DataFrame) -> DataFrame:
    """n, mean, median, sample and population variance and deviation, overall and per gender."""
    src = _valid(df)
    tagged = src.select(F.lit(GROUPS_ALL).alias("grp"), "income").unionByName(
        src.where(F.col("gender").isNotNull()).select(F.col("gender").alias("grp"), "income")
    )
    x = F.col("income")
    moments = tagged.groupBy("grp").agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.when(F.count(x) > 1, F.var_samp(x)).alias("var_sample"),
        F.when(F.count(x) > 1, F.stddev_samp(x)).alias("sd_sample"),
        F.var_pop(x).alias("var_pop"),
        F.stddev_pop(x).alias("sd_pop"),
    )
    med = profile.exact_quantiles(tagged, "income", [0.5], by=["grp"]).select("grp", F.col("value").alias("median"))
    return moments.join(med, on="grp", how="left").select(
        "grp", "n", "mean", "median", "var_sample", "sd_sample", "var_pop", "sd_pop"
    )


def income_quantiles(df: DataFrame, levels=SUMMARY_LEVELS) -> DataFrame:
    return profile.exact_quantiles(_valid(df), "income", levels)


def _fences(df: DataFrame, by=(), k: float = 1.5) -> DataFrame:
    q = profile.quantile_columns(df, "income", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=by)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("_lo", F.col("q1") - k * iqr).withColumn("_hi", F.col("q3") + k * iqr)


def iqr_outliers(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Rows strictly outside the fences ``q1 - k IQR`` and ``q3 + k IQR``."""
    src = _valid(df)
    f = _fences(src, k=k).first()
    return src.where((F.col("income") < F.lit(f["_lo"])) | (F.col("income") > F.lit(f["_hi"]))).select("resp_id", "income")


def box_stats(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier count per gender."""
    src = _valid(df).where(F.col("gender").isNotNull())
    fences = _fences(src, by=["gender"], k=k)
    joined = src.join(fences.select("gender", "_lo", "_hi"), on="gender")
    x, lo, hi = F.col("income"), F.col("_lo"), F.col("_hi")
    whiskers = joined.groupBy("gender").agg(
        F.min(F.when(x >= lo, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.count_if((x < lo) | (x > hi)).alias("outliers"),
    )
    return fences.join(whiskers, on="gender").select(
        "gender", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def normal_fit_curve(df: DataFrame, ddof: int = 0, points: int = 100) -> DataFrame:
    """Density of the fitted normal law on ``points`` evenly spaced values from min to max."""
    x = F.col("income")
    st = _valid(df).agg(
        F.avg(x).alias("mu"),
        (F.stddev_samp(x) if ddof == 1 else F.stddev_pop(x)).alias("sigma"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    )
    grid = st.select(
        "mu", "sigma",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                                 lambda i: F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.lit(points - 1))).alias("_i", "x"),
    )
    z = (F.col("x") - F.col("mu")) / F.col("sigma")
    return grid.select(
        (F.col("_i") + 1).alias("point"),
        "x",
        (F.exp(-0.5 * z * z) / (F.col("sigma") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def share_below(df: DataFrame, limit: float = SHARE_LIMIT) -> DataFrame:
    """Share with income at most ``limit``, overall and per gender; NULL income counts as no."""
    meets = F.coalesce(F.col("income") <= F.lit(limit), F.lit(False))
    tagged = df.select(F.lit(GROUPS_ALL).alias("grp"), meets.alias("_m")).unionByName(
        df.where(F.col("gender").isNotNull()).select(F.col("gender").alias("grp"), meets.alias("_m"))
    )
    return tagged.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"), (F.count_if(F.col("_m")) / F.count(F.lit(1))).alias("share")
    )


# --- reference laws ----------------------------------------------------------------------
# Five laws: binomial(n=10, p=0.5), Poisson(3), geometric(p=0.5, support from 1),
# exponential(scale 1), normal(0, 1). Discrete laws compare k = floor(income / 25).

LAWS = ["binomial", "poisson", "geometric", "exponential", "normal"]
DISCRETE = {"binomial", "poisson", "geometric"}
BINOM_N, BINOM_P, POISSON_L, GEOM_P = 10, 0.5, 3.0, 0.5

# Theoretical mean, variance, skewness and excess kurtosis of each law.
LAW_MOMENTS = {
    "binomial": (BINOM_N * BINOM_P, BINOM_N * BINOM_P * (1 - BINOM_P),
                 (1 - 2 * BINOM_P) / math.sqrt(BINOM_N * BINOM_P * (1 - BINOM_P)),
                 (1 - 6 * BINOM_P * (1 - BINOM_P)) / (BINOM_N * BINOM_P * (1 - BINOM_P))),
    "poisson": (POISSON_L, POISSON_L, 1 / math.sqrt(POISSON_L), 1 / POISSON_L),
    "geometric": (1 / GEOM_P, (1 - GEOM_P) / GEOM_P**2, (2 - GEOM_P) / math.sqrt(1 - GEOM_P), 6 + GEOM_P**2 / (1 - GEOM_P)),
    "exponential": (1.0, 1.0, 2.0, 6.0),
    "normal": (0.0, 1.0, 0.0, 0.0),
}


def _law_cdf_discrete(law: str, k: int) -> float:
    if law == "binomial":
        return sum(math.comb(BINOM_N, i) * BINOM_P**i * (1 - BINOM_P) ** (BINOM_N - i) for i in range(0, k + 1))
    if law == "poisson":
        return sum(math.exp(-POISSON_L) * POISSON_L**i / math.factorial(i) for i in range(0, k + 1))
    return 1 - (1 - GEOM_P) ** k if k >= 1 else 0.0


def law_quantile(law: str, p: float) -> float:
    """Theoretical quantile; a discrete law gives the smallest support value whose CDF reaches p."""
    if law == "exponential":
        return -math.log1p(-p)
    if law == "normal":
        return special.norm_ppf(p)
    k = 1 if law == "geometric" else 0
    while _law_cdf_discrete(law, k) < p - 1e-12:
        k += 1
    return float(k)


def _ln_factorial(k: Column) -> Column:
    return F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(0.0), lambda acc, i: acc + F.log(i.cast("double")))


def law_density(law: str, v: Column) -> Column:
    """Probability mass at integer ``v`` (0 outside the support) or density at ``v``; built-in
    expressions only."""
    if law == "binomial":
        k = v.cast("int")
        comb = F.element_at(F.array(*[F.lit(float(math.comb(BINOM_N, i))) for i in range(BINOM_N + 1)]), k + 1)
        return F.when((k >= 0) & (k <= BINOM_N), comb * F.pow(F.lit(BINOM_P), k) * F.pow(F.lit(1 - BINOM_P), F.lit(BINOM_N) - k)).otherwise(0.0)
    if law == "poisson":
        k = v.cast("int")
        return F.when(k >= 0, F.exp(F.lit(-POISSON_L) + k * F.lit(math.log(POISSON_L)) - _ln_factorial(k))).otherwise(0.0)
    if law == "geometric":
        k = v.cast("int")
        return F.when(k >= 1, F.pow(F.lit(1 - GEOM_P), k - 1) * F.lit(GEOM_P)).otherwise(0.0)
    if law == "exponential":
        return F.when(v >= 0, F.exp(-v)).otherwise(0.0)
    return F.exp(-0.5 * v * v) / F.lit(math.sqrt(2 * math.pi))


def compared_values(df: DataFrame) -> DataFrame:
    """Long table ``(law, resp_id, v)``: k = floor(income/25) for discrete laws, income otherwise."""
    src = _valid(df)
    k = F.floor(F.col("income") / F.lit(DISCRETE_DIVISOR)).cast("double")
    return src.select(
        "resp_id",
        F.explode(F.array(*[F.struct(F.lit(law).alias("law"), (k if law in DISCRETE else F.col("income")).alias("v"))
                            for law in LAWS])).alias("_c"),
    ).select("_c.law", "resp_id", "_c.v")


def compare_quantiles(df: DataFrame, levels=COMPARE_LEVELS) -> DataFrame:
    spark = df.sparkSession
    observed = profile.exact_quantiles(compared_values(df), "v", levels, by=["law"]).withColumnRenamed("value", "observed")
    theory = spark.createDataFrame([(law, float(p), law_quantile(law, p)) for law in LAWS for p in levels],
                                   "law string, level double, theoretical double")
    return observed.join(F.broadcast(theory), on=["law", "level"]).select("law", "level", "observed", "theoretical")


def score_density(df: DataFrame) -> DataFrame:
    src = _valid(df)
    k = F.floor(F.col("income") / F.lit(DISCRETE_DIVISOR))
    return src.select(
        "resp_id",
        F.explode(F.array(*[F.struct(F.lit(law).alias("law"), law_density(law, k if law in DISCRETE else F.col("income")).alias("density"))
                            for law in LAWS])).alias("_d"),
    ).select("resp_id", "_d.law", "_d.density")


def compare_moments(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    obs = compared_values(df).groupBy("law").agg(
        F.avg("v").alias("mean"), F.var_pop("v").alias("variance"), F.skewness("v").alias("skewness"),
        F.kurtosis("v").alias("kurtosis"),
    ).unpivot(["law"], ["mean", "variance", "skewness", "kurtosis"], "stat", "observed")
    theory = spark.createDataFrame(
        [(law, stat, float(val)) for law, vals in LAW_MOMENTS.items() for stat, val in zip(["mean", "variance", "skewness", "kurtosis"], vals)],
        "law string, stat string, theoretical double",
    )
    return obs.join(F.broadcast(theory), on=["law", "stat"]).select("law", "stat", "theoretical", "observed")


def compare_histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    hist = profile.histogram(compared_values(df), "v", bins, by=["law"])
    center = (F.col("bin_start") + F.col("bin_end")) / 2
    law_dens = F.lit(None).cast("double")
    approx = F.lit(None).cast("double")
    for law in LAWS:
        at = F.floor(center + 0.5) if law in DISCRETE else center
        law_dens = F.when(F.col("law") == law, law_density(law, at)).otherwise(law_dens)
    for law, mu, var in (("binomial", BINOM_N * BINOM_P, BINOM_N * BINOM_P * (1 - BINOM_P)), ("poisson", POISSON_L, POISSON_L)):
        z = (center - F.lit(mu)) / F.lit(math.sqrt(var))
        approx = F.when(F.col("law") == law, F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi * var))).otherwise(approx)
    return hist.select(
        "law", "bin", center.alias("center"), F.col("density").alias("observed_density"),
        law_dens.alias("law_density"), approx.alias("normal_approx"),
    )


# --- sampling studies ------------------------------------------------------------------------


def sample_exact(df: DataFrame, n: int = 100) -> DataFrame:
    return sampling.sample_exact(_valid(df), n, "resp_id").select("resp_id", "income", "gender")


def sample_quota(df: DataFrame, n: int = 100) -> DataFrame:
    return sampling.sample_quota(_valid(df), "gender", n, "resp_id").select("resp_id", "income", "gender")


def _estimates(df: DataFrame, method: str, size: int | None) -> DataFrame:
    x = F.col("income")
    out = df.agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var_pop"),
        (F.count_if(x <= F.lit(SHARE_LIMIT)) / F.count(F.lit(1))).alias("share"),
    )
    size_col = F.col("n") if size is None else F.lit(size).cast("bigint")
    return out.select(F.lit(method).alias("method"), size_col.alias("size"), "n", "mean", "var_pop", "share")


def compare_estimates(df: DataFrame, sizes=(100, 1000)) -> DataFrame:
    parts = [_estimates(_valid(df), "population", None)]
    for s in sizes:
        parts.append(_estimates(sample_exact(df, s), "simple", s))
        parts.append(_estimates(sample_quota(df, s), "quota", s))
    return union_all(*parts)


def resample_stats(df: DataFrame, n: int = 1000, repeats: int = 100) -> DataFrame:
    """Mean and population variance of each of ``repeats`` hash-drawn subsamples of n rows."""
    stats = sampling.replicate_summaries(_valid(df), "resp_id", "income", [(n, repeats)], size_in_seed=False)
    return stats.select(F.col("replicate").cast("int"), "n", "mean", "var_pop")


def mse_by_sample_size(df: DataFrame, sizes=(10, 50, 100, 500, 1000, 5000, 10000), repeats: int = 1000) -> DataFrame:
    """Mean squared error of the sample mean against the table mean, per sample size; NULL for
    every size when the table is empty."""
    src = _valid(df)
    mu = src.agg(F.avg("income")).first()[0]
    if mu is None:
        return df.sparkSession.createDataFrame([(int(s), None) for s in sizes], "size int, mse double")
    means = sampling.replicate_summaries(src, "resp_id", "income", [(s, repeats) for s in sizes])
    return means.groupBy(F.col("size").cast("int").alias("size")).agg(F.avg(F.pow(F.col("mean") - F.lit(mu), 2)).alias("mse"))


# --- tests -------------------------------------------------------------------------------------


def t_test(df: DataFrame, means=(70.0, 72.0, 90.0)) -> DataFrame:
    return inference.t_test(df, "income", means)


def variance_test(df: DataFrame, variances=(5000.0, 6200.0, 8000.0)) -> DataFrame:
    return inference.variance_test(df, "income", variances)


def proportion_test(df: DataFrame, shares=(0.5, 0.55, 0.6)) -> DataFrame:
    return inference.proportion_test(df, F.col("income") <= F.lit(SHARE_LIMIT), shares)


def mean_interval(df: DataFrame, alpha: float = 0.05) -> DataFrame:
    return inference.mean_interval(df, "income", alpha)


def ks_normality(df: DataFrame) -> DataFrame:
    return inference.ks_normality(df, "income")


def shapiro_normality(df: DataFrame, max_n: int = 5000) -> DataFrame:
    src = _valid(df).where(F.col("gender").isNotNull())
    counts = {(r["gender"],): r["count"] for r in src.groupBy("gender").count().collect()}
    hashed = sampling.with_hash(src, "resp_id")
    pred = sampling.hash_cut(hashed, "_h", "resp_id", {g: min(max_n, c) for g, c in counts.items()}, ["gender"])
    return inference.shapiro_normality(hashed.where(pred).select("gender", "income"), "income", ["gender"]).select(
        "gender", "n", "w_stat", "p_value", "verdict"
    )


# --- jobs over a folder of tables -----------------------------------------------------------


def _job(fn, **kw):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return fn(incomes(spark, base), **kw)

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_center_and_spread = _job(center_and_spread)
run_income_quantiles = _job(income_quantiles)
run_iqr_outliers = _job(iqr_outliers)
run_box_stats = _job(box_stats)
run_normal_fit_curve = _job(normal_fit_curve)
run_share_below = _job(share_below)
run_compare_quantiles = _job(compare_quantiles)
run_score_density = _job(score_density)
run_compare_moments = _job(compare_moments)
run_compare_histogram = _job(compare_histogram)
run_sample_exact = _job(sample_exact, n=100)
run_sample_quota = _job(sample_quota, n=100)
run_compare_estimates = _job(compare_estimates)
run_resample_stats = _job(resample_stats)
run_mse_by_sample_size = _job(mse_by_sample_size)
run_t_test = _job(t_test)
run_variance_test = _job(variance_test)
run_proportion_test = _job(proportion_test)
run_mean_interval = _job(mean_interval)
run_ks_normality = _job(ks_normality)
run_shapiro_normality = _job(shapiro_normality)


# Expected results, as DuckDB SQL over a table ``incomes``: what the jobs return.

_H = "('0x' || substr(md5({s}), 1, 13))::BIGINT"

CENTER_AND_SPREAD_SQL = """
WITH t AS (SELECT 'ALL' AS grp, income FROM incomes WHERE income IS NOT NULL
           UNION ALL SELECT gender, income FROM incomes WHERE income IS NOT NULL AND gender IS NOT NULL)
SELECT grp, COUNT(*) AS n, AVG(income) AS mean, quantile_cont(income, 0.5) AS median,
       CASE WHEN COUNT(*) > 1 THEN var_samp(income) END AS var_sample,
       CASE WHEN COUNT(*) > 1 THEN stddev_samp(income) END AS sd_sample,
       var_pop(income) AS var_pop, stddev_pop(income) AS sd_pop
FROM t GROUP BY grp
"""

INCOME_QUANTILES_SQL = """
WITH q AS (SELECT quantile_cont(income, [0.0, 0.025, 0.05, 0.25, 0.5, 0.75, 0.95, 0.975, 1.0]) AS v
           FROM incomes WHERE income IS NOT NULL)
SELECT [0.0, 0.025, 0.05, 0.25, 0.5, 0.75, 0.95, 0.975, 1.0][i]::DOUBLE AS level, v[i] AS value
FROM q, range(1, 10) r(i)
"""

IQR_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(income, 0.25) AS q1, quantile_cont(income, 0.75) AS q3 FROM incomes WHERE income IS NOT NULL)
SELECT resp_id, income FROM incomes, q
WHERE income < q1 - 1.5 * (q3 - q1) OR income > q3 + 1.5 * (q3 - q1)
"""

BOX_STATS_SQL = """
WITH s AS (SELECT * FROM incomes WHERE income IS NOT NULL AND gender IS NOT NULL),
q AS (SELECT gender, quantile_cont(income, 0.25) AS q1, quantile_cont(income, 0.5) AS median,
             quantile_cont(income, 0.75) AS q3 FROM s GROUP BY gender)
SELECT q.gender, q1, median, q3,
       MIN(income) FILTER (WHERE income >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(income) FILTER (WHERE income <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE income < q1 - 1.5 * (q3 - q1) OR income > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s JOIN q USING (gender) GROUP BY q.gender, q1, median, q3
"""

SHARE_BELOW_SQL = """
SELECT 'ALL' AS grp, COUNT(*) AS n, COUNT(*) FILTER (WHERE income <= 50) / COUNT(*) AS share FROM incomes
UNION ALL
SELECT gender, COUNT(*), COUNT(*) FILTER (WHERE income <= 50) / COUNT(*) FROM incomes WHERE gender IS NOT NULL GROUP BY gender
"""

SAMPLE_EXACT_SQL = f"""
SELECT resp_id, income, gender FROM incomes WHERE income IS NOT NULL
ORDER BY {_H.format(s="'42:' || resp_id")}, resp_id LIMIT 100
"""

SAMPLE_QUOTA_SQL = f"""
WITH s AS (SELECT * FROM incomes WHERE income IS NOT NULL AND gender IS NOT NULL),
c AS (SELECT gender, COUNT(*) AS ng, SUM(COUNT(*)) OVER () AS nt FROM s GROUP BY gender),
q AS (SELECT gender, CASE WHEN (100 * ng) % nt * 2 = nt
                          THEN (100 * ng) // nt + ((100 * ng) // nt) % 2
                          ELSE ROUND(100.0 * ng / nt) END AS quota FROM c),
r AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY gender ORDER BY {_H.format(s="'42:' || resp_id")}, resp_id) AS rn FROM s)
SELECT resp_id, income, gender FROM r JOIN q USING (gender) WHERE rn <= quota
"""

RESAMPLE_STATS_SQL = f"""
WITH s AS (SELECT resp_id, income FROM incomes WHERE income IS NOT NULL),
p AS (SELECT r.replicate, s.*, ROW_NUMBER() OVER (PARTITION BY r.replicate
        ORDER BY {_H.format(s="'42:' || r.replicate || ':' || s.resp_id")}, s.resp_id) AS rn
      FROM s, range(1, 101) r(replicate))
SELECT replicate::INTEGER AS replicate, COUNT(*) AS n, AVG(income) AS mean, var_pop(income) AS var_pop
FROM p WHERE rn <= 1000 GROUP BY replicate
"""

MSE_BY_SAMPLE_SIZE_SQL = f"""
WITH s AS (SELECT resp_id, income FROM incomes WHERE income IS NOT NULL),
mu AS (SELECT AVG(income) AS mu FROM s),
sz AS (SELECT * FROM (VALUES (10), (50), (100), (500), (1000), (5000), (10000)) v(size)),
p AS (SELECT sz.size, r.replicate, s.income, ROW_NUMBER() OVER (PARTITION BY sz.size, r.replicate
        ORDER BY {_H.format(s="'42:' || sz.size || ':' || r.replicate || ':' || s.resp_id")}, s.resp_id) AS rn
      FROM s, sz, range(1, 1001) r(replicate)),
m AS (SELECT size, replicate, AVG(income) AS m FROM p WHERE rn <= size GROUP BY size, replicate)
SELECT size::INTEGER AS size, AVG((m - mu) * (m - mu)) AS mse FROM m, mu GROUP BY size
"""

MEAN_INTERVAL_SQL = """
SELECT COUNT(income) AS n, AVG(income) AS mean,
       AVG(income) - 1.959963984540054 * stddev_samp(income) / sqrt(COUNT(income)) AS lower,
       AVG(income) + 1.959963984540054 * stddev_samp(income) / sqrt(COUNT(income)) AS upper
FROM incomes
"""

NORMAL_FIT_CURVE_SQL = """
WITH st AS (SELECT AVG(income) AS mu, stddev_pop(income) AS sigma, MIN(income) AS lo, MAX(income) AS hi
            FROM incomes WHERE income IS NOT NULL),
g AS (SELECT i + 1 AS point, lo + i * (hi - lo) / 99 AS x, mu, sigma FROM st, range(0, 100) r(i))
SELECT point::INTEGER AS point, x, exp(-0.5 * ((x - mu) / sigma) ^ 2) / (sigma * sqrt(2 * pi())) AS density FROM g
"""

COMPARE_ESTIMATES_SQL = f"""
WITH s AS (SELECT * FROM incomes WHERE income IS NOT NULL),
simple AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {_H.format(s="'42:' || resp_id")}, resp_id) AS rn FROM s),
g AS (SELECT * FROM s WHERE gender IS NOT NULL),
c AS (SELECT gender, COUNT(*) AS ng, SUM(COUNT(*)) OVER () AS nt FROM g GROUP BY gender),
q AS (SELECT gender, sz.size,
             CASE WHEN (sz.size * ng) % nt * 2 = nt THEN (sz.size * ng) // nt + ((sz.size * ng) // nt) % 2
                  ELSE ROUND(1.0 * sz.size * ng / nt) END AS quota
      FROM c, (VALUES (100), (1000)) sz(size)),
r AS (SELECT g.*, ROW_NUMBER() OVER (PARTITION BY gender ORDER BY {_H.format(s="'42:' || resp_id")}, resp_id) AS rn FROM g),
rows AS (
  SELECT 'population' AS method, NULL::BIGINT AS size, income FROM s
  UNION ALL SELECT 'simple', sz.size, income FROM simple, (VALUES (100), (1000)) sz(size) WHERE rn <= sz.size
  UNION ALL SELECT 'quota', q.size, income FROM r JOIN q USING (gender) WHERE rn <= quota)
SELECT method, COALESCE(size, COUNT(*)) AS size, COUNT(*) AS n, AVG(income) AS mean, var_pop(income) AS var_pop,
       COUNT(*) FILTER (WHERE income <= 50) / COUNT(*) AS share
FROM rows GROUP BY method, size
"""

_COMPARED = """
WITH c AS (
  SELECT resp_id, law, CASE WHEN law IN ('binomial', 'poisson', 'geometric') THEN floor(income / 25) ELSE income END AS v
  FROM incomes, (VALUES ('binomial'), ('poisson'), ('geometric'), ('exponential'), ('normal')) l(law)
  WHERE income IS NOT NULL)
"""

SCORE_DENSITY_SQL = _COMPARED + """
SELECT resp_id, law, CASE law
  WHEN 'binomial' THEN CASE WHEN v >= 0 AND v <= 10
       THEN exp(lgamma(11) - lgamma(v + 1) - lgamma(11 - v)) * pow(0.5, 10) ELSE 0.0 END
  WHEN 'poisson' THEN CASE WHEN v >= 0 THEN exp(-3 + v * ln(3) - lgamma(v + 1)) ELSE 0.0 END
  WHEN 'geometric' THEN CASE WHEN v >= 1 THEN pow(0.5, v - 1) * 0.5 ELSE 0.0 END
  WHEN 'exponential' THEN CASE WHEN v >= 0 THEN exp(-v) ELSE 0.0 END
  ELSE exp(-0.5 * v * v) / sqrt(2 * pi()) END AS density
FROM c
"""

COMPARE_MOMENTS_SQL = _COMPARED + """,
m AS (SELECT law, AVG(v) AS mean, var_pop(v) AS m2 FROM c GROUP BY law),
o AS (SELECT c.law, m.mean, m.m2, AVG(pow(v - m.mean, 3)) AS m3, AVG(pow(v - m.mean, 4)) AS m4
      FROM c JOIN m USING (law) GROUP BY c.law, m.mean, m.m2),
t(law, stat, theoretical) AS (VALUES
  ('binomial', 'mean', 5.0), ('binomial', 'variance', 2.5), ('binomial', 'skewness', 0.0), ('binomial', 'kurtosis', -0.2),
  ('poisson', 'mean', 3.0), ('poisson', 'variance', 3.0), ('poisson', 'skewness', 1 / sqrt(3)), ('poisson', 'kurtosis', 1 / 3),
  ('geometric', 'mean', 2.0), ('geometric', 'variance', 2.0), ('geometric', 'skewness', 1.5 / sqrt(0.5)),
  ('geometric', 'kurtosis', 6.5),
  ('exponential', 'mean', 1.0), ('exponential', 'variance', 1.0), ('exponential', 'skewness', 2.0),
  ('exponential', 'kurtosis', 6.0),
  ('normal', 'mean', 0.0), ('normal', 'variance', 1.0), ('normal', 'skewness', 0.0), ('normal', 'kurtosis', 0.0))
SELECT t.law, t.stat, t.theoretical, CASE t.stat WHEN 'mean' THEN o.mean WHEN 'variance' THEN o.m2
       WHEN 'skewness' THEN o.m3 / pow(o.m2, 1.5) ELSE o.m4 / (o.m2 * o.m2) - 3 END AS observed
FROM t JOIN o USING (law)
"""

# Theoretical quantiles of the five laws at the comparison levels, as a constant table.
_THEORY_ROWS = ", ".join(f"('{law}', {p}, {law_quantile(law, p)!r})" for law in LAWS for p in COMPARE_LEVELS)

COMPARE_QUANTILES_SQL = _COMPARED + f""",
q AS (SELECT law, quantile_cont(v, [{", ".join(str(p) for p in COMPARE_LEVELS)}]) AS qs FROM c GROUP BY law),
o AS (SELECT law, [{", ".join(str(p) for p in COMPARE_LEVELS)}][i] AS level, qs[i] AS observed
      FROM q, range(1, {len(COMPARE_LEVELS) + 1}) r(i)),
t(law, level, theoretical) AS (VALUES {_THEORY_ROWS})
SELECT o.law, o.level::DOUBLE AS level, o.observed, t.theoretical FROM o JOIN t ON o.law = t.law AND abs(o.level - t.level) < 1e-12
"""

_DENSITY_AT = """CASE g.law
  WHEN 'binomial' THEN CASE WHEN {k} >= 0 AND {k} <= 10
       THEN exp(lgamma(11) - lgamma({k} + 1) - lgamma(11 - {k})) * pow(0.5, 10) ELSE 0.0 END
  WHEN 'poisson' THEN CASE WHEN {k} >= 0 THEN exp(-3 + {k} * ln(3) - lgamma({k} + 1)) ELSE 0.0 END
  WHEN 'geometric' THEN CASE WHEN {k} >= 1 THEN pow(0.5, {k} - 1) * 0.5 ELSE 0.0 END
  WHEN 'exponential' THEN CASE WHEN {x} >= 0 THEN exp(-{x}) ELSE 0.0 END
  ELSE exp(-0.5 * {x} * {x}) / sqrt(2 * pi()) END"""

COMPARE_HISTOGRAM_SQL = _COMPARED + """,
st AS (SELECT law, MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n, (MAX(v) - MIN(v)) / 20 AS w FROM c GROUP BY law),
b AS (SELECT c.law, CASE WHEN w <= 0 THEN 1 ELSE LEAST(FLOOR((v - lo) / w)::INTEGER + 1, 20) END AS bin
      FROM c JOIN st USING (law)),
cnt AS (SELECT law, bin, COUNT(*) AS k FROM b GROUP BY law, bin),
g AS (SELECT st.*, r.bin, lo + (r.bin - 0.5) * w AS center FROM st, range(1, 21) r(bin))
SELECT g.law, g.bin::INTEGER AS bin, g.center, COALESCE(cnt.k, 0) / (g.n * g.w) AS observed_density,
       """ + _DENSITY_AT.format(k="floor(g.center + 0.5)", x="g.center") + """ AS law_density,
       CASE g.law WHEN 'binomial' THEN exp(-0.5 * pow((g.center - 5) / sqrt(2.5), 2)) / sqrt(2 * pi() * 2.5)
                  WHEN 'poisson' THEN exp(-0.5 * pow((g.center - 3) / sqrt(3), 2)) / sqrt(2 * pi() * 3) END AS normal_approx
FROM g LEFT JOIN cnt ON cnt.law = g.law AND cnt.bin = g.bin
"""
