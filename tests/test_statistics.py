import hashlib
import math

import duckdb
import numpy as np
from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of
from quarry.functions import hashing
from quarry.operators import profile, sampling
from quarry.operators.relational import bin_values, proportion
from quarry.plans import incomes


def test_income_jobs_match_sql(spark, sf_dir, duck):
    cases = {
        incomes.run_center_and_spread: incomes.CENTER_AND_SPREAD_SQL,
        incomes.run_income_quantiles: incomes.INCOME_QUANTILES_SQL,
        incomes.run_iqr_outliers: incomes.IQR_OUTLIERS_SQL,
        incomes.run_box_stats: incomes.BOX_STATS_SQL,
        incomes.run_share_below: incomes.SHARE_BELOW_SQL,
        incomes.run_sample_exact: incomes.SAMPLE_EXACT_SQL,
        incomes.run_sample_quota: incomes.SAMPLE_QUOTA_SQL,
        incomes.run_compare_estimates: incomes.COMPARE_ESTIMATES_SQL,
        incomes.run_resample_stats: incomes.RESAMPLE_STATS_SQL,
        incomes.run_mean_interval: incomes.MEAN_INTERVAL_SQL,
        incomes.run_normal_fit_curve: incomes.NORMAL_FIT_CURVE_SQL,
        incomes.run_score_density: incomes.SCORE_DENSITY_SQL,
        incomes.run_compare_moments: incomes.COMPARE_MOMENTS_SQL,
        incomes.run_compare_quantiles: incomes.COMPARE_QUANTILES_SQL,
        incomes.run_compare_histogram: incomes.COMPARE_HISTOGRAM_SQL,
    }
    for job, sql in cases.items():
        assert_matches_sql(job(spark, sf_dir), duck, sql)


def test_error_of_sample_means_matches_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW incomes AS SELECT * FROM read_parquet('{small_dir}/incomes.parquet')")
    assert_matches_sql(incomes.run_mse_by_sample_size(spark, small_dir), con, incomes.MSE_BY_SAMPLE_SIZE_SQL)


def test_quartiles_and_shape_by_hand(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = {r["level"]: r["value"] for r in profile.exact_quantiles(df, "x", [0.25, 0.5, 0.75]).collect()}
    assert q == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}
    shape = profile.shape_stats(df, ["x"]).first()
    assert math.isclose(shape["skewness"], 1.0182, abs_tol=1e-4)
    assert math.isclose(shape["kurtosis"], -0.7696, abs_tol=1e-4)
    assert shape["skew_class"] == "high"


def test_many_quantiles_of_groups(spark):
    values = {"a": [float(i * i % 1009) for i in range(3000)], None: [5.0] * 40 + [float(i) for i in range(7)], "b": [-1.5]}
    df = spark.createDataFrame([(g, x) for g, xs in values.items() for x in xs], "g string, x double").repartition(5)
    levels = [i / 300 for i in range(301)]
    got = {(r["g"], r["level"]): r["value"] for r in profile.exact_quantiles(df, "x", levels, by=["g"], accuracy=200).collect()}
    want = {(g, p): float(np.quantile(xs, p)) for g, xs in values.items() for p in levels}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)


def test_quantiles_do_not_depend_on_accuracy(spark):
    # Many ties and a wide spread: brackets from a coarse sketch must still give exact answers.
    rows = [(float(i % 37) * (1 if i % 3 else 1000),) for i in range(5000)]
    df = spark.createDataFrame(rows, "x double").repartition(7)
    fine = profile.exact_quantiles(df, "x", [0.0, 0.1, 0.5, 0.9, 0.999, 1.0]).collect()
    coarse = profile.exact_quantiles(df, "x", [0.0, 0.1, 0.5, 0.9, 0.999, 1.0], accuracy=10).collect()
    values = sorted(r[0] for r in rows)

    def brute(p):
        pos = p * (len(values) - 1)
        k = int(math.floor(pos))
        k1 = min(k + 1, len(values) - 1)
        return values[k] + (pos - k) * (values[k1] - values[k])

    for got in (fine, coarse):
        assert {r["level"]: r["value"] for r in got} == {p: brute(p) for p in [0.0, 0.1, 0.5, 0.9, 0.999, 1.0]}


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(a,) for a in (16, 17, 21, 22, 38, 39, None)], "age int")
    got = [r[0] for r in df.select(bin_values(F.col("age"), [16, 21, 24, 27, 31, 33, 38])).collect()]
    assert got == [None, 1, 1, 2, 6, None, None]


def test_proportion_counts_null_as_false(spark):
    df = spark.createDataFrame([(10.0,), (60.0,), (None,)], "x double")
    row = proportion(df, F.col("x") <= 50).first()
    assert row["n"] == 3 and math.isclose(row["share"], 1 / 3)


def test_quota_rounding_half_even():
    assert sampling.quota_sizes({("a",): 1, ("b",): 1}, 5) == {("a",): 2, ("b",): 2}
    assert sampling.quota_sizes({("a",): 3, ("b",): 1}, 10) == {("a",): 8, ("b",): 2}


def test_largest_remainder_split():
    got = sampling.largest_remainder({(1,): 5, (2,): 3, (3,): 2}, 3)
    assert sum(got.values()) == 3 and got == {(1,): 1, (2,): 1, (3,): 1}


def test_hash_sample_matches_brute_force(spark):
    # Odd rows: repeated incomes and NULL genders made up for the test.
    rows = [(i, float(i % 5), None if i % 11 == 0 else ("F" if i % 3 else "H")) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "resp_id long, income double, gender string").repartition(5)
    got = sorted(r["resp_id"] for r in sampling.sample_exact(df, 37, "resp_id").collect())
    import hashlib

    def h(key):
        return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:13], 16)

    want = sorted(sorted(range(1, 400), key=lambda k: (h(k), k))[:37])
    assert got == want
    split = sampling.split_by_hash(df, "resp_id", 0.2)
    assert split.where("subset = 'test'").count() == math.ceil(0.2 * 399)
    assert split.count() == 399


def test_paired_hashes_match_md5():
    for head, tail in ((3, 0), (5, 7), (9, 47), (60, 70)):
        heads, tails = (np.random.default_rng(n + 1).integers(0, 256, (rows, n), dtype=np.uint8) for rows, n in ((4, head), (6, tail)))
        expected = [[int(hashlib.md5(a.tobytes() + b.tobytes()).hexdigest()[:13], 16) for b in tails] for a in heads]
        assert hashing.paired_hashes(heads, tails).tolist() == expected


def test_replicates_rank_only_rows_near_the_cut(spark, monkeypatch):
    rows = [(i, float(i % 97)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double")
    drawn, draw = [], sampling._draw
    monkeypatch.setattr(sampling, "_draw", lambda *a: drawn.append(found := draw(*a)) or found)
    got = {(r["size"], r["replicate"]): (r["n"], round(r["mean"], 9), round(r["var_pop"], 9)) for r in sampling.replicate_summaries(df, "id", "v", [(2000, 3), (5000, 1)]).collect()}
    for (size, r), found in got.items():
        order = sorted(rows, key=lambda x: (hashlib.md5(f"42:{size}:{r}:{x[0]}".encode()).hexdigest()[:13], x[0]))[:size]
        own = np.array([v for _, v in order])
        assert found == (len(own), round(own.mean(), 9), round(own.var(), 9))
    assert len(got) == 4 and len(drawn) == 1 and drawn[0].count() < 3 * 1000


def test_tests_and_intervals_run(spark, sf_dir):
    t = rows_of(incomes.run_t_test(spark, sf_dir))
    assert len(t) == 3 and all(0 <= r[4] <= 1 for r in t)
    v = rows_of(incomes.run_variance_test(spark, sf_dir))
    assert len(v) == 3 and all(0 <= r[3] <= 1 for r in v)
    ks = incomes.run_ks_normality(spark, sf_dir).first()
    assert 0 < ks["d_stat"] < 1 and 0 <= ks["p_value"] <= 1
    sw = rows_of(incomes.run_shapiro_normality(spark, sf_dir))
    assert {r[0] for r in sw} == {"Homme", "Femme"}


def test_ks_distance_matches_brute_force(spark, sf_dir):
    import numpy as np
    from statistics import NormalDist

    df = spark.read.parquet(f"{sf_dir}/incomes.parquet")
    got = incomes.ks_normality(df).first()
    x = np.sort(df.toPandas().income.dropna().to_numpy())
    n, dist = len(x), NormalDist(x.mean(), x.std())
    cdf = np.array([dist.cdf(v) for v in x])
    i = np.arange(1, n + 1)
    assert got["n"] == n
    assert math.isclose(got["d_stat"], max((i / n - cdf).max(), (cdf - (i - 1) / n).max()), rel_tol=1e-12)
