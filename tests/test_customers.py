import math
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from quarry.operators import clustering
from quarry.plans import customers as C


def test_profiles_match_sql(spark, sf_dir, duck):
    assert_matches_sql(C.run_income_histogram(spark, sf_dir), duck, C.INCOME_HISTOGRAM_SQL)
    assert_matches_sql(C.run_income_kde(spark, sf_dir), duck, C.INCOME_KDE_SQL)
    assert_matches_sql(C.run_describe_customers(spark, sf_dir), duck, C.DESCRIBE_CUSTOMERS_SQL)
    assert_matches_sql(C.run_impute_income_knn(spark, sf_dir), duck, C.IMPUTE_INCOME_KNN_SQL)
    assert_matches_sql(C.run_customer_features(spark, sf_dir), duck, C.CUSTOMER_FEATURES_SQL)
    assert_matches_sql(C.run_standardize_features(spark, sf_dir), duck, C.STANDARDIZE_FEATURES_SQL)
    assert_matches_sql(C.run_feature_shape(spark, sf_dir), duck, C.FEATURE_SHAPE_SQL)
    assert_matches_sql(C.run_correlation_matrix(spark, sf_dir), duck, C.CORRELATION_MATRIX_SQL)


def test_knn_impute_matches_brute_force(spark):
    # Made-up rows for the test: NULL targets, NULL features, repeated feature rows and a row
    # that shares no feature with any donor.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(1, 121):
        feats = [float(v) for v in rng.integers(0, 4, size=3)]
        if i % 17 == 0:
            feats[1] = None
        y = None if i % 9 == 0 else float(rng.integers(0, 100))
        rows.append((i, y, *feats))
    rows.append((500, None, None, None, None))
    df = spark.createDataFrame(rows, "id long, y double, a double, b double, c double").repartition(4)
    got = {r["id"]: r["y"] for r in clustering.knn_impute(df, "id", "y", ["a", "b", "c"], k=5, group_rows=7).collect()}
    donors = [r for r in rows if r[1] is not None]
    overall = sum(r[1] for r in donors) / len(donors)
    for r in rows:
        if r[1] is not None:
            assert got[r[0]] == r[1]
            continue
        scored = []
        for dnr in donors:
            shared = [(x, y) for x, y in zip(r[2:], dnr[2:]) if x is not None and y is not None]
            if not shared:
                continue
            dist = math.sqrt(3 / len(shared) * sum((x - y) ** 2 for x, y in shared))
            scored.append((dist, dnr[0], dnr[1]))
        scored.sort()
        want = sum(s[2] for s in scored[:5]) / len(scored[:5]) if scored else overall
        assert math.isclose(got[r[0]], want, rel_tol=1e-12), r[0]


def test_knn_impute_skips_most_donors(spark, monkeypatch):
    # Made-up rows, some without a feature; blocks of 200 rows, so that large groups are cut up.
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 200)
    rng = np.random.default_rng(11)
    n, d = 6_000, 3
    x = rng.uniform(0, 1000, size=(n, d))
    x[: n // 3] = x[0]  # a third of all rows are alike
    x[rng.random((n, d)) < 0.005] = np.nan
    y = np.where(rng.random(n) < 0.1, np.nan, rng.normal(size=n))
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(n), "y": y, **{f"x{i}": x[:, i] for i in range(d)}})).replace(float("nan"), None)
    compared = spark.sparkContext.accumulator(0)
    got = clustering.knn_impute(df, "id", "y", [f"x{i}" for i in range(d)], group_rows=60, compared=compared).toPandas().set_index("id").y
    donors = np.flatnonzero(~np.isnan(y))
    for i in np.flatnonzero(np.isnan(y)):
        shared = ~np.isnan(x[i]) & ~np.isnan(x[donors])
        with np.errstate(divide="ignore", invalid="ignore"):
            distance = np.sqrt(d / shared.sum(axis=1) * np.where(shared, (x[i] - x[donors]) ** 2, 0).sum(axis=1))
        nearest = donors[np.lexsort((donors, distance))[:5]]
        assert math.isclose(got[i], y[nearest].mean(), rel_tol=1e-9, abs_tol=1e-12), i
    assert 0 < compared.value < 0.25 * len(donors) * (n - len(donors))


def test_rows_that_visit_many_groups_are_copied_in_pieces():
    at, group = np.repeat(np.arange(300), 500), np.tile(np.arange(500), 300)
    pieces = list(clustering._copies(pd.DataFrame({"_row": np.arange(300)}), at, group))
    assert max(map(len, pieces)) <= clustering.VISITS < len(at)
    every = pd.concat(pieces)
    assert (every["_row"].to_numpy() == at).all() and (every["_group"].to_numpy() == group).all()


def test_kmeans_measures_only_rows_near_a_border(spark):
    # Made-up rows; all of them in one group, and in small groups of which most have one nearest centre.
    x = np.random.default_rng(2).normal(size=(4_000, 2)) + np.repeat([[0, 0], [6, 1], [2, 7], [9, 9]], 1_000, axis=0)
    df = spark.createDataFrame(pd.DataFrame({"id": range(len(x)), "a": x[:, 0], "b": x[:, 1]})).repartition(3)
    found = []
    for group_rows in (len(x), 8):
        compared = spark.sparkContext.accumulator(0)
        best = clustering.kmeans_sweep(df, "id", ["a", "b"], [3, 4], restarts=2, group_rows=group_rows, compared=compared)
        found.append((compared.value, {k: (m.restart, m.iterations, round(m.cost, 6), m.centers.round(9).tolist()) for k, m in best.items()}))
    (everything, want), (few, got) = found
    assert got == want and 0 < few < 0.3 * everything


def test_kmeans_goes_on_until_no_centre_moves(spark):
    # Made-up rows: on a long line, centres push each other along for hundreds of rounds.
    x = np.arange(20_000) + np.random.default_rng(5).random(20_000) / 2
    df = spark.createDataFrame(pd.DataFrame({"id": range(len(x)), "a": x})).coalesce(1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # a job for each round, so rounds are short
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        model = clustering.kmeans_sweep(df, "id", ["a"], [16], restarts=1, seed="7")[16]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    centers = np.sort(model.centers[:, 0])
    place = np.searchsorted((centers[1:] + centers[:-1]) / 2, x)
    assert model.iterations > 300 and np.allclose(np.bincount(place, x) / np.bincount(place), centers, rtol=0, atol=1e-6)


def test_kmeans_takes_many_steps_in_one_job(spark):
    # Made-up rows: on a long line, centres need hundreds of steps.
    x = np.arange(20_000) + np.random.default_rng(5).random(20_000) / 2
    df = spark.createDataFrame(pd.DataFrame({"id": range(len(x)), "a": x})).coalesce(1)
    spark.sparkContext.setJobGroup("kmeans-steps", "steps")
    try:
        model = clustering.kmeans_sweep(df, "id", ["a"], [16], restarts=1, seed="7")[16]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("kmeans-steps")) < model.iterations / 2


def test_distances_of_near_and_equal_rows_are_exact():
    # Made-up rows far from the origin, with copies and hardly different ones.
    x = np.random.default_rng(3).normal(size=(300, 6)) + 1000
    y = np.concatenate([x[:50], x[:50] + 1e-7, x[50:] + 1])
    want = np.sqrt(((x[:, None, :] - y[None, :, :]) ** 2).sum(axis=2))
    got = np.concatenate([distance for _, distance in clustering._distance_blocks(x, y, budget=4_000)])
    assert (got[range(50), range(50)] == 0).all() and np.allclose(got, want, rtol=1e-8, atol=1e-12)


def test_kmeans_fixed_point_and_silhouette(spark, sf_dir):
    z = C.standardize_features(C.customer_features(C.customers(spark, sf_dir))).na.drop()
    best = clustering.kmeans_sweep(z, "ID", C.CLUSTER_FEATURES, [2, 3], restarts=3)
    pdf = z.toPandas()
    x = pdf[C.CLUSTER_FEATURES].to_numpy()
    for k, model in best.items():
        d2 = ((x[:, None, :] - model.centers[None, :, :]) ** 2).sum(axis=2)
        lab = d2.argmin(axis=1)
        assert len(set(lab)) == k
        for j in range(k):
            assert np.allclose(x[lab == j].mean(axis=0), model.centers[j], atol=1e-9)
        assert math.isclose(model.cost, float(d2.min(axis=1).sum()), rel_tol=1e-9)
    labels = clustering.assign_clusters(z, "ID", C.CLUSTER_FEATURES, {str(k): m.centers for k, m in best.items()})
    sil = {r["model"]: r["silhouette"] for r in clustering.silhouette_by_model(z, "ID", C.CLUSTER_FEATURES, labels, block_rows=50).collect()}
    lab_pdf = labels.toPandas()
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    for name in sil:
        ids = pdf["ID"].to_numpy()
        lab_map = dict(zip(lab_pdf[lab_pdf.model == name]["ID"], lab_pdf[lab_pdf.model == name]["cluster"]))
        lab = np.array([lab_map[i] for i in ids])
        s = []
        for i in range(len(x)):
            own = lab == lab[i]
            if own.sum() <= 1:
                s.append(0.0)
                continue
            a = dist[i, own].sum() / (own.sum() - 1)
            b = min(dist[i, lab == c].mean() for c in set(lab) if c != lab[i])
            s.append((b - a) / max(a, b))
        assert math.isclose(sil[name], float(np.mean(s)), rel_tol=1e-9)


def test_customer_features_rules(spark):
    # Made-up customers for the test: unpadded and padded dates, grouped statuses, NULL amounts.
    base = {c: 0 for c in C.MNT + C.PURCHASES + C.ACCEPTED + ["Kidhome", "Teenhome", "Recency", "NumWebVisitsMonth",
                                                              "Complain", "Response", "Z_CostContact", "Z_Revenue"]}
    rows = [
        dict(base, ID=1, Year_Birth=1980, Education="Basic", Marital_Status="YOLO", Income=10.0, Dt_Customer="1-2-2024", MntWines=5, Kidhome=1),
        dict(base, ID=2, Year_Birth=1990, Education="PhD", Marital_Status="Together", Income=20.0, Dt_Customer="03-02-2024", MntFruits=None),
        dict(base, ID=3, Year_Birth=1890, Education=None, Marital_Status="Single", Income=30.0, Dt_Customer="bad"),
    ]
    cols = ["ID", "Year_Birth", "Education", "Marital_Status", "Income", "Dt_Customer", *base]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               ", ".join(f"{c} {'string' if c in ('Education', 'Marital_Status', 'Dt_Customer') else 'double' if c == 'Income' else 'long' if c == 'ID' else 'int'}" for c in cols))
    got = {r["ID"]: r for r in C.customer_features(df).collect()}
    assert got[1]["Education"] == "Under Graduate" and got[1]["Marital_Status"] == "Single"
    assert got[2]["Education_Marital"] == "Post Graduate - Relationship"
    assert got[3]["Education"] == "Post Graduate" and got[3]["Customer_Tenure"] is None
    assert got[1]["Customer_Tenure"] == 2 and got[2]["Customer_Tenure"] == 0
    assert got[1]["Expenses"] == 5 and got[1]["kids"] == 1 and got[3]["Age"] == 135


def test_segments_end_to_end(spark, small_dir):
    table = C.customers(spark, small_dir)
    got = C.segment_customers(table, ks=range(2, 5), restarts=3).toPandas().set_index("ID")
    z = C.standardize_features(C.customer_features(table)).na.drop().toPandas().set_index("ID")[C.CLUSTER_FEATURES]
    assert set(got.index) == set(z.index) and got.k.nunique() == 1 and got.cluster.nunique() == got.k.iloc[0]
    # Labels follow the mean log income of their clusters.
    income = np.log1p(got.Income).groupby(got.cluster_label).mean()
    names = ["Low Income", "High Income"] if got.k.iloc[0] == 2 else [f"Segment {i}" for i in range(1, got.k.iloc[0] + 1)]
    assert income.sort_values().index.tolist() == names
    x = z.to_numpy() - z.to_numpy().mean(axis=0)
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :2]
    assert np.allclose(np.abs(got.loc[z.index, ["pc1", "pc2"]]), np.abs(x @ axes), atol=1e-6)
    # Rows lie nearest to the centre of their own cluster, so the clustering is finished.
    own = got.loc[z.index].cluster.to_numpy()
    centers = np.array([z.to_numpy()[own == c].mean(axis=0) for c in range(got.k.iloc[0])])
    assert (((z.to_numpy()[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1) == own).all()


def test_nearest_centres_of_many_are_found_in_little_memory():
    # Made-up rows; all their distances at once would take 160 MB.
    random = np.random.default_rng(4)
    x, centers = random.normal(size=(20_000, 3)), random.normal(size=(1_000, 3))
    tracemalloc.start()
    try:
        found = clustering._nearest(x, centers)[0]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    want = ((x[:200, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (found[:200] == want).all() and peak < 40e6


def test_kmeans_models_take_their_steps_side_by_side(spark):
    # Made-up rows.
    x = np.random.default_rng(6).normal(size=(500, 2))
    df = spark.createDataFrame(pd.DataFrame({"id": range(len(x)), "a": x[:, 0], "b": x[:, 1]}))
    spark.sparkContext.setJobGroup("kmeans-models", "models")
    try:
        clustering.kmeans_sweep(df, "id", ["a", "b"], [2, 3, 4], restarts=2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getJobInfo(job).stageIds for job in tracker.getJobIdsForGroup("kmeans-models")]
    assert any(len(own) > 1 and tracker.getStageInfo(max(own)).numTasks == 6 for own in stages)


def test_margins_of_centres_are_never_too_large():
    # Made-up rows, some of them on a border or on a centre, and a centre that is there twice.
    random = np.random.default_rng(8)
    centers = np.concatenate([random.normal(size=(5, 3)), np.zeros((2, 3))]) + 100
    x = np.concatenate([random.normal(size=(500, 3)) + 100, centers, (centers[:1] + centers[1:]) / 2])
    gaps = np.sort(np.sqrt(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)), axis=1)
    _, squares, margin = clustering._nearest_margin(x, centers)
    want = gaps[:, 1] - gaps[:, 0]
    assert np.allclose(squares, gaps[:, 0] ** 2, atol=1e-9)
    assert (margin <= want + 1e-12).all() and np.allclose(margin[:500][want[:500] > 0], want[:500][want[:500] > 0], atol=1e-6)


def test_silhouettes_keep_few_sums_for_a_row(spark, monkeypatch):
    # Made-up rows, enough for many small blocks.
    rows = spark.range(300_000).select("id", (F.col("id") % 7).cast("double").alias("a"))
    shares = []

    def few(held, streamed, meet, schema):
        shares.append(streamed.count() / held.count())
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(clustering, "stream_past", few)
    clustering.silhouette_by_model(rows, "id", ["a"], rows.select("id", F.lit("2").alias("model"), (F.col("id") % 2).cast("int").alias("cluster")))
    assert shares[0] < 20
