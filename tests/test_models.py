"""Fitted models, metrics and tests against NumPy, closed forms and hand-worked cases."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators.relational import require_table
from quarry.plans import customers, players


def test_least_squares_with_terms_matches_numpy(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/players.parquet")
    predictions, fit, split = players.fit_market_value_poly_model(table)
    rows = split.toPandas()
    train, test = rows[rows.subset == "train"], rows[rows.subset == "test"].set_index("player_id")

    def design(part):
        return np.column_stack([np.ones(len(part)), part[players.POLY_FEATURES].to_numpy(dtype=float)])

    x, y = design(train), train.market_value.to_numpy(dtype=float)
    scale = np.abs(x).max(axis=0)
    beta = np.linalg.lstsq(x / scale, y, rcond=None)[0] / scale
    want = dict(zip(test.index, design(test) @ beta))
    got = {r["player_id"]: r["prediction"] for r in predictions.collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[i], want[i], rel_tol=1e-5, abs_tol=1e-5) for i in got)

    change = players.required_change(table).first()
    slope = beta[1 + players.POLY_FEATURES.index("views_x_points")]
    assert math.isclose(change["required_change"], 10 / (slope * rows.fpl_points.mean()), rel_tol=1e-4)

    error = np.array([got[i] - test.market_value[i] for i in got])
    spread = test.market_value - test.market_value.mean()
    metrics = players.regression_metrics(table).where("model = 'poly'").first().asDict()
    assert math.isclose(metrics["rmse"], math.sqrt((error**2).mean()), rel_tol=1e-6)
    assert math.isclose(metrics["r2"], 1 - (error**2).sum() / (spread**2).sum(), rel_tol=1e-5)


def test_mixed_features_fit_as_well_as_numpy(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/players.parquet")
    features = {r["player_id"]: np.array(r["features"]) for r in players.assemble_player_features(table).collect()}
    subset = {r["player_id"]: r["subset"] for r in players.split_stratified_players(table).collect()}
    value = {r["player_id"]: r["market_value"] for r in table.where("market_value IS NOT NULL").collect()}
    train = [i for i in features if subset[i] == "train" and i in value]
    x = np.column_stack([np.ones(len(train)), np.array([features[i] for i in train], dtype=float)])
    scale = np.maximum(np.abs(x).max(axis=0), 1e-12)
    beta = np.linalg.lstsq(x / scale, np.array([value[i] for i in train]), rcond=1e-9)[0]
    _, singular, axes = np.linalg.svd(x / scale)
    free = axes[(singular > 1e-9).sum():]
    got = players.fit_market_value_mixed(table).collect()
    assert {r["player_id"] for r in got} == {i for i in features if subset[i] == "test" and i in value}
    checked = 0
    for r in got:
        own = np.concatenate([[1.0], features[r["player_id"]]]) / scale
        # The training rows leave some predictions open, such as those for a category they lack.
        if np.abs(free @ own).max(initial=0) < 1e-9:
            checked += 1
            assert math.isclose(r["prediction"], own @ beta, rel_tol=1e-6, abs_tol=1e-6)
    assert checked > len(got) / 2


def test_income_scores_follow_the_normal_law(spark):
    # Made-up incomes 1 to 2001 in mixed order: the score of rank r is the normal quantile of r / n.
    rows = spark.range(2001).select("id", (F.pmod(F.col("id") * 7, F.lit(2001)) + 1).cast("double").alias("Income")).withColumnRenamed("id", "ID")
    for r in customers.quantile_normalize_income(rows).where("Income BETWEEN 50 AND 1950").collect():
        assert abs(r["income_normal"] - NormalDist().inv_cdf((r["Income"] - 1) / 2000)) < 0.02


def test_elbow_and_cluster_profiles(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/campaign_customers.parquet")
    features = customers.customer_features(table).toPandas().set_index("ID")
    z = customers.standardize_features(customers.customer_features(table)).na.drop().toPandas()[customers.CLUSTER_FEATURES]
    cost = [r["wss"] for r in customers.elbow_curve(table, ks=range(1, 4), restarts=3).orderBy("k").collect()]
    assert math.isclose(cost[0], float(((z - z.mean()) ** 2).sum().sum()), rel_tol=1e-9) and cost[0] > cost[1] > cost[2]
    clusters = {r["ID"]: r["cluster"] for r in customers.fit_kmeans(table).collect()}
    profiles = customers.profile_clusters(table).orderBy("mean_log_income").collect()
    assert [r["cluster_label"] for r in profiles] == ["Low Income", "High Income"]
    for r in profiles:
        own = features.loc[[i for i, c in clusters.items() if c == r["cluster"]]]
        assert r["size"] == len(own) and math.isclose(r["mean_income"], own.Income.mean(), rel_tol=1e-9)


def test_required_columns_are_checked(spark):
    rows = spark.createDataFrame([(1, None), (2, "a")], "id long, name string")
    assert require_table(rows, 2, not_null=["id"]) is rows
    with pytest.raises(ValueError, match="name"):
        require_table(rows, not_null=["id", "name"])
