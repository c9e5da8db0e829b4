"""Football players: derived features, missing values, correlations and market-value models.

Every model here is least squares from one aggregate of cross-products (see
:mod:`quarry.operators.models`), on splits defined by the seeded hash of the player id, so a
fit is reproducible on any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import features as feat
from quarry.operators import models, profile, sampling
from quarry.operators.relational import bin_values, flag_members, union_all
from quarry.runtime import read_table

# The clubs counted as big clubs, compared exactly.
BIG_CLUBS = ["Arsenal", "Chelsea", "Liverpool", "Manchester City", "Manchester United", "Tottenham"]
# Right-closed age bands (16,21], (21,24], (24,27], (27,31], (31,33], (33,38], labelled 1 to 6.
AGE_EDGES = [16, 21, 24, 27, 31, 33, 38]
# Numeric columns considered as predictors of market value.
CANDIDATES = ["age", "position_cat", "page_views", "fpl_value", "fpl_points", "region", "new_signing"]
POLY_FEATURES = ["fpl_points", "age", "age_sq", "new_signing", "big_clubs", "position_cat", "age_cat", "views_x_points"]
CATEGORICAL = ["club", "position", "nationality", "region", "age_cat", "big_clubs"]
NUMERIC = ["age", "fpl_points", "page_views", "fpl_value"]
TEST_FRACTION = 0.3
STRATIFIED_TEST_FRACTION = 0.2


def players(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "players")


def with_player_features(df: DataFrame) -> DataFrame:
    """Adds ``big_clubs`` (0/1) and ``age_cat`` (1-6, NULL outside the bands)."""
    return df.withColumns(
        {"big_clubs": flag_members(F.col("club"), BIG_CLUBS), "age_cat": bin_values(F.col("age"), AGE_EDGES).cast("int")}
    )


def player_features(df: DataFrame) -> DataFrame:
    return with_player_features(df).select("player_id", "big_clubs", "age_cat")


def player_nulls(df: DataFrame) -> DataFrame:
    """Nulls per column before and after dropping incomplete rows, and the rows left."""
    before = profile.null_counts(df)
    complete = df.na.drop(how="any")
    after = complete.agg(
        F.count(F.lit(1)).alias("rows_after_drop"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    ).unpivot(["rows_after_drop"], df.columns, "column_name", "null_after_drop")
    return before.join(after, on="column_name").select(
        "column_name", F.col("null_count").cast("bigint"), F.col("null_after_drop").cast("bigint"),
        F.col("rows_after_drop").cast("bigint"),
    )


def age_range_by_band(df: DataFrame) -> DataFrame:
    f = with_player_features(df).where(F.col("age_cat").isNotNull())
    return f.groupBy("age_cat").agg(F.min("age").alias("min_age"), F.max("age").alias("max_age"))


def select_correlated_features(df: DataFrame, k: int = 3) -> DataFrame:
    """The k candidate columns with the largest |r| against market value (ties by name)."""
    r = profile.correlate_with(df, CANDIDATES, "market_value")
    return r.orderBy(F.desc_nulls_last(F.abs(F.col("r"))), F.asc("column_name")).limit(k)


def _holdout(df: DataFrame, cols: list[str]) -> DataFrame:
    eligible = df.na.drop(subset=["market_value", *cols])
    return sampling.split_by_hash(eligible, "player_id", TEST_FRACTION)


def _fit_and_predict(split: DataFrame, cols: list[str]) -> tuple[DataFrame, models.LinearFit]:
    fit = models.fit_least_squares(split.where(F.col("subset") == "train"), cols, "market_value")
    pred = split.where(F.col("subset") == "test").select(
        "player_id", F.col("market_value").cast("double"), fit.predict().alias("prediction")
    )
    return pred, fit


def fit_market_value_top3(df: DataFrame) -> DataFrame:
    top = [r["column_name"] for r in select_correlated_features(df).collect()]
    return _fit_and_predict(_holdout(df, top), top)[0]


def poly_frame(df: DataFrame) -> DataFrame:
    f = with_player_features(df)
    return f.withColumns({
        "age_sq": F.col("age").cast("double") * F.col("age"),
        "views_x_points": F.col("page_views").cast("double") * F.col("fpl_points"),
    })


def fit_market_value_poly_model(df: DataFrame) -> tuple[DataFrame, models.LinearFit, DataFrame]:
    frame = poly_frame(df)
    split = _holdout(frame, POLY_FEATURES)
    pred, fit = _fit_and_predict(split, POLY_FEATURES)
    return pred, fit, split


def fit_market_value_poly(df: DataFrame) -> DataFrame:
    return fit_market_value_poly_model(df)[0]


def regression_metrics(df: DataFrame) -> DataFrame:
    parts = []
    for name, pred in (("top3", fit_market_value_top3(df)), ("poly", fit_market_value_poly(df))):
        parts.append(models.regression_metrics(pred, "market_value").select(F.lit(name).alias("model"), "*"))
    return union_all(*parts)


def required_change(df: DataFrame, change: float = 10.0) -> DataFrame:
    """Page-view change that moves the predicted value by ``change`` through the interaction term."""
    _, fit, split = fit_market_value_poly_model(df)
    beta = fit.coefficient("views_x_points")
    mean_points = split.agg(F.avg(F.col("fpl_points").cast("double"))).first()[0]
    divisor = beta * mean_points if mean_points is not None else None
    value = change / divisor if divisor else None
    return df.sparkSession.createDataFrame([(beta, mean_points, value)], "beta double, mean_points double, required_change double")


def split_stratified_players(df: DataFrame) -> DataFrame:
    return sampling.stratified_split(df, "region", "player_id", STRATIFIED_TEST_FRACTION).select("player_id", "subset")


def assemble_player_features(df: DataFrame) -> DataFrame:
    """One-hot categories and mean-imputed numbers fitted on the stratified training rows."""
    f = with_player_features(df)
    split = f.join(split_stratified_players(df), on="player_id", how="inner")
    train = split.where(F.col("subset") == "train")
    return feat.assemble_features(train, split, CATEGORICAL, NUMERIC).select("player_id", "features")


def fit_market_value_mixed(df: DataFrame) -> DataFrame:
    """Least squares on the assembled one-hot + imputed features, fitted on the stratified training
    rows and predicted on its test rows (rows with a market value)."""
    f = with_player_features(df)
    split = f.join(split_stratified_players(df), on="player_id", how="inner")
    train = split.where(F.col("subset") == "train")
    assembled = feat.assemble_features(train, split, CATEGORICAL, NUMERIC).where(F.col("market_value").isNotNull())
    width = len(assembled.select("features").first()["features"])
    fit = models.linear_fit_on_arrays(assembled.where(F.col("subset") == "train"), "features", "market_value", width)
    return assembled.where(F.col("subset") == "test").select(
        "player_id", F.col("market_value").cast("double"), models.predict_arrays(fit, "features").alias("prediction")
    )


# --- jobs over a folder of tables --------------------------------------------------------------


def _job(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return fn(players(spark, base))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_player_features = _job(player_features)
run_player_nulls = _job(player_nulls)
run_age_range_by_band = _job(age_range_by_band)
run_select_correlated_features = _job(select_correlated_features)
run_fit_market_value_top3 = _job(fit_market_value_top3)
run_fit_market_value_poly = _job(fit_market_value_poly)
run_fit_market_value_mixed = _job(fit_market_value_mixed)
run_regression_metrics = _job(regression_metrics)
run_required_change = _job(required_change)
run_split_stratified_players = _job(split_stratified_players)
run_assemble_player_features = _job(assemble_player_features)


# Expected results, as DuckDB SQL over a table ``players``.

_FEATURES = """
WITH f AS (SELECT *, CASE WHEN club IN ('Arsenal', 'Chelsea', 'Liverpool', 'Manchester City', 'Manchester United',
                                        'Tottenham') THEN 1 ELSE 0 END AS big_clubs,
                  CASE WHEN age > 16 AND age <= 21 THEN 1 WHEN age > 21 AND age <= 24 THEN 2
                       WHEN age > 24 AND age <= 27 THEN 3 WHEN age > 27 AND age <= 31 THEN 4
                       WHEN age > 31 AND age <= 33 THEN 5 WHEN age > 33 AND age <= 38 THEN 6 END AS age_cat
           FROM players)
"""

PLAYER_FEATURES_SQL = _FEATURES + "SELECT player_id, big_clubs, age_cat FROM f"

AGE_RANGE_BY_BAND_SQL = _FEATURES + (
    "SELECT age_cat, MIN(age) AS min_age, MAX(age) AS max_age FROM f WHERE age_cat IS NOT NULL GROUP BY age_cat"
)

SELECT_CORRELATED_FEATURES_SQL = """
WITH r AS (
  SELECT 'age' AS column_name, corr(age, market_value) AS r FROM players
  UNION ALL SELECT 'position_cat', corr(position_cat, market_value) FROM players
  UNION ALL SELECT 'page_views', corr(page_views, market_value) FROM players
  UNION ALL SELECT 'fpl_value', corr(fpl_value, market_value) FROM players
  UNION ALL SELECT 'fpl_points', corr(fpl_points, market_value) FROM players
  UNION ALL SELECT 'region', corr(region, market_value) FROM players
  UNION ALL SELECT 'new_signing', corr(new_signing, market_value) FROM players)
SELECT column_name, r FROM r ORDER BY abs(r) DESC NULLS LAST, column_name LIMIT 3
"""

SPLIT_STRATIFIED_PLAYERS_SQL = """
WITH s AS (SELECT player_id, region FROM players WHERE region IS NOT NULL),
c AS (SELECT region, COUNT(*) AS ns, SUM(COUNT(*)) OVER () AS n FROM s GROUP BY region),
t AS (SELECT *, CEIL(0.2 * n)::BIGINT AS tt FROM c),
b AS (SELECT *, (tt * ns) // n AS base, (tt * ns) % n AS rem FROM t),
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rem DESC, region) AS ord, tt - SUM(base) OVER () AS extra FROM b),
q AS (SELECT region, base + CASE WHEN ord <= extra THEN 1 ELSE 0 END AS quota FROM o),
r AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY region
        ORDER BY ('0x' || substr(md5('42:' || player_id), 1, 13))::BIGINT, player_id) AS rn FROM s)
SELECT player_id, CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS subset FROM r JOIN q USING (region)
"""

_PLAYER_COLUMNS = ["player_id", "name", "club", "age", "position", "position_cat", "market_value", "page_views",
                   "fpl_value", "fpl_points", "region", "nationality", "new_signing"]

PLAYER_NULLS_SQL = "WITH k AS (SELECT COUNT(*) AS n FROM players WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _PLAYER_COLUMNS) + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, 0::BIGINT AS null_after_drop, "
    f"(SELECT n FROM k) AS rows_after_drop FROM players" for c in _PLAYER_COLUMNS)
