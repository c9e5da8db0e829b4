from conftest import assert_matches_sql
from quarry.plans import customers as C
from quarry.plans import players as PL
from quarry.plans import trees as TR
from quarry.runtime import read_table


def test_players_match_sql(spark, sf_dir, duck):
    assert_matches_sql(PL.run_player_features(spark, sf_dir), duck, PL.PLAYER_FEATURES_SQL)
    assert_matches_sql(PL.run_age_range_by_band(spark, sf_dir), duck, PL.AGE_RANGE_BY_BAND_SQL)
    assert_matches_sql(PL.run_select_correlated_features(spark, sf_dir), duck, PL.SELECT_CORRELATED_FEATURES_SQL)
    assert_matches_sql(PL.run_split_stratified_players(spark, sf_dir), duck, PL.SPLIT_STRATIFIED_PLAYERS_SQL)
    assert_matches_sql(PL.run_player_nulls(spark, sf_dir), duck, PL.PLAYER_NULLS_SQL)


def test_least_squares_matches_numpy(spark, sf_dir):
    import numpy as np

    frame = PL.poly_frame(read_table(spark, sf_dir, "players")).na.drop(subset=["market_value", *PL.POLY_FEATURES])
    from quarry.operators.models import fit_least_squares

    fit = fit_least_squares(frame, PL.POLY_FEATURES, "market_value")
    pdf = frame.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[PL.POLY_FEATURES].to_numpy(dtype=float)])
    beta = np.linalg.lstsq(x, pdf["market_value"].to_numpy(dtype=float), rcond=None)[0]
    pred = x @ beta
    mine = fit.intercept + pdf[PL.POLY_FEATURES].to_numpy(dtype=float) @ np.array(fit.coefficients)
    assert np.allclose(pred, mine, rtol=1e-8, atol=1e-6)


def test_tree_lines_match_sql(spark, sf_dir, duck):
    assert_matches_sql(TR.run_fit_tree_lines(spark, sf_dir), duck, TR.FIT_TREE_LINES_SQL)
    assert_matches_sql(TR.run_compare_tree_regressions(spark, sf_dir), duck, TR.COMPARE_TREE_REGRESSIONS_SQL)
    rows = {r["model"]: r for r in TR.run_compare_tree_regressions(spark, sf_dir).collect()}
    assert rows["log_log"]["scale"] == "log" and 0 <= rows["linear"]["r2"] <= 1


def test_customer_profile_counts(spark, sf_dir):
    prof = {r["column_name"]: r for r in C.run_customer_profile(spark, sf_dir).collect()}
    assert prof["Income"]["kind"] == "quantitative" and prof["Education"]["kind"] == "qualitative"
    assert prof["Income"]["data_type"] == "double" and prof["Income"]["non_null_count"] <= prof["ID"]["row_count"]


def test_assembled_player_features_match_pandas(spark, sf_dir):
    import numpy as np

    players = read_table(spark, sf_dir, "players")
    got = {r["player_id"]: r["features"] for r in PL.assemble_player_features(players).collect()}
    f = PL.with_player_features(players).toPandas()
    split = PL.split_stratified_players(players).toPandas()
    f = f.merge(split, on="player_id")
    train = f[f.subset == "train"]
    for _, row in f.iterrows():
        vec = []
        for c in PL.CATEGORICAL:
            values = train[c].tolist()
            cats = sorted({v for v in values if v is not None and v == v}) + ([None] if any(v is None or v != v for v in values) else [])
            use = cats[1:] if len(cats) == 2 else cats
            v = row[c]
            missing = v is None or v != v
            vec += [1.0 if ((cat is None and missing) or (cat is not None and not missing and v == cat)) else 0.0 for cat in use]
        for c in PL.NUMERIC:
            v = row[c]
            vec.append(float(train[c].astype(float).mean()) if v is None or v != v else float(v))
        assert np.allclose(got[row["player_id"]], vec)
