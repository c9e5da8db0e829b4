"""Straight-line fits of volume on diameter, on the customer-by-orders stand-in for trees.

Each customer is one tree: ``Diam`` is its number of orders and ``Vol`` its total order
value. The fits are single aggregates (``regr_slope``/``regr_intercept``) over that grouped
table, so they need one shuffle on the customer key and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import union_all
from quarry.runtime import read_table

# (model, target, predictor, error scale); log fits keep rows whose logged values are positive.
MODELS = [
    ("linear", "Vol", "Diam", "raw"),
    ("log_x", "Vol", "ln_Diam", "raw"),
    ("log_log", "ln_Vol", "ln_Diam", "log"),
]


def trees(orders: DataFrame) -> DataFrame:
    return orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).cast("double").alias("Diam"), F.sum("o_totalprice").cast("double").alias("Vol")
    )


def _with_logs(t: DataFrame) -> DataFrame:
    return t.withColumns({
        "ln_Diam": F.when(F.col("Diam") > 0, F.log(F.col("Diam"))),
        "ln_Vol": F.when(F.col("Vol") > 0, F.log(F.col("Vol"))),
    })


def _rows(t: DataFrame, y: str, x: str) -> DataFrame:
    return t.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def fit_tree_lines(orders: DataFrame) -> DataFrame:
    t = _with_logs(trees(orders))
    parts = []
    for name, y, x, _ in MODELS:
        rows = _rows(t, y, x)
        parts.append(rows.agg(
            F.lit(name).alias("model"), F.count(F.lit(1)).alias("n"),
            F.regr_slope(F.col(y), F.col(x)).alias("slope"), F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        ))
    return union_all(*parts)


def compare_tree_regressions(orders: DataFrame) -> DataFrame:
    """RMSE and R² of each fit on the rows it used, with the scale of its error."""
    t = _with_logs(trees(orders))
    parts = []
    for name, y, x, scale in MODELS:
        rows = _rows(t, y, x)
        fit = rows.agg(F.regr_slope(F.col(y), F.col(x)).alias("b"), F.regr_intercept(F.col(y), F.col(x)).alias("a")).first()
        resid: Column = F.col(y) - (F.lit(fit["a"]) + F.lit(fit["b"]) * F.col(x))
        parts.append(rows.agg(
            F.lit(name).alias("model"), F.lit(scale).alias("scale"),
            F.sqrt(F.avg(resid * resid)).alias("rmse"),
            (1 - F.sum(resid * resid) / (F.var_pop(F.col(y)) * F.count(F.lit(1)))).alias("r2"),
        ))
    return union_all(*parts)


def run_fit_tree_lines(spark: SparkSession, base: str) -> DataFrame:
    return fit_tree_lines(read_table(spark, base, "orders"))


def run_compare_tree_regressions(spark: SparkSession, base: str) -> DataFrame:
    return compare_tree_regressions(read_table(spark, base, "orders"))


# Expected results, as DuckDB SQL over a table ``orders``.

_TREES = """
WITH t AS (SELECT o_custkey, COUNT(*)::DOUBLE AS diam, SUM(o_totalprice)::DOUBLE AS vol FROM orders GROUP BY o_custkey),
l AS (SELECT *, CASE WHEN diam > 0 THEN ln(diam) END AS ln_diam, CASE WHEN vol > 0 THEN ln(vol) END AS ln_vol FROM t)
"""

FIT_TREE_LINES_SQL = _TREES + """
SELECT 'linear' AS model, COUNT(*) AS n, regr_slope(vol, diam) AS slope, regr_intercept(vol, diam) AS intercept FROM l
UNION ALL SELECT 'log_x', COUNT(*), regr_slope(vol, ln_diam), regr_intercept(vol, ln_diam) FROM l WHERE ln_diam IS NOT NULL
UNION ALL SELECT 'log_log', COUNT(*), regr_slope(ln_vol, ln_diam), regr_intercept(ln_vol, ln_diam) FROM l
  WHERE ln_diam IS NOT NULL AND ln_vol IS NOT NULL
"""

COMPARE_TREE_REGRESSIONS_SQL = _TREES + """,
f AS (
  SELECT 'linear' AS model, 'raw' AS scale, vol AS y, diam AS x FROM l
  UNION ALL SELECT 'log_x', 'raw', vol, ln_diam FROM l WHERE ln_diam IS NOT NULL
  UNION ALL SELECT 'log_log', 'log', ln_vol, ln_diam FROM l WHERE ln_diam IS NOT NULL AND ln_vol IS NOT NULL),
b AS (SELECT model, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM f GROUP BY model)
SELECT f.model, f.scale, sqrt(AVG(pow(y - (a + b * x), 2))) AS rmse,
       1 - SUM(pow(y - (a + b * x), 2)) / (var_pop(y) * COUNT(*)) AS r2
FROM f JOIN b USING (model) GROUP BY f.model, f.scale
"""
