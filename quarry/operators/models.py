"""Model fitting on Spark.

Least squares is one aggregate of centred cross-products (``p(p+1)/2`` sums, partial per task)
and a ``p x p`` solve; predictions are column expressions. Classifiers, clustering and PCA use
MLlib, whose estimators are distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearFit:
    features: list[str]
    coefficients: list[float]
    intercept: float
    n: int

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for name, beta in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(beta)) * F.col(name).cast("double")
        return expr

    def coefficient(self, name: str) -> float:
        return self.coefficients[self.features.index(name)]


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Ordinary least squares with an intercept over the rows where target and features are non-null.

    Two passes: the means, then the centred cross-products ``X'X`` and ``X'y``. The system is
    solved by ``lstsq``, which returns the minimum-norm solution when features are collinear.
    """
    feats = list(features)
    cols = [*feats, target]
    src = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    means = src.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = means["_n"]
    if not n:
        raise ValueError("no complete rows to fit")
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    sums = src.agg(*[F.sum(centred[a] * centred[b]).alias(f"{i}") for i, (a, b) in enumerate(pairs)]).first()
    p = len(cols)
    m = np.zeros((p, p))
    for i, (a, b) in enumerate(pairs):
        ia, ib = cols.index(a), cols.index(b)
        m[ia, ib] = m[ib, ia] = sums[f"{i}"]
    xtx, xty = m[:-1, :-1], m[:-1, -1]
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0] if feats else np.zeros(0)
    intercept = means[target] - float(np.dot(beta, [means[c] for c in feats]))
    return LinearFit(feats, [float(b) for b in beta], float(intercept), int(n))


def regression_metrics(pred: DataFrame, target: str, prediction: str = "prediction") -> DataFrame:
    """n, MSE, RMSE and R² (SST about the evaluated rows' own mean)."""
    y, yhat = F.col(target), F.col(prediction)
    st = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(y - yhat, 2)).alias("mse"),
        F.sum(F.pow(y - yhat, 2)).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
    )
    return st.select(
        "n", "mse", F.sqrt("mse").alias("rmse"), (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2")
    )


def linear_fit_on_arrays(train: DataFrame, features: str, target: str, width: int) -> LinearFit:
    """Least squares on an ``array<double>`` feature column of ``width`` values.

    Each task adds up the cross-products of its rows, and their sum is solved by ``lstsq``, so
    collinear features, such as one-hot columns, get the minimum-norm solution.
    """
    data = train.select(F.col(features).cast("array<double>").alias("x"), F.col(target).cast("double").alias("y")).na.drop()
    size = width + 2

    def cross_products(batches):
        total = np.zeros((size, size))
        for pdf in batches:
            rows = np.column_stack([np.ones(len(pdf)), np.array(pdf["x"].tolist(), dtype=float).reshape(-1, width), pdf["y"]])
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    products = np.zeros((size, size))
    for r in data.mapInPandas(cross_products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        products[r["i"], r["j"]] = r["v"]
    if not products[0, 0]:
        raise ValueError("no complete rows to fit")
    scale = np.sqrt(np.diag(products)[:-1])
    scale[scale == 0] = 1.0
    beta = np.linalg.lstsq(products[:-1, :-1] / np.outer(scale, scale), products[:-1, -1] / scale, rcond=1e-11)[0] / scale
    return LinearFit([f"_f{i}" for i in range(width)], [float(b) for b in beta[1:]], float(beta[0]), int(products[0, 0]))


def predict_arrays(fit: LinearFit, features: str) -> Column:
    terms = F.zip_with(features, F.array(*[F.lit(b) for b in fit.coefficients]), lambda x, b: x.cast("double") * b)
    return F.aggregate(terms, F.lit(fit.intercept), lambda total, term: total + term)
