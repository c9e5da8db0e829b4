"""Marketing customers: feature engineering, profiling, imputation and segmentation.

The feature table is built with column expressions; missing incomes are imputed by exact
k-nearest donors; segmentation standardises six features, sweeps k-means over k and
restarts in shared passes, picks k by the exact silhouette and projects on two principal
components.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

from quarry.functions import special
from quarry.operators import clustering, profile
from quarry.operators.features import standardize
from quarry.operators.relational import recode, select_numeric
from quarry.runtime import materialize, read_table

REFERENCE_YEAR = 2025
DATE_FORMAT = "d-M-yyyy"  # day-month-year, with or without zero padding
MNT = ["MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts", "MntSweetProducts", "MntGoldProds"]
PURCHASES = ["NumDealsPurchases", "NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases"]
ACCEPTED = ["AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5"]
# Columns of the nearest-donor distance for income imputation (unscaled; the key is not one).
KNN_COLUMNS = ["Year_Birth", "Kidhome", "Teenhome", "Recency", *MNT, *PURCHASES, "NumWebVisitsMonth", *ACCEPTED,
               "Complain", "Response", "Customer_Tenure"]
KNN_NEIGHBOURS = 5
# Marital statuses grouped into two classes; other values stay as they are.
MARITAL_GROUPS = {"Married": "Relationship", "Together": "Relationship", "Divorced": "Single", "Widow": "Single",
                  "Alone": "Single", "YOLO": "Single", "Absurd": "Single"}
CORRELATION_COLUMNS = ["Income", "Recency", "NumWebVisitsMonth", "Complain", "Response", "Customer_Tenure", "Age",
                       "Expenses", "kids", "NumTotalPurchases", "Accepted"]
CLUSTER_FEATURES = ["kids", "Expenses", "NumTotalPurchases", "Customer_Tenure", "Age", "Income"]
RESTARTS = 10


def customers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "campaign_customers")


def with_tenure(df: DataFrame) -> DataFrame:
    """``Customer_Tenure``: days from the enrolment date to the latest enrolment in the table."""
    enrolled = F.try_to_date(F.trim(F.col("Dt_Customer")), DATE_FORMAT)
    latest = df.agg(F.max(enrolled)).first()[0]
    tenure = F.datediff(F.lit(latest), enrolled) if latest is not None else F.lit(None)
    return df.withColumn("Customer_Tenure", tenure.cast("int"))


def impute_income_knn(df: DataFrame, k: int = KNN_NEIGHBOURS) -> DataFrame:
    """``(ID, Income)`` with missing incomes filled from the k nearest donors."""
    return clustering.knn_impute(with_tenure(df), "ID", "Income", KNN_COLUMNS, k=k)


def _sum0(cols: list[str]):
    expr = F.lit(0)
    for c in cols:
        expr = expr + F.coalesce(F.col(c), F.lit(0))
    return expr


def customer_features(df: DataFrame) -> DataFrame:
    """One row per customer of the derived features used by profiling and segmentation."""
    base = with_tenure(df)
    incomes = clustering.knn_impute(base, "ID", "Income", KNN_COLUMNS, k=KNN_NEIGHBOURS)
    education = F.when(F.col("Education") == "Basic", F.lit("Under Graduate")).otherwise(F.lit("Post Graduate"))
    marital = recode(F.col("Marital_Status"), MARITAL_GROUPS, unmatched="keep")
    out = base.drop("Income").join(incomes, on="ID", how="inner").select(
        "ID",
        education.alias("Education"),
        marital.alias("Marital_Status"),
        F.concat(education, F.lit(" - "), marital).alias("Education_Marital"),
        F.col("Income").cast("double"),
        "Customer_Tenure",
        (F.lit(REFERENCE_YEAR) - F.col("Year_Birth")).cast("int").alias("Age"),
        _sum0(MNT).cast("bigint").alias("Expenses"),
        _sum0(["Kidhome", "Teenhome"]).cast("int").alias("kids"),
        _sum0(PURCHASES).cast("int").alias("NumTotalPurchases"),
        _sum0(ACCEPTED).cast("int").alias("Accepted"),
        F.col("Recency").cast("int"),
        F.col("NumWebVisitsMonth").cast("int"),
        F.col("Complain").cast("int"),
        F.col("Response").cast("int"),
    )
    return out


def customer_profile(df: DataFrame) -> DataFrame:
    return profile.profile_schema(df)


def describe_customers(df: DataFrame) -> DataFrame:
    return profile.describe_columns(df, select_numeric(df, exclude=["ID"]))


def correlation_matrix(features: DataFrame) -> DataFrame:
    return profile.correlation_pairs(features, CORRELATION_COLUMNS)


def feature_shape(features: DataFrame) -> DataFrame:
    return profile.shape_stats(features, CLUSTER_FEATURES)


def income_histogram(df: DataFrame, bins: int = 30) -> DataFrame:
    return profile.histogram(df, "Income", bins)


def income_kde(df: DataFrame, points: int = 200) -> DataFrame:
    return profile.kernel_density(df, "Income", points)


def quantile_normalize_income(df: DataFrame, landmarks: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """Map income through its empirical distribution (``landmarks`` interpolated quantiles) to a
    standard normal score, as a quantile transform does.

    The landmarks come from one ``percentile_approx`` aggregate (exact ranks up to
    ``n / accuracy``); the mapping is a vectorised interpolation in a pandas UDF.
    """
    levels = [i / (landmarks - 1) for i in range(landmarks)]
    src = df.where(F.col("Income").isNotNull())
    marks = src.agg(F.percentile_approx(F.col("Income").cast("double"), levels, accuracy)).first()[0]
    quantiles = np.array(marks, dtype=float)
    refs = np.array(levels)
    clip = 1e-7
    dist = special._STD_NORMAL

    @pandas_udf(T.DoubleType())
    def to_normal(x: pd.Series) -> pd.Series:
        v = x.to_numpy(dtype=float)
        # Average of the forward and backward interpolation, so tied landmarks map to their middle.
        up = np.interp(v, quantiles, refs)
        down = 1 - np.interp(-v, -quantiles[::-1], 1 - refs[::-1])
        u = np.clip(0.5 * (up + down), clip, 1 - clip)
        return pd.Series([dist.inv_cdf(p) for p in u])

    return df.select("ID", F.col("Income").cast("double"), F.when(F.col("Income").isNotNull(), to_normal(F.col("Income"))).alias("income_normal"))


def standardize_features(features: DataFrame) -> DataFrame:
    """The six clustering features, income as ln(1 + income), as z-scores (population deviation)."""
    logged = features.withColumn("Income", F.log1p(F.col("Income")))
    z = standardize(logged, CLUSTER_FEATURES)
    return z.select("ID", *[F.col(c).cast("double") for c in CLUSTER_FEATURES])


def _standardized(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    # Standardising reads the features twice; the imputation in them should run once.
    features = materialize(customer_features(df), spark, "customer-features")
    return materialize(standardize_features(features), spark, "customer-z")


def fit_kmeans(df: DataFrame, k: int = 2, restarts: int = RESTARTS) -> DataFrame:
    return _clusters(_standardized(df), k, restarts)


def _clusters(z: DataFrame, k: int, restarts: int = RESTARTS) -> DataFrame:
    best = clustering.kmeans_sweep(z, "ID", CLUSTER_FEATURES, [k], restarts=restarts)
    return clustering.assign_clusters(z, "ID", CLUSTER_FEATURES, {"k": best[k].centers}).select("ID", "cluster")


def elbow_curve(df: DataFrame, ks=range(1, 11), restarts: int = RESTARTS) -> DataFrame:
    """Within-cluster sum of squares of the best of ``restarts`` runs, per k."""
    z = _standardized(df)
    best = clustering.kmeans_sweep(z, "ID", CLUSTER_FEATURES, list(ks), restarts=restarts)
    rows = [(k, float(m.cost), m.restart, m.iterations) for k, m in sorted(best.items())]
    return df.sparkSession.createDataFrame(rows, "k int, wss double, best_restart int, iterations int")


def _silhouettes(z: DataFrame, ks, restarts: int):
    best = clustering.kmeans_sweep(z, "ID", CLUSTER_FEATURES, list(ks), restarts=restarts)
    labels = clustering.assign_clusters(z, "ID", CLUSTER_FEATURES, {str(k): m.centers for k, m in best.items()})
    labels = materialize(labels, z.sparkSession, "customer-labels")
    sil = clustering.silhouette_by_model(z, "ID", CLUSTER_FEATURES, labels)
    return best, labels, sil


def silhouette_curve(df: DataFrame, ks=range(2, 11), restarts: int = RESTARTS) -> DataFrame:
    """Mean Euclidean silhouette of the best clustering for each k."""
    _, _, sil = _silhouettes(_standardized(df), ks, restarts)
    return sil.select(F.col("model").cast("int").alias("k"), "silhouette")


def silhouette_score(df: DataFrame, k: int = 2) -> DataFrame:
    z = _standardized(df)
    clusters = _clusters(z, k).withColumn("model", F.lit(str(k)))
    sil = clustering.silhouette_by_model(z, "ID", CLUSTER_FEATURES, clusters)
    return sil.select(F.col("k").cast("int"), "silhouette")


def name_clusters(stats: DataFrame, k: int) -> DataFrame:
    """Name clusters by mean log income: 'Low Income'/'High Income' for k = 2, else 'Segment i'."""
    ranks = [r["cluster"] for r in stats.orderBy("mean_log_income", "cluster").select("cluster").collect()]
    names = ["Low Income", "High Income"] if k == 2 else [f"Segment {i}" for i in range(1, k + 1)]
    mapping = {str(c): names[i] for i, c in enumerate(ranks)}
    return stats.withColumn("cluster_label", recode(F.col("cluster").cast("string"), mapping, unmatched=None))


def profile_clusters(df: DataFrame, k: int = 2) -> DataFrame:
    feats = materialize(customer_features(df), df.sparkSession, "customer-features-full")
    clusters = _clusters(materialize(standardize_features(feats), df.sparkSession, "customer-z"), k)
    stats = clusters.join(feats, on="ID").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(F.log1p(F.col("Income"))).alias("mean_log_income"),
        F.avg("Income").alias("mean_income"),
    )
    return name_clusters(stats, k).select("cluster", "size", "mean_log_income", "mean_income", "cluster_label")


def _pca2(z: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and the first two unit eigenvectors of the covariance of ``cols`` (one aggregate)."""
    x = [F.col(c).cast("double") for c in cols]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = z.agg(*[F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i, j in pairs], *[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)]).first()
    cov = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(top.shape[1]):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] = -top[:, j]
    return np.array([row[f"m{i}"] for i in range(len(cols))]), top


def segment_customers(df: DataFrame, ks=range(2, 11), restarts: int = RESTARTS) -> DataFrame:
    """End to end: features, imputation, log income, standardisation, k by best silhouette,
    clustering, 2-D projection and income-ordered labels per customer."""
    spark = df.sparkSession
    feats = materialize(customer_features(df), spark, "customer-features-full")
    z = materialize(standardize_features(feats), spark, "customer-z")
    best, labels, sil = _silhouettes(z, ks, restarts)
    chosen = sil.orderBy(F.desc("silhouette"), F.asc("k")).first()
    k = int(chosen["k"])
    clusters = labels.where(F.col("model") == str(k)).select("ID", "cluster")
    complete = z.na.drop(subset=CLUSTER_FEATURES)
    means, comps = _pca2(complete, CLUSTER_FEATURES)
    pcs = [sum(F.lit(float(comps[i, j])) * (F.col(c) - F.lit(float(means[i]))) for i, c in enumerate(CLUSTER_FEATURES))
           for j in range(2)]
    stats = clusters.join(feats, on="ID").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.avg(F.log1p(F.col("Income"))).alias("mean_log_income"))
    named = name_clusters(stats, k).select("cluster", "cluster_label")
    return (
        complete.select("ID", pcs[0].alias("pc1"), pcs[1].alias("pc2"))
        .join(clusters, on="ID")
        .join(F.broadcast(named), on="cluster")
        .join(feats.select("ID", "Income"), on="ID")
        .select("ID", "Income", F.col("cluster").cast("int"), "cluster_label", F.lit(k).alias("k"), "pc1", "pc2")
    )


def campaign_response(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers, acceptances, rate and lift over the average customer, per campaign and segment.

    ``segments`` has an ``ID`` and a ``cluster_label``; customers without one are ``Unsegmented``,
    and ``ALL`` stands for every customer."""
    label = segments.groupBy("ID").agg(F.min("cluster_label").alias("segment"))
    placed = df.select("ID", *ACCEPTED).join(label, "ID", "left").fillna("Unsegmented", ["segment"])
    counts = placed.groupBy("segment").agg(F.count("*").alias("customers"), *[F.count_if(F.col(c) == 1).alias(c) for c in ACCEPTED])
    both = counts.select(F.explode(F.array("segment", F.lit("ALL"))).alias("segment"), "customers", *ACCEPTED)
    long = both.unpivot(["segment", "customers"], ACCEPTED, "campaign", "accepted").groupBy("campaign", "segment").agg(
        F.sum("customers").alias("customers"), F.sum("accepted").alias("accepted"))
    rate = F.col("accepted") / F.col("customers")
    overall = F.max(F.when(F.col("segment") == "ALL", rate)).over(Window.partitionBy("campaign"))
    return long.select("campaign", "segment", "customers", "accepted", rate.alias("rate"), F.try_divide(rate, overall).alias("lift"))


def campaign_response_by_segment(df: DataFrame) -> DataFrame:
    """How each segment of :func:`segment_customers` answered each campaign."""
    return campaign_response(df, segment_customers(df))


# --- jobs over a folder of tables ---------------------------------------------------------


def _job(fn, features: bool = False):
    def run(spark: SparkSession, base: str) -> DataFrame:
        df = customers(spark, base)
        return fn(customer_features(df)) if features else fn(df)

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_customer_features = _job(customer_features)
run_impute_income_knn = _job(impute_income_knn)
run_customer_profile = _job(customer_profile)
run_describe_customers = _job(describe_customers)
run_correlation_matrix = _job(correlation_matrix, features=True)
run_feature_shape = _job(feature_shape, features=True)
run_income_histogram = _job(income_histogram)
run_income_kde = _job(income_kde)
run_quantile_normalize_income = _job(quantile_normalize_income)
run_standardize_features = _job(standardize_features, features=True)
run_fit_kmeans = _job(fit_kmeans)
run_elbow_curve = _job(elbow_curve)
run_silhouette_curve = _job(silhouette_curve)
run_silhouette_score = _job(silhouette_score)
run_profile_clusters = _job(profile_clusters)
run_segment_customers = _job(segment_customers)


# Expected results, as DuckDB SQL over a table ``campaign_customers``.

INCOME_HISTOGRAM_SQL = """
WITH s AS (SELECT Income AS x FROM campaign_customers WHERE Income IS NOT NULL),
st AS (SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS n, (MAX(x) - MIN(x)) / 30 AS w FROM s),
b AS (SELECT LEAST(FLOOR((x - lo) / w)::INTEGER + 1, 30) AS bin FROM s, st),
c AS (SELECT bin, COUNT(*) AS cnt FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end,
       COALESCE(cnt, 0) AS count, COALESCE(cnt, 0) / (n * w) AS density
FROM st, range(1, 31) g(bin) LEFT JOIN c ON c.bin = g.bin
"""

INCOME_KDE_SQL = """
WITH s AS (SELECT Income AS x FROM campaign_customers WHERE Income IS NOT NULL),
st AS (SELECT COUNT(*) AS n, stddev_samp(x) * pow(COUNT(*), -0.2) AS h, MIN(x) AS lo, MAX(x) AS hi FROM s),
g AS (SELECT i + 1 AS point, (lo - 3 * h) + i * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS gx, n, h FROM st, range(0, 200) r(i))
SELECT point::INTEGER AS point, gx AS x, SUM(exp(-0.5 * ((gx - x) / h) ^ 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, s GROUP BY point, gx, n, h
"""

_NUMERIC_COLUMNS = ["Year_Birth", "Income", "Kidhome", "Teenhome", "Recency", *MNT, *PURCHASES, "NumWebVisitsMonth",
                    "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5", "AcceptedCmp1", "AcceptedCmp2", "Complain",
                    "Z_CostContact", "Z_Revenue", "Response"]

DESCRIBE_CUSTOMERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, stddev_samp({c}) AS std, "
    f"MIN({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, MAX({c})::DOUBLE AS max FROM campaign_customers"
    for c in _NUMERIC_COLUMNS
)

_SHARED = " + ".join(f"CASE WHEN q.{c} IS NOT NULL AND d.{c} IS NOT NULL THEN 1 ELSE 0 END" for c in KNN_COLUMNS)
_SQUARES = " + ".join(f"COALESCE(pow(q.{c} - d.{c}, 2), 0)" for c in KNN_COLUMNS)

_FEATURES = f"""
WITH b AS (SELECT *, TRY_STRPTIME(trim(Dt_Customer), '%d-%m-%Y')::DATE AS enrolled FROM campaign_customers),
t AS (SELECT *, date_diff('day', enrolled, (SELECT MAX(enrolled) FROM b))::INTEGER AS Customer_Tenure FROM b),
q AS (SELECT * FROM t WHERE Income IS NULL),
d AS (SELECT * FROM t WHERE Income IS NOT NULL),
pairs AS (SELECT q.ID AS qid, d.ID AS did, d.Income AS y, ({_SHARED}) AS s, ({_SQUARES}) AS ss FROM q, d),
ranked AS (SELECT qid, y, ROW_NUMBER() OVER (PARTITION BY qid ORDER BY sqrt({len(KNN_COLUMNS)}.0 / s * ss), did) AS rn
           FROM pairs WHERE s > 0),
fills AS (SELECT qid, AVG(y) AS fill FROM ranked WHERE rn <= 5 GROUP BY qid),
inc AS (SELECT t.ID, COALESCE(t.Income, fills.fill, (SELECT AVG(Income) FROM d)) AS Income
        FROM t LEFT JOIN fills ON fills.qid = t.ID),
f AS (
  SELECT t.ID,
         CASE WHEN Education = 'Basic' THEN 'Under Graduate' ELSE 'Post Graduate' END AS Education,
         CASE WHEN Marital_Status IN ('Married', 'Together') THEN 'Relationship'
              WHEN Marital_Status IN ('Divorced', 'Widow', 'Alone', 'YOLO', 'Absurd') THEN 'Single'
              ELSE Marital_Status END AS Marital_Status,
         inc.Income, Customer_Tenure, (2025 - Year_Birth)::INTEGER AS Age,
         ({" + ".join(f"COALESCE({c}, 0)" for c in MNT)})::BIGINT AS Expenses,
         (COALESCE(Kidhome, 0) + COALESCE(Teenhome, 0))::INTEGER AS kids,
         ({" + ".join(f"COALESCE({c}, 0)" for c in PURCHASES)})::INTEGER AS NumTotalPurchases,
         ({" + ".join(f"COALESCE({c}, 0)" for c in ACCEPTED)})::INTEGER AS Accepted,
         Recency, NumWebVisitsMonth, Complain, Response
  FROM t JOIN inc USING (ID))
"""

IMPUTE_INCOME_KNN_SQL = _FEATURES + "SELECT ID, Income FROM inc"

CUSTOMER_FEATURES_SQL = _FEATURES + """
SELECT ID, Education, Marital_Status, Education || ' - ' || Marital_Status AS Education_Marital, Income,
       Customer_Tenure, Age, Expenses, kids, NumTotalPurchases, Accepted, Recency, NumWebVisitsMonth, Complain, Response
FROM f
"""

STANDARDIZE_FEATURES_SQL = _FEATURES + ", z AS (SELECT ID, " + ", ".join(
    f"{'ln(1 + Income)' if c == 'Income' else c}::DOUBLE AS {c}" for c in CLUSTER_FEATURES) + " FROM f)\nSELECT ID, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - AVG({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in CLUSTER_FEATURES) + " FROM z"

FEATURE_SHAPE_SQL = _FEATURES + "\n" + "UNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, m3 / pow(m2, 1.5) AS skewness, m4 / (m2 * m2) - 3 AS kurtosis,
       CASE WHEN abs(m3 / pow(m2, 1.5)) <= 0.5 THEN 'symmetric' WHEN abs(m3 / pow(m2, 1.5)) <= 1 THEN 'moderate'
            ELSE 'high' END AS skew_class
FROM (SELECT AVG(pow({c} - mu, 2)) AS m2, AVG(pow({c} - mu, 3)) AS m3, AVG(pow({c} - mu, 4)) AS m4
      FROM f, (SELECT AVG({c}) AS mu FROM f) WHERE {c} IS NOT NULL)
""" for c in CLUSTER_FEATURES)

CORRELATION_MATRIX_SQL = _FEATURES + "\n" + "UNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({a}, {b}) AS r FROM f\n"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:])

_ALL_COLUMNS = ["ID", "Year_Birth", "Education", "Marital_Status", "Income", "Kidhome", "Teenhome", "Dt_Customer",
                "Recency", *MNT, *PURCHASES, "NumWebVisitsMonth", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5",
                "AcceptedCmp1", "AcceptedCmp2", "Complain", "Z_CostContact", "Z_Revenue", "Response"]

CUSTOMER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CASE typeof(ANY_VALUE({c})) WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
            WHEN 'VARCHAR' THEN 'string' ELSE lower(typeof(ANY_VALUE({c}))) END AS data_type,
       COUNT({c}) AS non_null_count, COUNT(*) AS row_count,
       CASE WHEN typeof(ANY_VALUE({c})) IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN 'quantitative' ELSE 'qualitative' END AS kind
FROM campaign_customers""" for c in _ALL_COLUMNS)


run_campaign_response_by_segment = _job(campaign_response_by_segment)
