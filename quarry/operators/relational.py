"""Relational building blocks shared by the jobs: recoding, bins, grouped counts, top-k, checks and SQL.

Each function returns a lazy DataFrame. Aggregates are plain ``groupBy().agg()`` so Spark
adds map-side partial aggregation; top-k uses ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by one small merge instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric columns, in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def flag_members(col: Column, values: Sequence[object]) -> Column:
    """1 when the value is one of ``values``, else 0 (NULL gives 0)."""
    return F.when(col.isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def recode(col: Column, mapping: Mapping[str, str], unmatched: str | Column | None = "keep") -> Column:
    """Map values through ``mapping``.

    ``unmatched`` is ``"keep"`` (leave the value), ``None`` (NULL) or a constant / column
    used for every other value, NULL included.
    """
    if not mapping:
        lookup = F.lit(None).cast("string")
    else:
        pairs = [F.lit(x) for kv in mapping.items() for x in kv]
        lookup = F.try_element_at(F.create_map(*pairs), col)
    if isinstance(unmatched, str) and unmatched == "keep":
        return F.coalesce(lookup, col)
    if unmatched is None:
        return lookup
    fallback = unmatched if isinstance(unmatched, Column) else F.lit(unmatched)
    return F.coalesce(lookup, fallback)


def bin_values(col: Column, edges: Sequence[float], labels: Sequence[object] | None = None) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]``; values outside (and NULL) give NULL.

    MLlib's ``Bucketizer`` is left-closed, hence the explicit ``when`` chain.
    """
    labels = list(labels) if labels is not None else list(range(1, len(edges)))
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def count_by(df: DataFrame, keys: Sequence[str], where: Column | None = None, count_name: str = "count") -> DataFrame:
    """Row count per group; NULL keys form a group of their own."""
    src = df.where(where) if where is not None else df
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def proportion(df: DataFrame, predicate: Column, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows meeting ``predicate``; NULL counts as false and stays in the denominator."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.count_if(F.coalesce(predicate, F.lit(False))).cast("double"), F.count(F.lit(1))).alias("share"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def top_groups(df: DataFrame, key: str, agg: Column, name: str, k: int = 5) -> DataFrame:
    """The k groups with the largest aggregate (NULL last), ties by key ascending, NULL key last."""
    return (
        df.groupBy(key)
        .agg(agg.alias(name))
        .orderBy(F.desc_nulls_last(name), F.asc_nulls_last(key))
        .limit(k)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def require_table(df: DataFrame, min_columns: int = 1, non_empty: bool = True, not_null: Sequence[str] = ()) -> DataFrame:
    """Fail when the table has fewer than ``min_columns`` columns, no rows, or a NULL in a column of
    ``not_null``; else return it."""
    if len(df.columns) < min_columns:
        raise ValueError(f"expected at least {min_columns} columns, got {len(df.columns)}")
    if non_empty and df.isEmpty():
        raise ValueError("input table is empty")
    if not_null:
        missing = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]).first().asDict()
        if any(missing.values()):
            raise ValueError(f"NULLs in required columns: { {c: n for c, n in missing.items() if n} }")
    return df


def sql_query(spark, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over named DataFrames. The session's own views of these names are back afterwards."""
    views = {view.name for view in spark.catalog.listTables() if view.isTemporary}
    own = {name: spark.table(name) for name in tables if name in views}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    try:
        return spark.sql(text)
    finally:
        for name in tables:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
