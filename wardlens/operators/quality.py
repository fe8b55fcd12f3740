"""Data-quality checks that return the offending rows or keys.

Database constraints (unique keys, references, cascades) become jobs: they
find violations instead of rejecting a load, so a bad row can be quarantined
with a reason while the rest of the data flows on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions import norm_id, plain_decimal_pattern


def _with_key_set(df: DataFrame, col: Column, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Semi or anti join of ``df`` on ``col`` against the distinct ``keys[key]``.

    Adaptive execution picks the join from measured sizes and splits skewed keys.
    """
    ks = keys.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return df.join(ks, col == F.col("_key"), how)


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Normalized keys that are null or held by several rows, with row and distinct-row counts.

    Rows are first counted per key with map-side combining; only the rows of
    violating keys are then compared column by column.
    """
    k = norm_id(key)
    per_key = df.groupBy(k.alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    bad = per_key.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
    cols = df.columns
    rows = df.select(k.alias("key_value"), F.struct(*cols).alias("_row"))
    dup_rows = rows.join(bad.where(F.col("key_value").isNotNull()).select("key_value"), "key_value", "left_semi")
    null_rows = rows.where(F.col("key_value").isNull())
    distinct = (dup_rows.unionByName(null_rows).groupBy("key_value")
                .agg(F.count_distinct("_row").alias("distinct_rows")))
    return (bad.join(distinct, bad["key_value"].eqNullSafe(distinct["key_value"]), "left")
               .select(F.lit(table_name).alias("table_name"), bad["key_value"], "row_count",
                       F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows")))


def orphan_values(child: DataFrame, fk: str, parent: DataFrame, pk: str, table_name: str) -> DataFrame:
    """Normalized non-null references in ``child[fk]`` that name no ``parent[pk]``, with row counts.

    References and existing keys meet in one aggregation with map-side combining,
    so a task holds one small row per distinct value and sorts nothing.
    """
    refs = child.select(norm_id(fk).alias("key_value"), F.lit(1).alias("_ref"))
    parents = parent.select(norm_id(pk).alias("key_value"), F.lit(None).cast("int").alias("_ref"))
    counted = (refs.unionByName(parents).where(F.col("key_value").isNotNull())
                   .groupBy("key_value").agg(F.count("_ref").alias("row_count"), F.count(F.lit(1)).alias("_rows")))
    return (counted.where(F.col("row_count") == F.col("_rows"))
                   .select(F.lit(table_name).alias("table_name"), F.lit(fk).alias("column_name"), "key_value", "row_count"))


def invalid_numbers(df: DataFrame, value: str, by=(), type_col: str = "type", numeric_type: str = "numeric") -> DataFrame:
    """Rows of numeric type whose text value is null or not a plain decimal, counted per raw value."""
    bad = (F.col(type_col) == numeric_type) & (F.col(value).isNull() | ~F.trim(F.col(value)).rlike(plain_decimal_pattern))
    return (df.where(bad).groupBy(*by, value).agg(F.count(F.lit(1)).alias("row_count")))


def without_keys(df: DataFrame, col: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose normalized ``col`` is null or not among ``keys[key]``."""
    return _with_key_set(df, norm_id(col), keys, key, "left_anti")


def with_keys(df: DataFrame, col: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose normalized ``col`` is among ``keys[key]``."""
    return _with_key_set(df, norm_id(col), keys, key, "left_semi")
