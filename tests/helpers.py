"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from wardlens.sources import RAW_SCHEMAS

CLINICAL = ("patients", "encounters", "conditions", "careplans", "medications", "observations")


def data_dir(sf: str) -> str:
    """Folder of one size of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, tables=CLINICAL) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def blank_tables(spark, folder) -> dict:
    """The six clinical tables as files that hold one row of nulls each."""
    for t in CLINICAL:
        spark.createDataFrame([(None,) * len(RAW_SCHEMAS[t])], RAW_SCHEMAS[t]).write.parquet(f"{folder}/{t}.parquet")
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in CLINICAL}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def normalize_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, expected_rows, rel=1e-9):
    got = normalize_rows([tuple(r) for r in spark_df.collect()])
    exp = normalize_rows(expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_same(a, b, rel) for a, b in zip(g, e)), f"\n got {g}\n exp {e}"


def assert_matches_sql(spark_df, con, sql, rel=1e-9):
    assert_same_rows(spark_df, con.execute(sql).fetchall(), rel)
