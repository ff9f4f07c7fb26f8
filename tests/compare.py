"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("feed_files", "product_feed", "product_updates", "catalog_base", "task_state_log", "worker_beats")
SQL_DIR = Path(__file__).resolve().parent.parent / "feedloom" / "plans" / "sql"


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    data = [tuple(_norm(v) for v in r) for r in sdf.collect()]
    return cols, sorted(data, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def diff(spark_df, root: str, sql: str) -> str:
    cols, got = spark_rows(spark_df)
    ref = duck(root, sql)
    exp = rows(ref, cols)
    if got == exp:
        return ""
    gs, es = set(got), set(exp)
    return (f"{len(got)} rows vs {len(exp)} expected; only in spark: {sorted(gs - es, key=str)[:3]}; "
            f"only in reference: {sorted(es - gs, key=str)[:3]}")
