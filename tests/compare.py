"""Helpers to compare Spark results with DuckDB results as multisets."""
from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("yearly_deforestation", "dataset", "period", "land_class", "dataset_class", "zone",
          "zone_layer", "dataset_zone", "features", "job_config", "data_filter", "control")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in t))


def spark_rows(df, columns):
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns=None):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(data, columns or names), names


def sql_files() -> dict[str, str]:
    folder = Path(__file__).resolve().parent.parent / "canopy" / "operators" / "sql"
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
