"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["rental_features", "rental_targets", "house_listings", "material_samples",
          "model_predictions", "run_scalars", "tuning_trials"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def compare(df, sql: str, con) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (doubles to 9 significant digits)."""
    spark_rows = normalise([tuple(r) for r in df.collect()])
    duck_rows = normalise(con.execute(sql).fetchall())
    if spark_rows == duck_rows:
        return True, f"{len(spark_rows)} rows match"
    only_s = [r for r in spark_rows if r not in set(duck_rows)][:3]
    only_d = [r for r in duck_rows if r not in set(spark_rows)][:3]
    return False, (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; "
                   f"only in spark: {only_s}; only in duckdb: {only_d}")
