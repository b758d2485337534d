"""Compare a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("short_main", "short_rare", "wide_main", "wide_rare", "long_main", "long_rare",
          "incoming_main", "city_order", "city_constants", "cost_actuals")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[cols].astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x)
                                            if x is not None else (True, "", 0) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-6):
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {ra} / {rb}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"{c}: {x} vs {y} in {ra} / {rb}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
