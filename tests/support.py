"""Helpers shared by the tests: test data location, DuckDB views and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_posts", "scored_posts", "gate_changelog", "score_snapshots", "sentiment_lexicon",
          "labelled_sentences", "documents"]


def data_dir(sf: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, dt.date):
        return np.datetime64(v, "us")
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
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


def _sort_key(v):
    if v is None:
        return (1, 0, "")
    if v == "NaN":
        return (0, 2, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (0, 0, round(float(v), 6) + 0.0)
    return (0, 1, str(v))


def normalized_rows(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    if isinstance(x, int) and isinstance(y, int):
        return x == y
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-12)
    return x == y


def spark_frame(sdf) -> pd.DataFrame:
    """Collected rows as an object frame, so nullable integers stay integers."""
    return pd.DataFrame([tuple(r) for r in sdf.collect()], columns=sdf.columns, dtype=object)


def duck_frame(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    return pd.DataFrame(rel.fetchall(), columns=rel.columns, dtype=object)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, name: str = "") -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (name, list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = normalized_rows(spark_pdf), normalized_rows(duck_pdf)
    assert len(a) == len(b), f"{name}: {len(a)} rows vs {len(b)} in reference"
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:2]}"
