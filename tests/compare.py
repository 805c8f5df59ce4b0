"""Comparing a Spark result with a DuckDB result of the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None, rtol: float = 1e-9):
    """Rows equal as multisets; doubles within ``rtol`` relative (and 1e-9 absolute)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalize(actual), _normalize(expected)
    order = keys or list(a.columns)
    a = a.sort_values(order, kind="stable", na_position="first").reset_index(drop=True)
    e = e.sort_values(order, kind="stable", na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype("float64").to_numpy(), y.astype("float64").to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=1e-9) | both_nan
            assert close.all(), f"{c}: {a.loc[~close].head().to_dict('records')} vs {e.loc[~close].head().to_dict('records')}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            xs = [int(v) if isinstance(v, (np.integer,)) else v for v in xs]
            ys = [int(v) if isinstance(v, (np.integer,)) else v for v in ys]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"{c}: first differences {[(xs[i], ys[i]) for i in bad[:5]]}"
