"""Order-insensitive comparison of Spark results with DuckDB results.

Both sides are brought to one canonical text form per column (instants as UTC
microseconds, doubles rounded, integral numbers without a fraction, lists as
tuples), then compared as multisets of rows.
"""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("access_lines", "log_records", "flume_events", "kinesis_records", "posts", "book_lines")
BINARY_TEXT = {"log_records": ("key", "value"), "flume_events": ("body",), "kinesis_records": ("data",)}


def _scalar(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_scalar(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _canonical(col: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(col):
        if getattr(col.dt, "tz", None) is not None:
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        micros = col.astype("datetime64[us]").astype("int64")
        return micros.astype(str).where(col.notna(), "None")
    if pd.api.types.is_bool_dtype(col):
        return col.astype(str)
    if pd.api.types.is_integer_dtype(col):
        return col.astype("Int64").astype(str).replace("<NA>", "None")
    if pd.api.types.is_numeric_dtype(col):
        num = pd.to_numeric(col).astype("float64").round(6)
        finite = num.dropna()
        if (finite == finite.round()).all() and (finite.abs() < 2.0 ** 53).all():
            return num.astype("Int64").astype(str).replace("<NA>", "None")
        return num.astype(str).replace("nan", "None")
    return col.map(lambda v: repr(_scalar(v)))


def canonical(pdf: pd.DataFrame) -> tuple[list[str], pd.DataFrame]:
    return list(pdf.columns), pd.DataFrame({c: _canonical(pdf[c]) for c in pdf.columns})


def spark_rows(df):
    return canonical(df.toPandas())


def duck(data_dir: str, decode_binary: bool = False) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if decode_binary and t in BINARY_TEXT:
            pdf = con.execute(f"SELECT * FROM read_parquet('{path}')").df()
            for col in BINARY_TEXT[t]:
                pdf[col] = [None if b is None or b is pd.NA else bytes(b).decode("utf-8", "replace") for b in pdf[col]]
            con.register(f"{t}_decoded", pdf)
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM {t}_decoded")
        else:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str):
    return canonical(con.execute(sql).df())


def _row_keys(rows: pd.DataFrame) -> np.ndarray:
    if rows.empty:
        return np.array([], dtype=object)
    cols = [rows[c] for c in rows.columns]
    joined = cols[0].str.cat(cols[1:], sep="\x1f") if len(cols) > 1 else cols[0]
    return np.sort(joined.to_numpy(dtype=object))


def assert_same(left, right):
    lcols, lrows = left
    rcols, rrows = right
    assert lcols == rcols, f"columns differ: {lcols} vs {rcols}"
    lkeys, rkeys = _row_keys(lrows), _row_keys(rrows)
    if len(lkeys) == len(rkeys) and (lkeys == rkeys).all():
        return
    lc, rc = Counter(lkeys.tolist()), Counter(rkeys.tolist())
    missing, extra = rc - lc, lc - rc
    raise AssertionError(
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
