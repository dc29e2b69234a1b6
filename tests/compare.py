"""Compare a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["review_feed", "rating_files", "movie_meta", "meta_lines", "review_store", "offset_commits"]


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    import datetime as dt

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm_value(x) for x in list(v))
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm_value(x) for x in list(v))
    if hasattr(v, "year") and hasattr(v, "hour") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def bag_diff(spark_df: pd.DataFrame, duck_df: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when equal; else a short description of the first differences."""
    cols = list(spark_df.columns)
    if [c.lower() for c in cols] != [c.lower() for c in duck_df.columns]:
        return f"columns differ: {cols} vs {list(duck_df.columns)}"
    duck_df = duck_df.set_axis(cols, axis=1)
    a = sorted(_rows(spark_df, cols), key=_key)
    b = sorted(_rows(duck_df, cols), key=_key)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return f"row counts differ: {len(a)} vs {len(b)}; only spark {list(sa - sb)[:3]}; only duckdb {list(sb - sa)[:3]}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(y)):
                    return f"value differs: {ra} vs {rb}"
            elif x != y:
                return f"value differs: {ra} vs {rb}"
    return None
