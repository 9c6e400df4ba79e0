"""Comparison of a Spark result with a DuckDB result over the same input tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["purchase_lines", "products", "product_revisions", "score_uploads", "value_uploads"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float)
                                            else repr(x)) for x in row)


def rows_of(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of([tuple(r) for r in df.collect()])


def duck_rows(pdf: pd.DataFrame) -> tuple[list[str], list[tuple]]:
    recs = [tuple(r) for r in pdf.itertuples(index=False, name=None)]
    return list(pdf.columns), rows_of(recs)


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff(spark_df, duck_df, rel=1e-9, abs_=1e-9) -> str | None:
    """None when equal as multisets of rows (columns by position), else a description."""
    sc, sr = spark_rows(spark_df)
    dc, dr = duck_rows(duck_df)
    if [c.lower() for c in sc] != [c.lower() for c in dc]:
        return f"columns differ: {sc} vs {dc}"
    if len(sr) != len(dr):
        return f"row counts differ: spark {len(sr)} duckdb {len(dr)}"
    for i, (a, b) in enumerate(zip(sr, dr)):
        if not same(a, b, rel, abs_):
            return f"row {i} differs: spark {a} duckdb {b}"
    return None
