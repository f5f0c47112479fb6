"""Small helpers for building frames and comparing results in tests."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import duckdb

from fleetlens.sources.tables import table_path


def ts(seconds: float, base=datetime(2024, 1, 1, tzinfo=timezone.utc)):
    return base + timedelta(seconds=seconds)


def rows_of(df, order=None):
    pdf = df.toPandas()
    cols = list(pdf.columns)
    recs = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(recs, key=lambda r: tuple((v is None, str(v)) for v in r)), cols


def _norm(v):
    import math

    import pandas as pd
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def duck_rows(sql: str, data_dir: str, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    recs = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return sorted(recs, key=lambda r: tuple((v is None, str(v)) for v in r)), cols
