"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["call_log", "crm_users", "crm_leads", "crm_deals", "sis_programs", "sis_students",
          "sis_enrollments", "sis_receipts", "legacy_deals", "erp_leads", "budget_lines", "countries",
          "crm_campaigns", "crm_contacts", "sis_admissions", "side_files"]


def run_duckdb(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return pd.DataFrame(rel.fetchall(), columns=cols)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.api.types.is_scalar(v) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, cols):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in cols))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same(spark_df, sql: str, root: str, max_show: int = 5) -> None:
    """Same columns and the same multiset of rows (order ignored; money to cents)."""
    expected = run_duckdb(sql, root)
    assert list(expected.columns) == spark_df.columns, (list(expected.columns), spark_df.columns)
    got = rows_of([r.asDict() for r in spark_df.collect()], spark_df.columns)
    want = rows_of(expected.to_dict("records"), list(expected.columns))
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:max_show]
        only_want = [r for r in want if r not in gs][:max_show]
        raise AssertionError(f"rows differ: spark {len(got)} duckdb {len(want)}\n"
                             f"only in spark: {only_got}\nonly in duckdb: {only_want}")
