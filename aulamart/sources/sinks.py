"""Publish tables to a relational serving database, partition by partition.

Each task opens its own connection from a picklable factory (for example
``functools.partial(psycopg2.connect, dsn)``), sends rows in bounded batches, and commits
once per partition. Rows are hash-partitioned on the conflict key first, so two tasks never
write the same key. A failing task raises, so the Spark job fails instead of reporting
success with missing rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark.sql import DataFrame

Connect = Callable[[], object]


def _batches(rows: Iterable, size: int):
    it = iter(rows)
    while True:
        chunk = list(islice(it, size))
        if not chunk:
            return
        yield chunk


def upsert_statement(table: str, cols: Sequence[str], keys: Sequence[str], update_cols: Sequence[str] | None,
                     placeholder: str = "?", on_conflict: str = "update") -> str:
    """``INSERT … ON CONFLICT (keys) DO UPDATE SET …`` (or ``DO NOTHING``)."""
    values = ", ".join([placeholder] * len(cols))
    head = f"INSERT INTO {table} ({', '.join(cols)}) VALUES ({values})"
    if on_conflict == "append":
        return head
    conflict = f" ON CONFLICT ({', '.join(keys)})"
    upd = [c for c in (update_cols or cols) if c not in keys]
    if on_conflict == "nothing" or not upd:
        return head + conflict + " DO NOTHING"
    return head + conflict + " DO UPDATE SET " + ", ".join(f"{c} = excluded.{c}" for c in upd)


def _to_db(v):
    import datetime as dt
    import decimal
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    return v


def _write_partitions(df: DataFrame, statement: str, connect: Connect, batch_size: int) -> None:
    cols = df.columns

    def write(rows):
        conn = connect()
        try:
            cur = conn.cursor()
            for chunk in _batches(rows, batch_size):
                cur.executemany(statement, [tuple(_to_db(r[c]) for c in cols) for r in chunk])
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    df.foreachPartition(write)


def publish_upsert(df: DataFrame, table: str, keys: Sequence[str], connect: Connect,
                   update_cols: Sequence[str] | None = None, partitions: int | None = None,
                   batch_size: int = 1000, placeholder: str = "?") -> None:
    """Upsert ``df`` into ``table`` on ``keys`` (single or composite)."""
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    stmt = upsert_statement(table, df.columns, keys, update_cols, placeholder)
    _write_partitions(df.repartition(parts, *keys), stmt, connect, batch_size)


def publish_insert_new(df: DataFrame, table: str, keys: Sequence[str], connect: Connect,
                       partitions: int | None = None, batch_size: int = 1000, placeholder: str = "?") -> None:
    """Insert rows whose key is absent; existing keys are left alone (``ON CONFLICT DO NOTHING``)."""
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    stmt = upsert_statement(table, df.columns, keys, None, placeholder, on_conflict="nothing")
    _write_partitions(df.repartition(parts, *keys), stmt, connect, batch_size)


def publish_append(df: DataFrame, table: str, connect: Connect, replace: bool = False, staging: str | None = None,
                   batch_size: int = 1000, placeholder: str = "?") -> None:
    """Append rows; with ``replace``, swap the table's contents in one transaction.

    Replacing loads a staging table in parallel first, then one short transaction on the
    driver deletes the old rows and copies the staging rows in, so readers never see the
    table empty or half loaded, and a rerun never doubles it.
    """
    target = staging or f"{table}_staging"
    if replace:
        conn = connect()
        try:
            conn.cursor().execute(f"DELETE FROM {target}")
            conn.commit()
        finally:
            conn.close()
    stmt = upsert_statement(target if replace else table, df.columns, [], None, placeholder, on_conflict="append")
    _write_partitions(df, stmt, connect, batch_size)
    if replace:
        conn = connect()
        try:
            cur = conn.cursor()
            cur.execute(f"DELETE FROM {table}")
            cur.execute(f"INSERT INTO {table} ({', '.join(df.columns)}) SELECT {', '.join(df.columns)} FROM {target}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()


def delete_keys(keys_df: DataFrame, table: str, keys: Sequence[str], connect: Connect,
                batch_size: int = 1000, placeholder: str = "?") -> None:
    """Delete the rows whose key appears in ``keys_df``, in parallel, once per key.

    A NULL key part matches a NULL column (``IS`` comparison), as single-sided funnel rows
    carry a NULL lead or deal id.
    """
    cond = " AND ".join(f"{k} IS {placeholder}" for k in keys)
    stmt = f"DELETE FROM {table} WHERE {cond}"
    parts = keys_df.sparkSession.sparkContext.defaultParallelism
    _write_partitions(keys_df.select(*keys).distinct().repartition(parts, *keys), stmt, connect, batch_size)
