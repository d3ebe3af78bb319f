"""Projection and cleansing operators: names, schemas, defaults, recoding and rules."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType


def normalize_name(name: str, strip_prefixes: Sequence[str] = ()) -> str:
    """Lower-case, trim, fold accents, and turn space, dot and hyphen into '_'."""
    n = name.strip().lower()
    n = "".join(ch for ch in unicodedata.normalize("NFKD", n) if not unicodedata.combining(ch))
    n = re.sub(r"[ .\-]", "_", n)
    for p in strip_prefixes:
        if n.startswith(p):
            n = n[len(p):]
    return n


def normalize_column_names(df: DataFrame, strip_prefixes: Sequence[str] = ()) -> DataFrame:
    """Rename every column by :func:`normalize_name`; collisions get ``_2``, ``_3``, … in order."""
    seen: dict[str, int] = {}
    out = []
    for c in df.columns:
        base = normalize_name(c, strip_prefixes)
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*out)


def rename_select(df: DataFrame, mapping: dict[str, str], keep_rest: bool = True) -> DataFrame:
    """Rename the mapped columns that exist; optionally keep only those."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    out = df.withColumnsRenamed(present)
    return out if keep_rest else out.select(*present.values())


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and order columns to ``schema``; missing columns become typed NULLs."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def fill_by_type(df: DataFrame, text: str = "", number=0, boolean: bool = False,
                 subset: Sequence[str] | None = None) -> DataFrame:
    """NULL text → ``text``, number → ``number``, boolean → ``boolean``; dates stay NULL."""
    names = set(subset) if subset else set(df.columns)
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in names and isinstance(f.dataType, StringType):
            c = F.coalesce(c, F.lit(text))
        elif f.name in names and isinstance(f.dataType, NumericType) and number is not None:
            c = F.coalesce(c, F.lit(number).cast(f.dataType))
        elif f.name in names and isinstance(f.dataType, BooleanType):
            c = F.coalesce(c, F.lit(boolean))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def stamp_lineage(df: DataFrame, source: str, as_of: Column) -> DataFrame:
    """Add the processing time and the source tag."""
    return df.withColumns({"processdate": as_of, "sourcesystem": F.lit(source)})


def filter_allowed(df: DataFrame, col: str | Column, values: Sequence[str]) -> DataFrame:
    """Keep rows whose value is in ``values``; NULL and blank are dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return df.filter(c.isin(list(values)))


def drop_invalid_keys(df: DataFrame, col: str, sentinels: Sequence[object] = ("", "0", "n/a", "-1")) -> DataFrame:
    """Drop rows keyed by NULL or a sentinel value."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~F.trim(c.cast("string")).isin([str(s) for s in sentinels]))


def recode(col: Column, mapping: dict[str, str], default: Column | None = None,
           fold_case: bool = False) -> Column:
    """Synonyms → canonical value through a literal map; others pass through or take ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    key = F.lower(col) if fold_case else col
    hit = F.try_element_at(m, key)
    return F.coalesce(hit, default if default is not None else col)


def classify(col: Column, rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """Ordered rules (condition, value); the first match wins."""
    out = None
    for cond, value in rules:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(default) if out is not None else F.lit(default)


def namespace_key(prefix: Column | str, key: Column | str) -> Column:
    """Tenant-prefixed id, so equal ids of different tenants stay apart."""
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(p, k.cast("string"))


def survive(df: DataFrame, fields: dict[str, Sequence[str]], blank_as_null: bool = False) -> DataFrame:
    """Per output field, the first non-NULL value among its source columns, in order.

    With ``blank_as_null``, '' also counts as missing, so a blank value from the preferred
    source does not hide a filled value from the next one.
    """
    out = []
    for name, sources in fields.items():
        cols = [F.when(F.trim(F.col(s)) != "", F.col(s)) if blank_as_null else F.col(s) for s in sources]
        out.append(F.coalesce(*cols).alias(name))
    return df.select("*", *out)


def full_name(*parts: str) -> Column:
    """Parts joined by spaces; NULL if any part is NULL."""
    out = F.col(parts[0])
    for p in parts[1:]:
        out = F.concat(out, F.lit(" "), F.col(p))
    return out
