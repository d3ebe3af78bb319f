"""Lenient parsers for numbers, dates, instants and id/label pairs held as text.

The sources spell the same value many ways (``1.234,56`` and ``1234.56``, ``3/4/1990`` and
``1990-04-03T00:00:00Z``). Each parser accepts an exact set of shapes, checked with a regular
expression first, and gives NULL for anything else, so ANSI mode never raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_WIDE = "decimal(38,10)"

_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_ISO_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
_SPACE_NO_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_ISO_DATE_PREFIX = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
                    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$")
_PAIR = r'^\[\s*(-?[0-9]+)\s*,\s*(".*")\s*\]$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trimmed text, NULL when blank."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def plain_decimal(c: Column | str, blank=None, dtype: str = MONEY) -> Column:
    """Digits with an optional sign and optional '.' decimals; blank gives ``blank``."""
    t = F.trim(_col(c))
    value = F.round(t.try_cast(_WIDE), 2).cast(dtype) if dtype == MONEY else t.try_cast(_WIDE).cast(dtype)
    return (F.when(t == "", F.lit(blank).cast(dtype))
            .when(t.rlike(_PLAIN_NUMBER), value))


def cast_lenient(c: Column | str, dtype: str, blank=0) -> Column:
    """Blank → ``blank``; a plain number → its value as ``dtype``; anything else → NULL."""
    return plain_decimal(c, blank=blank, dtype=dtype)


def european_decimal(c: Column | str, blank=None, percent: bool = True, dtype: str = MONEY) -> Column:
    """Amount text in European or plain notation, rounded half-up to cents.

    With a comma, dots group thousands and the comma is the decimal mark (``1.234,56``,
    ``12,5``); without one, a dot is the decimal mark (``1234.50``). A trailing ``%`` is
    dropped when ``percent`` (``40%`` → 40). Surrounding spaces are ignored; blank gives
    ``blank``; any other text gives NULL.
    """
    t = F.trim(_col(c))
    body = F.trim(F.regexp_replace(t, "%$", "")) if percent else t
    normal = F.when(body.contains(","),
                    F.regexp_replace(F.regexp_replace(body, r"\.", ""), ",", ".")).otherwise(body)
    value = F.round(normal.try_cast(_WIDE), 2).cast(dtype)
    return (F.when(t == "", F.lit(blank).cast(dtype))
            .when(normal.rlike(_PLAIN_NUMBER), value))


def comma_or_point_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    """Amount with a decimal point or a decimal comma and no grouping (``12,50``, ``-3.5``)."""
    t = F.regexp_replace(F.trim(_col(c)), ",", ".")
    return F.when(t.rlike(_PLAIN_NUMBER), F.round(t.try_cast(_WIDE), 2).cast(dtype))


def crm_timestamp(c: Column | str) -> Column:
    """CRM time text as a UTC instant.

    ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or ``±HH:MM`` is read at that offset;
    ``yyyy-MM-dd HH:mm:ss`` without a zone is read as UTC. Other text gives NULL. The zone-less
    shape is parsed with an explicit ``+00:00`` so the result never depends on the session zone.
    """
    t = _col(c)
    return (F.when(t.rlike(_ISO_OFFSET), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
            .when(t.rlike(_SPACE_NO_ZONE),
                  F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))))


def strict_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC; anything else NULL."""
    t = _col(c)
    return F.when(t.rlike(_SPACE_NO_ZONE),
                  F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds as an instant; NULL stays NULL."""
    return F.timestamp_seconds(_col(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def _checked_date(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def date_from_text(c: Column | str, shapes: tuple[str, ...]) -> Column:
    """A date from text in one of the named shapes, else NULL.

    Shapes: ``iso`` (yyyy-MM-dd), ``iso_datetime`` (yyyy-MM-dd HH:mm:ss, date part),
    ``dmy`` (dd/MM/yyyy, two digits), ``dmy_loose`` (d/M/yyyy, one or two digits),
    ``iso_prefix`` (yyyy-MM-dd optionally followed by a time with fraction and zone).
    Impossible calendar dates give NULL.
    """
    t = F.trim(_col(c))
    out = None
    for shape in shapes:
        if shape == "iso":
            cond = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
            val = F.try_to_date(t, "yyyy-MM-dd")
        elif shape == "iso_datetime":
            cond = t.rlike(_SPACE_NO_ZONE)
            val = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
        elif shape in ("dmy", "dmy_loose"):
            pattern = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$" if shape == "dmy" else _DAY_FIRST
            cond = t.rlike(pattern)
            val = _checked_date(F.regexp_extract(t, pattern, 3), F.regexp_extract(t, pattern, 2),
                                F.regexp_extract(t, pattern, 1))
        elif shape == "iso_prefix":
            cond = t.rlike(_ISO_DATE_PREFIX)
            val = F.try_to_date(F.regexp_extract(t, _ISO_DATE_PREFIX, 1), "yyyy-MM-dd")
        else:
            raise ValueError(f"unknown date shape {shape!r}")
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


def mixed_date(c: Column | str) -> Column:
    """Birth-date text: d/M/yyyy, ISO date, or ISO date-time (date part); else NULL."""
    return date_from_text(c, ("dmy_loose", "iso_prefix"))


def _pair_match(c: Column | str) -> Column:
    return F.trim(_col(c)).rlike(_PAIR)


def pair_id(c: Column | str) -> Column:
    """Id of an ``[id, "label"]`` pair text; NULL for ``false`` or any other shape."""
    t = F.trim(_col(c))
    return F.when(_pair_match(c), F.regexp_extract(t, _PAIR, 1).try_cast("bigint"))


def pair_label(c: Column | str) -> Column:
    """Label of an ``[id, "label"]`` pair text, whole (commas kept), decoded as JSON text."""
    t = F.trim(_col(c))
    decoded = F.get(F.from_json(t, "array<string>"), 1)
    return F.when(_pair_match(c), decoded)


def initials(c: Column | str) -> Column:
    """First letters of the first two space-separated words, upper-cased."""
    words = F.split(_col(c), " ")
    first = F.substring(F.get(words, 0), 1, 1)
    second = F.coalesce(F.substring(F.get(words, 1), 1, 1), F.lit(""))
    return F.upper(F.concat(first, second))
