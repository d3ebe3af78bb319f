"""Column expressions for lenient parsing of the raw text fields.

Everything here returns a ``Column`` built from Spark's own functions, so parsing runs in
the JVM inside whole-stage code generation and never through Python.
"""

from aulamart.functions.parse import (
    cast_lenient, clean_text, comma_or_point_decimal, crm_timestamp, date_from_text,
    epoch_to_timestamp, european_decimal, initials, mixed_date, pair_id, pair_label,
    plain_decimal, strict_timestamp, utc_date,
)

__all__ = [
    "clean_text", "comma_or_point_decimal", "crm_timestamp", "date_from_text",
    "epoch_to_timestamp", "european_decimal", "initials", "mixed_date", "pair_id", "pair_label",
    "plain_decimal", "strict_timestamp", "utc_date",
]
