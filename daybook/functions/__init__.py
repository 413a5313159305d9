"""Column expressions shared by every stage (all JVM-side, no UDFs)."""

from daybook.functions.missing import is_missing_token, normalize_missing, null_if_missing
from daybook.functions.money import line_amount, usd_amount
from daybook.functions.parse import (
    parse_decimal,
    parse_iso_date,
    parse_sale_timestamp,
    parse_whole_int,
    strip_outer_space,
)

__all__ = [
    "is_missing_token",
    "normalize_missing",
    "null_if_missing",
    "line_amount",
    "usd_amount",
    "parse_decimal",
    "parse_iso_date",
    "parse_sale_timestamp",
    "parse_whole_int",
    "strip_outer_space",
]
