"""Strict text-to-value parsing for cells that arrive as delimited text.

Spark's own string casts are lenient (they accept ``1.5d``, ``0x1p3``,
``Infinity``); a sales feed must not, so each parser checks the text
against a pattern first and only then casts. Everything stays a native
Catalyst expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. No thousands separators, units, hex or infinities.
# The end is ``\z``: ``$`` would also match before a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Sale timestamps: a calendar date, optionally followed by a wall-clock time.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# The cast to a number leaves out white space around it, so the text needn't be trimmed first.
SPACED_DECIMAL_PATTERN = r"^\s*" + DECIMAL_PATTERN[1:-2] + r"\s*\z"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text read as a double; anything that is not a plain number is NULL."""
    s = _col(c)
    return F.when(s.rlike(SPACED_DECIMAL_PATTERN), s.try_cast("double"))


def parse_whole_int(c: Column | str) -> Column:
    """Trimmed text read as a number that must be whole and fit an int, else NULL.

    ``1500`` and ``1500.0`` give 1500; ``12.5``, junk and NULL give NULL.
    """
    d = parse_decimal(c)
    return F.when(
        (d == F.floor(d)) & (d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX)), d.cast("int")
    )


def parse_sale_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` naming a real instant, as timestamp_ntz.

    Other layouts (``03/05/2024``, ``20240311``) and impossible values
    (``2024-02-30``, ``25:00:00``) give NULL; the row itself is kept.
    """
    s = _col(c)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def parse_iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text naming a real day, as a date; otherwise NULL."""
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))
