"""Missing-value handling: a cell is missing when it is NULL or a NA token."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.schemas import MISSING_TOKENS


_SEP = "\u0001"


def _sql_list(tokens: tuple[str, ...]) -> str:
    return "(" + ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in tokens) + ")"


def _in_tokens(c: Column | str, tokens: tuple[str, ...]) -> Column:
    """``c IN tokens`` (NULL for a NULL cell).

    A named column becomes one SQL expression, which the optimizer turns
    into a hash-set lookup; a computed column is tested against an array
    literal. Either way the token list crosses to the JVM once, not once
    per literal.
    """
    if isinstance(c, str):
        name = c.replace("`", "``")
        return F.expr(f"`{name}` IN {_sql_list(tokens)}")
    # the tokens travel as one string literal split into an array on the JVM side
    return F.array_contains(F.split(F.lit(_SEP.join(tokens)), _SEP), c)


def is_missing_token(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the cell is NULL or exactly one of ``tokens`` (case and spaces count)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | _in_tokens(c, tuple(tokens))


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The cell text, or NULL when it is a missing-value token."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~_in_tokens(c, tuple(tokens)), col)


def normalize_missing(
    df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens by NULL in the given text columns; keep column order."""
    targets = set(columns)
    tokens = tuple(tokens)
    return df.select(
        *[null_if_missing(c, tokens).alias(c) if c in targets else F.col(c) for c in df.columns]
    )
