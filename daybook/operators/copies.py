"""Rows that travel once with a count, and are repeated where they are needed.

A frame may say in its column ``copies`` how often each of its rows counts;
without that column each row counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "copies"
COPIES_AT_ONCE = 10_000


def copies(rows: DataFrame) -> Column:
    """How often each row counts."""
    return F.col(COPIES) if COPIES in rows.columns else F.lit(1).cast("long")


def with_copies(rows: DataFrame) -> DataFrame:
    """The rows with their column ``copies``."""
    return rows if COPIES in rows.columns else rows.withColumn(COPIES, copies(rows))


def n_rows(rows: DataFrame) -> Column:
    """The number of rows, copies included, as an aggregate."""
    return F.coalesce(F.sum(COPIES), F.lit(0).cast("long")) if COPIES in rows.columns else F.count(F.lit(1))


def repeated(rows: DataFrame) -> DataFrame:
    """Every copy as a row of its own, without the column ``copies``."""
    return repeat_rows(rows, copies(rows)).drop(COPIES) if COPIES in rows.columns else rows


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Each row as often as ``times`` (1 or more) says; done in two steps, so that no long array arises."""
    counted = rows.withColumn("_times", times)
    dealt = counted.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), "_times", F.lit(COPIES_AT_ONCE).cast("long"))))
    copied = dealt.withColumn("_copy", F.explode(F.sequence("_from", F.least("_times", F.col("_from") + COPIES_AT_ONCE - 1))))
    return copied.drop("_times", "_from", "_copy")
