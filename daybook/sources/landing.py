"""Landing drops: one pipe-delimited dump with a header per drop date.

Layout: ``<landing_root>/drop_date=YYYY-MM-DD/*.dat`` (any file names).
Columns are bound by position, never by the header's names, and every
cell is read as text, line breaks in quoted cells included; typing is a
separate step. Dumps are read in parallel file by file. Reading a set of dates
lists only their folders, so other days are never opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import SALE_COLUMNS
from daybook.sources import fs
from daybook.sources.delimited import text_reader, write_csv

PIPE = "|"


def day_folder(landing_root: str, day: dt.date) -> str:
    return f"{landing_root.rstrip('/')}/drop_date={day.isoformat()}"


def read_landing_dumps(
    spark: SparkSession, landing_root: str, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Raw landing lines (``drop_date`` + seven text cells) of the given drop dates.

    With ``days`` the reader opens only those folders (absent days read as
    empty); without it, the whole landing area is read and ``drop_date``
    comes from the folder names, so later filters on it prune folders.
    """
    reader = text_reader(spark, SALE_COLUMNS, sep=PIPE, spanning=True).option("basePath", landing_root)
    if days is None:
        folders = [landing_root]
    else:
        folders = [f for f in (day_folder(landing_root, d) for d in sorted(set(days))) if fs.exists(spark, f)]
    if not folders or not fs.exists(spark, landing_root):
        schema = "drop_date date, " + ", ".join(f"{c} string" for c in SALE_COLUMNS)
        return spark.createDataFrame([], schema)
    df = reader.csv(folders)
    return df.select(F.col("drop_date").cast("date").alias("drop_date"), *SALE_COLUMNS)


def write_landing_dumps(lines: DataFrame, landing_root: str) -> None:
    """Write raw lines as one pipe-delimited dump folder per ``drop_date`` (replacing those days)."""
    write_csv(
        lines.select("drop_date", *SALE_COLUMNS),
        landing_root,
        sep=PIPE,
        partition_by=["drop_date"],
        dynamic=True,
        spanning=True,
    )


def lines_of_day(drops: DataFrame, day: dt.date) -> DataFrame:
    """Lines of one drop date from a landing table with a ``drop_date`` column.

    On a table partitioned or sorted by ``drop_date`` the equality filter
    reaches the scan (partition pruning / row-group skipping).
    """
    return drops.where(F.col("drop_date") == F.lit(day))
