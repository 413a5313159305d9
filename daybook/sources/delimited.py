"""Delimited-text options shared by every reader and writer of the lake.

Writers quote with ``"`` and double embedded quotes (RFC 4180), keep outer
spaces, write NULL as an empty cell and an empty string as ``""``. Readers
use the same quoting and map only the unquoted empty cell to NULL, so a
NULL and an empty string survive a round trip as themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text a reader maps to NULL. The writer never emits it: NULL is written as
# an unquoted empty cell, which the parser reports as this marker.
_NULL_MARKER = "\u0000<null>\u0000"

# Records in a file whose cells may hold line breaks: some tens of MB.
LINES_PER_FILE = 250_000

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def write_options(sep: str = ",") -> dict[str, str]:
    return {
        "sep": sep,
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "dateFormat": DATE_FORMAT,
        "encoding": "UTF-8",
    }


def read_options(sep: str = ",", header: bool = True) -> dict[str, str]:
    return {
        "sep": sep,
        "header": "true" if header else "false",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": _NULL_MARKER,
        "emptyValue": "",
        "mode": "PERMISSIVE",
        "multiLine": "false",
        "encoding": "UTF-8",
        "enforceSchema": "true",
    }


def _on_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(
        *[
            change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def spell_line_breaks(df: DataFrame) -> DataFrame:
    r"""Spell line breaks in text cells as ``\n`` and ``\r`` (and ``\`` as ``\\``).

    Every row then stays one line, so the files can be split among tasks.
    """

    def spelled(cell: Column) -> Column:
        for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
            cell = F.replace(cell, F.lit(plain), F.lit(written))
        return cell

    return _on_text(df, spelled)


def restore_line_breaks(df: DataFrame) -> DataFrame:
    """The text cells as they were before ``spell_line_breaks``."""

    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    def restored(cell: Column) -> Column:
        parts = F.transform(F.split(cell, r"\\\\"), breaks)
        return F.when(F.contains(cell, F.lit("\\")), F.array_join(parts, "\\")).otherwise(cell)

    return _on_text(df, restored)


def text_reader(
    spark: SparkSession, columns: list[str], sep: str = ",", header: bool = True, spanning: bool = False
) -> DataFrameReader:
    """A CSV reader that applies an all-text schema by position.

    With ``spanning``, a quoted cell may hold line breaks, so that a record
    spans lines. Such files can't be split: each is read by one task, and the
    files of a folder in parallel.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    reader = spark.read.options(**read_options(sep, header)).schema(schema)
    return reader.option("multiLine", True).option("lineSep", "\n") if spanning else reader


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: list[str] | None = None,
              mode: str = "overwrite", dynamic: bool = False, header: bool = True, spanning: bool = False) -> None:
    """Write delimited text; with ``spanning``, in files of bounded size, each of which one task can read."""
    w = df.write.mode(mode).options(**write_options(sep)).option("header", header)
    if spanning:
        w = w.option("maxRecordsPerFile", LINES_PER_FILE)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
