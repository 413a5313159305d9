"""Helpers the corpus operators share: intermediate tables and access to text in Arrow batches.

Intermediate results are written as Parquet under the cluster's shared
folder. A written table cuts lineage, survives lost executors and is read
back with column pruning.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.session import shared_dir


class RunFolder:
    """A new folder under the shared folder for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.uri = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the written table."""
        path = f"{self.uri}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its values; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8), at


def blocks_of(at: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive documents whose texts together hold about ``most`` bytes, one document at least."""
    lo, n = 0, len(at) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, side="right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def units_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Runs of rows with equal keys, from rows that come sorted by them; a run may span batches."""
    rest: list[pa.Table] = []
    now = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        marks = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
        lo = 0
        for hi in range(1, len(marks) + 1):
            if hi < len(marks) and marks[hi] == marks[lo]:
                continue
            if marks[lo] != now and rest:
                yield now, pa.concat_tables(rest)
                rest = []
            now = marks[lo]
            rest.append(rows.slice(lo, hi - lo))
            lo = hi
    if rest:
        yield now, pa.concat_tables(rest)
