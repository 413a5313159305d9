"""The warehouse table that final rows are published to.

Two interchangeable connections share one small interface
(``append``, ``read``, ``replace``):

* ``JdbcWarehouse``  a database table over JDBC. Appends run as parallel
  batched inserts (``numPartitions``, ``batchsize``); reads take
  one sale day to a partition; the table is created on first write.
* ``TableWarehouse`` a Parquet table in a folder. ``replace`` writes a new
  version beside the current one and then switches a pointer file, so
  readers see the old or the new contents, never a mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import FINAL_COLUMNS, FINAL_SCHEMA
from daybook.sources import fs


class TableWarehouse:
    """Warehouse table kept as versioned Parquet folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _pointer(self) -> str:
        return f"{self.path}/_CURRENT"

    def version(self) -> int | None:
        text = fs.read_text(self.spark, self._pointer())
        return int(text) if text else None

    def _dir(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def read(self) -> DataFrame:
        v = self.version()
        if v is None:
            return self.spark.createDataFrame([], FINAL_SCHEMA)
        return self.spark.read.schema(FINAL_SCHEMA).parquet(self._dir(v))

    def append(self, rows: DataFrame) -> None:
        """Append rows as they are; appending the same rows twice stores them twice."""
        v = self.version()
        if v is None:
            self.replace(rows)
            return
        rows.select(*FINAL_COLUMNS).write.mode("append").parquet(self._dir(v))

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the whole table with ``rows``."""
        v = self.version()
        nxt = 0 if v is None else v + 1
        rows.select(*FINAL_COLUMNS).write.mode("overwrite").parquet(self._dir(nxt))
        fs.write_text(self.spark, self._pointer(), str(nxt))


def day_predicates(days: list[dt.date | None]) -> list[str]:
    """Conditions that part a table by sale day; rows without a date have one of their own."""
    known = sorted(d for d in days if d is not None)
    spans = [f"sale_date >= '{d}' AND sale_date < '{d + dt.timedelta(days=1)}'" for d in known]
    return [*spans, "sale_date IS NULL"]


class JdbcWarehouse:
    """Warehouse table behind a JDBC URL; credentials come from ``properties``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: dict[str, str] | None = None,
        write_partitions: int = 8,
        batch_size: int = 10_000,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.write_partitions = write_partitions
        self.batch_size = batch_size

    def _options(self) -> dict[str, str]:
        return {"url": self.url, **self.properties}

    def append(self, rows: DataFrame) -> None:
        (
            rows.select(*FINAL_COLUMNS)
            .write.format("jdbc")
            .options(**self._options())
            .option("dbtable", self.table)
            .option("numPartitions", str(self.write_partitions))
            .option("batchsize", str(self.batch_size))
            .mode("append")
            .save()
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's rows in one transaction per partition (truncate, then insert)."""
        (
            rows.select(*FINAL_COLUMNS)
            .write.format("jdbc")
            .options(**self._options())
            .option("dbtable", self.table)
            .option("truncate", "true")
            .option("numPartitions", str(self.write_partitions))
            .option("batchsize", str(self.batch_size))
            .mode("overwrite")
            .save()
        )

    def read(self) -> DataFrame:
        """Read the whole table in parallel, one sale day to a partition."""
        days = (
            self.spark.read.format("jdbc")
            .options(**self._options())
            .option("query", f"SELECT DISTINCT CAST(sale_date AS DATE) AS sale_day FROM {self.table}")
            .load()
            .collect()
        )
        properties = {**self.properties, "preferTimestampNTZ": "true"}
        df = self.spark.read.jdbc(self.url, self.table, predicates=day_predicates([r[0] for r in days]), properties=properties)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FINAL_SCHEMA.fields])
