"""Token totals by source, language and tokenizer version, maintained from batches of changes.

Totals are additive: an inserted document adds its tokens, a deleted one takes
them away, and a revised count adds the difference. Each batch is summed to
one small table of signed deltas; the totals are the sum over batches, so the
documents are never counted again. A batch that is committed twice, after a
restart or by two writers, counts once.
"""

from __future__ import annotations

import base64
import os
import uuid
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources import fs

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


class TokenTotals:
    """The ledger of committed batches under ``uri``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def _committed(self, batch_id: str) -> str | None:
        """Folder of a batch's first complete attempt; others, complete or not, don't count."""
        root = f"{self.uri}/{batch_id}"
        names = sorted(fs.list_names(self.spark, root))
        return next((f"{root}/{n}" for n in names if fs.exists(self.spark, f"{root}/{n}/_SUCCESS")), None)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch; returns False, and does nothing, if it is already in.

        ``changes`` has ``source``, ``lang``, ``tokenizer``, ``change``
        (insert, delete or revise), ``tokens`` and, for revised counts,
        ``tokens_before``. Null counts are 0; null keys form a group of their
        own. A row with another kind of change stops the batch with an error.
        """
        if self._committed(batch_id):
            return False
        tokens, before = F.coalesce("tokens", F.lit(0)), F.coalesce("tokens_before", F.lit(0))
        kind = F.col("change")
        unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))
        signed = changes.select(
            *KEYS,
            F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown.cast("int")).alias("documents"),
            F.when(kind == "insert", tokens).when(kind == "delete", -tokens).otherwise(tokens - before).alias("tokens"),
        )
        deltas = signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        deltas.write.parquet(f"{self.uri}/{batch_id}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``documents``, ``tokens`` over all committed batches."""
        folders = [f for b in fs.list_names(self.spark, self.uri) if (f := self._committed(b))]
        deltas = self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)
        return deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def token_counter(spark: SparkSession, path: str | None = None):
    """A column function from text to its number of tokens in the vocabulary of a rank file; a null text has none."""
    ranks = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).read_bytes()
    shared = spark.sparkContext.broadcast({"ranks": ranks})  # as large as the file, whatever the corpus

    def count(text: pa.Array) -> pa.Array:
        kept = shared.value
        if "encoding" not in kept:
            lines = (line.split() for line in kept["ranks"].splitlines() if line)
            table = {base64.b64decode(token): int(rank) for token, rank in lines}
            kept["encoding"] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        encode = kept["encoding"].encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) for t in text], pa.int64())

    return F.arrow_udf(count, "long")
