"""Secret scan with a ledger of blobs: each text version is scanned once per version of the rules.

Every historical version of a file is content-addressed: versions with the
same text are one blob. The ledger remembers which blobs were scanned under
which version of the rules; a scan reads the texts of unseen pairs only and
joins the findings back to every path and version that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.work import RunFolder
from daybook.sources import fs
from daybook.sources.tables import read_table

# Kinds in the order in which findings at the same position are listed.
# `value` is the group that must have `least` characters.
RULES: tuple[tuple[str, str, int, int], ...] = (
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hex digits is found from its first digit on, so short runs need not be matched and dropped.
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("signed_token", r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", 0, 1),
    # A scheme is tried once, from the start of its run of characters, so long dotted runs take no longer than others.
    ("url_login", r"(?<![a-z0-9+.-])[0-9+.-]*+[a-z][a-z0-9+.-]*+://[^\s/:@]+:[^\s/:@]+@", 0, 1),
)
# An edited rule makes a new version, under which every blob is scanned again.
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
KINDS = tuple(r[0] for r in RULES)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_spans(text: str, rules: list[tuple[str, re.Pattern, int, int]]) -> list[tuple[str, int, int]]:
    """Findings of a text by start, then by the order of the rules; positions count code points."""
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern, value, least) in enumerate(rules)
        for m in pattern.finditer(text)
        if m.end(value) - m.start(value) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules = [(kind, re.compile(pattern), value, least) for kind, pattern, value, least in RULES]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text.as_py() or "", rules)]
            for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays([batch.column("blob_id"), pa.array(spans, kind)], names=["blob_id", "spans"])


class BlobLedger:
    """Findings per blob and rules version, kept as Parquet under ``uri``.

    A scan adds one folder to ``scans``; readers see it only when Spark has
    committed it, so a stopped scan leaves nothing behind that counts.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def findings(self, rules_version: str = RULES_VERSION) -> DataFrame:
        """``blob_id``, ``spans`` of every blob scanned under a version of the rules."""
        schema = f"blob_id string, spans {SPANS}"
        root = f"{self.uri}/rules={rules_version}"
        done = [f"{root}/{n}" for n in fs.list_names(self.spark, root) if fs.exists(self.spark, f"{root}/{n}/_SUCCESS")]
        return self.spark.read.schema(schema).parquet(*done) if done else self.spark.createDataFrame([], schema)

    def scan(self, versions: DataFrame, rules_version: str = RULES_VERSION) -> DataFrame:
        """Scan the unseen blobs among ``versions`` and return the findings of each version.

        ``versions`` has a ``text`` and any other columns (path, revision,
        ...), which are returned with ``blob_id`` and ``spans``. A null text
        is an empty blob. Repeated rows stay repeated.
        """
        others = [c for c in versions.columns if c != "text"]
        addressed = versions.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("blob_id", F.sha2("text", 256))
        unseen = addressed.select("blob_id", "text").join(self.findings(rules_version).select("blob_id"), "blob_id", "left_anti")
        # Copies meet at their address; the first of each is scanned.
        blobs = unseen.groupBy("blob_id").agg(F.first("text").alias("text"))
        number = len(fs.list_names(self.spark, f"{self.uri}/rules={rules_version}"))
        blobs.mapInArrow(_scan, f"blob_id string, spans {SPANS}").write.parquet(f"{self.uri}/rules={rules_version}/scan-{number:06d}")
        return addressed.select(*others, "blob_id").join(self.findings(rules_version), "blob_id")


def span_text(spans: str) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest_spans(found: DataFrame) -> DataFrame:
    """Findings of documents as counts per base kind, a digest of the base spans, and all spans as text."""
    base = found.withColumn("base", F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS)))

    def count_of(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return base.select(
        "doc_id",
        *map(count_of, BASE_KINDS),
        F.sha2(span_text("base"), 256).alias("base_sha256"),
        span_text("spans").alias("spans"),
        "blob_id",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents.

    Each document is a version of its own path in a new ledger, so every
    distinct text is scanned once.
    """
    run = RunFolder(spark, "secrets")
    versions = read_table(spark, folder, "documents").select("doc_id", "text")
    return digest_spans(BlobLedger(spark, f"{run.uri}/ledger").scan(versions))
