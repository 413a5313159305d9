"""Prepare a documents table for model training in five stages.

Each stage takes the documents that the one before has kept and returns
documents with the same columns; the last one returns token ids. ``run``
writes every stage's result as Parquet under the session's shared folder, so a
stopped executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, exact_dedup, mixing, near_dedup, quality
from daybook.llm.work import RunFolder
from daybook.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules, as null and empty texts do, or resemble none of the trusted ones."""
    ratios = quality.fit_ratios(docs, quality.trusted_ids(read_table(spark, sf_dir, "labels")))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return quality.judge(rows, ratios, carried="row").where("kept").select("row.*")


def _rows(docs: DataFrame, key: Column) -> DataFrame:
    """Whole rows of ``docs``, each with its id and a number that tells apart different texts with the same id."""
    return docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), key.alias("key"))


def _match(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on the number and the id, so that texts of different documents never meet."""
    other = found.select(F.col("id").alias("_id"), F.col("key").alias("_key"), *[c for c in found.columns if c not in ("id", "key")])
    return rows.join(other, (F.col("key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id")), how)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, null texts counting as empty ones; of repeated rows one stays too."""
    run = RunFolder(spark, "drop-copies")
    copies = exact_dedup.find_copies(docs, run).select(F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text_sha256").alias("key"), "kept")
    found = copies.groupBy("id", "key").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    # Only what differs from "one row, kept" is joined: two numbers each, written first, so that Spark knows the size.
    dropped = run.save(found.where("not kept").select("id", "key"), "dropped")
    repeated = run.save(found.where("kept and rows > 1").select("id", "key"), "repeated")
    sha = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = _match(_rows(docs, F.xxhash64(F.col("doc_id").cast("long"), sha)), dropped, "left_anti")
    if repeated.isEmpty():
        return rows.select("row.*")
    # The row that stays of a text may itself be repeated, id and all.
    once = _match(rows, repeated, "left_semi").groupBy("id", "key").agg(F.first("row").alias("row"))
    return _match(rows, repeated, "left_anti").select("row.*").union(once.select("row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; texts without words all stay."""
    run = RunFolder(spark, "drop-near-copies")
    found = near_dedup.near_duplicates(docs, run).where("not kept")
    dropped = run.save(found.select(F.col("doc_id").alias("id"), F.col("hash").alias("key")).distinct(), "dropped")
    return _match(_rows(docs, near_dedup.row_hash()), dropped, "left_anti").select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the domains' tokens meet their target weights; an empty table stays empty."""
    run = RunFolder(spark, "mix-domains")
    mixed = mixing.mix(docs, mixing.toxic_labels(read_table(spark, sf_dir, "labels")), run).where("copies <> 1")
    changed = run.save(mixed.groupBy(F.col("doc_id").alias("id"), F.col("hash").alias("key")).agg(F.max("copies").alias("copies")), "changed")
    times = F.coalesce("copies", F.lit(1))
    rated = _match(_rows(docs, F.xxhash64("doc_id", "text")), changed, "left").where(times > 0)
    return rated.withColumn("copy", F.explode(F.sequence(F.lit(1), times))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return bpe.token_digests(docs, bpe.read_vocabulary(), with_ids=True)


STAGES = [
    ("quality rules", keep_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder = RunFolder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = folder.save(stage(spark, docs, sf_dir), f"stage-{k + 1}")
    return docs
