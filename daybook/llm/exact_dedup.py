"""Exact duplicates through recipes of content-defined chunks.

A rolling hash of the last 32 bytes cuts each text where its content says
so, which makes equal texts cut alike. A text becomes a recipe: the ordered
identifiers of its chunks. Only recipes (a few dozen bytes for a long
document) are shuffled and compared; the texts stay where they were read.

A chunk's identifier is the first 64 bits of its SHA-256 digest. A
dictionary of the distinct chunks verifies the identifiers: where one
stands for several digests, its chunks get different ordinals, so that equal
recipes mean equal texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.work import RunFolder, blocks_of, text_bytes
from daybook.sources.tables import read_table

WINDOW = 32
CUT_BITS = 11  # a cut every 2 KB on average
LONGEST_CHUNK = 16_384

RECIPE_SCHEMA = "row_id long, doc_id long, n_bytes long, text_sha256 string, chunks array<struct<id: long, digest: binary>>"


def byte_codes() -> np.ndarray:
    """A fixed random 32-bit code for each byte value."""
    return np.random.default_rng(20240304).integers(0, 2**32, 256, dtype=np.uint32)


def cut_positions(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Positions i where the hash of the 32 bytes that end at i asks for a cut behind i."""
    h = codes[data]
    step = 1
    while step < WINDOW:  # h covers `step` bytes, then twice as many
        h[step:] += h[:-step] << np.uint32(step)
        step *= 2
    return np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0)


def chunk_ends(size: int, cuts: np.ndarray) -> list[int]:
    """Ends of a text's chunks from its cuts; without a cut, a chunk ends after LONGEST_CHUNK bytes."""
    ends, last = [], 0
    for end in [*cuts.tolist(), size]:
        while end - last > LONGEST_CHUNK:
            last += LONGEST_CHUNK
            ends.append(last)
        if end > last:
            ends.append(end)
            last = end
    return ends


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = byte_codes()
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        sizes, shas, chunks = [], [], []
        for lo, hi in blocks_of(at, 1 << 20):
            start = int(at[lo])
            cuts = cut_positions(data[start : at[hi]], codes) + start + 1
            for k in range(lo, hi):
                a, b = int(at[k]), int(at[k + 1])
                # A window must lie within its own text.
                own = cuts[np.searchsorted(cuts, a + WINDOW) : np.searchsorted(cuts, b, side="right")] - a
                text, last, recipe = data[a:b].tobytes(), 0, []
                for end in chunk_ends(b - a, own):
                    digest = hashlib.sha256(text[last:end]).digest()
                    recipe.append({"id": int.from_bytes(digest[:8], "little", signed=True), "digest": digest})
                    last = end
                sizes.append(b - a)
                shas.append(hashlib.sha256(text).hexdigest())
                chunks.append(recipe)
        kind = pa.list_(pa.struct([("id", pa.int64()), ("digest", pa.binary())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(shas), pa.array(chunks, kind)],
            names=["row_id", "doc_id", "n_bytes", "text_sha256", "chunks"],
        )


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """One row per document: its size, the digest of its text and its ordered chunks."""
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_recipes, RECIPE_SCHEMA)


def verified_recipes(recipes: DataFrame) -> DataFrame:
    """Replace each chunk by its verified identifier: its id and, among digests that share the id, its ordinal."""
    chunks = recipes.select("row_id", F.posexplode("chunks").alias("pos", "chunk")).select("row_id", "pos", "chunk.*")
    dictionary = chunks.groupBy("id", "digest").agg(F.lit(1).alias("one"))
    shared = dictionary.groupBy("id").agg(F.count("*").alias("digests")).where("digests > 1").select("id")
    ordinals = dictionary.join(shared, "id").select(
        "id", "digest", F.row_number().over(Window.partitionBy("id").orderBy("digest")).alias("ordinal")
    )
    changed = chunks.join(ordinals, ["id", "digest"]).select("row_id", F.struct("pos", "ordinal").alias("mark"))
    marks = changed.groupBy("row_id").agg(F.array_sort(F.collect_list("mark")).alias("ordinals"))
    # Rows without a shared identifier, in practice all of them, keep an empty list of ordinals.
    return recipes.join(marks, "row_id", "left").select(
        "row_id",
        "doc_id",
        "n_bytes",
        "text_sha256",
        F.struct(F.col("chunks.id").alias("ids"), F.coalesce("ordinals", F.array().cast("array<struct<pos:int,ordinal:int>>")).alias("ordinals")).alias("recipe"),
    )


def find_copies(docs: DataFrame, run: RunFolder) -> DataFrame:
    """Groups of equal texts; of each group the row with the largest ``doc_id`` stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty. Where the largest ``doc_id`` itself is on several
    equal rows, one of them stays. A null ``doc_id`` ranks below all others.
    An empty table gives an empty result.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``, ``n_chunks``.
    """
    recipes = run.save(chunk_recipes(docs), "recipes")
    rows = verified_recipes(recipes).withColumn("recipe_hash", F.xxhash64("recipe"))
    groups = rows.groupBy("recipe_hash", "recipe").agg(
        F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count("*").alias("group_size")
    )
    return rows.join(groups, ["recipe_hash", "recipe"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"),
        "text_sha256",
        F.size("recipe.ids").cast("long").alias("n_chunks"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents: which row stands for each text, and how often the text occurs."""
    return find_copies(read_table(spark, folder, "documents"), RunFolder(spark, "exact-dedup"))
