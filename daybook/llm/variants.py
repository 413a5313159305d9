"""Spelling variants: words one edit apart, grouped under their most frequent form.

Two words one edit apart agree in the first or in the last half of the shorter
one, so each word is compared only within the buckets of its halves. A bucket
is cut into blocks of bounded size. Two blocks are compared at once as padded
matrices of code points: if the common prefix and the common suffix of two
words together reach the longer length less one, a single edit parts them.

Words are counted where the texts are read, and only the counts are shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.work import RunFolder, units_of
from daybook.sources.tables import read_table

LEAST_LETTERS = 5
LEAST_COUNT = 3
# How many times as frequent as a word its form must be.
FORM_FACTOR = 2
BLOCK_WORDS = 1024
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
# One word of a text in so many loses a letter, by its hash with the document's id.
SLIP_EVERY = 97
# Runs of letters in Latin-1, where A-Z are lowered already.
RUNS = re.compile(rb"[a-z\xc0-\xff]+")


def utf8(word: bytes) -> bytes:
    return word if word.isascii() else word.decode("latin-1").encode()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of whole texts with their counts; a word may be counted in several parts."""

    def out(counts: Counter) -> pa.RecordBatch:
        kept = [w for w in counts if len(w) >= LEAST_LETTERS and counts[w]]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in kept], pa.string()), pa.array([counts[w] for w in kept], pa.int64())], names=["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            # Letters beyond Latin-1 become question marks, which part words as they do.
            words = RUNS.findall((text.as_py() or "").encode("latin-1", "replace").lower())
            counts.update(words)
            start = crc32(f"{'' if doc is None else doc}:".encode())
            slips = {w: h for w in set(words) if not (h := crc32(utf8(w), start)) % SLIP_EVERY}
            if slips:
                for word, n in Counter(filter(slips.__contains__, words)).items():
                    at = slips[word] % len(word)
                    counts[word] -= n
                    counts[word[:at] + word[at + 1 :]] += n
            if len(counts) > COUNTED_WORDS:
                yield out(counts)
                counts.clear()
    yield out(counts)


def code_points(words: list[str], width: int) -> np.ndarray:
    """One row per word and one column per place, padded with zeros."""
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def common_starts(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Number of places, from the first on, in which each row of one matrix equals each row of the other."""
    same = np.ones((len(one), len(two)), bool)
    total = np.zeros(same.shape, np.uint16)
    for a, b in zip(one.T, two.T, strict=True):
        same &= a[:, None] == b
        total += same
    return total


def single_edits(one: list[str], two: list[str], shorter: int, half: int, from_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of two blocks that one edit parts, the shorter of them having ``shorter`` letters.

    Of buckets of last halves, pairs that agree in the first half too are left to the other bucket.
    """
    width = shorter + 1
    sizes = [np.array(list(map(len, words))) for words in (one, two)]
    longer = np.maximum(sizes[0][:, None], sizes[1])
    least = np.minimum(sizes[0][:, None], sizes[1])
    # Padding equals padding: where both words have ended, nothing is counted.
    prefix = np.minimum(common_starts(*(code_points(words, width) for words in (one, two))), least)
    suffix = np.minimum(common_starts(*(code_points([w[::-1] for w in words], width) for words in (one, two))), least)
    near = (prefix + suffix >= longer - 1) & (least == shorter) & (prefix < longer)
    if not from_start:
        near &= prefix < half
    return np.nonzero(near)


UNIT = ["shorter", "from_start", "half", "i", "j"]


def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of both blocks of each unit: ``word``, ``near``, ``near_n``, each pair in both directions."""
    for (shorter, from_start, _, i, j), rows in units_of(batches, UNIT):
        words, counts = np.array(rows.column("word").to_pylist(), object), rows.column("n").to_numpy()
        first = rows.column("block").to_numpy() == i
        one = np.flatnonzero(first)
        two = one if i == j else np.flatnonzero(~first)
        if not len(one) or not len(two):
            continue
        a, b = single_edits(list(words[one]), list(words[two]), shorter, shorter // 2, from_start)
        if i == j:  # both orders of a pair are there
            a, b = a[a < b], b[a < b]
        a, b = one[a], two[b]
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        yield pa.RecordBatch.from_arrays([pa.array(words[a], pa.string()), pa.array(words[b], pa.string()), pa.array(counts[b])], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``) that are one edit apart, in both directions."""
    size = F.length("word")
    lengths = words.withColumn("shorter", F.explode(F.array(size, size - 1))).where(f"shorter >= {LEAST_LETTERS}").withColumn("from_start", F.explode(F.array(F.lit(True), F.lit(False))))
    first = F.floor(F.col("shorter") / 2).cast("int")
    half = F.when(F.col("from_start"), F.substring("word", F.lit(1), first)).otherwise(F.expr("right(word, shorter - cast(floor(shorter / 2) AS int))"))
    placed = lengths.select("word", "n", "shorter", "from_start", half.alias("half"))
    bucket = UNIT[:3]
    sizes = placed.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
    blocks = placed.join(sizes.select(*bucket, F.ceil(F.col("members") / BLOCK_WORDS).cast("int").alias("blocks")), bucket)
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    units = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = units.select(*bucket, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "word", "n")
    dealt = units.repartition(*UNIT).sortWithinPartitions(*UNIT)
    return dealt.mapInArrow(compare_blocks, "word string, near string, near_n long")


def last_forms(forms: DataFrame, run: RunFolder) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms from each word that has one.

    Each step doubles the part of the chain that is covered. Forms grow more
    frequent along a chain, so no chain is long or closed.
    """
    now = run.save(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots-0")
    step = 0
    while not now.where("moved").isEmpty():
        step += 1
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = now.join(onward, "root", "left")
        now = run.save(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{step}")
    return now.select("word", "root")


def group_variants(docs: DataFrame, run: RunFolder) -> DataFrame:
    """Frequent words of all texts with their near words and forms.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of the letters A-Z and those from À to ÿ, A-Z in lower case. A
    null or empty text has none. Repeated rows count again; a missing id
    counts as an empty one.

    Returns ``word``, ``n``, ``n_near`` (words one edit apart), ``form`` (the
    most frequent of them, of equal ones the first, if at least twice as
    frequent as the word, else null), ``form_n`` and ``root`` (where the forms
    lead to in the end; the word itself if it has none).
    """
    counted = docs.select("doc_id", "text").mapInArrow(count_words, "word string, n long")
    words = run.save(counted.groupBy("word").agg(F.sum("n").alias("n")).where(f"n >= {LEAST_COUNT}"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    joined = words.join(best, "word", "left")
    formed = -F.col("best.n") >= FORM_FACTOR * F.col("n")
    found = joined.select(
        "word",
        F.when(formed, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, -F.col("best.n")).alias("form_n"),
    )
    found = run.save(found, "found")
    roots = last_forms(found.where("form is not null"), run)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(read_table(spark, folder, "documents"), RunFolder(spark, "variants"))
