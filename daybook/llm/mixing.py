"""Mix documents so that the token totals of domains meet target weights.

A document need not belong to one domain: a classifier fitted on a labelled
table gives each text a probability for every domain. Each document gets a
nonnegative rate, by which it is repeated (or left out); least squares over
the rates brings the expected tokens per domain, rate x tokens x probability
summed over all documents, to the targets.

The rates start at 1 and follow the projected gradient. A rate depends only
on the document's probabilities and on the few numbers that each step sums
over the corpus, so no rates are stored: any task can work them out again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.linear import fit_logistic, sigmoid
from daybook.llm.shingles import word_hashes
from daybook.llm.work import RunFolder, blocks_of, text_bytes
from daybook.sources.tables import read_table

# Words are hashed to so many bits; the classifier looks at the words that tell domains apart best.
BITS = 20
FEATURES = 1024
# Labelled documents that the classifier is fitted on, at most.
SAMPLE = 5000
STEPS = 30
CLOSE = 1e-4  # the steps end when no domain is off by more than this share of all tokens
# Documents that belong to the anchor domain with this probability have a rate this near to a whole number taken as
# that number, so that small doubts of the classifier drop none of them.
CLEAR = 0.9
WHOLE_WITHIN = 0.2

# Shares of the mix by domain; clean documents keep their number, and toxic ones are thinned to their share.
CLEAN_MIX = {"clean": 0.99, "toxic": 0.01}
ANCHOR = "clean"


@dataclass(frozen=True)
class DomainModel:
    domains: list[str]
    words: np.ndarray  # sorted hashes of the words it looks at
    weights: np.ndarray

    def shares(self, words: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Probability of each domain for texts whose hashed words lie between ``borders``."""
        p = sigmoid(presence(self.words, words, borders) @ self.weights[:-1] + self.weights[-1])
        return p / p.sum(axis=1, keepdims=True)


def hashed_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, borders = word_hashes(data, at)
    return (words >> np.uint64(64 - BITS)).astype(np.int32), borders


def presence(chosen: np.ndarray, words: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Which of the chosen words each text has: a row of 0 and 1 per text."""
    found = np.zeros((len(borders) - 1, len(chosen)), np.float32)
    if len(chosen):
        place = np.minimum(np.searchsorted(chosen, words), len(chosen) - 1)
        known = chosen[place] == words
        found[np.repeat(np.arange(len(borders) - 1), np.diff(borders))[known], place[known]] = 1
    return found


def telling_words(words: np.ndarray, borders: np.ndarray, member: np.ndarray) -> np.ndarray:
    """The words whose document frequency differs most between a domain (a column of ``member``) and the rest."""
    n = len(borders) - 1
    doc = np.repeat(np.arange(n), np.diff(borders))
    both = np.unique(doc.astype(np.int64) << BITS | words)
    doc, word = both >> BITS, both & (2**BITS - 1)
    total = np.bincount(word, minlength=2**BITS)
    score = np.zeros(2**BITS)
    for inside in member.T:
        a, b = max(inside.sum(), 1), max(n - inside.sum(), 1)
        own = np.bincount(word[inside[doc]], minlength=2**BITS)
        spread = (total / n) * (1 - total / n) * (1 / a + 1 / b)
        score = np.maximum(score, np.abs(own / a - (total - own) / b) / np.sqrt(np.maximum(spread, 1e-12)))
    best = np.argsort(-score, kind="stable")[:FEATURES]
    return np.sort(best[total[best] >= 3]).astype(np.int32)


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DomainModel:
    """Fit the classifier on documents that ``labelled`` (``doc_id``, ``domain``) puts in one of ``domains``.

    Of more than SAMPLE labels, those with the smallest hashes are used.
    Labels of fewer than two domains tell nothing apart: the model then looks
    at no words, and every domain is equally probable.
    """
    known = labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            for lo, hi in blocks_of(at, 1 << 20):
                words, borders = hashed_words(data, at[lo : hi + 1])
                rows = [np.unique(words[a:b]).tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("domain").slice(lo, hi - lo), pa.array(rows, pa.binary())], names=["domain", "words"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "domain").limit(2 * SAMPLE)
    table = rows.mapInArrow(features, "domain string, words binary").toArrow()
    if len(table.column("domain").unique()) < 2:
        return DomainModel(domains, np.zeros(0, np.int32), np.zeros((1, len(domains)), np.float32))
    lists = table.column("words").to_pylist()
    words = np.frombuffer(b"".join(lists), np.int32)
    borders = np.cumsum([0, *(len(x) // 4 for x in lists)])
    member = np.array(table.column("domain").to_pylist())[:, None] == np.array(domains)
    chosen = telling_words(words, borders, member)
    return DomainModel(domains, chosen, fit_logistic(presence(chosen, words, borders), member))


def memberships(model: DomainModel):
    """A column function from text to its number of words and the probability of each domain."""
    kind = pa.struct([("tokens", pa.int64()), ("shares", pa.list_(pa.float64()))])

    def apply(text: pa.Array) -> pa.Array:
        data, at = text_bytes(text)
        tokens, shares = [], []
        for lo, hi in blocks_of(at, 1 << 20):
            words, borders = hashed_words(data, at[lo : hi + 1])
            tokens.extend(np.diff(borders).tolist())
            shares.extend(model.shares(words, borders).astype(np.float64).tolist())
        return pa.array([{"tokens": t, "shares": s} for t, s in zip(tokens, shares, strict=True)], kind)

    return F.arrow_udf(apply, "struct<tokens: long, shares: array<double>>")


def rate_of(shares: str, steps: list[list[float]]) -> Column:
    """A document's rate after the given steps: each moves it along its probabilities, never below 0."""
    moves = F.array(*[F.array(*map(F.lit, s)) for s in steps]) if steps else F.array().cast("array<array<double>>")

    def move(rate: Column, slope: Column) -> Column:
        change = F.aggregate(F.zip_with(shares, slope, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(rate - change, F.lit(0.0))

    return F.aggregate(moves, F.lit(1.0), move)


def fit_rates(members: DataFrame, weights: list[float], anchor: int) -> list[list[float]]:
    """Steps of the projected gradient after which the expected totals meet the target weights.

    ``members`` has ``tokens`` and ``shares`` per document. The size of the
    mix is such that the anchor domain keeps its tokens. Distances between
    totals are measured in units in which the domains don't overlap, so that
    small domains converge as fast as large ones.
    """
    n = len(weights)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    part = [F.get("shares", i) for i in range(n)]
    first = members.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * part[i] * part[j]) for i, j in pairs]).first()
    total = float(first[0] or 0)
    if not total:
        return []
    overlap = np.zeros((n, n))
    for (i, j), v in zip(pairs, first[1:], strict=True):
        overlap[i, j] = overlap[j, i] = v / total
    inverse = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    now = overlap.sum(axis=1)  # shares sum to 1
    target = now[anchor] * np.array(weights) / weights[anchor]
    steps: list[list[float]] = []
    while len(steps) < STEPS and np.abs(now - target).max() > CLOSE:
        steps.append((inverse @ (now - target)).tolist())
        rated = members.withColumn("rated", F.col("tokens") * rate_of("shares", steps))
        sums = rated.agg(*[F.sum(F.col("rated") * p) for p in part]).first()
        now = np.array(sums, dtype=float) / total
    return steps


def mix(docs: DataFrame, labelled: DataFrame, run: RunFolder, targets: dict[str, float] = CLEAN_MIX, anchor: str = ANCHOR) -> DataFrame:
    """How often each document enters the mix: ``doc_id``, ``tokens``, ``shares``, ``rate``, ``copies``.

    ``copies`` is the rate rounded up or down by a hash of the text and its
    id, so that totals are met on average and a rerun decides alike. Only clear
    members of the anchor domain are rounded to the nearest number. A null
    or empty text has no tokens and is judged by the classifier's prior.
    If the labels of ``docs`` don't tell domains apart, no rate can bring the
    totals closer to the targets, and every document enters once.
    Repeated rows stay repeated. Other columns of ``docs`` are ignored.
    """
    model = fit_domains(docs, labelled, list(targets))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("hash"), memberships(model)("text").alias("member"))
    members = run.save(rows.select("doc_id", "hash", "member.*"), "members")
    steps = fit_rates(members, list(targets.values()), list(targets).index(anchor)) if len(model.words) else []
    rated = members.withColumn("rate", rate_of("shares", steps))
    whole = (F.get("shares", list(targets).index(anchor)) >= CLEAR) & (F.abs(F.col("rate") - F.round("rate")) <= WHOLE_WITHIN)
    chance = F.pmod("hash", F.lit(1_000_003)) / 1_000_003
    copies = F.when(whole & (F.col("rate") >= 0.5), F.round("rate")).otherwise(F.floor(F.col("rate") + chance))
    return rated.select("doc_id", "hash", "tokens", "shares", "rate", copies.cast("int").alias("copies"))


def toxic_labels(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: toxic or clean."""
    return labels.where("toxic is not null").select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("clean").alias("domain"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of all documents for a mix with one percent of toxic tokens."""
    labelled = toxic_labels(read_table(spark, folder, "labels"))
    return mix(read_table(spark, folder, "documents"), labelled, RunFolder(spark, "mixing")).drop("hash")
