"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier per bit looks at letter
n-grams and says on which side the text's language stands. Decoding compares
the classifiers' margins with each codeword, weighting bits by how reliable
they were on the sample; a few wrong bits still lead to the nearest codeword.
Texts whose two nearest codewords are about as near are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.linear import fit_logistic
from daybook.llm.work import blocks_of, text_bytes
from daybook.sources.tables import read_table

UNKNOWN = "und"
FEATURES = 2048
GRAMS = (1, 2, 3, 4)
# Documents per language that the classifiers are fitted on, about; never more than twice as many in all.
SAMPLE = 1500
HELD_OUT = 5
# Two languages whose scores differ by less are hard to tell apart.
AMBIGUOUS = 0.2


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # a row of +1 and -1 per language
    weights: np.ndarray
    reliance: np.ndarray  # per bit


def codewords(n: int) -> np.ndarray:
    """All distinct splits of up to 5 languages in two; for more, the farthest apart of some random codes."""
    if n < 2:
        return np.zeros((n, 0), int)
    if n <= 5:
        bits = np.array([[(k >> i) & 1 for k in range(1, 2 ** max(n - 1, 0))] for i in range(n)]).reshape(n, -1)
        return 2 * bits - 1
    rng = np.random.default_rng(n)
    tries = [rng.choice([-1, 1], (n, 10 * int(np.ceil(np.log2(n))))) for _ in range(200)]
    return min(tries, key=lambda c: (c @ c.T - np.eye(n) * c.shape[1]).max())


def letter_features(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashed frequencies of byte n-grams of each text: letters lower-cased, everything else one space."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    start = int(at[0])
    codes = table[data[start : at[-1]]]
    doc = np.repeat(np.arange(len(at) - 1, dtype=np.int64), np.diff(at))
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32  # one space after a word
    codes, doc = codes[keep], doc[keep]
    counts = np.zeros((len(at) - 1) * FEATURES)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        size = max(len(codes) - n + 1, 0)
        gram = gram[:size] * np.uint32(0x01000193) + codes[n - 1 :][:size]
        if n in GRAMS:
            own = doc[:size] == doc[n - 1 :][:size]
            bucket = ((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(21)
            counts += np.bincount((doc[:size] * FEATURES + bucket)[own], minlength=len(counts))
    counts = counts.reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        for lo, hi in blocks_of(at, 1 << 20):
            rows = [r.tobytes() for r in letter_features(data, at[lo : hi + 1])]
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(lo, hi - lo), pa.array(rows, pa.binary())], names=["lang", "features"])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit the classifiers on a sample of ``doc_id``, ``text``, ``lang``; rows without a language or text are left out."""
    usable = labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(sizes)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((FEATURES + 1, 0), np.float32), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, SAMPLE / n))]), F.col("lang"))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * SAMPLE * len(languages))
    rows = sample.select("text", "lang").mapInArrow(_features, "lang string, features binary").toArrow()
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    y = codes[[languages.index(v) for v in rows.column("lang").to_pylist()]] > 0
    weights = fit_logistic(x * FEATURES**0.5, y)
    right = (((x * FEATURES**0.5) @ weights[:-1] + weights[-1] > 0) == y).mean(axis=0)
    return LanguageModel(languages, codes, weights, np.maximum(2 * right - 1, 0.01))


def decode(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Share of each language, from the weighted logistic loss between the margins and its codeword."""
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None, :, :]) @ model.reliance
    share = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return share / share.sum(axis=1, keepdims=True)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``ambiguous``.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if the model knows no language. Only the text is looked at.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            column = batch.column("text")
            data, at = text_bytes(column)
            for lo, hi in blocks_of(at, 1 << 20):
                x = letter_features(data, at[lo : hi + 1]) * FEATURES**0.5
                if model.languages:
                    shares = np.hstack([decode(model, x @ model.weights[:-1] + model.weights[-1]), np.zeros((hi - lo, 1))])
                else:
                    shares = np.zeros((hi - lo, 1))
                best = shares[:, :-1].argmax(axis=1) if model.languages else np.zeros(hi - lo, int)
                for k in range(lo, hi):
                    if not any(map(str.isalpha, column[k].as_py() or "")):
                        best[k - lo] = len(model.languages)
                score = shares[np.arange(hi - lo), best]
                second = np.sort(shares, axis=1)[:, -2] if shares.shape[1] > 1 else np.zeros(hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(names[best], pa.string()), pa.array(score), pa.array(score - second < AMBIGUOUS)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents with a model that has not seen the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0, F.lit(False))
    found = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
