"""Quality rules: surface counts of a text, and how much its n-grams resemble trusted texts.

Words and word pairs are hashed to a fixed number of buckets. Two
multinomials over the buckets, one from trusted documents and one from the
whole corpus, give each bucket a log-likelihood ratio; a document's score is
the mean ratio of its n-grams, so it doesn't depend on its length. A document
is kept if the score reaches a fixed threshold: the same text is always judged
the same way by the same model.

Everything runs as Spark SQL expressions inside each row. Only the bucket
counts are shuffled, and only the fitted model (one number per bucket) passes
through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

BUCKETS = 16_384
# Trusted documents that the target model is fitted on, at most; the corpus model always counts every document.
TRUSTED_MOST = 20_000
THRESHOLD = -0.1
WINDOW = 8
LEAST_WORDS = 20
SPACE = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def ngram_buckets(hashes: str) -> Column:
    """Buckets of the words and of the pairs of neighbouring words."""
    pair = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int"))
    single = F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    return F.concat(single, pair)


def repeated_words(hashes: str) -> Column:
    """Number of words that lie in an 8-word window found twice or more in the text."""
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda _, i: F.xxhash64(F.slice(hashes, i + 1, WINDOW)),
    )
    return F.transform(F.array(windows), _covered)[0]


def _covered(windows: Column) -> Column:
    """Words covered by the windows that occur more than once; most texts have none and are not sorted."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeated = F.transform(
        F.array(ordered),
        lambda s: F.filter(
            s,
            lambda w, k: (F.get(s, k - 1)["hash"].eqNullSafe(w["hash"])) | (F.get(s, k + 1)["hash"].eqNullSafe(w["hash"])),
        ),
    )[0]
    starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
    total = F.transform(
        F.array(starts),
        lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0),
            lambda a, b: a + b,
        ),
    )[0]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(total)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic; of more than TRUSTED_MOST, those with the smallest hashes."""
    ids = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_MOST)


def fit_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each bucket between trusted documents and the corpus, with add-one smoothing.

    Without trusted documents, or without any n-gram, all ratios are 0.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left"
    )
    hashes = marked.select("trusted", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    grams = hashes.select("trusted", F.explode(ngram_buckets("hashes")).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted").alias("target")).collect()
    corpus, target = sum(r.corpus for r in counts), sum(r.target for r in counts)
    ratios = [0.0] * BUCKETS
    if target:
        base = math.log((corpus + BUCKETS) / (target + BUCKETS))
        ratios = [base] * BUCKETS
        for r in counts:
            ratios[r.bucket] = base + math.log((r.target + 1) / (r.corpus + 1))
    return [round(x, 4) for x in ratios]


def judge(docs: DataFrame, ratios: list[float], carried: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """Counts, score and verdict of every document.

    A null or empty text has no words and fails the base rule. Of ``docs``
    only ``text`` and the ``carried`` column are used, and the latter is
    returned in front; repeated rows stay repeated.
    """
    model = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(carried, text.alias("text"), words_of(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda s: F.btrim(s, F.lit(SPACE)) != "")
    counted = parts.select(
        carried,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    total = F.aggregate(ngram_buckets("hashes"), F.lit(0.0), lambda a, b: a + F.get(model, b))
    scored = counted.select(
        carried,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        repeated_words("hashes").cast("long").alias("n_repeat_words"),
        F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))).alias("score"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))
    # Without this step, a caller's filter would move below the word arrays and work them out anew for every word.
    return judged.select(F.explode(F.array(F.struct(*judged.columns))).alias("all")).select("all.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by their resemblance to the labelled good ones."""
    docs = read_table(spark, folder, "documents")
    return judge(docs, fit_ratios(docs, trusted_ids(read_table(spark, folder, "labels"))))
