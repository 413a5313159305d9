"""Which listed id a misspelt one most likely means, by edit distance, without comparing all pairs.

Two ids are only compared if they share a key. Short ids give all texts left
after dropping up to ``limit`` characters: ids within that distance share one.
A long id would give too many, so it is cut into ``limit`` + 1 pieces instead, of
which one must reappear unchanged, at most ``limit`` places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 24  # characters of a listed id up to which characters are dropped


def _one_less(text: Column) -> Column:
    """The texts left after dropping one character."""
    return F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)),
    )


def _shortened(text: Column, limit: int) -> Column:
    texts = every = F.array(text)
    for _ in range(limit):
        texts = F.array_distinct(F.flatten(F.transform(texts, _one_less)))
        every = F.concat(every, texts)
    return F.transform(every, lambda t: F.xxhash64(t))


def _pieces(text: Column, limit: int, off: range) -> Column:
    """Hashes of the pieces that a listed id of about this length would have, looked for up to ``off`` places away."""
    keys = []
    for size in (F.length(text) + d for d in off):
        cuts = [F.floor(size * n / (limit + 1)).cast("int") for n in range(limit + 2)]
        for n, (start, end) in enumerate(zip(cuts, cuts[1:])):
            found = [F.xxhash64(size, F.lit(n), F.substr(text, start + shift + 1, end - start)) for shift in off]
            keys += [F.when(size > SHORT, key) for key in found]
    return F.array_compact(F.array(*keys))


def _keys(text: Column, limit: int, listed: bool) -> Column:
    off = range(1) if listed else range(-limit, limit + 1)
    short = F.when(F.length(text) <= SHORT + off[-1], _shortened(text, limit)).otherwise(F.array().cast("array<bigint>"))
    return F.explode(F.array_distinct(F.concat(short, _pieces(text, limit, off))))


def nearest_ids(ids: DataFrame, listed: DataFrame, limit: int = 2) -> DataFrame:
    """Per ``product_id`` of ``ids``: the least edit distance to a listed one, how many are that near, and which, if only one is.

    Other columns of ``ids`` stay. Ids with no listed id within ``limit`` edits,
    and NULL, get no distance and a count of 0. Case and white space count.
    """
    known = listed.where("product_id is not null").select(F.col("product_id").alias("_listed")).distinct()
    wrong = ids.select(F.col("product_id").alias("_id")).distinct()
    pairs = wrong.select("_id", _keys(F.col("_id"), limit, listed=False).alias("_key")).join(
        known.select("_listed", _keys(F.col("_listed"), limit, listed=True).alias("_key")), "_key"
    )
    near = pairs.select("_id", "_listed", F.levenshtein("_id", "_listed", limit).alias("distance")).where("distance >= 0").distinct()
    counted = near.groupBy("_id", "distance").agg(F.count("*").alias("n"), F.min("_listed").alias("first"))
    best = counted.groupBy("_id").agg(F.min(F.struct("distance", "n", "first")).alias("best"))
    return ids.join(best, ids["product_id"] == best["_id"], "left").select(
        *ids.columns,
        F.col("best.distance").alias("distance"),
        F.coalesce("best.n", F.lit(0)).cast("bigint").alias("n_nearest"),
        F.when(F.col("best.n") == 1, F.col("best.first")).alias("suggested_id"),
    )
