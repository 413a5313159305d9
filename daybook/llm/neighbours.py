"""Nearest neighbours by counting collisions on single projections.

Every vector is projected on many random directions, and each direction has a
sorted array of its own. A query opens a window around its own place in every
array. The windows grow with the search radius, which takes the place of hash
tables for each radius. A vector near the query lies in most of the windows:
only vectors found in enough of them have their distance computed.

The search stops at a radius that holds as many verified neighbours as are
wanted. No radius needs to go beyond the distance that this many vectors of a
small sample keep, so blocks of vectors far from a query cost little and return
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.work import RunFolder
from daybook.sources.tables import read_table

PROJECTIONS = 64
# Half of a window's width, in radii. A vector at the radius then lies in 68% of the windows on average.
HALF_WINDOW = 1.0
# Share of vectors at the very radius that may lie in too few windows to be verified; nearer ones hardly ever do.
MISSED = 0.02
# Radii tried, as shares of the largest one that can be needed.
RADII = (0.5, 0.71, 0.85, 1.0)
# Vectors that give the largest radius needed; every vector is indexed.
SAMPLE = 4096
# Numbers in the vectors of one index, and in those of the queries sent to the executors at once.
INDEX_NUMBERS = 1 << 21
QUERY_NUMBERS = 1 << 22
NEAREST = 10
EVERY = 100


def usable_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch's rows, without those that can't be searched."""
    ids, column = batch.column(0), batch.column(1)
    rows = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False) & (column.value_lengths().fill_null(-1).to_numpy() == size))
    column = column.take(pa.array(rows))
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
    good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
    return ids.take(pa.array(rows)).to_numpy()[good], vectors[good]


def random_directions(size: int) -> np.ndarray:
    """Directions as columns; those of one basis are orthogonal, so that their windows err less often together."""
    rng = np.random.default_rng(size)
    bases = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
    return np.hstack(bases)[:, :PROJECTIONS] * size**0.5


def least_collisions(directions: np.ndarray) -> int:
    """Windows that a vector must lie in to be verified, from a trial with random vectors at the radius."""
    trial = np.random.default_rng(1).standard_normal((4096, len(directions)))
    trial /= np.linalg.norm(trial, axis=1)[:, None]
    return int(np.quantile((np.abs(trial @ directions) <= HALF_WINDOW).sum(axis=1), MISSED))


def nearest(ids: np.ndarray, distances: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest vectors in order, ties by id; of several with one id, the nearest."""
    order = np.lexsort((ids, distances))
    first = np.sort(np.unique(ids[order], return_index=True)[1])[:wanted]
    return ids[order][first], distances[order][first]


class SortedProjections:
    """An index of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.directions = random_directions(vectors.shape[1])
        self.least = least_collisions(self.directions)
        places = (vectors.astype(np.float64) @ self.directions).T
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)

    def windows(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """First and last place of each query's window, by radius and direction."""
        centres = queries @ self.directions
        # Equal vectors may differ in the last digits of their projections.
        half = (HALF_WINDOW * radii + 1e-9 * np.linalg.norm(queries, axis=1)[:, None])[:, :, None]
        low, high = centres[:, None, :] - half, centres[:, None, :] + half
        out = np.empty((2, *low.shape), np.int64)
        for k, line in enumerate(self.places):
            out[0, :, :, k] = np.searchsorted(line, low[:, :, k], side="left")
            out[1, :, :, k] = np.searchsorted(line, high[:, :, k], side="right")
        return out

    def search(self, query_id: int, query: np.ndarray, radii: np.ndarray, windows: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors within the last radius."""
        counts = np.zeros(len(self.ids), np.int64)
        waiting = self.ids != query_id
        ids, distances = self.ids[:0], np.zeros(0)
        low = high = None
        for radius, (now_low, now_high) in zip(radii, windows.transpose(1, 0, 2), strict=True):
            if low is None:
                grown = [line[a:b] for line, a, b in zip(self.order, now_low, now_high, strict=True)]
            else:
                grown = [line[a:b] for line, a, b in zip(self.order, now_low, low, strict=True)]
                grown += [line[a:b] for line, a, b in zip(self.order, high, now_high, strict=True)]
            low, high = now_low, now_high
            counts += np.bincount(np.concatenate(grown), minlength=len(counts))
            found = np.flatnonzero(waiting & (counts >= self.least))
            if len(found):
                waiting[found] = False
                apart = np.sqrt(((self.vectors[found].astype(np.float64) - query) ** 2).sum(axis=1))
                close = apart <= radii[-1]
                ids, distances = nearest(np.concatenate([ids, self.ids[found][close]]), np.concatenate([distances, apart[close]]), wanted)
            if len(ids) == wanted and distances[-1] <= radius:
                break
        return ids, distances


def indexes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[SortedProjections]:
    """Indexes over all rows of a partition, each of bounded size."""
    most, parts, held = max(1, INDEX_NUMBERS // size), [], 0
    for batch in batches:
        for lo in range(0, len(batch), most):
            parts.append(usable_vectors(batch.slice(lo, most), size))
            held += len(parts[-1][0])
            if held >= most:
                yield SortedProjections(*map(np.concatenate, zip(*parts, strict=True)))
                parts, held = [], 0
    if held:
        yield SortedProjections(*map(np.concatenate, zip(*parts, strict=True)))


def largest_radii(queries: DataFrame, sample: tuple[np.ndarray, np.ndarray], size: int, wanted: int) -> DataFrame:
    """``query_id``, ``vector`` and ``radius``: a distance within which the wanted number of other vectors lies."""
    shared = queries.sparkSession.sparkContext.broadcast(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shared.value
        lengths = (vectors**2).sum(axis=1)
        for batch in batches:
            own, rows = usable_vectors(batch, size)
            rows = rows.astype(np.float64)
            radii = np.full(len(own), np.inf)
            for k in range(0, len(own), 256):
                part = rows[k : k + 256]
                both = (part**2).sum(axis=1)[:, None] + lengths
                squares = np.where(own[k : k + 256, None] == ids, np.inf, np.maximum(both - 2 * part @ vectors.T, 0) + 1e-12 * both)
                if len(ids) >= wanted:
                    radii[k : k + 256] = np.sqrt(np.partition(squares, wanted - 1, axis=1)[:, wanted - 1])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * size, pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), lists, pa.array(radii)], names=["query_id", "vector", "radius"])

    return queries.mapInArrow(measure, "query_id long, vector array<double>, radius double")


def search_block(vectors: DataFrame, queries: pa.Table, size: int, wanted: int) -> DataFrame:
    """Neighbours of some queries in every block of vectors: ``query_id``, ``vec_id``, ``score``."""
    points = queries.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
    shared = vectors.sparkSession.sparkContext.broadcast((queries.column("query_id").to_numpy(), points, queries.column("radius").to_numpy()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points, largest = shared.value
        # Without a largest radius every vector is compared.
        radii = np.outer(largest, RADII)
        for index in indexes(batches, size):
            for lo in range(0, len(ids), 512):
                windows = index.windows(points[lo : lo + 512], radii[lo : lo + 512])
                found = [index.search(ids[k], points[k], radii[k], windows[:, k - lo], wanted) for k in range(lo, min(lo + 512, len(ids)))]
                owners = np.repeat(ids[lo : lo + 512], [len(f[0]) for f in found])
                near, scores = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(near, pa.int64()), pa.array(scores)], names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, run: RunFolder, wanted: int = NEAREST) -> DataFrame:
    """The nearest vectors of each query by Euclidean distance: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Rows without an id, and vectors that are null, zero, hold a null or
    non-finite number or have another size than most, take no part. A vector
    is no neighbour of its own id. Repeated rows count once; of different
    vectors with one id, the nearest counts. Ties go to the smaller id. With
    fewer vectors than wanted, all are returned.
    """
    vectors, queries = (t.select(F.col("vec_id").cast("long"), "embedding") for t in (vectors, queries))
    sizes = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = most["size"]
    # About SAMPLE rows, chosen by the hashes of their ids.
    drawn = vectors.where((F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, SAMPLE / most["count"]) * (1 << 30))))).limit(2 * SAMPLE)
    parts = [usable_vectors(b, size) for b in drawn.toArrow().to_batches()] or [(np.zeros(0, np.int64), np.zeros((0, size)))]
    ids, rows = map(np.concatenate, zip(*parts, strict=True))
    ids, first = np.unique(ids, return_index=True)
    asked = run.save(largest_radii(queries, (ids, rows[first].astype(np.float64)), size, wanted), "queries")

    # The queries go to the vectors in blocks of bounded size; the vectors stay where they are read.
    blocks = -(-asked.count() * size // QUERY_NUMBERS)
    found = []
    for k in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == k).toArrow()
        found.append(run.save(search_block(vectors, block, size, wanted), f"found/{k}"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    best = every.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours, among all embeddings, of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % EVERY == 0), RunFolder(spark, "neighbours"))
