"""Near duplicates by b-bit MinHash, with every link confirmed on the full shingle sets.

Of each of 128 minima the low 16 bits are kept, four to a 64-bit word. A word
is a band: documents that share one are candidates. At a similarity of 0.75,
two documents share none of the 32 bands once in 200,000 cases.

Large groups of near copies would give pairs without end, so not all pairs
of a bucket are formed:

1. Equal shingle sets become one representative.
2. Each bucket links its members to one centre, the member that shares most
   buckets with others. Counting equal lanes estimates the similarity;
   candidates near or above the threshold are confirmed on their sets.
3. Buckets whose members still lie in several components are compared in
   blocks of bounded size, each pair once and only across components, so that
   no link between different texts is lost. Signatures are compared first;
   shingle sets are sent only for members with a likely partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.shingles import mix, shingle_sets
from daybook.llm.work import RunFolder, text_bytes, units_of
from daybook.sources.tables import read_table

BANDS, ROWS, BITS = 32, 4, 16
LANES = BANDS * ROWS
PERCENT = 75  # least similarity of a link
# Candidates estimated lower than this are dropped: 4.5 standard errors below the threshold.
LEAST_ESTIMATE = PERCENT / 100 - 4.5 * (0.75 * 0.25 / LANES) ** 0.5
# Shingles that one block of a bucket holds, about.
BLOCK_SHINGLES = 1_000_000


def minhash_words(shingles: np.ndarray) -> np.ndarray:
    """The packed low bits of the minima of a shingle set under LANES hash functions."""
    rng = np.random.default_rng(128)
    factor = rng.integers(1, 2**32, (LANES, 1), dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 2**32, (LANES, 1), dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(LANES, 2**32 - 1, np.uint32)
    for lo in range(0, len(short), 4096):
        np.minimum(least, (short[lo : lo + 4096] * factor + shift).min(axis=1), out=least)
    return least.astype(np.uint16).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, one, two, words = [], [], [], []
        for s in shingle_sets(*text_bytes(batch.column("text"))):
            sizes.append(len(s))
            one.append(mix(s).sum(dtype=np.uint64).astype(np.int64))
            two.append(mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).astype(np.int64))
            words.append(minhash_words(s) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("hash"), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(words, pa.list_(pa.int64()))],
            names=["doc_id", "hash", "n_shingles", "set_a", "set_b", "words"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(*text_bytes(batch.column("text")))]
        yield pa.RecordBatch.from_arrays([batch.column("rep"), pa.array(sets, pa.list_(pa.int64()))], names=["rep", "shingles"])


def estimate(one: str, two: str) -> Column:
    """Similarity from two packed signatures: the share of equal lanes, less what equal low bits give by chance."""

    def unequal(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        for step in (8, 4, 2, 1):  # gathers each lane's 16 bits in its lowest one
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
        return F.bit_count(x.bitwiseAND(F.lit(0x0001000100010001)))

    share = 1 - F.aggregate(F.zip_with(one, two, unequal), F.lit(0), lambda s, n: s + n) / LANES
    return (share - 2.0**-BITS) / (1 - 2.0**-BITS)


def _likely(band: int, own: tuple[int, np.ndarray, int], labels: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which members of other components may be linked with a member (label, signature, size), judged by signatures."""
    label, signature, size = own
    may = labels != label
    # A pair is compared in the first band that it shares.
    may &= ~(words[:, :band] == signature[:band]).any(axis=1)
    may &= 100 * np.minimum(sizes, size) >= PERCENT * np.maximum(sizes, size)
    at = np.flatnonzero(may)
    return at[(words[at].view(np.uint16) == signature.view(np.uint16)).mean(axis=1) >= LEAST_ESTIMATE]


def _compare(band: int, left: list[tuple], right: list[tuple]) -> Iterator[tuple[int, int]]:
    """Confirmed links between the components of two blocks (or within one block, given twice)."""
    if not left or not right:  # all members of a bucket fell into other blocks
        return
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while x in parent:
            x = parent[x]
        return x

    words = np.array([r[1] for r in right])
    sizes, labels = np.array([len(r[2]) for r in right]), np.array([r[0] for r in right])
    for k, (label, own, shingles) in enumerate(left):
        at = _likely(band, (label, own, len(shingles)), labels, words, sizes)
        if left is right:
            at = at[at > k]
        if not len(at):
            continue
        # Sets are sorted, so one search finds the common shingles of all candidates.
        other = np.concatenate([right[i][2] for i in at])
        found = shingles[np.minimum(np.searchsorted(shingles, other), len(shingles) - 1)] == other
        common = np.add.reduceat(found, np.cumsum(sizes[at]) - sizes[at], dtype=np.int64)
        for i in at[100 * common >= PERCENT * (len(shingles) + sizes[at] - common)]:
            a, b = root(label), root(int(labels[i]))
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield max(a, b), min(a, b)


UNIT = ["band", "word", "i", "j"]
PLACE = "band int, word long, i int, j int, block int, label long, rep long"


def _likely_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each unit that may have a link there, by their signatures; only they need their shingle sets."""
    for (band, _, i, j), rows in units_of(batches, UNIT):
        words = rows.column("words").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        labels, sizes, block = (rows.column(c).to_numpy() for c in ("label", "n_shingles", "block"))
        one = np.flatnonzero(block == i)
        two = one if i == j else np.flatnonzero(block != i)
        found = np.zeros(len(labels), bool)
        for k in one:
            at = two[_likely(band, (labels[k], words[k], sizes[k]), labels[two], words[two], sizes[two])]
            found[at] = True
            found[k] |= len(at) > 0
        yield from rows.filter(pa.array(found)).select([c.split()[0] for c in PLACE.split(", ")]).to_batches()


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by unit (a pair of blocks of one bucket); a unit's rows may span batches."""

    def out(unit: tuple | None, sides: tuple[list, list]) -> pa.RecordBatch:
        links = list(_compare(unit[0], sides[0], sides[1] if unit[2] != unit[3] else sides[0])) if unit else []
        return pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    unit, sides = None, ([], [])
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("band", "word", "i", "j", "block", "label")), strict=True))
        for k, (*now, block, label) in enumerate(keys):
            if tuple(now) != unit:
                yield out(unit, sides)
                unit, sides = tuple(now), ([], [])
            words = batch.column("words")[k].values.to_numpy()
            shingles = np.sort(batch.column("shingles")[k].values.to_numpy())
            sides[block != now[2]].append((label, words, shingles))
    yield out(unit, sides)


def row_hash() -> Column:
    """What tells rows apart that share an id but not the text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicates(docs: DataFrame, run: RunFolder) -> DataFrame:
    """Components of documents that are linked by a Jaccard similarity of 0.75 or more of their shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text
    without words, or a null one, is linked with nothing. Repeated rows stay
    repeated. A row without ``doc_id`` gets the component of an equal text, if
    any, and is kept only if there is none. Different texts may share a
    ``doc_id``: each is compared on its own.

    Returns per row ``doc_id``, ``hash`` (see ``row_hash``), ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the component) and ``kept``
    (whether it is that document, and of several texts with its id the one).
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", row_hash().alias("hash"))
    sketches = run.save(
        texts.mapInArrow(_sketch, "doc_id long, hash long, n_shingles long, set_a long, set_b long, words array<long>"), "sketches"
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = named.groupBy(*same_set).agg(F.min(F.struct("doc_id", "hash", "words")).alias("first")).select(*same_set, "first.*")
    # Numbered in the order of ids, so that the smallest number of a component has its smallest id.
    reps = run.save(firsts.sort("doc_id", "hash").withColumn("rep", F.monotonically_increasing_id()), "representatives")

    bands = reps.select("rep", "n_shingles", F.posexplode("words").alias("band", "word"))
    buckets = bands.groupBy("band", "word").agg(F.count("*").alias("members")).where("members > 1")
    members = run.save(bands.join(buckets, ["band", "word"]), "members")
    shared = members.groupBy("rep").agg(F.sum("members").alias("shared"))
    centres = members.join(shared, "rep").groupBy("band", "word").agg(F.max(F.struct("shared", (-F.col("rep")).alias("rep"))).alias("top"))
    stars = members.join(centres.select("band", "word", (-F.col("top.rep")).alias("centre")), ["band", "word"])
    stars = stars.where("rep <> centre").select("rep", "centre").distinct()

    # Written first, so that Spark knows the size of this side of the join.
    wanted = run.save(reps.select("rep", "hash").join(shared.select("rep"), "rep"), "wanted")
    sets = run.save(texts.join(wanted, "hash").dropDuplicates(["hash"]).select("rep", "text").mapInArrow(_sets, "rep long, shingles array<long>"), "sets")
    words = reps.select("rep", "words")
    near = stars.join(words, "rep").join(words.select(F.col("rep").alias("centre"), F.col("words").alias("centre_words")), "centre")
    near = run.save(near.where(estimate("words", "centre_words") >= LEAST_ESTIMATE).select("rep", "centre"), "near")
    pairs = near.join(sets, "rep").join(sets.select(F.col("rep").alias("centre"), F.col("shingles").alias("others")), "centre")
    common = pairs.select("rep", "centre", (F.size("shingles") + F.size("others")).alias("total"), F.size(F.array_intersect("shingles", "others")).alias("common"))
    first = components(common.where(f"100 * common >= {PERCENT} * (total - common)").select("rep", "centre"), run, "stars")

    labelled = members.join(first.withColumnRenamed("node", "rep"), "rep", "left").withColumn("label", F.coalesce("label", "rep"))
    split = labelled.groupBy("band", "word").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.sum("n_shingles").alias("total"))
    split = split.where("low <> high").select("band", "word", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = labelled.join(split, ["band", "word"]).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    units = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = units.select("band", "word", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "label", "rep", "n_shingles")
    signed = units.join(words, "rep").repartition(*UNIT).sortWithinPartitions(*UNIT)
    likely = run.save(signed.mapInArrow(_likely_members, PLACE), "likely")
    loaded = likely.join(words, "rep").join(sets, "rep").drop("rep").repartition(*UNIT).sortWithinPartitions(*UNIT)
    second = components(loaded.mapInArrow(_compare_blocks, "a long, b long"), run, "blocks")

    joined = first.join(second.select(F.col("node").alias("label"), F.col("label").alias("least")), "label", "left").select("node", F.coalesce("least", "label").alias("label"))
    alone = second.join(first, "node", "left_anti")
    labels = joined.union(alone)
    heads = reps.select(F.col("rep").alias("label"), F.struct("doc_id", "hash").alias("head"))
    heads = run.save(heads.join(labels.select("label").distinct(), "label"), "heads")
    headed = labels.join(heads, "label").select(F.col("node").alias("rep"), "head")
    classes = reps.join(headed, "rep", "left").select(*same_set, F.coalesce("head", F.struct("doc_id", "hash")).alias("head"))
    return sketches.join(classes, same_set, "left").select(
        "doc_id",
        "hash",
        "n_shingles",
        F.coalesce("head.doc_id", "doc_id").alias("component_id"),
        (F.coalesce("head.hash", "hash") == F.col("hash")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"), RunFolder(spark, "near-dedup")).drop("hash")
