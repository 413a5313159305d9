"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences are laid on the bytes of the text. For each token's start,
``merge_asof`` finds the token of the other side that covers it; both
directions together give all overlapping pairs. Where tokens of both sides end
at the same byte, a group ends.

How many documents link a pair of ids is counted over the whole corpus. The
counts go back to the documents in blocks of bounded size, so that no link is
ever shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.token_totals import PATTERN, RANKS
from daybook.llm.work import RunFolder, blocks_of, text_bytes
from daybook.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
SPACE = "▁"
# Bytes of text that are aligned at once.
BLOCK_BYTES = 1 << 20
# A word's pieces don't depend on its neighbours. They are remembered until the words have so many letters in all.
REMEMBERED_LETTERS = 4_000_000
WORDS = re.compile(" *[^ ]+| +")
# Pairs of ids whose counts are sent to the executors at once.
COUNTS_AT_ONCE = 4_000_000
# Pairs that a task counts before it hands them on.
COUNTED_PAIRS = 1 << 22


class Tokenizers:
    """A byte-level vocabulary (side A) and a piece vocabulary (side B), with the bytes of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes_a = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes_a[rank] = token
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        self.space = self.b.piece_to_id(SPACE)
        self.known: dict[str, bytes] = {}
        self.letters = 0
        # Ids as text, followed by what may stand behind them in the list of groups.
        self.written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(names))) for mark in ",|;"]

    def encode_a(self, spaced: str) -> np.ndarray:
        return np.array(self.a.encode_ordinary(spaced), np.int32)

    def encode_b(self, spaced: str) -> np.ndarray | None:
        """Pieces of a text, whose first space the tokenizer adds itself; None if they don't spell it."""
        words = WORDS.findall(spaced)
        if self.letters > REMEMBERED_LETTERS:
            self.known.clear()
            self.letters = 0
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        # A lone space at the end is all space in front.
        found = [ids or [self.space] for ids in self.b.encode([w[1:] for w in new], num_threads=1)]
        if self.spell(chain.from_iterable(found)) == "".join(new).encode():
            known.update(zip(new, [array("i", ids).tobytes() for ids in found], strict=True))
        else:
            known.update((w, array("i", ids).tobytes() if self.spell(ids) == w.encode() else b"") for w, ids in zip(new, found, strict=True))
        self.letters += sum(map(len, new))
        parts = list(map(known.__getitem__, words))
        return np.frombuffer(b"".join(parts), np.int32) if all(parts) else None

    def spell(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_b.__getitem__, ids))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if the tokens of a side don't spell the text."""
        spaced = " " + text
        a, b = self.encode_a(spaced), self.encode_b(spaced)
        if b is None or self.sizes_a[a].sum() != len(spaced.encode()):
            return a[:0], a[:0]
        return a, b


def share_tokenizers(spark: SparkSession, folder: str | None = None) -> Broadcast[dict]:
    """Send both vocabulary files to the executors; a Python worker keeps what it builds from them for later tasks."""
    root = Path(folder or os.environ["TOKENIZER_DIR"])
    return spark.sparkContext.broadcast({"files": [(root / name).read_bytes() for name in (RANKS, PIECES)]})


def tokenizers_of(shared: Broadcast[dict]) -> Tokenizers:
    kept = shared.value
    if "tokenizers" not in kept:
        kept["tokenizers"] = Tokenizers(*kept["files"])
    return kept["tokenizers"]


def overlapping(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all overlapping tokens of two sides, each with ``doc``, ``start`` and its row number (``a`` or ``b``)."""
    covering = pd.merge_asof(a, b, on="start", by="doc")
    back = pd.merge_asof(b, a, on="start", by="doc")
    # Tokens that start together were found from the other side already.
    back = back[a["start"].to_numpy()[back["a"]] < back["start"]]
    return np.concatenate([covering["a"], back["a"]]), np.concatenate([covering["b"], back["b"]])


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ends of the groups, and the order of all tokens, A's before B's in each group, with the mark behind each token.

    Tokens are numbered A's first; the marks are 0 within a side of a group, 1 behind A's part and 2 behind B's.
    """
    both = np.zeros((2, max(ends_a.max(initial=0), ends_b.max(initial=0)) + 1), bool)
    both[0, ends_a] = both[1, ends_b] = True
    both = both.all(axis=0)
    before = np.cumsum(both) - both  # groups that end before a byte
    of_a, of_b = before[ends_a], before[ends_b]
    shared = np.flatnonzero(both)
    sizes_a, sizes_b = (np.cumsum(np.bincount(x, minlength=len(shared))) for x in (of_a, of_b))
    place_a = np.arange(len(of_a)) + np.concatenate([[0], sizes_b])[of_a]
    place_b = np.arange(len(of_b)) + sizes_a[of_b]
    order = np.empty(len(of_a) + len(of_b), np.int64)
    order[place_a], order[place_b] = np.arange(len(of_a)), len(of_a) + np.arange(len(of_b))
    marks = np.concatenate([np.diff(of_a, append=-1) != 0, 2 * (np.diff(of_b, append=-1) != 0)])
    return shared, order, marks[order]


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<int>"


def align_texts(docs: DataFrame, shared: Broadcast[dict]) -> DataFrame:
    """Counts and groups of each text, with its distinct linked pairs of ids (``a``, ``b``) and how often it has each."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(shared)
        for batch in batches:
            for lo, hi in blocks_of(text_bytes(batch.column("text"))[1], BLOCK_BYTES):
                rows = batch.slice(lo, hi - lo)
                yield align_block(tokenizers, rows.column("doc_id"), rows.column("text").to_pylist())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def align_block(tokenizers: Tokenizers, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    none = np.zeros(0, np.int32)
    encoded = [tokenizers.encode(t) if t else (none, none) for t in texts]
    sides, counts, ends, docs = [], [], [], []
    for k, sizes in enumerate((tokenizers.sizes_a, tokenizers.sizes_b)):
        ids = np.concatenate([e[k] for e in encoded])
        sides.append(ids)
        counts.append(np.array([len(e[k]) for e in encoded]))
        docs.append(np.repeat(np.arange(len(texts)), counts[-1]))
        ends.append(np.cumsum(sizes[ids]))
    frames = [
        pd.DataFrame({"doc": docs[k], "start": ends[k] - sizes[sides[k]], name: np.arange(len(ends[k]))})
        for k, (name, sizes) in enumerate((("a", tokenizers.sizes_a), ("b", tokenizers.sizes_b)))
    ]
    one, two = overlapping(*frames)
    links = np.bincount(docs[0][one], minlength=len(texts))
    span_a, span_b = len(tokenizers.sizes_a), len(tokenizers.sizes_b)
    pairs, times = np.unique((docs[0][one] * span_a + sides[0][one]) * span_b + sides[1][two], return_counts=True)
    owners = np.bincount(pairs // (span_a * span_b), minlength=len(texts))

    shared, order, marks = groups(*ends)
    of_doc = docs[0][np.searchsorted(ends[0], shared)]
    written = tokenizers.written
    codes = (3 * np.concatenate(sides)[order].astype(np.int64) + marks).tolist()
    borders = [0, *accumulate((counts[0] + counts[1]).tolist())]
    digests = [hashlib.sha256("".join(map(written.__getitem__, codes[x:y]))[:-1].encode()).hexdigest() if y > x else "" for x, y in pairwise(borders)]

    at = pa.array([0, *accumulate(owners.tolist())], pa.int32())
    lists = [pa.ListArray.from_arrays(at, pa.array(x, pa.int32())) for x in (pairs // span_b % span_a, pairs % span_b, times)]
    numbers = [pa.array(x, pa.int64()) for x in (*counts, np.bincount(of_doc, minlength=len(texts)), links)]
    return pa.RecordBatch.from_arrays([doc_ids, *numbers, pa.array(digests, pa.string()), *lists], names=[c.split()[0] for c in ALIGNED.split(", ")])


def keys_of(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Pairs of ids as one number each."""
    return (a.flatten().to_numpy().astype(np.int64) << 32) | b.flatten().to_numpy()


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n`` (documents that link the pair) and ``best`` (whether no other pair of ``a`` has more)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(parts: list[np.ndarray]) -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array((keys >> 32), pa.int64()), pa.array(keys & 0xFFFFFFFF, pa.int64()), pa.array(n, pa.int64())], names=["a", "b", "n"])

        parts, held = [np.zeros(0, np.int64)], 0
        for batch in batches:
            parts.append(keys_of(batch.column("a"), batch.column("b")))
            held += len(parts[-1])
            if held > COUNTED_PAIRS:
                yield out(parts)
                parts, held = [], 0
        if parts:
            yield out(parts)

    counted = aligned.select("a", "b").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counted.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def add_counts(aligned: DataFrame, counts: pa.Table) -> DataFrame:
    """Add to ``n_best`` and ``count_sum`` what the links with these counts give."""
    keys = (counts.column("a").to_numpy() << 32) | counts.column("b").to_numpy()
    order = np.argsort(keys)
    table = keys[order], counts.column("n").to_numpy()[order], counts.column("best").to_numpy()[order]
    shared = aligned.sparkSession.sparkContext.broadcast(table)
    names = aligned.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = shared.value
        for batch in batches:
            wanted, times = keys_of(batch.column("a"), batch.column("b")), batch.column("times").flatten().to_numpy()
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            times = np.where(keys[at] == wanted, times, 0).astype(np.int64)
            borders = np.concatenate([[0], np.cumsum(batch.column("a").value_lengths().to_numpy())])
            columns = dict(zip(names, batch.columns, strict=True))
            for name, values in (("n_best", times * best[at]), ("count_sum", times * n[at])):
                sums = np.concatenate([[0], np.cumsum(values)])[borders]
                columns[name] = pa.array(columns[name].to_numpy() + np.diff(sums), pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return aligned.mapInArrow(add, aligned.schema)


def align_tokenizers(docs: DataFrame, run: RunFolder, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie on each whole text, and how usual its links are in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Both
    sides encode a space and the text, special tokens in it as plain text. A
    text that is null or empty, or that the tokens of a side don't spell byte
    by byte, has no tokens: its counts are 0 and its digest is empty. Repeated
    rows stay repeated and count as documents of their own.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``n_best`` (links that are the most usual ones of their A id),
    ``count_sum`` (over all links, the documents that have the same link) and
    ``groups_sha256`` of the ids by group.
    """
    aligned = run.save(align_texts(docs, share_tokenizers(docs.sparkSession, folder)), "aligned")
    counts = run.save(count_pairs(aligned), "counts")
    blocks = max(1, -(-counts.count() // COUNTS_AT_ONCE))
    done = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(blocks):
        block = counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(blocks)) == k).toArrow()
        if len(block):
            done = add_counts(done, block)
    return done.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary on all documents."""
    return align_tokenizers(read_table(spark, folder, "documents"), RunFolder(spark, "alignment"))
