"""Byte-pair encoding by backtracking, and decoding through an offset table.

The encoder takes the longest vocabulary token that starts at the current
position (an Aho-Corasick automaton finds it), and accepts it if it is
compatible with the token before it: the merge rules, applied to the two
together, must give just these two. If not, it tries shorter tokens, and
steps back where none fits. The result is exactly that of applying all merges
in order, in time linear in the text.

The vocabulary file is one of the ``tokenizers`` library's, of the kind with
lower-cased words and an end-of-word mark. It is read once where the job
starts and travels with it (a few MB, whatever the size of the corpus).
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.work import blocks_of, text_bytes
from daybook.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
END = "</w>"
# Letters of the runs of text whose ids a Python worker remembers; beyond it, only those it still meets are kept.
REMEMBERED_LETTERS = 1_500_000
REMEMBERED_PAIRS = 250_000
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Tokens and merges of a vocabulary file.

    Inside, a token is a string with one character per byte; the last byte of
    a word has a character of its own (256 higher), in place of the
    end-of-word mark.
    """

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        if model.get("end_of_word_suffix") != END:
            raise ValueError("this encoder is for vocabularies with an end-of-word mark")
        self.split = next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        ).replace(r"\s", r"\p{White_Space}")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()

        def inner(token: str) -> str:
            ends = token.endswith(END) and token != END
            chars = [chr(letters[c]) for c in (token[: -len(END)] if ends else token)]
            return "".join(chars[:-1]) + chr(ord(chars[-1]) + 256) if ends else "".join(chars)

        self.ids = {inner(t): i for t, i in model["vocab"].items()}
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.merges = {(inner(a), inner(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}


class OffsetTable:
    """The written form of every token in one run of bytes; ids are decoded by copying slices of it."""

    def __init__(self, names: dict[int, str]):
        pieces = [(names.get(i, "") + " ").encode() for i in range(max(names, default=-1) + 1)]
        self.data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.at = np.array([0, *accumulate(map(len, pieces))], dtype=np.int64)

    def copy(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, each followed by a space, and the end of each id's part."""
        sizes = self.at[ids + 1] - self.at[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.data[np.repeat(self.at[ids] - (ends - sizes), sizes) + np.arange(total)], ends


class Encoder(dict):
    """Maps a run of text without white space to the bytes of its int32 token ids, and remembers what it met lately."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.letters = 0
        self.ids, self.merges = vocabulary.ids, vocabulary.merges
        self.special_ids = vocabulary.special
        self.rank = {a + b: r for (a, b), r in self.merges.items()}
        self.parts = {a + b: (a, b) for a, b in self.merges}
        self.compatible: dict[tuple[str, str], bool] = {}
        # A token that the merges take apart is never a result.
        self.usable = {t for t in self.ids if t not in self.parts or self.pair_fits(*self.parts[t], self.rank[t])}
        self.prefixes: dict[str, str | None] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.usable:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        special = "|".join(map(regex.escape, vocabulary.special))
        self.special = regex.compile(f"({special})") if special else None
        self.words = regex.compile(vocabulary.split)

    def pair_fits(self, left: str, right: str, below: int | None = None) -> bool:
        """Whether no merge crosses the border of two tokens while the merges build them.

        The merges are undone from the last to the first; at each moment the
        two symbols at the border must not merge before the next step is due.
        With ``below``, only merges of a lower rank count.
        """
        due = len(self.rank) if below is None else below
        while True:
            crossing = self.merges.get((left, right))
            if crossing is not None and crossing < due:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                due, left = a, self.parts[left][1]
            else:
                # Of equal merges the left one comes first, so one across the border beats one in the right token.
                due, right = b + 1, self.parts[right][0]

    def shorter(self, token: str) -> str | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.prefixes:
            self.prefixes[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.usable), None)
        return self.prefixes[token]

    def encode_word(self, word: str) -> list[int]:
        data = word.encode()
        symbols = data[:-1].decode("latin-1") + chr(data[-1] + 256)
        if symbols in self.usable:
            return [self.ids[symbols]]
        found: list[str] = []
        dead: set[int] = set()  # positions from which no way leads on
        pos, size, last = 0, len(symbols), ""
        longest, compatible = self.automaton.iter_long, self.compatible
        token = next(longest(symbols))[1]
        while True:
            while token is not None:
                end = pos + len(token)
                if end not in dead:
                    fits = compatible.get((last, token)) if last else True
                    if fits is None:
                        fits = compatible[last, token] = self.pair_fits(last, token)
                    if fits:
                        break
                token = self.shorter(token)
            if token is None:
                dead.add(pos)
                pos -= len(last)
                token = self.shorter(found.pop())
                last = found[-1] if found else ""
            else:
                found.append(token)
                if end == size:
                    return [self.ids[t] for t in found]
                pos, last = end, token
                token = next(longest(symbols, pos))[1]

    def __missing__(self, run: str) -> bytes:
        if self.letters > REMEMBERED_LETTERS:
            self.older = dict(self)
            self.clear()
            self.letters = 0
        self.letters += len(run)
        if len(self.compatible) >= REMEMBERED_PAIRS:
            self.compatible.clear()
        ids = self.older.get(run)
        if ids is None:
            words = self.words.findall(run)
            ids = array("i", self.encode_word(run)).tobytes() if words == [run] else b"".join([self[w] for w in words])
        self[run] = ids
        return ids

    def forget(self) -> None:
        """Release what was remembered."""
        for kept in (self, self.older, self.compatible):
            kept.clear()
        self.letters = 0

    def encode(self, text: str) -> bytes:
        """int32 ids of a text; special tokens in it are taken as such, white space goes."""
        out = []
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                out.append(array("i", [self.special_ids[part]]).tobytes())
            else:
                # Letters are lowered one by one, so a final sigma gets no form of its own.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                # str.split() also parts at four control characters that are no white space here.
                runs = WHITE_SPACE.split(plain.lower()) if SEPARATORS.search(plain) else plain.lower().split()
                out.extend(map(self.__getitem__, runs))
        return b"".join(out)


def read_vocabulary(path: str | None = None) -> str:
    """Text of the vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)).read_text(encoding="utf-8")


def share_vocabulary(spark: SparkSession, file_text: str) -> Broadcast[dict]:
    """Send the vocabulary file to the executors; its size doesn't depend on the corpus.

    A Python worker keeps the broadcast dictionary for its later tasks, and in
    it what it has built from the file.
    """
    return spark.sparkContext.broadcast({"file": file_text})


def encoder_of(shared: Broadcast[dict]) -> Encoder:
    kept = shared.value
    if "encoder" not in kept:
        kept["encoder"] = Encoder(Vocabulary(kept["file"]))
    return kept["encoder"]


def table_of(shared: Broadcast[dict]) -> OffsetTable:
    kept = shared.value
    if "table" not in kept:
        kept["table"] = OffsetTable(Vocabulary(kept["file"]).names)
    return kept["table"]


DECODED = "doc_id long, ids array<int>, decoded string"


def encoded_batches(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast[dict]) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(vocabulary)
    for batch in batches:
        _, at = text_bytes(batch.column("text"))
        for lo, hi in blocks_of(at, 1 << 22):
            texts = batch.column("text").slice(lo, hi - lo).to_pylist()
            parts = [encoder.encode(t) if t else b"" for t in texts]
            offsets = np.array([0, *accumulate(len(p) // 4 for p in parts)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(lo, hi - lo), ids], names=["doc_id", "ids"])
    encoder.forget()  # the worker may live on beside other stages


def decoded_batches(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast[dict]) -> Iterator[pa.RecordBatch]:
    table = table_of(vocabulary)
    for batch in batches:
        ids = batch.column("ids").value_lengths().fill_null(0).to_numpy()
        for lo, hi in blocks_of(np.concatenate([[0], np.cumsum(ids)]), 1 << 18):
            part = batch.slice(lo, hi - lo)
            data, ends = table.copy(part.column("ids").flatten().to_numpy().astype(np.int64))
            last = np.cumsum(ids[lo:hi])
            # Each text ends before the space behind its last token.
            stops = np.where(last > 0, ends[np.maximum(last - 1, 0)] if len(ends) else 0, 0)
            written, starts = data.tobytes(), [0, *stops[:-1].tolist()]
            decoded = [written[a : max(a, b - 1)] for a, b in zip(starts, stops.tolist(), strict=True)]
            texts = pa.array(decoded, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "ids", "decoded"])


def encode_documents(docs: DataFrame, vocabulary: Broadcast[dict]) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids``.

    A null or empty text has no ids. Rows are not moved between partitions,
    and repeated rows stay repeated. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda batches: encoded_batches(batches, vocabulary), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Broadcast[dict]) -> DataFrame:
    """Text of each list of ids, tokens parted by one space: ``doc_id``, ``ids``, ``decoded``; no ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: decoded_batches(batches, vocabulary), DECODED)


def encode_and_decode(docs: DataFrame, vocabulary: Broadcast[dict]) -> DataFrame:
    """``decode_documents`` of ``encode_documents``, with one Python worker per task instead of two."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda batches: decoded_batches(encoded_batches(batches, vocabulary), vocabulary), DECODED)


def token_digests(docs: DataFrame, file_text: str, with_ids: bool = False) -> DataFrame:
    """Number of tokens of each text, and digests of its ids and of the text decoded from them; the ids too if asked for."""
    vocabulary = share_vocabulary(docs.sparkSession, file_text)
    decoded = encode_and_decode(docs, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *(["ids"] if with_ids else []),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the word vocabulary and decode them again."""
    return token_digests(read_table(spark, folder, "documents"), read_vocabulary())
