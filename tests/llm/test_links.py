"""Token alignment, nearest neighbours and spelling variants against brute force, on small rows made up here."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
from daybook.llm import alignment, neighbours, variants
from daybook.llm.work import RunFolder
from pyspark.sql import functions as F


def documents(spark, texts, ids=None):
    """A documents table whose other columns bear the names that results use."""
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS n_a", "3 AS word", "4 AS a", "5 AS times")


# ----- token alignment ---------------------------------------------------------
def tokens_of(text):
    """(id, start, end) of both sides' tokens by the libraries themselves; none where they don't spell the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    from daybook.llm.bpe import byte_letters

    folder = os.environ["TOKENIZER_DIR"]
    if "a" not in tokens_of.__dict__:
        tokens_of.a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
        tokens_of.a.encode_special_tokens = True
        tokens_of.b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    if not text:
        return [], []
    letters, whole, sides = byte_letters(), (" " + text).encode(), []
    a = tokens_of.a.encode(" " + text, add_special_tokens=False)
    pieces = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
    b = [(i, tokens_of.b.id_to_piece(i)) for i in tokens_of.b.encode(text)]
    for side in (pieces, [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in b]):
        if b"".join(p for _, p in side) != whole:
            return [], []
        out, at = [], 0
        for i, p in side:
            out.append((i, at, at + len(p)))
            at += len(p)
        sides.append(out)
    return tuple(sides)


def aligned_by_hand(texts):
    every = [tokens_of(t) for t in texts]
    links = [[(a[0], b[0]) for a in x for b in y if a[1] < b[2] and b[1] < a[2]] for x, y in every]
    counts = collections.Counter(pair for doc in links for pair in set(doc))
    most = collections.defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for (x, y), doc in zip(every, links, strict=True):
        ends, low, parts = sorted({t[2] for t in x} & {t[2] for t in y}), 0, []
        for end in ends:
            parts.append("|".join(",".join(str(i) for i, _, e in side if low < e <= end) for side in (x, y)))
            low = end
        digest = hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else ""
        yield len(x), len(y), len(ends), len(doc), sum(counts[p] == most[p[0]] for p in doc), sum(counts[p] for p in doc), digest


@pytest.mark.parametrize("at_once", [alignment.COUNTS_AT_ONCE, 40])
def test_alignment_equals_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "COUNTS_AT_ONCE", at_once)
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "the", "Café", "日本", "😀", "\x1c", "\xa0", "<|endoftext|>", "<s>", "'s", "12", "!?", "ing", "\x00", "é"]
    texts = [None, "", " ", "   ", "a ", " a", "a▁b", "same text", "same text", "word " * 3000, "x" * 5000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(150)]
    docs = documents(spark, texts)
    got = alignment.align_tokenizers(docs, RunFolder(spark, "t")).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == list(aligned_by_hand(texts))
    assert alignment.align_tokenizers(docs.where("false"), RunFolder(spark, "t")).count() == 0


# ----- nearest neighbours --------------------------------------------------------
def nearest_by_hand(rows, query, wanted):
    best = {}
    for i, v in rows:
        if i != query[0]:
            best[i] = min(best.get(i, math.inf), math.dist(v, query[1]))
    return [(i, d) for d, i in sorted((d, i) for i, d in best.items())[:wanted]]


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(30)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(3000)]
    rows += [(5000 + i, rows[7][1]) for i in range(700)]  # many equal vectors
    rows += [rows[3], rows[3]]
    odd = [(6000, None), (6001, []), (6002, [0.0] * 12), (6003, [math.nan] * 12), (6004, [None] + [1.0] * 11), (6005, [1.0]), (None, rows[0][1]), (6100, [math.inf] * 12)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit(1)).withColumn("rank", F.lit(2))
    asked = vectors.where("vec_id % 100 = 0 or vec_id in (7, 5003)")
    got = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, asked, RunFolder(spark, "t")).orderBy("query_id", "rank").collect():
        assert r.rank == len(got[r.query_id]) + 1
        got[r.query_id].append((r.vec_id, r.score))
    wanted = {q[0]: nearest_by_hand(rows, q, 10) for q in rows if q[0] % 100 == 0 or q[0] in (7, 5003)}
    assert set(got) == set(wanted)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.97 * 10 * len(wanted)
    assert [i for i, _ in got[5003]] == [i for i, _ in wanted[5003]] == [7, *range(5000, 5003), *range(5004, 5010)]
    for q, found in got.items():
        assert found == sorted(found, key=lambda x: (x[1], x[0]))
        assert all(math.isclose(s, math.dist(dict(rows)[i], dict(rows)[q]), abs_tol=1e-12) for i, s in found)


def test_few_vectors_are_all_returned(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 1"), RunFolder(spark, "t")).orderBy("rank")
    assert [tuple(r) for r in got.collect()] == [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 2.0)]
    for none in (vectors.where("false"), vectors.selectExpr("vec_id", "array(0f, 0f) AS embedding")):
        assert neighbours.nearest_neighbours(none, none, RunFolder(spark, "t")).count() == 0
    assert neighbours.nearest_neighbours(vectors, vectors.where("false"), RunFolder(spark, "t")).count() == 0


# ----- spelling variants -----------------------------------------------------------
def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_hand(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = collections.Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(lower)
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            counts[word if h % 97 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, near = {}, {}
    for w, n in words.items():
        near[w] = [o for o in words if one_edit(w, o)]
        best = min(near[w], key=lambda o: (-words[o], o), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        yield w, forms[w], root, n, len(near[w]), words.get(forms[w])


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK_WORDS", 7)  # so that buckets fall into several blocks
    monkeypatch.setattr(variants, "COUNTED_WORDS", 50)
    rng = random.Random(9)
    stems = ["".join(rng.choices("abÀé", k=rng.randint(4, 9))) for _ in range(40)] + ["x" * 60]
    words = []
    for stem in stems:
        for weight in (40, 9, 4, 3):
            at = rng.randrange(len(stem))
            words += [rng.choice([stem, stem[:at] + stem[at + 1 :], stem[:at] + "b" + stem[at:], stem[:at] + "É" + stem[at + 1 :]])] * weight
    rng.shuffle(words)
    texts = [rng.choice([" ", "\n", "1", "日", "ĀŁ"]).join(words[k : k + 40]) for k in range(0, len(words), 40)]
    rows = list(enumerate([None, "", "ABÀÉ abÀÉ", *texts, texts[0], "Hello " * 400])) + [(None, texts[1])]
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows])
    got = variants.group_variants(docs, RunFolder(spark, "t")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(variants_by_hand(rows), key=str)
    assert any(r.root != r.form for r in got if r.form)
    assert variants.group_variants(docs.where("false"), RunFolder(spark, "t")).count() == 0
