"""Each corpus operator against a brute-force version or an exact round trip, on small rows made up here.

Texts, ids, secrets and personal data in this file are invented for the tests.
"""

import collections
import datetime as dt
import hashlib
import os
import random
import re

import pytest
from daybook.llm import bpe, exact_dedup, language, mixing, near_dedup, quality, secrets, surrogates, url_lists
from daybook.llm.components import components
from daybook.llm.token_totals import TokenTotals
from daybook.llm.work import RunFolder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def varied_texts(seed: int = 5) -> list[str | None]:
    """Random texts with copies, near copies, odd white space, empty and null ones, and one very long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "one two three four five", "\x1cx\x1dy", "x y z"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(3, 120))
        texts.append(" ".join(words))
        for changes in (0, 1, 3, 9):
            other = list(words)
            for _ in range(changes):
                other[rng.randrange(len(other))] = rng.choice(vocabulary)
            texts.append((" " if changes % 2 else "\n").join(other))
    return [*texts, " ".join(rng.choices(vocabulary, k=40_000)), "ab" * 40_000, "line a b\n" * 50]


def documents(spark, texts, **extra):
    """A documents table whose other columns bear the names that results use."""
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.selectExpr("*", "1 AS kept", "2 AS keep_id", "3 AS n_words", "4 AS component_id", "5 AS spans")


@pytest.fixture(scope="module")
def texts():
    return varied_texts()


def empty(docs):
    return docs.where("false")


def test_exact_copies_keep_the_largest_id(spark, texts):
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in exact_dedup.find_copies(docs, RunFolder(spark, "t")).collect()}
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), i == max(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.find_copies(empty(docs), RunFolder(spark, "t")).count() == 0


def test_one_of_several_equal_rows_stays(spark):
    docs = spark.createDataFrame([(7, "a"), (7, "a"), (None, "a")], "doc_id long, text string")
    assert sorted(r.kept for r in exact_dedup.find_copies(docs, RunFolder(spark, "t")).collect()) == [False, False, True]


def test_chunks_sharing_an_identifier_are_told_apart(spark):
    chunk = "array<struct<id: long, digest: binary>>"
    recipes = spark.sql(
        f"SELECT * FROM VALUES (1L, 1L, 9L, 'x', CAST(array(struct(5L, X'01')) AS {chunk})), "
        f"(2L, 2L, 9L, 'y', CAST(array(struct(5L, X'02')) AS {chunk})) AS t(row_id, doc_id, n_bytes, text_sha256, chunks)"
    )
    assert exact_dedup.verified_recipes(recipes).select("recipe").distinct().count() == 2


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 150)  # so that buckets fall into several blocks
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    docs = documents(spark, texts)
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, RunFolder(spark, "t")).collect()}
    assert got == {(i, len(s), root(i), root(i) == i) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(empty(docs), RunFolder(spark, "t")).count() == 0


def test_texts_that_share_an_id_are_compared_on_their_own(spark):
    import corpus_pipeline

    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(5, one), (5, two), (3, two + " end"), (7, one + " end"), (8, one), (9, two + " x"), (9, two + " y"), (4, "c " + one[::-1]), (4, "d " + one[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, RunFolder(spark, "t")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (4, 4), (4, 4), (5, 3), (5, 5), (7, 5), (8, 5), (9, 3), (9, 3)]
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 3 and {rows[0], rows[2]} < set(kept) and {i for i, _ in kept} == {3, 4, 5}


def test_links_across_components_are_found_in_blocks():
    import numpy as np

    base = np.arange(100, dtype=np.int64)
    rows = [(k, near_dedup.minhash_words(near_dedup.mix(s.view(np.uint64))), np.sort(near_dedup.mix(s.view(np.uint64)).view(np.int64))) for k, s in enumerate((base, base + 5, base + 1000))]
    shared = next(b for b in range(near_dedup.BANDS) if rows[0][1][b] == rows[1][1][b])
    assert list(near_dedup._compare(shared, rows, rows)) == [(1, 0)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5)], "x long, y long")
    got = {r.node: r.label for r in components(links, RunFolder(spark, "t"), "c").collect()}
    assert got == {i: 0 for i in range(1, 41)} | {91: 90}


def base_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdict(spark, texts):
    texts = [*texts, "a|b #x " * 30, "w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 2 + "end"]
    docs = documents(spark, texts)
    trusted = docs.where("doc_id between 9 and 60").select("doc_id")
    judged = quality.judge(docs, quality.fit_ratios(docs, trusted)).collect()
    for r in judged:
        expected = base_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert r.kept == (not r.base_failed and r.score >= quality.THRESHOLD)
    assert set(quality.fit_ratios(docs, trusted.where("false"))) == {0.0}
    assert quality.judge(empty(docs), quality.fit_ratios(empty(docs), trusted)).count() == 0


def test_encoding_equals_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY))
    texts = [*texts, "It's <|endoftext|> DON'T ΣΑΣ İx 日本語 12345 !!!'s é", "<|startoftext|>"]
    shared = bpe.share_vocabulary(spark, bpe.read_vocabulary())
    docs = documents(spark, texts)
    for r in bpe.decode_documents(bpe.encode_documents(docs, shared), shared).collect():
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected
        assert r.decoded == library.decode(expected, skip_special_tokens=False)
    assert bpe.token_digests(empty(docs), bpe.read_vocabulary()).count() == 0


def test_secret_scan_reads_each_blob_once(spark, scratch):
    key, digits = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2  # made up
    texts = [None, "", f'Token = "{digits}"', f"é {key} password:abc", f'Token = "{digits}"']
    versions = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    ledger = secrets.BlobLedger(spark, scratch)
    found = {r.path: [tuple(s) for s in r.spans] for r in ledger.scan(versions).collect()}
    assert found == {0: [], 1: [], 2: [("assign", 0, 41), ("hex", 9, 41)], 3: [("access", 2, 24)], 4: [("assign", 0, 41), ("hex", 9, 41)]}
    assert ledger.findings().count() == 3
    ledger.scan(versions.union(spark.createDataFrame([(9, "new")], "path long, text string")))
    assert ledger.findings().count() == 4
    assert ledger.scan(empty(versions)).count() == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    alphabets = {"aa": "abcde ", "bb": "fghij ", "cc": "klmno ", "dd": "éàüßñ "}
    rows = [(i, "".join(rng.choices(alphabets[k], k=60)), k) for i, k in enumerate(list(alphabets) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 120"))
    unseen = docs.where("doc_id >= 120").collect()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert all(got[r.doc_id].lang_pred == r.lang and 0 <= got[r.doc_id].score <= 1 for r in unseen)
    assert {r.lang_pred for r in language.predict_languages(odd, model).collect()} == {"und"}
    nothing = language.fit_languages(empty(docs))
    assert {r.lang_pred for r in language.predict_languages(docs, nothing).collect()} == {"und"}


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["sun", "sea", "sky", "hill"], k=30)) + (" foul vile" if i % 4 == 0 else ""), "toxic" if i % 4 == 0 else "clean") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    got = mixing.mix(docs.drop("domain"), docs.select("doc_id", "domain").where("doc_id < 200"), RunFolder(spark, "t"), {"clean": 0.9, "toxic": 0.1}).collect()
    toxic = sum(r.tokens * r.rate * r.shares[1] for r in got) / sum(r.tokens * r.rate for r in got)
    assert abs(toxic - 0.1) < 0.01 and all(r.rate >= 0 for r in got)
    assert all(r.copies == 1 for r in got if r.doc_id % 4)
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert mixing.mix(odd, docs.select("doc_id", "domain").where("false"), RunFolder(spark, "t")).count() == 2


def test_copies_meet_targets_close_to_the_corpus(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["sun", "sea", "sky", "hill"], k=30)) + (" foul vile" if i % 100 < 11 else ""), "toxic" if i % 100 < 11 else "clean") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    got = mixing.mix(docs.drop("domain"), docs.select("doc_id", "domain"), RunFolder(spark, "t"), {"clean": 0.9, "toxic": 0.1}).collect()
    total = sum(r.tokens * r.copies for r in got)
    assert abs(sum(r.tokens * r.copies * r.shares[1] for r in got) / total - 0.1) < 0.007
    assert abs(sum(r.tokens * r.copies for r in got if r.doc_id % 100 < 11) / total - 0.1) < 0.01


def test_mix_without_usable_labels_keeps_every_document(spark):
    docs = spark.createDataFrame([(i, f"sun sea {'sky' if i % 2 else 'hill'} {i}") for i in range(60)], "doc_id long, text string")
    for labelled in ("false", "doc_id < 0", "doc_id < 30"):
        labels = docs.where(labelled).selectExpr("doc_id", "'toxic' AS domain")
        assert {(r.rate, r.copies) for r in mixing.mix(docs, labels, RunFolder(spark, "t")).collect()} == {(1.0, 1)}


def test_url_lists_hold_from_entry_to_removal(spark):
    day = dt.date(2024, 1, 1)
    entries = [("l", "bad.com", "add", day + dt.timedelta(10)), ("l", "bad.com", "add", day + dt.timedelta(12)), ("l", "bad.com", "remove", day + dt.timedelta(20)), ("l", "ok.org/x", "add", day), (None, "q.com", "add", day), ("l", None, "add", day)]
    urls = ["https://me@www.Bad.com:80/a?b#c", "http://ok.org/x/y", "http://ok.org/xy", "http://notbad.com/", None, "junk"]
    captures = [(k, u, dt.datetime(2024, 1, 1) + dt.timedelta(n)) for k, u in enumerate(urls) for n in (9, 10, 19, 20)] + [(99, urls[0], None)]
    lists = spark.createDataFrame(entries, "list string, pattern string, action string, dated date")
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp")
    got = url_lists.filter_captures(pages, lists, RunFolder(spark, "t")).collect()
    blocked = {(r.page_id, (r.fetched_at - dt.datetime(2024, 1, 1)).days) for r in got if r.blocked}
    assert len(got) == len(captures)
    assert blocked == {(0, 10), (0, 19), *((1, n) for n in (9, 10, 19, 20))}


def test_token_totals_count_a_batch_once(spark, scratch):
    schema = "source string, lang string, tokenizer string, change string, tokens long, tokens_before long"
    totals = TokenTotals(spark, f"{scratch}/totals")
    assert totals.totals().count() == 0
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, "en", "v1", "insert", None, None)], schema)
    second = spark.createDataFrame([("a", "en", "v1", "delete", 10, None), ("a", "en", "v1", "revise", 7, 5)], schema)
    assert [totals.commit("1", first), totals.commit("2", second), totals.commit("2", second)] == [True, True, False]
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "v1", 1, 7), (None, "en", "v1", 1, 0)}


def test_surrogates_keep_kind_form_and_identity(spark):
    # Made-up people and numbers.
    texts = ["Mail Ann.Lee7@mail.example.com or ann.lee7@mail.example.com", "Call +1 (555) 010-9999 from 10.1.2.3, card 4111 1111 1111 1111", "Frau Müller met Mr Bo. Frau Müller left.", None, "", "4111111111111111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, b"key", RunFolder(spark, "t")).collect()}
    a, b = re.findall(r"\S+@\S+", got[0])
    assert a.lower() == b and a[0].isupper() and b != "ann.lee7@mail.example.com" and b.endswith(".com")
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} from 10\.\d+\.\d+\.\d+, card 4\d{3} \d{4} \d{4} \d{4}", got[1])
    card = got[1][-19:].replace(" ", "")
    assert card == got[5] != "4111111111111111" and surrogates.luhn(card) == 0
    assert re.fullmatch(r"Frau (M\w+|\w+r) met Mr \w+\. Frau \1 left\.", got[2]) and "Müller" not in got[2]
    assert (got[3], got[4]) == (None, "")


def test_colliding_surrogates_are_drawn_again(spark):
    rows = [("phone", str(10 + n)) for n in range(5)]  # one free digit each
    entities = spark.createDataFrame(rows, "kind string, entity string")
    got = surrogates.assign(entities, b"key", RunFolder(spark, "t")).collect()
    assert len({r.surrogate for r in got}) == 5 and not {r.surrogate for r in got} & {e for _, e in rows}


def test_full_names_and_national_numbers_are_replaced(spark):
    # Made-up people and numbers.
    numbers = ["555-123-4567", "030 12345678", "(030) 12345678", "020 7946 0958", "01 23 45 67 89", "555.123.4567", "0171/1234567"]
    other = "On 01-02-2020 and 2020-01-02 at 10:30, 100 200 300 of 12.50 in The Hague"
    texts = ["Mr John Smith came. Smith left; JOHN stayed. Mail smith@example.com.", "Ask Mr Smith's aunt, Frau Dr. Anna von Berg-Holm, or Mr J. O'Neill. The end", *numbers, other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, b"key", RunFolder(spark, "t")).orderBy("doc_id").collect()]
    first, last = re.match(r"Mr (\w+) (\w+) came\. ", got[0]).groups()
    assert got[0].startswith(f"Mr {first} {last} came. {last} left; {first.upper()} stayed. Mail ") and (first, last) != ("John", "Smith")
    assert re.fullmatch(rf"Ask Mr {last}'s aunt, Frau Dr\. \w+ von \w+-\w+, or Mr \w\. \w'\w+\. The end", got[1])
    assert not re.search("Smith|John|Anna|Berg|Holm|Neill", " ".join(got), re.I)
    for old, new in zip(numbers, got[2:], strict=False):
        assert new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
    assert got[-1] == other


def test_every_entity_gets_a_surrogate(spark):
    rows = [("name", n) for n in ("j", "q", "x", "y", "李", "ł", "محمد")] + [("phone", f"1{n}") for n in range(10)] + [("ip", "10.1.2.3")]
    entities = spark.createDataFrame(rows, "kind string, entity string")
    got = {(r.kind, r.entity): r.surrogate for r in surrogates.assign(entities, b"key", RunFolder(spark, "t")).collect()}
    assert set(got) == set(rows) and len({(k, s) for (k, _), s in got.items()}) == len(rows)
    assert not {(k, s) for (k, _), s in got.items()} & set(rows)
    assert "\u4e00" <= got["name", "李"] <= "\u9fff"
    assert surrogates.pour("name", "J", "qxy") == "Qxy" and surrogates.pour("phone", "+1 0", "1234") == "+1 234"


def test_pipeline_keeps_columns_and_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = RunFolder(spark, "t").save(stage(spark, docs, folder), "s")
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.dtypes == columns and now <= ids and len(now) > len(ids) / 2
        ids = now
    assert corpus_pipeline.encode(spark, docs, folder).count() == docs.count()


def test_surrogates_of_rows_without_an_id(spark):
    # Made-up people.
    texts = ["Mr J met Mr Q. Mr X met Mr Y.", "Mr Q. Mr X", "Mr Q left. Mr X too"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(docs, b"key", RunFolder(spark, "t")).collect()]
    first = next(re.fullmatch(r"Mr (\w+) met Mr (\w+)\. Mr (\w+) met Mr (\w+)\.", t) for t in got if " met " in t).groups()
    assert len(set(first)) == 4 and not set(first) & set("JQXY")
    assert f"Mr {first[1]}. Mr {first[2]}" in got and f"Mr {first[1]} left. Mr {first[2]} too" in got


def test_surrogates_without_the_library_on_executors(spark):
    """Functions sent to Python workers hold all they need."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    sent = cloudpickle.dumps(lambda: surrogates.surrogate(b"key", "name", "łukasz"))
    run = [sys.executable, "-c", "import pickle, sys; print(ascii(pickle.loads(sys.stdin.buffer.read())()))"]
    done = subprocess.run(run, input=sent, capture_output=True, cwd="/", env={"PATH": os.environ["PATH"], "PYTHONPATH": os.path.dirname(os.path.dirname(sys.modules["pyspark"].__file__))})
    assert done.stdout.decode().strip() == ascii(surrogates.surrogate(b"key", "name", "łukasz")), done.stderr.decode()


def test_long_dotted_runs_take_linear_time():
    import time

    run = "a.a-" * 250_000
    rules = [(kind, re.compile(pattern), value, least) for kind, pattern, value, least in secrets.RULES]
    start = time.process_time()
    assert secrets.find_spans(run, rules) == []
    assert surrogates.find_mentions(surrogates.compiled(), run) == []
    assert time.process_time() - start < 20
    assert secrets.find_spans("see 1.http://u:p@host", rules) == [("url_login", 4, 17)]
    assert surrogates.find_mentions(surrogates.compiled(), "%+ann.b@x.org") == [(2, 13, "email")]


def test_base_secrets_equal_a_plain_search(spark):
    # Made-up credentials in random places.
    rng = random.Random(12)
    parts = ["password", "TOKEN", "api_key", "apikey", "secret", "'", '"', " ", ":", "=", "AKIA", "Q7" * 9, "deadbeef" * 3, "abc", "123456", "é", "\n", "x.y/z"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(2, 30))) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = {
        "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    ledger = secrets.BlobLedger(spark, RunFolder(spark, "t").uri)
    for r in secrets.digest_spans(ledger.scan(docs)).collect():
        found = [(m.start(), k, kind, m.end()) for k, (kind, (p, g, least)) in enumerate(plain.items()) for m in p.finditer(texts[r.doc_id] or "") if len(m[g]) >= least]
        base = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))
        counts = collections.Counter(f[2] for f in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))
