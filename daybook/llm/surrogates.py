"""Replace personal data by surrogates of the same kind, form, script and gender.

The same entity gets the same surrogate in every document, and different
entities get different ones. A surrogate comes from a secret key and the
entity alone, so texts are rewritten where they are read. Only entities whose
surrogate is taken, by another entity or by a real one, are looked up: a check
over all distinct entities of the corpus gives them another try until none
collides. After some tries surrogates get longer, so there is always a free one.

A name is all capitalised words behind a title. Each of its words is an entity,
so that "Mr John Smith", "Mr Smith" and a later "Smith" stay the same person.
"""

from __future__ import annotations

import hmac
import ipaddress
import itertools
import re
import secrets
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.work import RunFolder
from daybook.sources.tables import read_table

UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
MARKS = "".join(c for c in map(chr, range(0x300, 0x2000)) if unicodedata.category(c)[0] == "M")
WORD = rf"(?:[^\W\d_][{MARKS}]*)+"
CAPITALISED = f"(?=[{UPPER}]){WORD}"
JOINED = f"(?:-{WORD}|['’]{CAPITALISED})*"
# Small words within a name; they stay as they are.
PARTICLES = ("von", "van", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "le", "zu", "zur", "ten", "ter", "bin", "ibn", "al", "el")
PARTICLE = f"(?:(?:{'|'.join(PARTICLES)})[ \xa0])*"
TITLES = "(?:Mrs?|Ms|Miss|Mme|Madame|Monsieur|Herrn?|Frau|Señora?|Dr|Prof)\\b"
TITLE = rf"(?:{TITLES}\.?\s+)+"
# Behind "Mr J. " a surname follows, or the next sentence.
OPENERS = "(?!(?:The|This|That|He|She|It|They|We|You|His|Her|In|On|At|But|And|When|Der|Die|Das|Er|Sie|Es|Il|Elle|El|La)\\b)"
NEXT = rf"(?:[ \xa0]|(?<=[{UPPER}])(?<!\w[{UPPER}])\.[ \xa0]?{OPENERS})"
NAME = rf"(?!(?:and|or|und|oder|et|ou|y|o)\b){PARTICLE}{WORD}{JOINED}(?:{NEXT}{PARTICLE}(?!{TITLES}){CAPITALISED}{JOINED})*"

PHONES = (
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)",
    r"(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    # Without a country: 555-123-4567, then with a leading 0 030 12345678, 02-1234-5678, 01 23 45 67 89 and 03012345678.
    r"(?<![\w-])(?<!\d[./])(?:"
    r"(?:1[ .-])?(?:\([2-9]\d\d\) ?\d{3}[ .-]|[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} ))\d{4}"
    r"|(?:0\d{2,4}|\(0\d{1,4}\))(?: ?[/-] ?| )(?=(?:[ -]?\d){6})\d{2,8}(?:[ -]\d{2,5}){0,3}"
    r"|0\d[ -]\d{3,4}[ -]\d{4}|0[1-9](?:[ .-]\d\d){4}|0[1-9]\d{8,9}"
    r")(?![\d]|[.-]\d)",
)
KINDS: tuple[tuple[str, str], ...] = (
    ("email", r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    ("ip", r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
    ("card", r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)"),
    ("phone", "|".join(PHONES)),
    ("id", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    ("name", NAME),
)
# Letters are replaced by letters of the same row, so vowels stay vowels and the script stays.
LETTERS = ("aeiou", "bcdfghklmnprstvwz", "jqxy", "áéíóúàèìòùâêîôûäëïöü", "ñçß", "αεηιοω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгдзклмнпрстфхцчшщ")
ROW_OF = {c: row for row in LETTERS for c in row}
# Large alphabets; letters of others are replaced within their 64 code points, which hold one script.
RANGES = ((0x4E00, 0x9FA6), (0xAC00, 0xD7A4))
# Tries for a surrogate as long as the entity; each later one is a letter or digit longer.
SAME_LENGTH = 8


def canonical(kind: str, found: str) -> str:
    """What two mentions of the same entity have in common: lower-case letters, or for numbers their digits."""
    return found.lower() if kind in ("email", "name", "ip") else re.sub(r"\D", "", found)


def entities_of(kind: str, found: str) -> list[str]:
    """The entities of one mention: each word of a name, otherwise the mention itself."""
    return [canonical(kind, w) for w in re.findall(WORD, found) if w not in PARTICLES] if kind == "name" else [canonical(kind, found)]


LETTERS_BETWEEN: dict[tuple[int, int, str], str] = {}


def letters_between(low: int, high: int, category: str) -> str:
    key = low, high, category
    if key not in LETTERS_BETWEEN:
        LETTERS_BETWEEN[key] = "".join(c for c in map(chr, range(low, high)) if unicodedata.category(c) == category and c.lower() == c and len(c.upper()) == 1)
    return LETTERS_BETWEEN[key]


def alike(c: str) -> str:
    """The letters that may replace a letter, more than one; other characters stay."""
    if c in ROW_OF or not c.isalpha():
        return ROW_OF.get(c, c)
    at = ord(c)
    low, high = next((r for r in RANGES if r[0] <= at < r[1]), (at & ~63, (at & ~63) + 64))
    row = letters_between(low, high, unicodedata.category(c))
    return row if len(row) > 1 else LETTERS[1]


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The canonical form of an entity's surrogate."""
    longer = max(0, attempt + 1 - SAME_LENGTH)
    model = entity[0] * longer + entity
    stream, block = b"", 0
    while len(stream) < 2 * len(model) + 16:
        stream += hmac.digest(key, f"{kind}\0{entity}\0{attempt}\0{block}".encode(), "sha256")
        block += 1
    if kind == "ip":
        if longer:
            return str(ipaddress.IPv6Address(b"\xfd" + stream[:15]))
        first = entity.split(".")[0]
        own = [first if first in ("10", "127", "192") else str(1 + stream[0] % 223)]
        return ".".join(own + [str(1 + b % 254) for b in stream[1:4]])
    # The end of a host name and of a first name stays: it tells the kind of host, or the gender.
    fixed = {"email": len(model) - model.rfind("."), "name": 1 if len(model) > 3 else 0}.get(kind, 0)
    first = 1 if kind in ("card", "phone") else 0  # issuer or country
    out = []
    for i, c in enumerate(model):
        draw = int.from_bytes(stream[2 * i : 2 * i + 2], "big")
        if i < first or i >= len(model) - fixed:
            out.append(c)
        elif c.isdigit():
            out.append(str(draw % 10))
        else:
            row = alike(c)
            out.append(row[draw % len(row)])
    if kind == "card" and luhn(entity) == 0:
        out[-1] = "0"
        out[-1] = str(-luhn("".join(out)) % 10)
    return "".join(out)


def luhn(digits: str) -> int:
    """Remainder of the check sum of card numbers; 0 for a valid one."""
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10


def pour(kind: str, form: str, entity: str) -> str:
    """Write a canonical surrogate in the form of the mention it replaces: separators and capitals."""
    if kind == "ip":
        return entity
    if kind in ("email", "name"):
        # What a longer surrogate has more stands behind its first letter.
        form = form[0] + (form[1:2] or " ") * (len(entity) - len(form)) + form[1:]
        return "".join(n.upper() if o.isupper() and len(n.upper()) == 1 else n for o, n in zip(form, entity, strict=True)) if len(form) == len(entity) else entity
    digits = iter(entity)
    return re.sub(r"\d", lambda _: next(digits), form) + "".join(digits)


def compiled() -> re.Pattern:
    """One pattern for all kinds; a cheap test of the place comes first, as most places in a text can't start a mention."""
    groups = {kind: f"(?P<{kind}>{pattern})" for kind, pattern in KINDS}
    email, name = groups.pop("email"), groups.pop("name")
    # An address is tried once, from the start of its run of characters, so long dotted runs take no longer than others.
    return re.compile(f"(?<![A-Za-z0-9._%+-])[._%+-]*+{email}|(?=[\\d+(])(?:{'|'.join(groups.values())})|(?=[DFHMPS])\\b{TITLE}{name}")


def find_mentions(pattern: re.Pattern, text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all mentions in order, with those of a titled name's words elsewhere in the text."""
    found = [(*m.span(m.lastgroup), m.lastgroup) for m in pattern.finditer(text)]
    words = {w for a, b, kind in found if kind == "name" for w in re.findall(WORD, text[a:b]) if w not in PARTICLES}
    # A single letter is a word of its own in many languages.
    forms = {f for w in words if len(w) > 1 or w.lower() == w.upper() for f in (w[0].upper() + w[1:], w[0].upper() + w[1:].lower(), w.upper())}
    if not forms:
        return found
    again = re.compile(rf"(?<![^\W_])(?:{'|'.join(sorted(forms, key=len, reverse=True))})(?![^\W_{MARKS}])")
    out, end = [], 0
    for a, b, kind in sorted([*found, *((*m.span(), "name") for m in again.finditer(text))], key=lambda x: (x[0], -x[1])):
        if a >= end:
            out.append((a, b, kind))
            end = b
    return out


def row_key() -> Column:
    """A number for each row, with or without an id; rows that share it also share the entities looked up for them."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row")


def find_entities(docs: DataFrame) -> DataFrame:
    """Every mention of personal data: ``row`` (see ``row_key``), ``kind``, ``entity``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = compiled()
        for batch in batches:
            found = [
                (row, m.lastgroup, entity)
                for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True)
                for m in pattern.finditer(text.as_py() or "")
                for entity in entities_of(m.lastgroup, m[m.lastgroup])
            ]
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())], names=["row", "kind", "entity"]
            )

    return docs.select(row_key(), "text").mapInArrow(find, "row long, kind string, entity string")


def assign(entities: DataFrame, key: bytes, run: RunFolder) -> DataFrame:
    """Distinct surrogates for distinct entities: ``kind``, ``entity``, ``attempt``, ``surrogate``.

    Of entities that draw the same surrogate, the first keeps it; so do
    entities settled in earlier tries. A surrogate that is a real entity of
    the corpus is never used.
    """
    draw = F.arrow_udf(
        lambda kind, entity, attempt: pa.array(
            [surrogate(key, k, e, a) for k, e, a in zip(kind.to_pylist(), entity.to_pylist(), attempt.to_pylist(), strict=True)], pa.string()
        ),
        "string",
    )
    real = entities.select("kind", F.col("entity").alias("surrogate"))
    settled, open_ones = None, entities
    for attempt in itertools.count():
        drawn = run.save(open_ones.withColumn("attempt", F.lit(attempt)).withColumn("surrogate", draw("kind", "entity", "attempt")), f"drawn-{attempt}")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        free = first.join(real, ["kind", "surrogate"], "left_anti")
        if settled is not None:
            free = free.join(settled, ["kind", "surrogate"], "left_anti")
        won = run.save(drawn.join(free, ["kind", "surrogate", "entity"]).select("kind", "entity", "attempt", "surrogate"), f"won-{attempt}")
        settled = won if settled is None else settled.union(won)
        open_ones = drawn.join(won, ["kind", "entity"], "left_anti").select("kind", "entity")
        if open_ones.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, key: bytes, run: RunFolder) -> DataFrame:
    """Texts with surrogates in place of personal data: ``doc_id``, ``text``, ``n_replaced``.

    A null text stays null. Repeated rows stay repeated; columns other than
    ``doc_id`` and ``text`` are ignored. Names are found behind a title, and
    their words then in the whole text.
    """
    mentions = run.save(find_entities(docs).distinct(), "mentions")
    assigned = assign(run.save(mentions.select("kind", "entity").distinct(), "entities"), key, run)
    # What the key alone gives needs no lookup; the few later tries travel to the documents that need them.
    later = mentions.join(assigned.where("attempt > 0"), ["kind", "entity"]).groupBy("row")
    later = run.save(later.agg(F.collect_list(F.struct("kind", "entity", "surrogate")).alias("later")), "later")

    def rewrite(text: pa.Array, later: pa.Array) -> pa.Array:
        pattern, out = compiled(), []
        for t, changes in zip(text, later, strict=True):
            known = {(c["kind"], c["entity"]): c["surrogate"] for c in changes.as_py() or ()}

            def other(kind: str, found: str, known: dict = known) -> str:
                entity = canonical(kind, found)
                return pour(kind, found, known.get((kind, entity)) or surrogate(key, kind, entity))

            old, new, end = t.as_py() or "", [], 0
            mentions = find_mentions(pattern, old)
            for a, b, kind in mentions:
                found = old[a:b]
                if kind == "name":
                    found = re.sub(WORD, lambda m: m[0] if m[0] in PARTICLES else other("name", m[0]), found)
                else:
                    found = other(kind, found)
                new += old[end:a], found
                end = b
            out.append({"text": "".join([*new, old[end:]]) if t.is_valid else None, "n": len(mentions)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n", pa.int64())]))

    rows = docs.select(F.col("doc_id").cast("long"), "text", row_key()).join(later, "row", "left")
    done = rows.select("doc_id", F.arrow_udf(rewrite, "struct<text: string, n: long>")("text", "later").alias("new"))
    return done.select("doc_id", F.col("new.text").alias("text"), F.col("new.n").alias("n_replaced"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite all documents. The key is the session's ``spark.daybook.surrogateKey``, or a new random one."""
    key = spark.conf.get("spark.daybook.surrogateKey", None) or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, folder, "documents"), key.encode(), RunFolder(spark, "surrogates"))
