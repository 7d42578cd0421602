"""Surrogates for personal data: keyed, type-consistent replacements that stay distinct."""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.llm.common import free_name, read_table, ship_package

DEFAULT_KEY = "change this key for each release"
# Surrogates that equal the value itself are drawn again with attempts from here on.
SAME_VALUE = 1_000_000
# After so many collisions a spelled name gets another letter, so that short names don't run out.
DRAWS_PER_LENGTH = 8

# Forms of address before a name, in four languages.
MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Don")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mademoiselle", "Señora", "Señorita", "Doña")
NAMES = {
    "male": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul Robert Simon Tom Victor".split(),
    "female": "Alma Berta Clara Diana Emma Flora Greta Helena Irma Julia Klara Lena Maria Nora Olga Paula Rosa Sara Tina Vera".split(),
}

PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\d])",
}
WITH_DIGITS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
TITLED = re.compile(rf"\b(?:(?P<male>{'|'.join(MALE_TITLES)})|(?P<female>{'|'.join(FEMALE_TITLES)}))\b\.? "
                    r"(?P<name>[^\W\d_a-z]\w+(?: [^\W\d_a-z]\w+)?)")


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of each mention; ``value`` is the same for all spellings of one entity.

    The value of a given name is the person's full name, since only that tells people apart.
    """
    found = []
    if re.search(r"[\d@]", text):
        for m in WITH_DIGITS.finditer(text):
            kind, value = m.lastgroup, m.group()
            same = value.lower() if kind in ("email", "ip") else re.sub(r"\D", "", value)
            found.append((m.start(), m.end(), kind, same))
    for m in TITLED.finditer(text):
        # With two names the last is the family name; it links "Mr Adam Smith" to "Mr Smith".
        at, names = m.start("name"), m["name"].split(" ")
        for i, name in enumerate(names):
            kind = "family" if i == len(names) - 1 else "male" if m["male"] else "female"
            found.append((at, at + len(name), kind, name.lower() if kind == "family" else m["name"].lower()))
            at += len(name) + 1
    found.sort()
    return [e for i, e in enumerate(found) if i == 0 or e[0] >= max(x[1] for x in found[max(0, i - 3):i])]


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity: of the same kind and script, never the value itself.

    Only names change their length. For a given name, ``value`` is the full name and the result replaces
    its first part. Without collisions it is the same for all family names.
    """
    person, stream, used = value, b"", 0
    if kind in NAMES:
        value = value.split(" ")[0]
    collisions = attempt % SAME_VALUE

    def draw(n: int) -> int:
        nonlocal stream, used
        if used + 4 > len(stream):
            stream += hmac.new(key.encode(), f"{kind}:{value}:{attempt}:{len(stream)}".encode(), hashlib.sha256).digest()
        used += 4
        return int.from_bytes(stream[used - 4:used], "big") % n

    if kind == "ip":
        out = ".".join(str(1 + draw(254)) for _ in range(4))
    elif kind in NAMES:
        # Each collision joins one name more, so there are always enough for all people of one family name.
        out = ("".join(NAMES[kind][draw(len(NAMES[kind]))] for _ in range(collisions + 1)).lower() if value.isascii()
               else _spell(value + value[-1] * (collisions // DRAWS_PER_LENGTH), draw))
    elif kind == "family":
        out = _spell(value + value[-1] * (collisions // DRAWS_PER_LENGTH), draw)
    elif kind in ("card", "phone"):
        # The first digit stays: it names the card's issuer or the country.
        out = value[0] + "".join(str(draw(10)) for _ in value[1:])
        if kind == "card" and _luhn(value) == 0:
            out = out[:-1] + "0"
            out = out[:-1] + str(-_luhn(out) % 10)
    else:
        # An address keeps its signs and its top-level domain.
        body, dot, top = value.rpartition(".") if kind == "email" else (value, "", "")
        out = _spell(body, draw) + dot + top
    return surrogate(key, kind, person, attempt + SAME_VALUE) if out == value else out


def _spell(value: str, draw) -> str:
    """Other letters and digits of the same script in the places of the old ones."""
    out = []
    for c in value:
        if c.isdigit():
            out.append(str(draw(10)))
        elif not c.isalpha():
            out.append(c)
        elif ord(c) < 0x250:
            out.append("abcdefghijklmnopqrstuvwxyz"[draw(26)])
        else:
            script = unicodedata.name(c, "").split(" ")[0]
            near = [x for x in map(chr, range(max(0x250, ord(c) - 15), ord(c) + 16))
                    if x.isalpha() and x == x.lower() and unicodedata.name(x, "").split(" ")[0] == script]
            out.append(near[draw(len(near))] if near else c)
    return "".join(out)


def _luhn(digits: str) -> int:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10


def _in_form_of(mention: str, value: str) -> str:
    """``value`` with the capitals of the mention, or its digits in the mention's layout."""
    if any(c.isalpha() for c in value):
        if mention.isupper():
            return value.upper()
        return value[:1].upper() + value[1:] if mention[:1].isupper() else value
    if "." in value:
        return value
    digits = iter(value)
    return "".join(next(digits) if c.isdigit() else c for c in mention)


def replace_entities(text: str, key: str, attempts: dict[tuple[str, str], int]) -> str:
    parts, at = [], 0
    for start, end, kind, value in find_entities(text):
        new = surrogate(key, kind, value, attempts.get((kind, value), 0))
        parts += [text[at:start], _in_form_of(text[start:end], new)]
        at = end
    return "".join([*parts, text[at:]])


def resolve_collisions(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, value, attempt)`` of the entities whose first surrogate belongs to another entity.

    ``entities`` holds distinct ``(kind, value)``. Of the entities with one surrogate, the smallest
    keeps it; the others draw again, and so does an entity whose surrogate is a real value of the
    corpus. It ends when all surrogates differ. Given names are compared together with the family name:
    people of different family names may share one.
    """
    ship_package(entities.sparkSession)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = zip(b["kind"], b["value"], b["attempt"], strict=True)
            yield b.assign(surrogate=[
                " ".join([surrogate(key, k, v, int(a)), *(v.split(" ")[1:] if k in NAMES else ())]) for k, v, a in rows])

    schema = "kind string, value string, attempt int, surrogate string"
    current = materialize(entities.withColumn("attempt", F.lit(0)).mapInPandas(draw, schema), "surrogates")
    real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        keeper = current.groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "value"))["value"].alias("keeper"), F.count(F.lit(1)).alias("n"))
        taken = keeper.join(real, ["kind", "surrogate"], "left").where("n > 1 or real")
        again = materialize(current.join(taken, ["kind", "surrogate"])
                            .where("real or value <> keeper").select("kind", "value", "attempt"), "collisions")
        if again.isEmpty():
            return current.where("attempt > 0").select("kind", "value", "attempt")
        redrawn = again.withColumn("attempt", F.col("attempt") + 1).mapInPandas(draw, schema)
        current = materialize(current.join(again, ["kind", "value"], "left_anti").unionByName(redrawn), "surrogates")


def replace_personal_data(docs: DataFrame, text: str = "text", key: str = DEFAULT_KEY) -> DataFrame:
    """Replace e-mail and IP addresses, phone and card numbers, and names after a form of address.

    An entity gets the same surrogate wherever and however it is written, and two entities never
    share one; people are told apart by given and family name together. The surrogate follows from
    ``key``, and keeps kind, layout, capitals, script and, for given names, the gender that the form of
    address shows. NULL texts stay NULL; other
    columns and the number of rows don't change.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = {(d, k, v) for d, t in zip(b["digest"], b["content"], strict=True) for _, _, k, v in find_entities(t)}
            yield pd.DataFrame(sorted(rows), columns=["digest", "kind", "value"])

    mentions = materialize(
        docs.select(F.xxhash64(text).alias("digest"), F.col(text).alias("content")).where("content <> ''")
        .mapInPandas(find, "digest long, kind string, value string"), "mentions")
    redrawn = resolve_collisions(mentions.select("kind", "value").distinct(), key)
    digest, attempts = free_name(docs, "_digest"), free_name(docs, "_attempts")
    by_text = materialize(
        mentions.join(redrawn, ["kind", "value"]).groupBy(F.col("digest").alias(digest))
        .agg(F.collect_set(F.concat_ws("\t", "kind", "value", "attempt")).alias(attempts)), "attempts")

    @F.pandas_udf("string")
    def replace(texts: pd.Series, redraws: pd.Series) -> pd.Series:
        out = []
        for t, r in zip(texts, redraws, strict=True):
            pairs = (x.split("\t") for x in (r if r is not None else ()))
            out.append(t and replace_entities(t, key, {(k, v): int(a) for k, v, a in pairs}))
        return pd.Series(out, dtype=object)

    return (docs.join(by_text, F.xxhash64(text) == F.col(digest), "left")
            .withColumn(text, replace(F.col(text), F.col(attempts))).select(*docs.columns))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in the place of personal data."""
    return replace_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
