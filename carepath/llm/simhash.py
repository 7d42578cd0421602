"""SimHash near-duplicates: an index on byte positions of the fingerprints with a count filter."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.llm.common import connected_components, free_name, read_table, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BYTES = 8

_hash = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: a bit is 1 if it is set in over half of the shingle hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle has its whole word sequence as the only one; no words give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return _hash(b" ".join(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(_hash, shingles), np.uint64, len(words) - shingle_words + 1)
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", out: str = "simhash",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash of each whole text as a signed 64-bit number; NULL counts as an empty text."""
    ship_package(docs.sparkSession)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            prints = np.array([fingerprint(t or "", shingle_words) for t in batch], np.uint64)
            yield pd.Series(prints.view(np.int64))

    of.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(out, F.pandas_udf(of, "long")(F.col(text)))


def _masks(max_bits: int) -> list[tuple[int, int]]:
    """``(index, earlier)`` byte masks as signed 64-bit numbers for each choice of shared positions.

    ``earlier`` covers all positions up to the last chosen one: a pair whose equal bytes there are
    just the chosen ones meets under this choice first.
    """
    def signed(positions) -> int:
        value = sum(0xFF << (8 * p) for p in positions)
        return value - (1 << 64) if value >> 63 else value

    return [(signed(chosen), signed(range(chosen[-1] + 1)))
            for chosen in combinations(range(BYTES), BYTES - max_bits)]


def _first_meeting(difference: Column, index: Column, earlier: Column) -> Column:
    """Whether the equal bytes of a pair up to the last indexed position are just the indexed ones."""
    others = earlier.bitwiseAND(F.bitwise_not(index))
    met = F.lit(True)
    for p in range(BYTES):
        byte = F.lit((0xFF << (8 * p)) - (1 << 64 if p == BYTES - 1 else 0))
        met = met & ((others.bitwiseAND(byte) == 0) | (difference.bitwiseAND(byte) != 0))
    return met


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(node, component)`` of distinct fingerprints (``simhash``, ``n`` rows each) with any link.

    Two fingerprints within ``max_bits`` bits agree in at least ``8 - max_bits`` of their eight bytes.
    The index lists fingerprints by the values of that many byte positions, so a pair that reaches
    the count meets in a list; lists of single bytes would grow with the square of the corpus. In each
    list, fingerprints are first linked to the commonest one. Further pairs are only formed between
    components that are still apart, so a large group of near copies doesn't give all its pairs.

    Lists are joined by sorting. Spark judges them by the size of the stored fingerprints, of which they
    hold 70 entries each, and would otherwise send them whole through its driver.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must lie between 0 and {BYTES - 1}")
    choices = F.array(*[F.struct(F.lit(i).alias("index"), F.lit(e).alias("earlier")) for i, e in _masks(max_bits)])
    close = F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))) <= max_bits

    def listed(df: DataFrame) -> DataFrame:
        return df.select("*", F.explode(choices).alias("c")).select(
            *df.columns, "c.index", "c.earlier", F.col("simhash").bitwiseAND(F.col("c.index")).alias("bytes"))

    lists = listed(prints)
    leaders = lists.groupBy("index", "bytes").agg(
        F.max(F.struct("n", "simhash"))["simhash"].alias("other"), F.count(F.lit(1)).alias("members"))
    near = (lists.join(leaders.where("members > 1").drop("members").hint("merge"), ["index", "bytes"])
            .where((F.col("simhash") != F.col("other")) & close).select("simhash", "other").distinct())
    stars = materialize(connected_components(near, "simhash", "other"), "stars")
    placed = materialize(
        prints.join(stars.withColumnRenamed("node", "simhash"), "simhash", "left")
        .select("simhash", F.coalesce("component", "simhash").alias("component")), "placed")
    a = listed(placed)
    b = a.select(F.col("index").alias("other_index"), F.col("bytes").alias("other_bytes"),
                 F.col("simhash").alias("other"), F.col("component").alias("other_component"))
    difference = F.col("simhash").bitwiseXOR(F.col("other"))
    apart = a.join(b.hint("merge"), (F.col("index") == F.col("other_index")) & (F.col("bytes") == F.col("other_bytes"))
                   & (F.col("simhash") < F.col("other")) & (F.col("component") != F.col("other_component")) & close
                   & _first_meeting(difference, F.col("index"), F.col("earlier")))
    bridges = apart.select("component", "other_component").distinct()
    joined = materialize(connected_components(bridges, "component", "other_component"), "bridges")
    return (placed.join(joined.select(F.col("node").alias("component"), F.col("component").alias("final")),
                        "component", "left")
            .select(F.col("simhash").alias("node"), F.coalesce("final", "component").alias("component")))


def place_fingerprints(texts: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """Stored ``(key, simhash)`` of each row, and ``(simhash, component, component_id)`` of each fingerprint.

    ``texts`` has ``key`` and ``text``. Aggregates are stored before they are joined: Spark can then split a
    fingerprint or a component that a large share of all rows have.
    """
    marked = materialize(add_fingerprints(texts, shingle_words=shingle_words).drop("text"), "fingerprints")
    prints = marked.groupBy("simhash").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("least"))
    nodes = materialize(prints, "distinct_fingerprints")
    linked = link_fingerprints(nodes.select("simhash", "n"), max_bits).withColumnRenamed("node", "simhash")
    named = materialize(nodes.join(linked, "simhash").select("simhash", "component", "least"), "components")
    least = materialize(named.groupBy("component").agg(F.min("least").alias("component_id")), "component_ids")
    return marked, materialize(named.join(least, "component").select("simhash", "component", "component_id"), "placed")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``simhash`` and ``component_id`` for each row.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is
    the smallest non-NULL key that can be reached over links, the row's own included (NULL if the whole
    group has none). NULL and empty texts have fingerprint 0 and are linked like any other; repeated
    rows stay and share a component.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked, placed = place_fingerprints(texts, shingle_words, max_bits)
    return marked.join(placed, "simhash").select(F.col("key").alias(key), "simhash", "component_id")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest key, NULL being greatest.

    Where several rows have that key, any one of them stays.
    """
    marked, placed = place_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    first = marked.join(placed, "simhash").where(F.col("key").eqNullSafe(F.col("component_id")))
    name, component, simhash = (free_name(docs, n) for n in ("_chosen", "_component", "_simhash"))
    # Rows that share a key, or have none, can't be told apart by it; there are few, and they are placed anew.
    several = materialize(marked.groupBy(F.col("key").alias(name)).agg(F.count(F.lit(1)).alias("n"))
                          .where(F.col(name).isNull() | (F.col("n") > 1)).select(name), "several")
    single = materialize(first.select(F.col("key").alias(name)).join(several, name, "left_anti").where(F.col(name).isNotNull()), "chosen")
    alone = docs.join(single, F.col(key) == F.col(name), "left_semi")
    if several.isEmpty():
        return alone
    here = F.col(key).eqNullSafe(F.col(name))
    of_text = placed.select(F.col("simhash").alias(simhash), F.col("component").alias(component), F.col("component_id").alias(name))
    shared = add_fingerprints(docs.join(several, here, "left_semi"), text, simhash).join(of_text, simhash).where(here)
    return alone.unionByName(shared.dropDuplicates([component]).select(*docs.columns))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every document."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
