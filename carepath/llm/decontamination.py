"""Benchmark decontamination: spaced-seed hashing with substitution-tolerant verification."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.llm.common import free_name, let, read_table, words_of

# Five compared words each, # standing for a compared and - for an ignored one. No replacement of every
# fifth word can hit all places where the first one is laid.
SEED_MASKS = ("####-#", "##-#-##")
OVERLAP_WORDS = 13
MIN_SIMILARITY = 0.8
# Shorter items have masks of their own: three words in a row survive the replacements tolerated in items
# of 6 to 12 words, and even shorter items must be found whole.
SHORT_MASK, SHORT_WORDS, WHOLE_WORDS = "###", 12, 5
MAX_BROADCAST_ROWS = 1_000_000
# What separates compared words: white space and ASCII punctuation.
SEPARATORS = r"[\x00-\x20!-/:-@\[-`{-~]+"


def compared_words(text: Column) -> Column:
    """Words in lower case without punctuation, as compared with a benchmark."""
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def masks_for(n_words: int) -> tuple[str, ...]:
    """The masks that find an item of so many words."""
    if n_words <= WHOLE_WORDS:
        return ("#" * n_words,)
    return (SHORT_MASK,) if n_words <= SHORT_WORDS else SEED_MASKS


def seed_hashes(words: Column, masks: Iterable[str] = SEED_MASKS) -> Column:
    """For each mask, the hashes of the compared words where it is laid at each word of the text.

    Near the end, where a mask reaches beyond the text, the words that are left are hashed.
    """
    def laid(h: Column) -> Column:
        return F.array(*[F.transform(h, lambda word, at: F.xxhash64(
            F.lit(mask), word, *[F.get(h, at + i) for i, sign in enumerate(mask) if i and sign == "#"]))
            for mask in masks])

    return let(F.transform(words, lambda w: F.xxhash64(w)), laid)


def _seeds(df: DataFrame, words: Column, key: str, masks: Iterable[str]) -> DataFrame:
    """``key``, ``at`` (the place of the seed's first word) and ``h`` for every seed."""
    return (df.select(key, F.explode(seed_hashes(words, masks)).alias("of_mask"))
            .select(key, F.posexplode("of_mask").alias("at", "h")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Benchmark items found in texts: ``digest`` (64-bit hash of the text), ``item_id`` and counts.

    Spaced seeds of the texts and of the benchmark are joined. Around each hit, text and item are
    compared word by word, so replaced words are tolerated: an item leaks if ``OVERLAP_WORDS`` of its
    words in a row (all of a shorter item) agree with the text in at least ``MIN_SIMILARITY`` of the
    places. ``first_word`` is where the item would begin in the text, ``same_words`` how many of the
    item's ``item_words`` agree there. Items under six words must be found unchanged. NULL and empty
    texts match nothing; copies of a text share one digest and one result.
    """
    items = materialize(benchmark.select(F.col(item).alias("item_id"), compared_words(F.col(item_text)).alias("item_text"))
                        .where(F.size("item_text") > 0).distinct(), "benchmark_items")
    # A text is only searched with the masks that some item needs.
    lengths = [r[0] for r in items.select(F.least(F.size("item_text"), F.lit(SHORT_WORDS + 1))).distinct().collect()]
    masks = sorted({mask for n in lengths for mask in masks_for(n)}) or SEED_MASKS
    own = F.least(F.size("item_text"), F.lit(SHORT_WORDS + 1))
    item_seeds = None
    for n in lengths or [SHORT_WORDS + 1]:
        of_length = _seeds(items.where(own == n), F.col("item_text"), "item_id", masks_for(n))
        item_seeds = of_length if item_seeds is None else item_seeds.unionAll(of_length)
    item_seeds = materialize(item_seeds.select("item_id", "h", F.col("at").alias("item_at")).distinct(), "benchmark_seeds")
    if item_seeds.count() <= MAX_BROADCAST_ROWS:
        item_seeds = F.broadcast(item_seeds)
    texts = docs.select(F.xxhash64(F.col(text)).alias("digest"), F.col(text).alias("content")).where("content <> ''")
    hits = (_seeds(texts, compared_words(F.col("content")), "digest", masks).join(item_seeds, "h")
            .select("digest", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).distinct())
    hits = materialize(hits, "seed_hits")
    wanted = hits.groupBy("digest").agg(F.collect_set(F.struct("item_id", "first_word")).alias("hits"))
    longest = items.agg(F.coalesce(F.max(F.size("item_text")), F.lit(1))).first()[0]
    # Only the words beside each hit leave the projection, not the whole text once for each hit.
    beside = let(compared_words(F.col("content")), lambda words: F.transform("hits", lambda hit: F.struct(
        hit["item_id"].alias("item_id"), hit["first_word"].alias("first_word"),
        F.slice(words, F.greatest(hit["first_word"], F.lit(0)) + 1, longest).alias("words"))))
    return verify(texts.join(wanted, "digest").select("digest", F.inline(beside)).join(items, "item_id"))


def verify(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose aligned words agree closely enough over a long enough stretch."""
    # ``words`` begins at ``first_word``, or at the text's first word where the item begins before it.
    ahead = F.least(F.col("first_word"), F.lit(0))
    same = F.transform("item_text", lambda w, i: F.when(F.get(F.col("words"), ahead + i) == w, 1).otherwise(0))
    stretch = F.least(F.lit(OVERLAP_WORDS), F.size("item_text"))

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda a, b: a + b)

    def best(flags: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(flags) - stretch + 1)
        return F.struct(total(flags).alias("all"),
                        F.array_max(F.transform(starts, lambda s: total(F.slice(flags, s, stretch)))).alias("best"))

    return (pairs.withColumn("m", let(same, best)).where(F.col("m.best") >= MIN_SIMILARITY * stretch)
            .groupBy("digest", "item_id").agg(F.max(F.struct(
                F.col("m.all").alias("same_words"), F.col("first_word"), F.size("item_text").alias("item_words"))).alias("m"))
            .select("digest", "item_id", "m.first_word", "m.same_words", "m.item_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    digest = free_name(docs, "_digest")
    leaks = materialize(find_leaks(docs, benchmark, text).select(F.col("digest").alias(digest)).distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(F.col(text)) == F.col(digest), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with each benchmark item that it holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = materialize(find_leaks(docs, read_table(spark, data_dir, "benchmark")), "leaks")
    ids = docs.select("doc_id", F.xxhash64("text").alias("digest"))
    return ids.join(leaks, "digest").drop("digest")
