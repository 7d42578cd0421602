"""Token counts from a digest cache: each distinct text is encoded once for each tokenizer version."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import new_work_dir, path_exists
from carepath.llm.common import free_name, read_table, ship_package

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# Words remembered by one Python worker before it starts afresh.
WORDS_REMEMBERED = 400_000

_worker: dict[str, Callable] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def once_per_worker(key: str, make: Callable[[], Callable]) -> Callable:
    """``make()``, built once in each Python worker process."""
    if key not in _worker:
        _worker[key] = make()
    return _worker[key]


class Remembered(dict):
    """Results of ``compute`` by word, emptied when full so that memory stays bounded."""

    def __init__(self, compute: Callable, limit: int = WORDS_REMEMBERED):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def piece_counter(model: bytes) -> Callable[[str], int]:
    """Token count of a text under a SentencePiece model, as the library counts it.

    Where no piece of the vocabulary reaches over a space, words separated by single spaces are
    encoded independently, so their counts can be remembered and added up. Texts with other white
    space next to a space, and models of another kind, are encoded whole.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    pieces = (sp.id_to_piece(i) for i in range(sp.get_piece_size()))
    probe = "´ ﬁ Ａ\t x"
    by_word = not any("▁" in p.lstrip("▁") for p in pieces) and sp.normalize(probe) in (
        probe.replace(" ", "▁"), "▁" + probe.replace(" ", "▁"))
    of_word = Remembered(lambda word: len(sp.encode(word)))
    runs = re.compile(r"\s\s|^\s|\s$|▁")

    def count(text: str) -> int:
        if not by_word or runs.search(text):
            return len(sp.encode(text, num_threads=1)) if text else 0
        return sum(map(of_word.__getitem__, text.split(" ")))

    return count


def count_tokens(docs: DataFrame, model_file: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each whole text under a SentencePiece model.

    ``cache`` is a Parquet folder of counts by content digest (SHA-256 of the text, a NULL text
    counting as empty) and tokenizer digest (SHA-256 of the model file). Only digests that it lacks
    are encoded, once however many copies there are, and appended to it. An ``n_tokens`` column in
    the input is replaced; empty tables leave the cache as it is.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    docs = docs.drop("n_tokens")
    digest = free_name(docs, "content_digest")
    keyed = docs.withColumn(digest, F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    missing = keyed.select(F.col(digest).alias("content_digest"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    if path_exists(spark, cache):
        known = spark.read.parquet(cache).where(F.col("tokenizer") == version).select("content_digest")
        missing = missing.join(known, "content_digest", "left_anti")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = once_per_worker(version, lambda: piece_counter(model))
        for batch in batches:
            yield pd.DataFrame({"content_digest": batch["content_digest"], "tokenizer": version,
                                "n_tokens": [count(t) for t in batch["content"]]})

    (missing.groupBy("content_digest").agg(F.first("content").alias("content"))
     .mapInPandas(encode, "content_digest binary, tokenizer string, n_tokens long")
     .write.mode("append").parquet(cache))
    # Two runs may have stored the same digest; the counts are equal.
    counts = (spark.read.parquet(cache).where(F.col("tokenizer") == version)
              .groupBy(F.col("content_digest").alias(digest)).agg(F.max("n_tokens").alias("n_tokens")))
    return keyed.join(counts, digest).drop(digest)


def count_document_tokens(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens.

    Give a lasting ``cache`` folder to encode only texts that no earlier run has counted.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cache = cache or new_work_dir(spark, "token_cache")
    # Sizes are taken before the join, so that it moves ids and digests only.
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(sized, tokenizer_file(PIECE_MODEL), cache).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
