"""Best-fit packing of token sequences: length patterns fitted by non-negative least squares."""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.llm.common import free_name, gapless_ranks, read_table, ship_package, small_table
from carepath.llm.tokens import WORDS_REMEMBERED, Remembered, once_per_worker, tokenizer_file

if TYPE_CHECKING:
    from tokenizers import Tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 2048
END_ID = 0
PATTERN_BINS = 256
PATTERN_PARTS = 4
# Accented letters beside the ASCII ones, up to U+024F; every version of Unicode counts them as letters.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def piece_encoder(t: Tokenizer, remembered: int = WORDS_REMEMBERED) -> Callable[[str], bytes | None]:
    """Token ids of plain texts under a byte-level tokenizer, as little-endian unsigned 32-bit numbers.

    Such a tokenizer cuts a text into pieces and merges the bytes of each on its own. So the ids of pieces
    are remembered, and the tokenizer's model is asked for new ones directly, which takes a fraction of the
    time of encoding them as texts. Gives None for what only the library can cut: texts with characters
    beyond ASCII and Latin letters or with an added token, and all texts under tokenizers of another kind.
    """
    config = json.loads(t.to_str())
    before = config["pre_tokenizer"] or {}
    if config["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
        return lambda text: None
    plain = re.compile(rf"[ -~\t-\r{LATIN}]*")
    pieces = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")
    added = [token["content"] for token in config["added_tokens"] if not (t.encode_special_tokens and token["special"])]
    # Pieces have printable bytes as they are and the others as the signs from U+0100 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    signs = {code: 256 + i for i, code in enumerate(sorted(set(range(256)) - printable))}
    merge = t.model.tokenize
    known = Remembered(lambda piece: packed_ids([token.id for token in merge(piece.encode().decode("latin-1").translate(signs))]),
                       remembered)

    def encode(text: str) -> bytes | None:
        if not plain.fullmatch(text) or added and any(content in text for content in added):
            return None
        return b"".join(map(known.__getitem__, pieces.findall(text)))

    return encode


def id_encoder(tokenizer: bytes) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    The byte-level pre-tokenizer never joins a character to white space behind it. So a text that isn't
    plain is encoded by its words, each with the white space before it, and their ids are remembered.
    Texts with the separators U+001C to U+001F, which not every library counts as white space, are
    encoded whole.
    """
    from tokenizers import Tokenizer

    t = Tokenizer.from_buffer(tokenizer)
    word, unclear = re.compile(r"\s*\S+|\s+"), re.compile("[\x1c-\x1f]")
    plain = piece_encoder(t)

    def whole(text: str) -> bytes:
        ids = plain(text)
        return packed_ids(t.encode_batch_fast([text], add_special_tokens=False)[0].ids) if ids is None else ids

    known = Remembered(whole)

    def encode(texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            ids = plain(text)
            if ids is None:
                ids = whole(text) if unclear.search(text) else b"".join(map(known.__getitem__, word.findall(text)))
            yield ids

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Encode whole texts and cut those longer than ``capacity`` tokens.

    One row for each piece: ``key``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). Every document ends with id 0, so a NULL
    or empty text is one token. Of a document that is cut, all pieces but the first are full.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as f:
        tokenizer = f.read()
    version = f"{tokenizer_path}:{zlib.crc32(tokenizer)}"
    end = END_ID.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = once_per_worker(version, lambda: id_encoder(tokenizer))
        for batch in batches:
            rows = []
            for k, ids in zip(batch["k"], encoder(batch["content"]), strict=True):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(k, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["k", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("content"))
            .mapInPandas(encode, f"k {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("k", key))


def length_patterns(bins: int, parts: int) -> np.ndarray:
    """All ways to fill ``bins`` with at most ``parts`` parts, largest first, zeros for absent parts."""
    rows = np.array([[n] for n in range(bins, 0, -1)])
    for left in range(parts - 1, 0, -1):
        room = bins - rows.sum(1)
        # The next part is no larger than the last, and the rest must still fit in what is left.
        low, high = -(-room // left), np.minimum(room, rows[:, -1])
        count = np.maximum(high - low + 1, 0)
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        rows = np.column_stack([np.repeat(rows, count, 0), np.repeat(low, count) + step])
    return rows[rows.sum(1) == bins]


def nonnegative_fit(patterns: np.ndarray, counts: np.ndarray) -> dict[int, float]:
    """Repeat counts of patterns whose parts add up to ``counts`` by non-negative least squares.

    Lawson and Hanson's active-set method. ``counts`` is indexed by part size, with 0 at size 0. At
    most one pattern per size ends up in use, so rounding the result loses little.
    """
    used: list[int] = []
    matrix, x = np.zeros((len(counts), 0)), np.zeros(0)
    for _ in range(3 * len(counts)):
        rest = counts - matrix @ x
        rest[0] = 0
        gain = rest[patterns].sum(1)
        gain[used] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-6 * max(1.0, counts.sum()):
            break
        column = np.bincount(patterns[best], minlength=len(counts)).astype(float)
        column[0] = 0
        used, matrix, x = [*used, best], np.column_stack([matrix, column]), np.append(x, 0.0)
        while True:
            # The tiny weight keeps the equations solvable when patterns nearly depend on each other.
            fit = np.linalg.solve(matrix.T @ matrix + 1e-9 * np.eye(len(x)), matrix.T @ counts)
            if fit.min() > 0:
                x = fit
                break
            low = fit <= 0
            x = x + (x[low] / np.maximum(x[low] - fit[low], 1e-300)).min() * (fit - x)
            keep = (x > 1e-9) & ~(low & (x <= 1e-9))
            used, matrix, x = [u for u, k in zip(used, keep, strict=True) if k], matrix[:, keep], x[keep]
            if not used:
                break
    return dict(zip(used, x.tolist(), strict=True))


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[dict[str, int]]:
    """Places for pieces of each length, as runs of ranks within a length and of sequences.

    Lengths are rounded up to 256 bins, patterns of up to four parts that fill a sequence are fitted
    to the histogram, and their rounded repeat counts are dealt out. What is left is packed by best
    fit on exact lengths, a pattern at a time: the longest piece, then again and again the longest
    that still fits, repeated while pieces last. The work depends on the number of lengths, not of
    pieces.
    """
    left = {n: c for n, c in histogram.items() if c}
    taken = dict.fromkeys(left, 0)
    runs: list[dict[str, int]] = []
    sequence = 0

    def place(length: int, count: int, first: int, part: int) -> None:
        runs.append({"_length": length, "_from": taken[length], "_to": taken[length] + count,
                     "_sequence": first, "_part": part})
        taken[length] += count
        left[length] -= count

    width = -(-capacity // PATTERN_BINS)
    bins = capacity // width
    members: dict[int, list[int]] = {}
    for n in sorted(left, reverse=True):
        members.setdefault(-(-n // width), []).append(n)
    available = np.zeros(bins + 2, dtype=np.int64)
    for b, lengths in members.items():
        available[b] = sum(left[n] for n in lengths)
    patterns = length_patterns(bins, PATTERN_PARTS)
    fitted = nonnegative_fit(patterns, available[:bins + 1].astype(float)) if left else {}
    for p, repeats in sorted(fitted.items(), key=lambda item: -item[1]):
        sizes, times = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        repeats = int(min(round(repeats), (available[sizes] // times).min()))
        if repeats < 1:
            continue
        for part, b in enumerate(patterns[p][patterns[p] > 0].tolist()):
            first, wanted = sequence, repeats
            available[b] -= repeats
            for n in members[b]:
                count = min(wanted, left[n])
                if count:
                    place(n, count, first, part)
                    first, wanted = first + count, wanted - count
        sequence += repeats
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for n, c in left.items():
        counts[n] = c
    while counts.any():
        parts: list[int] = []
        room, free = capacity, counts.copy()
        while room and (fits := np.flatnonzero(free[:room + 1])).size:
            n = int(fits[-1])
            times = int(min(free[n], room // n))
            parts += [n] * times
            free[n] -= times
            room -= n * times
        sizes, times = np.unique(parts, return_counts=True)
        repeats = int((counts[sizes] // times).min())
        for part, n in enumerate(parts):
            place(n, repeats, sequence, part)
        counts[sizes] -= times * repeats
        sequence += repeats
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows with a ``length`` of 1 to ``capacity`` tokens; adds ``sequence_id`` and ``offset``.

    ``offset`` is the place in the sequence, without gaps. Columns of those names are replaced; rows
    of NULL length are refused. Other NULLs and repeated rows are packed like any other row. The Spark
    driver sees the histogram of lengths, at most ``capacity`` rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    key, rank = free_name(pieces, "_key"), free_name(pieces, "_rank")
    stored = materialize(pieces.withColumn(key, F.xxhash64(*pieces.columns)), "pieces")
    histogram = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    if None in histogram or histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"length must lie between 1 and {capacity}")
    runs = small_table(pieces.sparkSession, plan_packing(histogram, capacity),
                       "_length: bigint, _from: bigint, _to: bigint, _sequence: bigint, _part: int")
    ranked = gapless_ranks(stored, ["length"], key, rank, sum(histogram.values()))
    # The runs' number is bounded by the lengths and patterns, whatever the number of pieces.
    placed = ranked.join(F.broadcast(runs), (F.col("length") == F.col("_length"))
                         & (F.col(rank) >= F.col("_from")) & (F.col(rank) < F.col("_to")))
    before = Window.partitionBy("sequence_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("sequence_id", F.col("_sequence") + F.col(rank) - F.col("_from"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of 2,048 tokens; ids are given by checksum."""
    pieces = token_pieces(docs, tokenizer_file(BYTE_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2,048 tokens as the fit finds."""
    return pack_texts(read_table(spark, data_dir, "documents"))
