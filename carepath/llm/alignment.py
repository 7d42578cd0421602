"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut the same bytes into tokens. Tokens that overlap are linked, and linked tokens form
groups, the smallest stretches that both tokenizers bound. Groups are found by pointer jumping: every
token points to the overlapping token that ends farthest to the right, and doubling all pointers at once
leads each token to the last one of its group after a few steps.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.llm.common import read_table, ship_package
from carepath.llm.packing import BYTE_TOKENIZER, packed_ids, piece_encoder
from carepath.llm.tokens import PIECE_MODEL, once_per_worker, tokenizer_file

# Characters of text whose id pairs are counted together, and the longest part of a text that a
# worker remembers, and about how many.
BLOCK_CHARS = 8_000_000
PART_CHARS = 60
PARTS_REMEMBERED = 200_000
# Characters of text whose new parts are encoded together.
GROUP_CHARS = 250_000
# A pair of ids is one number: the first tokenizer's id times this, plus the second's.
ID_SPAN = 1 << 16
SPACE = "▁"
# A text is cut before each space behind a character that isn't white space: no token of either kind
# reaches over such a place.
PARTS = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]*)*| +")

# Every id with each of the three signs that may follow it.
_signed = [f"{i}{sign}" for i in range(ID_SPAN) for sign in ",|;"]

# Number of A's tokens, groups as text (each with its closing sign), and linked id pairs.
Part = tuple[int, str, bytes]


def text_groups(texts: list[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order, in groups that end once they hold ``chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def farthest_overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token, first those of A, then those of B, the overlapping token that ends last.

    Of two that end together, B's is taken; it points to itself. Both must cover the same bytes.
    """
    over_a = np.searchsorted(b_ends, a_ends) + len(a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    last = a_ends[over_b] == b_ends
    return np.concatenate([over_a, np.where(last, np.arange(len(b_ends)) + len(a_ends), over_b)])


def last_of_group(pointers: np.ndarray) -> np.ndarray:
    """The token at which each token's chain of pointers ends, by doubling all pointers until none moves."""
    while True:
        doubled = pointers[pointers]
        if (doubled == pointers).all():
            return pointers
        pointers = doubled


def align_parts(a_ids: np.ndarray, b_ids: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, a_sizes: np.ndarray,
                b_sizes: np.ndarray) -> Iterator[Part]:
    """Alignment of parts from their ids one after the other, their token counts and each id's byte length."""
    a_ends, b_ends = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
    terminal = last_of_group(farthest_overlaps(a_ends, b_ends))
    # Groups are numbered by their terminal token, which is always one of B.
    group = np.cumsum(np.bincount(terminal - len(a_ids), minlength=len(b_ids)) > 0)[terminal - len(a_ids)] - 1
    a_group, b_group = group[:len(a_ids)], group[len(a_ids):]
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.append(ends[1:] != ends[:-1], True)]
    links = a_ids[np.searchsorted(a_ends, ends)].astype("<u4") * np.uint32(ID_SPAN) + b_ids[np.searchsorted(b_ends, ends)].astype("<u4")
    packed = links.astype("<u4").tobytes()
    # Every token is written with the sign behind it, group by group, A before B.
    sign = np.concatenate([np.where(np.append(a_group[1:] != a_group[:-1], True), 1, 0),
                           np.where(np.append(b_group[1:] != b_group[:-1], True), 2, 0)])
    place = np.concatenate([np.arange(len(a_ids)) + np.append(0, np.cumsum(np.bincount(b_group)))[a_group],
                            np.arange(len(b_ids)) + np.cumsum(np.bincount(a_group))[b_group]])
    order = np.empty(len(place), np.int64)
    order[place] = np.concatenate([a_ids, b_ids]) * 3 + sign
    written = list(map(_signed.__getitem__, order.tolist()))
    at_a, at_b = np.cumsum(n_a), np.cumsum(n_b)
    at_link = 4 * (np.searchsorted(ends, a_ends[at_a - 1]) + 1)
    token, link = 0, 0
    for n, next_token, next_link in zip(n_a.tolist(), (at_a + at_b).tolist(), at_link.tolist(), strict=True):
        yield n, "".join(written[token:next_token]), packed[link:next_link]
        token, link = next_token, next_link


def text_aligner(byte_tokenizer: bytes, piece_model: bytes) -> Callable[[list[str]], Iterator[Part | None]]:
    """Alignment of whole texts; None where a tokenizer doesn't give back the bytes of the text.

    Texts are aligned in parts that begin with a space. Short parts are remembered, and new ones of
    several texts are encoded and aligned together.
    """
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    t, sp = Tokenizer.from_buffer(byte_tokenizer), SentencePieceProcessor(model_proto=piece_model)
    t.encode_special_tokens = True
    # Byte-level tokens write printable bytes as they are and the others as the signs from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    to_byte = {chr(code): code for code in printable}
    to_byte |= {chr(256 + i): code for i, code in enumerate(sorted(set(range(256)).difference(printable)))}
    a_bytes = [bytes(map(to_byte.__getitem__, t.id_to_token(i))) for i in range(t.get_vocab_size())]
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
    if max(len(a_bytes), len(b_bytes)) > ID_SPAN:
        raise ValueError(f"vocabularies of more than {ID_SPAN} tokens can't be aligned")
    by_part = not any(SPACE in p.lstrip(SPACE) for p in pieces)
    a_sizes, b_sizes = (np.array([len(x) for x in table]) for table in (a_bytes, b_bytes))
    known: dict[str, Part | None] = {}
    plain = piece_encoder(t, PARTS_REMEMBERED)

    def byte_level_ids(new: list[str]) -> list[bytes]:
        found = list(map(plain, new))
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(others, t.encode_batch_fast([new[i] for i in others], add_special_tokens=False), strict=True):
            found[i] = packed_ids(e.ids)
        return found

    def align_new(new: list[str]) -> dict[str, Part | None]:
        a = byte_level_ids(new)
        # The model puts a space before every text but an empty one.
        b = [ids or [sp.piece_to_id(SPACE)] for ids in sp.encode([part[1:] for part in new], num_threads=1)]

        def given_back(ids: np.ndarray, table: list[bytes]) -> bool:
            return b"".join(map(table.__getitem__, ids.tolist())) == "".join(new).encode("utf-8", "surrogatepass")

        a_ids, n_a = np.frombuffer(b"".join(a), "<u4").astype(np.int64), np.fromiter(map(len, a), np.int64, len(a)) // 4
        n_b = np.fromiter(map(len, b), np.int64, len(b))
        b_ids = np.fromiter(chain.from_iterable(b), np.int64, n_b.sum())
        ends = [np.cumsum(sizes[ids])[np.cumsum(n) - 1] for ids, n, sizes in ((a_ids, n_a, a_sizes), (b_ids, n_b, b_sizes))]
        if (ends[0] == ends[1]).all() and given_back(a_ids, a_bytes) and given_back(b_ids, b_bytes):
            return dict(zip(new, align_parts(a_ids, b_ids, n_a, n_b, a_sizes, b_sizes), strict=True))
        if len(new) == 1:
            return {new[0]: None}
        # Some part isn't given back: halving the parts leads to it.
        half = len(new) // 2
        return align_new(new[:half]) | align_new(new[half:])

    def align(texts: list[str]) -> Iterator[Part | None]:
        if len(known) > PARTS_REMEMBERED:
            known.clear()
        split = [(PARTS.findall(f" {text}") if by_part else [f" {text}"]) if text else [] for text in texts]
        new = list(set().union(*split).difference(known))
        if new:
            known.update(align_new(new))
        for parts in split:
            found = [known[p] for p in parts]
            if not found or None in found:
                yield None
            else:
                n_a, written, links = zip(*found)
                yield sum(n_a), "".join(written), b"".join(links)
        for part in new:
            if len(part) > PART_CHARS:
                del known[part]

    return align


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key`` of each row and how two tokenizers cut a space and the whole text.

    ``byte_tokenizer`` is a byte-level tokenizer file (A), ``piece_model`` a SentencePiece model (B). The
    result has ``n_a``, ``n_b`` and ``n_groups``; ``groups`` as text (``a1,a2|b1;a3|b2,b3``, ids in
    order); and ``links``, the linked id pairs in order, each as a little-endian unsigned 32-bit number,
    A's id times 65,536 plus B's, compressed with zstd. ``block`` and ``row`` number the rows of about
    eight million characters for :func:`count_links`; they differ between runs, so store the result before using them twice. Strings of
    special tokens are plain text. Texts that are NULL, empty or not given back byte for byte by both
    tokenizers have no tokens. Other columns are ignored; repeated rows and keys stay.
    """
    ship_package(docs.sparkSession)
    files = []
    for path in (byte_tokenizer, piece_model):
        with open(path, "rb") as f:
            files.append(f.read())
    version = "alignment:" + ":".join(str(zlib.crc32(f)) for f in files)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, pack = once_per_worker(version, lambda: text_aligner(*files)), zstandard.ZstdCompressor().compress
        block, size, row = uuid4().int >> 65, 0, 0
        for batch in batches:
            at = 0
            # Results leave group by group: written groups take several times the memory of their texts.
            for texts in text_groups(list(batch["content"])):
                rows = []
                for n_a, written, links in (part or (0, "", b"") for part in aligner(texts)):
                    n_groups, row = written.count(";"), row + 1
                    # Every end of a token closes one link, and ends at which both have one close a group.
                    rows.append((n_a, len(links) // 4 + n_groups - n_a, n_groups, written[:-1], pack(links), block, row))
                found = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups", "links", "block", "row"])
                found.insert(0, "k", batch["k"].iloc[at:at + len(texts)].to_numpy())
                yield found
                at, size = at + len(texts), size + sum(map(len, texts))
                if size > BLOCK_CHARS:
                    block, size = uuid4().int >> 65, 0

    # As text, a key beside a NULL one isn't turned into a rounded float.
    given = docs.select(F.col(key).cast("string").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    fields = "n_a long, n_b long, n_groups long, groups string, links binary, block long, row long"
    return given.mapInPandas(align, f"k string, {fields}").select(
        F.col("k").cast(docs.schema[key].dataType).alias(key), *[f.split()[0] for f in fields.split(", ")])


def count_links(aligned: DataFrame) -> DataFrame:
    """``block``, ``row``, ``n_links``, ``n_best`` and ``count_sum`` for each stored row of ``aligned``.

    ``aligned`` has ``block``, ``row`` and ``links`` as :func:`align_texts` gives them. An id pair's count
    is the number of links of the whole corpus that join it. ``n_best`` are the links whose count is the
    highest among all pairs of their B id, and ``count_sum`` adds up the counts of all links. Pairs are
    counted by block before they are shuffled, and counts go back to each block once, so a pair that
    is in every text costs one row for a block. No task gathers more than one block, or the pairs of one
    B id, which the vocabulary bounds.
    """
    def unpack(links: pd.Series) -> list[bytes]:
        return list(map(zstandard.ZstdDecompressor().decompress, links))

    def by_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("block"):
                pair, n = np.unique(np.frombuffer(b"".join(unpack(rows["links"])), "<u4"), return_counts=True)
                yield pd.DataFrame({"block": block, "pair": pair.astype(np.int64), "n": n})

    def add_up(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts, links = counts.sort_values("pair"), unpack(rows["links"])
        at = np.searchsorted(counts["pair"].to_numpy(), np.frombuffer(b"".join(links), "<u4"))
        ends = np.cumsum([0, *(len(x) // 4 for x in links)])
        total = np.append(0, np.cumsum(counts["total"].to_numpy()[at]))[ends]
        best = np.append(0, np.cumsum(counts["best"].to_numpy(np.int64)[at]))[ends]
        return pd.DataFrame({"block": rows["block"], "row": rows["row"], "n_links": np.diff(ends),
                             "n_best": np.diff(best), "count_sum": np.diff(total)})

    pairs = materialize(aligned.select("block", "links").mapInPandas(by_block, "block long, pair long, n long"), "id_pairs")
    totals = materialize(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "pair_counts")
    of_b = Window.partitionBy(F.col("pair") % ID_SPAN)
    ranked = totals.withColumn("best", F.col("total") == F.max("total").over(of_b))
    sent = pairs.select("block", "pair").join(ranked, "pair")
    return (aligned.select("block", "row", "links").groupBy("block").cogroup(sent.groupBy("block"))
            .applyInPandas(add_up, "block long, row long, n_links long, n_best long, count_sum long"))


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token groups and links between two public tokenizers for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_texts(docs, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return stored.drop("links").join(count_links(stored), ["block", "row"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
