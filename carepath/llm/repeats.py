"""Removal of repeated passages: suffix arrays over shards that equal passages always share."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.common import free_name, read_table, ship_package

MATCH_BYTES = 50
GRAM_BYTES = 24
SHARD_BYTES = 2_000_000
# Every block of texts sends something to every shard, so the number of parcels grows with the square of
# the corpus unless shards get larger with it. Up to this many shards hold SHARD_BYTES each.
MOST_SHARDS = 512
BLOCK_BYTES = 2_000_000
# A gram of about this many pieces or more is split by the content of each window. At most MOST_HOT
# grams, the commonest, are; so few fit into every task.
HOT_PIECES = 50_000
MOST_HOT = 200_000
_PRIME = 0x9E3779B97F4A7C15

PIECE = np.dtype([("gram", "<u8"), ("doc", "<i8"), ("crc", "<i8"), ("start", "<i8"), ("windows", "<i8")])
# The same as it is sent. 32 bits of the gram's hash are enough within a shard.
SENT = {"gram": "<u4", "doc": "<i8", "crc": "<u4", "start": "<u4", "windows": "<u4"}
SENT_BYTES = sum(np.dtype(kind).itemsize for kind in SENT.values())
WINDOW = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc", "<i8"), ("crc", "<i8"), ("start", "<i8")])


def least_grams(data: np.ndarray) -> np.ndarray:
    """For each 50-byte window, the least hash of the 24-byte grams in it: equal windows, equal values."""
    h, span = data.astype(np.uint64), 1
    while span < 8:
        longer = h[:-span] * np.uint64(pow(_PRIME, span, 1 << 64))
        longer += h[span:]
        h = longer
        span *= 2
    eight = np.uint64(pow(_PRIME, 8, 1 << 64))
    longer = h[:-16] * eight
    longer += h[8:-8]
    longer *= eight
    longer += h[16:]
    h = longer
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    span, width = 1, MATCH_BYTES - GRAM_BYTES + 1
    while 2 * span <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return np.minimum(h[:len(h) - (width - span)], h[width - span:])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of runs given by their starts and lengths, run after run."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def text_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """The rows of the batches and their texts as bytes, in blocks of about 2 MB."""
    for batch in batches:
        batch = batch[batch["content"].notna()]
        texts = [t.encode("utf-8", "surrogatepass") for t in batch["content"]]
        block = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
        for b in np.unique(block):
            rows = np.flatnonzero(block == b)
            yield batch.iloc[rows], [texts[i] for i in rows]


def cut_pieces(rows: pd.DataFrame, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of texts of 50 bytes or more, their places in the joined bytes, and those bytes.

    A piece holds neighbouring windows with one least gram, so equal windows of a corpus always lie in
    pieces of one gram.
    """
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    least = least_grams(data)
    ends = np.cumsum(lengths)
    inside = np.ones(len(least) + 1, bool)
    # Windows that begin in the last 49 bytes of a text reach into the next one.
    inside[np.minimum(spread(ends - MATCH_BYTES + 1, np.full(len(ends), MATCH_BYTES - 1)), len(least))] = False
    inside[-1] = False
    fresh = inside[:-1].copy()
    fresh[1:] &= (least[1:] != least[:-1]) | ~inside[:-2]
    at = np.flatnonzero(fresh)
    last = inside[:-1] & (~inside[1:] | np.append(fresh[1:], True))
    pieces = np.zeros(len(at), PIECE)
    doc = np.searchsorted(ends, at, side="right")
    pieces["gram"], pieces["start"] = least[at], at - (ends - lengths)[doc]
    pieces["doc"], pieces["crc"] = rows["doc"].to_numpy()[doc], rows["crc"].to_numpy()[doc]
    pieces["windows"] = np.flatnonzero(last) - at + 1
    return pieces, at, data


def words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each of the given places as one number."""
    return data[at[:, None] + np.arange(8)].view("<u8").ravel()


def pack_pieces(pieces: np.ndarray) -> bytes:
    """Pieces column by column; ids as differences, which compress well."""
    return b"".join((np.diff(pieces[name], prepend=0) if name == "doc" else pieces[name]).astype(kind).tobytes()
                    for name, kind in SENT.items())


def unpack_pieces(raw: bytes, n: int) -> np.ndarray:
    pieces, offset = np.empty(n, PIECE), 0
    for name, kind in SENT.items():
        column = np.frombuffer(raw, kind, n, offset)
        pieces[name] = np.cumsum(column) if name == "doc" else column
        offset += column.nbytes
    return pieces


def known_pieces(pieces: np.ndarray, at: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Which pieces equal, byte for byte, a piece of a smaller document."""
    known = np.zeros(len(pieces), bool)
    size = pieces["windows"] + MATCH_BYTES - 1
    # The least gram, the length and a word from each end tell nearly all pieces apart; the bytes then decide.
    keys = pieces["gram"].copy()
    for part in (size.astype(np.uint64), words_at(data, at), words_at(data, at + size - 8)):
        keys = (keys ^ keys >> np.uint64(31)) * np.uint64(_PRIME) + part
    order = np.lexsort((pieces["doc"], keys))
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(order)]
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = pieces["doc"][order] > pieces["doc"][leader]
    copy, first = order[later], leader[later]
    if len(copy):
        same = data[spread(at[copy], size[copy])] == data[spread(at[first], size[copy])]
        known[copy] = np.logical_and.reduceat(same, np.cumsum(size[copy]) - size[copy])
    return known


def cut_windows(pieces: np.ndarray, at: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Every 50-byte window of the pieces, with a 128-bit cryptographic hash in the place of its bytes."""
    place = spread(at, pieces["windows"])
    owner = np.repeat(np.arange(len(pieces)), pieces["windows"])
    body = data.tobytes()
    hashes = b"".join(blake2b(body[p:p + MATCH_BYTES], digest_size=16).digest() for p in place.tolist())
    windows = np.zeros(len(place), WINDOW)
    windows["high"], windows["low"] = np.frombuffer(hashes, "<u8").reshape(-1, 2).T
    windows["doc"], windows["crc"] = pieces["doc"][owner], pieces["crc"][owner]
    windows["start"] = pieces["start"][owner] + place - at[owner]
    return windows


def known_windows(windows: np.ndarray) -> np.ndarray:
    """Which windows equal a window of a smaller document."""
    order = np.lexsort((windows["doc"], windows["low"], windows["high"]))
    high, low, doc = (windows[name][order] for name in ("high", "low", "doc"))
    new = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[:len(order)]
    known = np.zeros(len(windows), bool)
    known[order] = doc > doc[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return known


def join_windows(windows: np.ndarray) -> np.ndarray:
    """Pieces made of neighbouring windows."""
    windows = windows[np.lexsort((windows["start"], windows["crc"], windows["doc"]))]
    doc, crc, start = windows["doc"], windows["crc"], windows["start"]
    new = np.append(True, (doc[1:] != doc[:-1]) | (crc[1:] != crc[:-1]) | (np.diff(start) > 1))[:len(windows)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows))[:len(first)] - 1
    pieces = np.zeros(len(first), PIECE)
    pieces["gram"], pieces["doc"], pieces["crc"] = windows["high"][first], doc[first], crc[first]
    pieces["start"], pieces["windows"] = start[first], start[last] - start[first] + 1
    return pieces


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one number that sorts like them."""
    w = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    for n in (1, 2, 4):
        w = w[:-n] << np.uint64(8 * n) | w[n:]
    return w


def repeated_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(place, rank)`` of all 50-byte windows found more than once; equal windows share a rank.

    Larsson and Sadakane's refinement, stopped at 50 bytes: suffixes are sorted by their first eight
    bytes; then only groups that are still tied are sorted again, by the rank of the suffix 8, 16 and
    18 bytes further on, which doubles the compared length.
    """
    word = eight_bytes(data)
    active = np.argsort(word)
    tied = word[active]
    rank = np.zeros(len(data) + MATCH_BYTES, np.int64)
    group = np.zeros(len(active), np.int64)
    for ahead in (0, 8, 16, 18):
        if ahead:
            key = group << 32 | rank[active + ahead]
            order = np.argsort(key)
            active, group, tied = active[order], group[order], key[order]
        index = np.arange(len(active))
        new = np.append(True, tied[1:] != tied[:-1])[:len(active)]
        first = np.maximum.accumulate(np.where(new, index, 0))
        old = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1])[:len(active)], index, 0))
        group = group + first - old
        rank[active] = group
        single = new & np.append(new[1:], True)[:len(active)]
        active, group = active[~single], group[~single]
    return active, group


def runs_of(pieces: np.ndarray, first: np.ndarray, last: np.ndarray) -> pd.DataFrame:
    """Byte ranges to remove, from the first and last window of each run within its text."""
    return pd.DataFrame({"doc": pieces["doc"], "crc": pieces["crc"], "first": first, "last": last + MATCH_BYTES})


def whole_runs(pieces: np.ndarray) -> pd.DataFrame:
    """The byte ranges of pieces to remove from end to end."""
    return runs_of(pieces, pieces["start"], pieces["start"] + pieces["windows"] - 1)


def find_repeats(pieces: np.ndarray, data: np.ndarray) -> pd.DataFrame:
    """Byte ranges ``(doc, crc, first, last)`` that smaller documents have too, for the pieces of one shard.

    Pieces that equal one of a smaller document go whole. Of the others, those with a gram of their own
    have no window in common with any; only the rest needs the suffix array.
    """
    size = pieces["windows"] + MATCH_BYTES - 1
    at = np.cumsum(size) - size
    known = known_pieces(pieces, at, data)
    rest = np.flatnonzero(~known)
    rest = rest[more_than_once(pieces["gram"][rest])[1]]
    whole = whole_runs(pieces[known])
    data = data[spread(at[rest], size[rest])]
    pieces, size = pieces[rest], size[rest]
    at = np.cumsum(size) - size
    place, rank = repeated_windows(data)
    piece = np.searchsorted(at, place, side="right") - 1
    full = place - at[piece] < pieces["windows"][piece]
    place, rank, piece = place[full], rank[full], piece[full]
    doc = pieces["doc"][piece]
    cuts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1])[:len(rank)])
    smallest = np.repeat(np.minimum.reduceat(doc, cuts), np.diff(np.append(cuts, len(doc)))) if len(cuts) else doc
    gone = np.sort(place[doc > smallest])
    piece = np.searchsorted(at, gone, side="right") - 1
    new = np.append(True, (np.diff(gone) > 1) | (np.diff(piece) > 0))[:len(gone)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(gone))[:len(first)] - 1
    owner = pieces[piece[first]]
    start = owner["start"] + gone[first] - at[piece[first]]
    return pd.concat([whole, runs_of(owner, start, start + gone[last] - gone[first])])


def shard_count(total: int) -> int:
    """Shards for ``total`` bytes of text: more than ``MOST_SHARDS`` only if one would get over 32 times its size."""
    return max(1, min(total // SHARD_BYTES, MOST_SHARDS), total // (32 * SHARD_BYTES))


def shard_keys(pieces: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each piece's gram (upper half) and 32 further bits of its hash (lower half)."""
    return (pieces["gram"] >> np.uint64(32)) % np.uint64(shards) << np.uint64(32) | pieces["gram"] & np.uint64(0xFFFFFFFF)


def find_in_parts(pieces: np.ndarray, data: np.ndarray, part_bytes: int) -> pd.DataFrame:
    """:func:`find_repeats` for a large shard: one part of its grams after the other, to bound the memory."""
    parts = max(1, -(-len(data) // part_bytes))
    if parts == 1:
        return find_repeats(pieces, data)
    size = pieces["windows"] + MATCH_BYTES - 1
    at, part = np.cumsum(size) - size, pieces["gram"] % np.uint64(parts)
    owned = (np.flatnonzero(part == p) for p in range(parts))
    return pd.concat([find_repeats(pieces[own], data[spread(at[own], size[own])]) for own in owned if len(own)])


def by_shard(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard among the keys, with the indices of its keys in their order."""
    shard = (keys >> np.uint64(32)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else ():
        yield int(shard[rows[0]]), rows


def deal_pieces(pieces: np.ndarray, at: np.ndarray, data: np.ndarray, hot: np.ndarray,
                shards: int, window_shards: int | None = None) -> list[tuple[int, int, bytes]]:
    """``(shard, n, packed)``: the pieces of one block for the shards that search them.

    Shards from 0 hold pieces with their bytes. Those from ``shards`` on hold single windows of ``hot``
    grams, dealt by the windows' own content over ``window_shards`` (as many as for pieces unless given):
    windows take far more room than the text they come from. Negative ones hold what the block has decided already.
    """
    pack = zstandard.ZstdCompressor(level=2).compress
    known = known_pieces(pieces, at, data)
    decided = pieces[known]
    pieces, at = pieces[~known], at[~known]
    out = []
    split = np.isin(pieces["gram"], hot)
    if split.any():
        windows = cut_windows(pieces[split], at[split], data)
        pieces, at = pieces[~split], at[~split]
        known = known_windows(windows)
        decided = np.concatenate([decided, join_windows(windows[known])])
        windows = windows[~known]
        keys = windows["high"] % np.uint64(window_shards or shards) + np.uint64(shards) << np.uint64(32)
        out += [(shard, len(own), pack(windows[own].tobytes())) for shard, own in by_shard(keys)]
    if len(decided):
        # These pass through a shard of their own, without their bytes.
        out.append((-1 - int(decided["gram"][0] % np.uint64(shards)), len(decided), pack(pack_pieces(decided))))
    for shard, own in by_shard(shard_keys(pieces, shards)):
        body = data[spread(at[own], pieces["windows"][own] + MATCH_BYTES - 1)]
        out.append((shard, len(own), pack(pack_pieces(pieces[own]) + body.tobytes())))
    return out


def more_than_once(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the first of each key, and of all keys found more than once."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
    return np.sort(order[new]), np.sort(order[~(new & np.append(new[1:], True)[:len(keys)])])


def hot_grams(texts: DataFrame) -> np.ndarray:
    """The least grams of about ``HOT_PIECES`` pieces or more: too many for the task of one shard.

    One piece in ``every`` is counted, chosen by its text and place, so a hot gram still has hundreds.
    The count only decides how pieces travel: they are compared exactly either way.
    """
    every = max(1, HOT_PIECES // 800)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, contents in text_blocks(batches):
            pieces = cut_pieces(rows, contents)[0]
            mixed = (pieces["crc"].astype(np.uint64) << np.uint64(32) ^ pieces["start"].astype(np.uint64)) * np.uint64(_PRIME)
            grams, n = np.unique(pieces["gram"][(mixed >> np.uint64(33)) % np.uint64(every) == 0], return_counts=True)
            yield pd.DataFrame({"gram": grams.view(np.int64), "n": n})

    counts = texts.mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    hot = counts.where(F.col("n") * every > HOT_PIECES).orderBy(F.desc("n")).limit(MOST_HOT)
    return np.array([r["gram"] for r in hot.collect()], np.int64).view(np.uint64)


def shared_grams(texts: DataFrame, shards: int) -> DataFrame:
    """``(doc, grams)``: keys of the least grams of each text that another text has as well.

    Only 32 bits of each hash are shuffled, once for a block of texts: within one shard few grams agree
    by chance, and those that do only cost a look at their bytes. What a block already finds shared
    passes through shards of its own (negative numbers), so a gram of very many texts gathers nowhere.
    """
    def note(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=1)

        def packed(shard: int, keys: np.ndarray, docs: np.ndarray) -> tuple[int, bytes, bytes]:
            # Neighbouring ids differ little, so their differences compress well.
            return shard, pack.compress(keys.tobytes()), pack.compress(np.diff(docs, prepend=0).tobytes())

        for rows, contents in text_blocks(batches):
            pieces = cut_pieces(rows, contents)[0]
            keys, docs = shard_keys(pieces, shards), pieces["doc"]
            single, repeated = more_than_once(keys)
            single_keys, single_docs = keys[single], docs[single]
            out = [packed(shard, single_keys[own].astype("<u4"), single_docs[own]) for shard, own in by_shard(single_keys)]
            if len(repeated):
                out.append(packed(-1 - int(keys[repeated[0]] >> np.uint64(32)), keys[repeated], docs[repeated]))
            yield pd.DataFrame(out, columns=["shard", "grams", "docs"])

    def share(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        doc = np.concatenate([np.cumsum(np.frombuffer(unpack(d), "<i8")) for d in group["docs"]])
        keys = np.frombuffer(b"".join(map(unpack, group["grams"])), "<u4" if key[0] >= 0 else "<u8")
        if key[0] >= 0:
            both = more_than_once(keys)[1]
            doc, keys = doc[both], keys[both].astype("<u8") | np.uint64(int(key[0]) << 32)
        order = np.argsort(doc, kind="stable")
        doc, keys = doc[order], keys[order]
        cuts = np.flatnonzero(np.append(True, np.diff(doc) != 0)[:len(doc)])
        return pd.DataFrame({"doc": doc[cuts],
                             "grams": [k.tobytes() for k in np.split(keys, cuts[1:])] if len(cuts) else []})

    return (texts.mapInPandas(note, "shard int, grams binary, docs binary")
            .groupBy("shard").applyInPandas(share, "doc long, grams binary")
            .groupBy("doc").agg(F.collect_list("grams").alias("grams")))


def find_repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, spans)``: byte ranges covered by strings of smaller documents, each with its text's checksum.

    A first pass finds the grams that several texts have. Only the pieces around those are then sent
    to the shards, where suffix arrays decide. Text around a gram of very many pieces is compared window
    by window instead, so that no shard gets all of it.
    """
    ship_package(docs.sparkSession)
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    shards, part_bytes = shard_count(total), SHARD_BYTES
    window_shards = max(1, total // SHARD_BYTES)
    # No NULL among the keys: pandas would turn a column with one into rounded floats.
    columns = (F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("doc"), F.crc32(text).alias("crc"),
               F.when(F.col(key).isNotNull() & (F.octet_length(text) >= MATCH_BYTES), F.col(text)).alias("content"))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, contents in text_blocks(batch[batch["grams"].notna()] for batch in batches):
            pieces, at, data = cut_pieces(rows, contents)
            shared = np.isin(shard_keys(pieces, shards),
                             np.frombuffer(b"".join(g for grams in rows["grams"] for g in grams), "<u8"))
            out = deal_pieces(pieces[shared], at[shared], data, hot, shards, window_shards)
            yield pd.DataFrame(out, columns=["shard", "n", "packed"])

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor()
        raw = [unpack.decompress(packed) for packed in group["packed"]]
        if key[0] >= shards:
            windows = np.frombuffer(b"".join(raw), WINDOW)
            return whole_runs(join_windows(windows[known_windows(windows)]))
        found = np.concatenate([unpack_pieces(r, n) for r, n in zip(raw, group["n"], strict=True)])
        if key[0] < 0:
            return whole_runs(found)
        data = [np.frombuffer(r, np.uint8, offset=n * SENT_BYTES) for r, n in zip(raw, group["n"], strict=True)]
        return find_in_parts(found, np.concatenate(data), part_bytes)

    hot = hot_grams(docs.select(*columns))
    grams = shared_grams(docs.select(*columns), shards).toDF("_doc", "_grams")
    # An outer join on the key alone, like the one that removes the spans: Spark then shuffles the texts
    # once for both.
    runs = (docs.select(key, text).join(grams, F.col(key) == F.col("_doc"), "left")
            .select(*columns, F.col("_grams").alias("grams"))
            .mapInPandas(route, "shard int, n int, packed binary")
            .groupBy("shard").applyInPandas(search, "doc long, crc long, first long, last long"))
    return runs.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last", "crc"))).alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller key.

    Adds ``removed`` (byte ranges, merged and in order) and ``kept_bytes``; columns of those names are
    replaced. Strings are judged on the given texts and don't cross documents. NULL counts as an empty
    text. Rows with a NULL key lose nothing and don't count for others; rows that share a key don't
    take from each other.
    """
    docs = docs.drop(*[c for c in ("removed", "kept_bytes") if c not in (key, text)])
    spans = find_repeated_spans(docs, key, text)
    names = [free_name(docs, f"_{c}") for c in ("doc", "spans")]
    spans = spans.toDF(*names)

    @F.pandas_udf("removed array<struct<first:bigint,last:bigint>>, kept_bytes binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for content, runs in zip(texts, found, strict=True):
            data, merged, parts, at = (content or "").encode("utf-8", "surrogatepass"), [], [], 0
            for run in runs if runs is not None else ():
                if merged and run["first"] <= merged[-1]["last"]:
                    merged[-1]["last"] = max(merged[-1]["last"], run["last"])
                else:
                    merged.append({"first": run["first"], "last": run["last"]})
            for run in merged:
                parts.append(data[at:run["first"]])
                at = run["last"]
            removed.append(merged)
            kept.append(b"".join([*parts, data[at:]]))
        return pd.DataFrame({"removed": removed, "kept_bytes": kept})

    result = free_name(docs, "_result")
    # Of rows that share a key, each takes the spans of its own text.
    own = F.filter(names[1], lambda span: span["crc"] == F.crc32(text))
    return (docs.join(spans, F.col(key) == F.col(names[0]), "left")
            .withColumn(result, cut(F.col(text), own)).select(*docs.columns, f"{result}.*"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from every document, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"])
    return remove_repeats(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
