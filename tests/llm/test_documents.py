"""Operators that judge, count, place or score each document, against plain Python versions."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.llm import packing, quality, sharding, tokens, toxicity
from tests.llm.conftest import prose


def test_shards_are_even_and_gapless(odd_docs, no_docs):
    out = sharding.shard_uniformly(odd_docs, 4, seed=1).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter((r.doc_id, r.text) for r in odd_docs.collect())
    for shard in range(4):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(13))
    assert sharding.shard_uniformly(no_docs, 4).count() == 0


def test_communication_matrix_has_exact_sums_and_uniform_mean():
    rows = [100, 0, 7, 393]
    drawn = np.array([sharding.communication_matrix(rows, 8, seed) for seed in range(300)])
    assert (drawn.sum(2) == rows).all() and set(np.unique(drawn.sum(1))) <= {62, 63}
    assert np.allclose(drawn.mean(0)[0], 12.5, atol=1)


def test_large_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(5)
    draws = [sharding.draw_hypergeometric(rng, 10**9, 3 * 10**9, 10**6) for _ in range(400)]
    assert abs(np.mean(draws) - 250_000) < 100 and 370 < np.std(draws) < 500


def test_quality_counts_match_plain_python(odd_docs, no_docs):
    def plain(text):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(covered), failed)

    spark = odd_docs.sparkSession
    line = prose(1, 12)
    extra = spark.createDataFrame([(100, f"{line}\n{line}\nnew {line[:40]}\n"), (101, "a b c d e a b c d e x y"),
                                   (102, "a a a a a a a"), (103, "## of $$ | <b> " * 5)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionAll(extra)
    for r in quality.apply_quality_rules(docs).collect():
        assert plain(r.text) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert not (r.base_failed and r.kept)
    assert quality.apply_quality_rules(no_docs).count() == 0


def test_quality_keeps_prose_and_drops_junk(spark):
    good = "It was the river that he had seen from the garden, and the paper was on the table by then."
    junk = "ab$$$ cd%%% ef### gh*** ij&&& kl$$$ mn%%% op### qr*** st&&& uv$$$ wx%%%"
    docs = spark.createDataFrame([(1, good), (2, junk)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality.apply_quality_rules(docs).collect()} == {1: True, 2: False}


def test_stop_words_count_in_any_case_and_beside_punctuation(spark):
    filler = "river stone lamp winter garden paper cloud music silver table window bread mountain"
    rows = [(1, f"The {filler} (and) it was on. «Der» {filler}"), (2, filler), (3, f"{filler} harbour meadow {filler[::-1]}")]
    out = {r.doc_id: r for r in quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].stop_word_share * out[1].n_words == pytest.approx(6) and out[1].n_words == 32
    # One stop word would decide over the second text, but not over the third.
    assert [out[i].stop_word_share for i in (2, 3)] == [0, 0] and out[2].kept and not out[3].kept


def test_token_counts_equal_the_library_and_are_cached(odd_docs, no_docs, scratch_dir):
    from sentencepiece import SentencePieceProcessor

    path = tokens.tokenizer_file(tokens.PIECE_MODEL)
    sp = SentencePieceProcessor(model_file=path)
    cache = os.path.join(scratch_dir, "cache")
    for _ in range(2):
        out = tokens.count_tokens(odd_docs, path, cache).collect()
        assert len(out) == odd_docs.count()
        assert all(r.n_tokens == len(sp.encode(r.text or "")) for r in out)
        stored = odd_docs.sparkSession.read.parquet(cache)
        assert stored.count() == len({r.text or "" for r in out})
    assert tokens.count_tokens(no_docs, path, cache).count() == 0


def test_word_memory_gives_the_same_tokens_as_whole_texts():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    texts = ["", " ", "a", " a", "a ", "a  b", "a \n b", "a\tb\n\nc d", "x's don't 12,5 €ü", "▁ a", "<s> </s> <|endoftext|> a",
             "a b  c", "a　 b", "ﬁ ´ x", prose(5, 300)]
    piece, byte = (tokens.tokenizer_file(n) for n in (tokens.PIECE_MODEL, packing.BYTE_TOKENIZER))
    with open(piece, "rb") as f:
        count = tokens.piece_counter(f.read())
    with open(byte, "rb") as f:
        ids = packing.id_encoder(f.read())
    sp, t = SentencePieceProcessor(model_file=piece), Tokenizer.from_file(byte)
    for text, encoded in zip(texts, ids(texts), strict=True):
        assert count(text) == len(sp.encode(text)), text
        assert np.frombuffer(encoded, "<u4").tolist() == t.encode(text, add_special_tokens=False).ids, text


def test_pieces_of_plain_texts_are_merged_without_encoding_texts(texts_encoded):
    from tokenizers import Tokenizer

    texts = ["It's 12,5 €", "don't you'LL\n\n  x_1 Größe×2 ŝ  ", "\t a\x0b\x0c\r b''s<|endoftext|> ", "été<|endoftext|", prose(6, 300)]
    path = tokens.tokenizer_file(packing.BYTE_TOKENIZER)
    t = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        found = list(packing.id_encoder(f.read())(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [t.encode(text, add_special_tokens=False).ids for text in texts]
    assert texts_encoded == [" €", " Größe×2", "\x0b\x0c\r b''s<|endoftext|>"]


def test_the_fit_recovers_counts_made_of_patterns():
    patterns = packing.length_patterns(16, 4)
    repeats = np.random.default_rng(7).integers(0, 9, len(patterns))
    counts = np.bincount(patterns.ravel(), np.repeat(repeats, 4), 17).astype(float)
    fitted = packing.nonnegative_fit(patterns, counts)
    made = sum(x * np.bincount(patterns[p], minlength=17) for p, x in fitted.items())
    assert min(fitted.values()) > 0 and np.abs(made - counts)[1:].max() < 0.01 * counts[1:].max()


def test_packing_places_every_piece_once(odd_docs, no_docs):
    out = packing.pack_texts(odd_docs).collect()
    by_sequence = {}
    for r in out:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= packing.CAPACITY
    total = sum(r.length for r in out)
    assert len(by_sequence) <= total / packing.CAPACITY * 1.1 + 1
    assert len({r.doc_id for r in out}) == 51
    long = sorted((r.piece, r.start, r.length) for r in out if r.doc_id == 45)
    assert all(length == 2048 for _, _, length in long[1:]) and long[1][1] == long[0][2]
    assert packing.pack_texts(no_docs).count() == 0


def test_packing_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(3)
    histogram = Counter(np.clip(rng.lognormal(6, 0.8, 20_000), 1, 2048).astype(int).tolist())
    runs = packing.plan_packing(dict(histogram))
    placed = Counter()
    used = Counter()
    for r in runs:
        placed[r["_length"]] += r["_to"] - r["_from"]
        for s in range(r["_sequence"], r["_sequence"] + r["_to"] - r["_from"]):
            used[s] += r["_length"]
    assert placed == histogram and max(used.values()) <= 2048
    assert len(used) <= 1.02 * sum(n * c for n, c in histogram.items()) / 2048


def test_toxicity_is_learnt_from_labels(spark, no_docs):
    # Made-up insults stand in for toxic speech.
    rows = [(i, prose(i, 40) + (" grumblefink river" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"))
    rest = docs.where("doc_id >= 400").withColumn("score", toxicity.score_toxicity(docs.text, model)).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in rest]) > 0.98
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    scores = [r[0] for r in odd.select(toxicity.score_toxicity(odd.text, model)).collect()]
    assert scores[0] == scores[1] and 0 <= scores[0] <= 1
    with pytest.raises(ValueError):
        toxicity.fit_toxicity(docs.where("toxic = 0"))


def test_only_texts_chosen_for_the_fit_are_joined_to_labels(spark):
    docs = spark.createDataFrame([(i // 2, prose(i, 5)) for i in range(800)] + [(None, "a"), (7, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 if i % 3 < 2 else None) for i in range(350)] + [(6, 1), (None, 1)], "doc_id long, toxic int")
    joined = docs.join(labels, "doc_id")
    counts = toxicity.class_counts(joined)
    few = toxicity.labelled_texts(docs, labels, counts, rows_per_class=40)
    place = F.pmod(F.xxhash64("doc_id", "text", "toxic"), F.lit(1_000_000)) / 1_000_000
    expected = joined.where(place < F.when(F.col("toxic") == 0, 40 / counts[0]).when(F.col("toxic") == 1, 40 / counts[1]))
    assert Counter(map(tuple, few.collect())) == Counter(map(tuple, expected.collect())) and 40 < few.count() < 120
    plan = few._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2 and plan.count("LeftSemi") == 2


def test_crc_of_ids_is_that_of_little_endian_numbers(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert packing.pack_texts(docs).first().ids_crc32 == zlib.crc32(b"\0\0\0\0")


def test_the_threshold_lies_between_the_classes():
    margins, labels = np.array([-3.0, -2.0, -1.5, -0.5, 0.5]), np.array([0, 0, 0, 1, 1])
    assert toxicity.best_threshold(margins, labels, 0.1) == -1.0
