"""Alignment of two tokenizers, against byte ranges compared pair by pair on whole texts."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from carepath.llm import alignment
from carepath.llm.packing import BYTE_TOKENIZER
from carepath.llm.tokens import PIECE_MODEL, tokenizer_file
from tests.llm.conftest import prose

ODD = ["a  b \n\n c   d ", " ", "  ", "\n x", "x \n  y\t z ", "<|endoftext|> <s> plain", "▁ a", "naïve café ﬁ 　 wide",
       "它们在桌子上。 漢字 カタカナ", "a  b", "x\x00y", "don't 3.14 12345 !!! ...", "tab\t end\r\n new", "😀 🎉🎉 é", "\x1c x \x85 y"]


def test_alignment_matches_all_overlaps_of_whole_texts(spark, odd_docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)
    t, sp = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    t.encode_special_tokens = True
    docs = odd_docs.select("doc_id", "text").unionAll(
        spark.createDataFrame([(100 + i, x) for i, x in enumerate(ODD)], "doc_id long, text string"))
    docs = docs.withColumns({"row": F.lit(1), "k": F.lit("clash")})
    stored = alignment.materialize(alignment.align_texts(docs, *files, key="text"))
    found = stored.join(alignment.count_links(stored), ["block", "row"]).collect()
    assert len(found) == docs.count()

    expected = []
    for r in found:
        data = (" " + r.text).encode() if r.text else b""
        a = t.encode(" " + r.text, add_special_tokens=False) if r.text else None
        b = sp.encode(r.text) if r.text else None
        if not data or t.decode(a.ids) != " " + r.text or "▁" in r.text:
            expected.append(("", []))
            continue
        # A byte-level token has one sign for each of its bytes.
        a_ends = np.cumsum([len(t.id_to_token(i)) for i in a.ids])
        b_ends = np.cumsum([1 if sp.is_byte(i) else len(sp.id_to_piece(i).replace("▁", " ").encode()) for i in b])
        assert a_ends[-1] == b_ends[-1] == len(data)
        spans = [[(s, e, i) for s, e, i in zip([0, *ends], ends, ids)]
                 for ends, ids in ((a_ends, a.ids), (b_ends, b))]
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = ";".join("|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans)
                          for low, high in zip([0, *cuts], cuts))
        links = [(i, j) for s, e, i in spans[0] for s2, e2, j in spans[1] if s < e2 and s2 < e]
        expected.append((groups, links))
    counts = Counter(pair for _, links in expected for pair in links)
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    for r, (groups, links) in zip(found, expected, strict=True):
        assert r.groups == groups, r.text
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.n_a + r.n_b == (groups.count(",") + 2 * r.n_groups)
        assert (r.n_links, r.count_sum) == (len(links), sum(counts[p] for p in links))
        assert r.n_best == sum(counts[p] == highest[p[1]] for p in links)


def test_pointer_doubling_reaches_the_last_token_of_a_long_group():
    a_ends, b_ends = np.arange(2, 2001, 2), np.append(np.arange(1, 2000, 2), 2000)
    assert set(alignment.last_of_group(alignment.farthest_overlaps(a_ends, b_ends))) == {len(a_ends) + len(b_ends) - 1}


def test_the_query_gives_digests_and_zeros(spark, no_docs, scratch_dir):
    text = prose(5, 50)
    for rows, name in (([(1, text), (2, None), (3, "")], "some"), ([], "none")):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/{name}/documents.parquet")
    found = {r.doc_id: r for r in alignment.align_documents(spark, f"{scratch_dir}/some").collect()}
    assert tuple(found[2])[1:] == tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert found[1].n_links == found[1].n_a + found[1].n_b - found[1].n_groups
    assert len(found[1].groups_sha256) == len(hashlib.sha256().hexdigest())
    assert alignment.align_documents(spark, f"{scratch_dir}/none").count() == 0


def test_plain_parts_are_aligned_without_encoding_them_as_texts(texts_encoded):
    files = []
    for name in (BYTE_TOKENIZER, PIECE_MODEL):
        with open(tokenizer_file(name), "rb") as f:
            files.append(f.read())
    assert None not in list(alignment.text_aligner(*files)(["It's a plain text, 12 words.", "Größe × 2"]))
    assert texts_encoded == [" ×"]
