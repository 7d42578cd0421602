"""Operators that compare documents, against brute force on small tables."""

import numpy as np
import pandas as pd
import pytest
import xxhash

from carepath.llm import decontamination, privacy, repeats, secrets, simhash
from tests.llm.conftest import prose


@pytest.mark.parametrize(("hot_pieces", "shard_bytes"), [
    (repeats.HOT_PIECES, repeats.SHARD_BYTES), (3, repeats.SHARD_BYTES), (repeats.HOT_PIECES, 5_000), (3, 5_000)])
def test_repeated_passages_match_brute_force(odd_docs, no_docs, monkeypatch, hot_pieces, shard_bytes):
    monkeypatch.setattr(repeats, "HOT_PIECES", hot_pieces)
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    passage = prose(500, 20)
    more = docs.sparkSession.createDataFrame(
        [(60 + i, f"{prose(600 + i, i)} {passage} {prose(700 + i, i)}", "", 0) for i in range(12)]
        + [(80, "ab" * 200, "", 0), (81, "ba" * 100, "", 0), (82, "x" * 49, "", 0), (83, "x" * 49, "", 0)], docs.schema)
    # Over many partitions, equal strings only meet in the shards.
    docs = docs.unionAll(more).repartition(16, "doc_id") if shard_bytes == 5_000 else docs.unionAll(more).coalesce(2)
    assert (len(repeats.hot_grams(docs.selectExpr("doc_id doc", "crc32(text) crc", "if(length(text) > 49, text, null) content")))
            > 0) == (hot_pieces == 3)
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    first = {}
    for i in sorted(data):
        for p in range(len(data[i]) - 49):
            first.setdefault(data[i][p:p + 50], i)
    for r in repeats.remove_repeats(docs).collect():
        b = data[r.doc_id]
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < r.doc_id:
                gone[p:p + 50] = True
        assert bytes(r.kept_bytes) == bytes(np.frombuffer(b, np.uint8)[~gone]), r.doc_id
        assert sum(x.last - x.first for x in r.removed) == gone.sum()
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(no_docs).count() == 0


def test_a_passage_of_all_documents_is_dealt_to_many_shards():
    passage = prose(500, 12)
    texts = [f"{prose(1000 + i, 9)} {passage} {prose(3000 + i, 9)}".encode() for i in range(400)]
    pieces, at, data = repeats.cut_pieces(pd.DataFrame({"doc": range(400), "crc": range(400)}), texts)
    grams, n = np.unique(pieces["gram"], return_counts=True)
    hot = grams[n > 100]
    own = np.isin(pieces["gram"], hot)
    dealt = [n for shard, n, _ in repeats.deal_pieces(pieces[own], at[own], data, hot, 50) if shard >= 0]
    assert len(dealt) == 50 and max(dealt) < 0.1 * sum(dealt)


def test_parcels_grow_with_the_text_and_not_with_its_square(spark, monkeypatch):
    assert repeats.shard_count(6 * 10**9) == repeats.shard_count(12 * 10**9) <= 512
    passage = prose(900, 40)
    docs = spark.createDataFrame([(i, f"{prose(i, 60)} {passage} {prose(i // 2, 50)}") for i in range(60)], "doc_id long, text string")
    whole = sorted(repeats.remove_repeats(docs).collect())
    assert sum(len(r.removed) for r in whole) == 59
    # Two large shards, searched in many parts, find the same.
    monkeypatch.setattr(repeats, "MOST_SHARDS", 2)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2_000)
    assert sorted(repeats.remove_repeats(docs).collect()) == whole


def test_repeated_passages_keep_large_keys_apart_beside_a_null_key(spark):
    text = prose(1, 30)
    rows = [(None, text), (2**60, text), (2**60 + 1, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = {r.doc_id: bytes(r.kept_bytes).decode() for r in repeats.remove_repeats(docs).collect()}
    assert kept == {None: text, 2**60: text, 2**60 + 1: ""}


def test_simhash_components_match_brute_force(spark, odd_docs, no_docs):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = prose(900, 400).split()
    near = [(200 + i, " ".join([*base[:i * 7], "changed", *base[i * 7 + 1:]]), "", 0) for i in range(40)]
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).unionAll(
        spark.createDataFrame(near, odd_docs.schema))
    prints = {r.doc_id: plain(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            if least < group[i]:
                group[i], changed = least, True
    got = simhash.group_near_duplicates(docs).collect()
    assert {r.doc_id: r.simhash % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == group
    assert simhash.group_near_duplicates(odd_docs).count() == odd_docs.count()
    assert simhash.group_near_duplicates(no_docs).count() == 0
    assert {r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()} == set(group.values())


def test_linked_fingerprints_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 12)
    values = {int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 6), replace=False))
              for c in centres for _ in range(25)}
    group = {v: v for v in values}
    for _ in range(40):
        group = {v: min(group[w] for w in values if (v ^ w).bit_count() <= 4) for v in values}
    prints = spark.createDataFrame([(v, 1) for v in values], "simhash long, n long")
    got = {r.node: r.component for r in simhash.link_fingerprints(prints).collect()}
    pairs = {}
    for v in values:
        assert pairs.setdefault(got[v], group[v]) == group[v]
    assert len(set(got.values())) == len(set(group.values()))


def test_lists_of_fingerprints_are_never_broadcast(spark, monkeypatch):
    plans, components = [], simhash.connected_components

    def note_plan(links, left, right):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links, left, right)

    monkeypatch.setattr(simhash, "connected_components", note_plan)
    prints = spark.range(300).selectExpr("xxhash64(id) simhash", "1L n")
    assert simhash.link_fingerprints(prints).count() == 300
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)


def test_benchmark_items_are_found_despite_replaced_words(spark, odd_docs, no_docs):
    item = prose(1000, 30)
    replaced = " ".join("other" if i % 6 == 5 else w for i, w in enumerate(item.split()))
    rows = [(1, f"{prose(1, 50)} {item} {prose(2, 9)}"), (2, f"{replaced.upper()}!"), (3, prose(3, 80)), (4, None), (5, ""),
            (6, f"{prose(6, 50)} {item} {prose(7, 9)}"), (7, " ".join(item.split()[10:26]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short"), (9, item)], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5}
    leak = decontamination.find_leaks(docs.where("doc_id = 1"), benchmark).collect()
    assert [(r.item_id, r.first_word, r.same_words, r.item_words) for r in leak] == [(9, 50, 30, 30)]
    assert decontamination.remove_contaminated(odd_docs, benchmark).columns == odd_docs.columns
    assert decontamination.remove_contaminated(no_docs, benchmark).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.where("false")).count() == 7


def test_surrogates_keep_type_and_coreference(spark, odd_docs, no_docs):
    # All persons, addresses and numbers are made up for this test.
    text = "Write to Jo.Doe7@mail.example.com or JO.DOE7@MAIL.EXAMPLE.COM, call +1 (212) 555-0147, pay 4111 1111 1111 1111."
    rows = [(1, text), (2, "Call +1 212 555 0147 from 10.1.2.3. Version 4.0.2 is out."), (3, "Mrs Anna Smith met Mr Smith."),
            (4, None), (5, "")]
    out = {r.doc_id: r.text for r in privacy.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), key="k").collect()}
    mails = privacy.find_entities(out[1])
    assert [k for _, _, k, _ in mails] == ["email", "email", "phone", "card"]
    assert mails[0][3] == mails[1][3] and "jo.doe7" not in out[1].lower() and "555-0147" not in out[1]
    assert privacy._luhn(mails[3][3]) == 0 and len(out[1]) == len(text)
    assert mails[2][3] == privacy.find_entities(out[2])[0][3] and "Version 4.0.2 is out." in out[2]
    names = out[3].rstrip(".").split(" ")
    assert names[1].lower() in [n.lower() for n in privacy.NAMES["female"]] and names[2] == names[5] != "Smith"
    assert out[4] is None and out[5] == ""
    assert privacy.replace_personal_data(odd_docs).count() == odd_docs.count()
    assert privacy.replace_personal_data(no_docs).count() == 0


def test_addresses_of_single_digits_are_found():
    assert [e[2:] for e in privacy.find_entities("The name server is 8.8.8.8 now.")] == [("ip", "8.8.8.8")]


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    values = [f"{i:02d}" for i in range(0, 60, 2)]
    entities = spark.createDataFrame([("phone", v) for v in values], "kind string, value string")
    redrawn = {(r.kind, r.value): r.attempt for r in privacy.resolve_collisions(entities.where("value < '12'"), "k").collect()}
    final = [privacy.surrogate("k", "phone", v, redrawn.get(("phone", v), 0)) for v in values if v < "12"]
    assert len(set(final)) == len(final) and not set(final) & {v for v in values if v < "12"}


def test_people_of_one_family_name_stay_distinct(spark):
    # All persons are made up for this test; there are more of them than names to draw from.
    given = [a + b for a in ("Al", "Ber", "Cor", "Dan", "Él", "Fre") for b in ("do", "in", "mar", "ric", "ton", "vin", "wald")]
    rows = [(i, f"Mr {name} Smith met Mr {name} Jones and Mr Smith.") for i, name in enumerate(given)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = [r.text.rstrip(".").split(" ") for r in privacy.replace_personal_data(docs, key="k").collect()]
    assert len({w[1] for w in out}) == len({w[5] for w in out}) == len(given)
    assert len({w[2] for w in out}) == 1 and all(w[2] == w[9] != w[6] for w in out)


def test_short_family_names_do_not_run_out(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    entities = spark.createDataFrame([("family", a + b) for a in letters for b in letters], "kind string, value string")
    redrawn = {r.value: r.attempt for r in privacy.resolve_collisions(entities, "k").collect()}
    final = {privacy.surrogate("k", "family", a + b, redrawn.get(a + b, 0)) for a in letters for b in letters}
    assert len(final) == 676 and all(len(name) > 2 for name in final)


def test_values_of_secret_names_are_candidates(spark):
    # All secrets are made up for this test.
    rows = [(1, 'Winter2024! is set: password = "Winter2024!"', ["Winter2024!"]), (2, "password: hunter2hunter", ["hunter2hunter"]),
            (3, '{"api_key": "abcdefghijklmnopqrstuvw", "n": 1}', ["abcdefghijklmnopqrstuvw"]),
            (4, "my_token=a1b2c3d4e5f6a7b8c9d0 and secret='two words'", ["a1b2c3d4e5f6a7b8c9d0", "two words"]),
            (5, "Authorization: Bearer abcdefgh", ["abcdefgh"]), (6, 'password = "" or the password alone', []), (7, None, [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected array<string>")
    found = secrets.find_candidates(docs).collect()
    for i, text, expected in rows:
        own = [r for r in found if r.doc_id == i]
        assert [r.candidate for r in own] == expected
        assert all(text[r.position:].startswith(r.candidate) for r in own)
        assert all(r.before.endswith(("=", "= ", '"', "'", ": ", "Bearer ")) for r in own)


def test_forest_tells_secrets_from_other_strings(spark, no_docs):
    # All keys and digests are made up for this test.
    def key(i):
        return xxhash.xxh128_hexdigest(str(i))

    rows = [(f'then token = "{key(i)}" and', 1) if i % 2 else (f"then commit {key(i)} and", 0) for i in range(200)]
    findings = secrets.find_candidates(spark.createDataFrame(rows, "text string, is_secret int"))
    forest = secrets.fit_secret_filter(findings)
    docs = spark.createDataFrame([(1, f'my token = "{key(901)}" here, my token = "{key(901)}"'), (2, f"a commit {key(902)} here"),
                                  (3, None), (4, "")], "doc_id long, text string")
    found = secrets.scan_secrets(docs, forest).orderBy("position").collect()
    assert [(r.doc_id, r.candidate, r.position) for r in found] == [(1, key(901), 12), (1, key(901), 64)]
    assert secrets.scan_secrets(no_docs, forest).count() == 0


def test_one_row_of_each_group_stays_despite_repeated_and_missing_keys(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, a, "x"), (1, a, "y"), (1, b, "x"), (2, b, "x"), (3, a, "x"), (None, a, "x"), (None, c, "x"), (None, c, "y"), (4, "d", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _chosen string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (1, b), (0, c), (4, "d")])


def test_short_benchmark_items_are_found(spark):
    words = prose(8, 12).split()
    items = {n: " ".join(words[:n]) for n in (1, 3, 5, 6, 9, 12)}
    changed = {n: " ".join("other" if i in places else w for i, w in enumerate(words[:n]))
               for n, places in {6: [2], 9: [4], 12: [3, 7]}.items()}
    docs = [(n, f"Before it, {text}! And after.") for n, text in items.items()]
    docs += [(100 + n, f"before {text} after") for n, text in changed.items()]
    docs += [(200, " ".join(["before", words[1], words[0][::-1], words[2]]))]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    digest = {r.digest: r.doc_id for r in spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "xxhash64(text) digest").collect()}
    leaks = {(digest[r.digest], r.item_id) for r in found}
    assert {(n, n) for n in items} | {(100 + n, n) for n in changed} <= leaks
    assert not any(doc == 200 for doc, _ in leaks)
