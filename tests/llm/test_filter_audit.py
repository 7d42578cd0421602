"""The filter audit, against filters applied one after the other."""

import re
from itertools import permutations

from carepath.llm.filter_audit import audit_filters, count_failures
from tests.llm.conftest import prose


def plain_steps(docs: list[tuple], fails: dict[str, set], marks: dict) -> dict:
    """Steps of every order from plain sets; ``docs`` are (row, key, part), ``marks`` (quality, toxic) by key."""
    out = {}
    for part in {d[2] for d in docs}:
        own = {d[0]: d[1] for d in docs if d[2] == part}
        removed_by = dict.fromkeys(fails, 0)
        for order in permutations(sorted(fails)):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = left & fails[f]
                left -= gone
                removed_by[f] += len(gone)
                alone = (fails[f] & set(own)).difference(*(fails[g] for g in fails if g != f))
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fails[f] & set(own)) - len(gone), len(alone),
                    sum(marks.get(own[i], (0, 0))[0] == 1 for i in gone), sum(marks.get(own[i], (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def test_every_step_matches_filters_applied_in_turn(spark, odd_docs, no_docs):
    texts = [prose(i, 150 + i) for i in range(0, 100, 5)]
    texts += [texts[0], texts[0] + " #", texts[1].upper(), "A" * 300, "a b " * 200, None, "", "$", texts[2], texts[2], " \n", "É é" * 99]
    rows = [(i, t, ["en", "de", None, ""][i % 4], "x") for i, t in enumerate(texts)] + [(None, texts[3], "en", "x")]
    marks = {i: (i % 2, int(i % 3 == 0)) for i in range(25)}
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(99, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string").repartition(3)
    fails = {f: set() for f in "ABCDE"}
    first = {}
    for i, (_, text, _, _) in enumerate(rows):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search("[#$%&*|]", text),
                 "E": first.setdefault(text, i) < i}
        for f, failed in tests.items():
            if failed:
                fails[f].add(i)
    expected = plain_steps([(i, r[0], r[2] or "") for i, r in enumerate(rows)], fails, marks)
    found = audit_filters(count_failures(docs, labels), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == expected
    assert len(found) == 3 * 600
    assert audit_filters(count_failures(odd_docs, labels, part="shard"), "ABCDE").count() == 2 * 600
    assert audit_filters(count_failures(no_docs, labels, part="shard"), "ABCDE").count() == 0
