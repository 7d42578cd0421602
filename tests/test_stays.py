"""Overlaps, results known at admission and the readmission curve, against plain loops over the given tables."""

import bisect
from collections import defaultdict

import numpy as np
import pytest

from carepath.operators import intervals, keys, stays
from carepath.operators.labs import LAB_TESTS
from carepath.plans import queries as q
from carepath.sources.tables import read_raw


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    mart = q.clean_mart_once(spark, folder)
    return mart, keys.accepted_labs(read_raw(spark, folder)), mart.collect()


def test_each_overlap_appears_once(tables):
    mart, _, rows = tables
    own = defaultdict(list)
    for r in rows:
        if r.admit_ts:
            own[r.patient_id].append((r.admit_ts, r.enc_id, r.discharge_ts))
    expected = set()
    for patient, of_one in own.items():
        of_one.sort(key=lambda s: s[:2])
        for i, (_, first, end) in enumerate(of_one):
            for start, second, end2 in of_one[i + 1:]:
                ends = [e for e in (end, end2) if e]
                if not ends or start < min(ends):
                    expected.add((patient, first, second, start, min(ends, default=None)))
    found = [tuple(r) for r in stays.overlapping_stays(mart).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_only_earlier_results_are_known_at_admission(tables):
    mart, labs, rows = tables
    patient = {r.enc_id: r.patient_id for r in rows}
    results = defaultdict(list)
    for r in labs.collect():
        if r.enc_id in patient and r.value is not None and r.taken_ts and (r.test_name or "").lower() in LAB_TESTS:
            results[patient[r.enc_id], r.test_name.lower()].append((r.taken_ts, r.lab_id, r.value))
    for of_one in results.values():
        of_one.sort()
    found = {r.enc_id: tuple(r)[1:] for r in stays.labs_at_admission(mart, labs).collect()}
    assert set(found) == set(patient)
    for r in rows:
        expected = []
        for test in LAB_TESTS:
            known = results[r.patient_id, test]
            at = bisect.bisect_left(known, (r.admit_ts,)) if r.admit_ts else 0
            expected.append(known[at - 1][2] if at else None)
        assert found[r.enc_id] == tuple(expected)


def test_the_curve_matches_stays_followed_one_by_one(tables):
    mart, _, rows = tables
    admissions = defaultdict(list)
    for r in rows:
        if r.admit_ts:
            admissions[r.patient_id].append(r.admit_ts)
    end = max(t for own in admissions.values() for t in own)
    durations = []
    for r in rows:
        if r.admit_ts and r.discharge_ts and r.admit_ts <= r.discharge_ts <= end:
            later = min((t for t in admissions[r.patient_id] if t > r.discharge_ts), default=None)
            durations.append((((later or end) - r.discharge_ts).days, later is not None))
    left, expected = 1.0, []
    for day in sorted({d for d, again in durations if again}):
        at_risk, again = sum(d >= day for d, _ in durations), sum(d == day and a for d, a in durations)
        left *= 1 - again / at_risk
        expected.append((day, at_risk, again, pytest.approx(1 - left)))
    assert sorted(map(tuple, stays.readmission_curve(mart).collect())) == expected


def test_intervals_match_samples_drawn_row_by_row(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 400)
    p = np.clip(np.round(0.35 + 0.2 * y + rng.normal(0, 0.15, 400), 2), 0, 1)
    scored = spark.createDataFrame(list(zip(y.tolist(), p.tolist())), "y int, p double")
    found = {r.metric: r for r in intervals.metric_intervals(scored).collect()}
    assert [tuple(r) for r in intervals.metric_intervals(scored.repartition(5)).collect()] == [tuple(r) for r in found.values()]
    steps = sorted(set(p.tolist()), reverse=True)
    samples = []
    for _ in range(3000):
        own = rng.integers(0, 400, 400)
        counts = [[((y[own] == label) & (p[own] == s)).sum() for s in steps] for label in (1, 0)]
        samples.append(counts)
    pos, neg = (np.array([s[i] for s in samples], float) for i in (0, 1))
    plain = np.percentile(intervals.metrics_of_counts(pos, neg, np.array(steps) >= 0.5), [2.5, 97.5], axis=0)
    for i, m in enumerate(intervals.METRICS):
        width = plain[1, i] - plain[0, i]
        assert abs(found[m].lower - plain[0, i]) < 0.12 * width and abs(found[m].upper - plain[1, i]) < 0.12 * width
        assert found[m].lower < found[m].value < found[m].upper
    one_label = {r.metric: tuple(r)[1:] for r in intervals.metric_intervals(scored.where("y = 0")).collect()}
    assert one_label["auc_roc"] == (None, None, None) and one_label["accuracy"][0] is not None
    assert {tuple(r)[1:] for r in intervals.metric_intervals(scored.where("false")).collect()} <= {(None, None, None), (0.0, None, None)}
