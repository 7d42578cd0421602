"""The census, unmatched test names, the feed's drift and the backtest, against plain loops over the same rows."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath import schemas
from carepath.operators import drift, keys, labs, requests, stays
from carepath.operators.labs import LAB_TESTS
from carepath.plans import modeling
from carepath.plans import queries as q
from carepath.sources.tables import read_raw, read_table
from tests.conftest import ts

DAY = 86_400_000_000


def census_by_hand(rows):
    """Walk through all moments at which anything changes, with the set of stays of each patient."""
    rows = [r for r in rows if r[1] is not None and (r[2] is None or r[2] > r[1])]
    if not rows:
        return []
    admitted, discharged = Counter(r[1] // DAY for r in rows), Counter(r[2] // DAY for r in rows if r[2] is not None)
    first, last = min(admitted), max([*admitted, *discharged])
    changes = defaultdict(list)
    for patient, start, end in rows:
        changes[start].append((patient, 1))
        if end is not None:
            changes[end].append((patient, -1))
    for day in range(first, last + 2):
        changes[day * DAY] += []
    present, peak, midnight = Counter(), Counter(), {}
    for at in sorted(changes):
        for patient, change in changes[at]:
            present[patient] += change
            if not present[patient]:
                del present[patient]
        peak[at // DAY] = max(peak[at // DAY], len(present))
        if at % DAY == 0:
            midnight[at // DAY - 1] = len(present)
    return [(dt.date(1970, 1, 1) + dt.timedelta(days=d), admitted[d], discharged[d], midnight[d], peak[d])
            for d in range(first, last + 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_census_counts_each_patient_once(spark, data_root, folder):
    mart = q.clean_mart_once(spark, f"{data_root}/{folder}")
    rows = [tuple(r) for r in mart.select("patient_id", F.unix_micros("admit_ts"), F.unix_micros("discharge_ts")).collect()]
    assert [tuple(r) for r in stays.daily_census(mart).orderBy("day").collect()] == census_by_hand(rows)


def test_the_census_at_midnight_and_with_overlaps(spark):
    mart = spark.createDataFrame([
        ("a", ts("2024-01-01 10:00:00"), ts("2024-01-02 00:00:00")),  # gone when the first day ends
        ("b", ts("2024-01-01 08:00:00"), ts("2024-01-01 12:00:00")),
        ("b", ts("2024-01-01 09:00:00"), ts("2024-01-01 11:00:00")),  # inside the stay above
        ("b", ts("2024-01-01 12:00:00"), ts("2024-01-03 01:00:00")),  # goes on where the first one ends
        ("c", ts("2024-01-03 00:00:00"), None),
        ("d", ts("2024-01-02 05:00:00"), ts("2024-01-02 05:00:00")),  # lasts no time
        ("e", None, ts("2024-01-09 00:00:00")),
    ], "patient_id string, admit_ts timestamp, discharge_ts timestamp")
    found = [tuple(r) for r in stays.daily_census(mart).orderBy("day").collect()]
    assert found == [(dt.date(2024, 1, 1), 4, 2, 1, 2), (dt.date(2024, 1, 2), 0, 1, 2, 1), (dt.date(2024, 1, 3), 1, 1, 1, 2)]
    assert stays.daily_census(mart.where("false")).count() == 0


def changed_characters(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelled_names_find_their_test(spark):
    names = [" wbc", "HÄMOGLOBIN", "ｇｌｕｃｏｓｅ", "hemoglobin a1c", "", "wbd", "\tplatelet\t", "WBC", None]
    rows = [(i, f"e{i % 2}" if i else None, name, None, None) for i, name in enumerate(names * 2)]
    found = {r.test_name: tuple(r)[1:] for r in labs.unmatched_test_names(spark.createDataFrame(rows, schemas.LABS)).collect()}
    assert found == {" wbc": (2, 1, "wbc"), "hämoglobin": (2, 2, "hemoglobin"), "ｇｌｕｃｏｓｅ": (2, 2, "glucose"),
                     "hemoglobin a1c": (2, 2, None), "": (2, 2, None), "wbd": (2, 2, None), "\tplatelet\t": (2, 2, "platelets")}


def test_unmatched_names_of_the_given_tables(spark, data_root):
    folder = f"{data_root}/odd"
    results, encounters = Counter(), defaultdict(set)
    for r in keys.apply_load_rules(read_raw(spark, folder)).accepted("labs").collect():
        if r.test_name is not None and r.test_name.lower() not in LAB_TESTS:
            results[r.test_name.lower()] += 1
            encounters[r.test_name.lower()] |= {r.enc_id} - {None}
    expected = set()
    for name, n in results.items():
        plain = unicodedata.normalize("NFKC", name).strip()
        near = min((changed_characters(plain, t), t) for t in LAB_TESTS if changed_characters(plain, t) * 5 <= len(t)) \
            if any(changed_characters(plain, t) * 5 <= len(t) for t in LAB_TESTS) else (None, None)
        expected.add((name, n, len(encounters[name]), near[1]))
    assert {tuple(r) for r in q.q_unmatched_test_names(spark, folder).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_equals_a_comparison_value_by_value(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    sides = [requests.validate_requests(read_table(spark, folder, "score_requests")).where("valid").collect(),
             q.labeled_mart(spark, folder).collect()]
    found = {r.feature: tuple(r)[1:] for r in q.q_feed_vs_training(spark, folder).collect()}
    assert set(found) == set(schemas.FEATURES)
    for f in schemas.FEATURES:
        known = [[r[f] for r in side if r[f] is not None] for side in sides]
        values = set(known[0]) | set(known[1])
        if f == "sex":
            distance = sum(abs(known[0].count(v) / len(known[0]) - known[1].count(v) / len(known[1])) for v in values) / 2
        else:
            a, b = (np.sort(np.array(k, float)) for k in known)
            v = np.array(sorted(values), float)
            distance = np.abs(np.searchsorted(a, v, "right") / len(a) - np.searchsorted(b, v, "right") / len(b)).max()
        missing = [1 - len(k) / len(side) for k, side in zip(known, sides, strict=True)]
        assert found[f] == pytest.approx((*missing, distance), abs=1e-12)


def test_drift_without_requests_has_no_distance(spark, sf0001):
    mart = q.labeled_mart(spark, sf0001)
    rows = drift.feed_vs_training(mart.where("false"), mart).collect()
    assert len(rows) == len(schemas.FEATURES) and all(r.distance is None and r.requests_missing is None for r in rows)


def test_a_month_is_judged_by_what_was_known_before(spark, sf0001, scratch_dir):
    mart = q.clean_mart_once(spark, sf0001)
    rows = [r for r in mart.collect() if r.readmit_30d is not None and r.admit_ts]
    # Four months are enough to see the rule, and each month costs a fit.
    months = sorted({r.admit_ts.strftime("%Y-%m") for r in rows})[:5]
    early = mart.where(F.date_format("admit_ts", "yyyy-MM") <= months[-1])
    found = {r.month: r for r in modeling.backtest(spark, early, scratch_dir).collect()}
    assert [m.strftime("%Y-%m") for m in sorted(found)] == months[3:]
    for month, r in found.items():
        begin = dt.datetime(month.year, month.month, 1)
        assert r.test_encounters == sum(x.admit_ts.strftime("%Y-%m") == month.strftime("%Y-%m") for x in rows)
        assert r.train_encounters == sum(x.admit_ts < begin and x.discharge_ts is not None
                                         and x.discharge_ts <= begin - dt.timedelta(days=30) for x in rows)
        if r.confusion_matrix:
            assert sum(map(sum, r.confusion_matrix)) == r.test_encounters
    # What happens later changes nothing.
    alone = modeling.backtest(spark, early.where(F.date_format("admit_ts", "yyyy-MM") <= months[3]), f"{scratch_dir}/alone").collect()
    assert len(alone) == 1 and alone[0].train_encounters == found[alone[0].month].train_encounters
    assert alone[0].auc_roc == (None if found[alone[0].month].auc_roc is None else pytest.approx(found[alone[0].month].auc_roc))


def test_requests_are_parsed_once_before_the_feed_is_compared(spark, sf0001, monkeypatch):
    plans = []
    monkeypatch.setattr(drift, "feed_vs_training",
                        lambda valid, mart: plans.append(valid._jdf.queryExecution().optimizedPlan().toString()))
    q.q_feed_vs_training(spark, sf0001)
    assert "valid" in plans[0] and "json" not in plans[0].lower() and "variant" not in plans[0].lower()
