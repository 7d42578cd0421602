"""Quarantined rows are loaded once their patient or stay has arrived, whatever stops."""

import datetime as dt

import pytest

from carepath import schemas
from carepath.operators.mart import risk_mart
from carepath.plans import deliveries, replay
from carepath.plans.loading import load_raw_tables, stored_raw

T0, T1 = dt.datetime(2025, 3, 1, 4, 5, 6, 789012), dt.datetime(2025, 3, 4)

FIRST = {
    "patients": [("p1", "M", 50), ("p2", "x", 40)],
    "encounters": [
        ("e1", "p1", T0, T1, True),
        ("e2", "p2", T0, None, None), ("e2", "p2", T0, None, None),  # its patient is mended later
        ("e3", "p3", T0, T1, None),  # its patient comes later, the stay comes again and differs
        ("e4", "p9", T0, T1, None),  # its patient never comes
        ("e5", "p1", T0, T1, True), ("e5", "p1", T0, T1, False),  # contradicts itself
        ("e6", "p3", T0, None, False),  # comes again and is loaded then
        (None, "p1", T0, None, None)],
    "labs": [
        (1, "e1", "wbc", 5.0, T0), (7, "e2", "wbc", float("nan"), T0), (7, "e2", "wbc", float("nan"), T0),
        (8, "e4", "wbc", 1.0, T0), (9, "e6", "Glucose", 0.1, None), (3, "e2", None, None, None),
        (10, "e2", "wbc", 1.0, T0), (10, "e2", "wbc", 2.0, T0)],  # contradicts itself
}
NEXT = {
    "patients": [("p2", "F", 40), ("p3", None, None)],
    "encounters": [("e3", "p3", T0, None, None), ("e3", "p3", T1, None, None), ("e6", "p3", T0, None, False), ("e7", "p8", T0, None, None)],
    "labs": [(7, "e2", "hemoglobin", 12.0, T1), (8, "e7", "wbc", 1.0, T0), (2, "e6", "glucose", 3.0, T1)],
}


def tables(spark, rows: dict, prefix: str = "") -> dict:
    return {t: spark.createDataFrame(r, schemas.RAW[prefix + t]) for t, r in rows.items()}


@pytest.fixture()
def root(spark, scratch_dir) -> str:
    load_raw_tables(spark, tables(spark, FIRST), scratch_dir)
    deliveries.start_risk_mart(spark, scratch_dir)
    deliveries.append_raw_batch(spark, tables(spark, NEXT, "new_"), scratch_dir)
    return scratch_dir


def contents(spark, root: str) -> dict:
    return {t: sorted(map(repr, map(tuple, df.collect()))) for t, df in stored_raw(spark, root).items()}


def check_replayed(spark, root: str, before: dict) -> None:
    after = contents(spark, root)
    assert after["patients"] == before["patients"]
    assert set(after["encounters"]) - set(before["encounters"]) == {repr(("e2", "p2", T0, None, None))}
    # The first load stored id 1 and the delivery id 2; results follow in the order of their numbers.
    assert len(after["labs"]) == 6 and set(before["labs"]) < set(after["labs"])
    assert set(after["labs"]) - set(before["labs"]) == {repr(r) for r in [
        (3, "e2", None, None, None), (4, "e2", "wbc", float("nan"), T0), (5, "e2", "hemoglobin", 12.0, T1),
        (6, "e6", "Glucose", 0.1, None)]}
    left = sorted((r.table_name, r.reason) for r in replay.quarantine(spark, root).collect())
    assert left == sorted([("patients", "invalid_value"), ("encounters", "null_key"), ("labs", "unknown_parent"), ("labs", "unknown_parent")]
                          + 2 * [("labs", "conflicting_key")] + 4 * [("encounters", "conflicting_key")]
                          + 4 * [("encounters", "unknown_parent")])


def test_only_mended_rows_are_loaded_and_only_once(spark, root):
    before = contents(spark, root)
    touched = {tuple(r) for r in replay.replay_quarantine(spark, root).collect()}
    assert touched == {("e2", True, 3), ("e6", False, 1)}
    check_replayed(spark, root, before)
    assert replay.replay_quarantine(spark, root).count() == 0
    check_replayed(spark, root, before)


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_a_stopped_replay_is_finished(spark, root, monkeypatch, stop):
    before, calls = contents(spark, root), []

    def stopping_append(rows, path):
        calls.append(path)
        if len(calls) == stop:
            rows.limit(1).write.mode("append").parquet(path)
            raise KeyboardInterrupt
        rows.write.mode("append").parquet(path)

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "append_rows", stopping_append)
        with pytest.raises(KeyboardInterrupt):
            replay.replay_quarantine(spark, root)
    assert {tuple(r) for r in replay.replay_quarantine(spark, root).collect()} == {("e2", True, 3), ("e6", False, 1)}
    check_replayed(spark, root, before)


def test_the_mart_follows_a_replay(spark, root):
    replay.replay_quarantine(spark, root)
    touched = {r.enc_id: r.change for r in deliveries.update_risk_mart(spark, root).collect()}
    assert touched == {"e2": "added", "e6": "changed"}
    anew = {repr(tuple(r)) for r in risk_mart(stored_raw(spark, root)).collect()}
    assert {repr(tuple(r)) for r in deliveries.current_risk_mart(spark, root).collect()} == anew


def test_nothing_waits(spark, scratch_dir):
    load_raw_tables(spark, tables(spark, {"patients": [], "encounters": [], "labs": []}), scratch_dir)
    assert replay.replay_quarantine(spark, scratch_dir).collect() == []
