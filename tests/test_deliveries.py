"""Deliveries: loaded once whatever stops, and a mart that stays equal to one built anew."""

import datetime as dt

import pytest

from carepath import schemas
from carepath.operators.mart import risk_mart
from carepath.plans import deliveries
from carepath.plans.loading import load_raw_tables, stored_raw

T0, T1 = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 4)

STORED = {
    "patients": [("p1", "M", 50), ("p2", "F", None), ("p3", "M", 33)],
    "encounters": [("e1", "p1", T0, T1, True), ("e2", "p2", T0, None, None), ("e3", None, T0, None, None)],
    "labs": [(4, "e1", "wbc", 5.0, T0), (7, "e1", "WBC", 8.0, T0), (9, "e2", "sodium", 1.0, T0), (10, "e3", "wbc", 1.0, T0)],
}
NEW = {
    "patients": [
        ("p1", "M", 51),  # differs from the stored row
        ("p2", "F", None), ("p2", "F", None),  # sent before
        ("p4", "F", 20), ("p4", "F", 20),  # new, with a copy
        ("p5", "F", 20), ("p5", "F", 21),  # differ from each other
        ("p6", "m", 20), ("p7", None, 121)],  # break the value rules
    "encounters": [
        ("e1", "p1", T0, T1, True), ("e2", "p2", T0, T1, None), ("e4", "p4", T0, T1, None), ("e5", "p3", T1, None, False),
        ("e6", "p5", T0, None, None), ("e7", None, T0, None, None)],
    "labs": [
        (1, "e1", "wbc", 11.0, T1), (1, "e1", "wbc", 11.0, T1), (2, "e4", "Glucose", 90.0, T1), (3, "e6", "wbc", 1.0, T1),
        (30, "e2", "glucose", None, T1), (20, "e2", "platelets", 200.0, None), (5, None, "wbc", 2.0, T1), (6, "e5", "hb", 2.0, T1),
        (8, "e4", "wbc", 2.0, T1), (8, "e4", "wbc", 3.0, T1), (12, "e3", "wbc", 3.0, T1)],
}


def tables(spark, rows: dict, prefix: str = "") -> dict:
    return {t: spark.createDataFrame(r, schemas.RAW[prefix + t]) for t, r in rows.items()}


@pytest.fixture()
def root(spark, scratch_dir) -> str:
    load_raw_tables(spark, tables(spark, STORED), scratch_dir)
    deliveries.start_risk_mart(spark, scratch_dir)
    return scratch_dir


def contents(spark, root: str) -> dict:
    return {t: sorted(map(tuple, df.collect()), key=repr) for t, df in stored_raw(spark, root).items()}


def check_loaded(spark, root: str) -> None:
    found = contents(spark, root)
    assert [p[0] for p in found["patients"]] == ["p1", "p2", "p3", "p4"] and ("p1", "M", 50) in found["patients"]
    assert [e[0] for e in found["encounters"]] == ["e1", "e2", "e3", "e4", "e5", "e7"]
    new = {i: (enc, test) for i, enc, test, *_ in found["labs"] if i > 10}
    # In the order of the results' numbers: 1, 2, 5, 6, 12, 20, 30.
    assert new == {11: ("e1", "wbc"), 12: ("e4", "Glucose"), 13: (None, "wbc"), 14: ("e5", "hb"), 15: ("e3", "wbc"),
                   16: ("e2", "platelets"), 17: ("e2", "glucose")}
    assert len(found["labs"]) == 11


def test_a_delivery_is_counted_numbered_and_loaded_once(spark, root):
    new = tables(spark, NEW, "new_")
    expected = {"patients": (9, 1, 3, 5, 4, None, None), "encounters": (6, 3, 1, 2, 6, None, None), "labs": (11, 7, 1, 3, 11, 11, 17)}
    for again in (new, {t: df.repartition(3) for t, df in new.items()}):
        report = deliveries.append_raw_batch(spark, again, root)
        assert {r[0]: tuple(r)[1:] for r in report.collect()} == expected
        check_loaded(spark, root)
    folder = deliveries.delivery_path(root, deliveries.fingerprint(new), "quarantine")
    reasons = {(r.table_name, r.reason) for r in spark.read.parquet(folder).collect()}
    assert reasons == {("patients", "changed_row"), ("patients", "conflicting_key"), ("patients", "invalid_value"),
                       ("encounters", "changed_row"), ("encounters", "unknown_parent"), ("labs", "unknown_parent"),
                       ("labs", "conflicting_key")}


@pytest.mark.parametrize("stop", [0, 3, 6, 7])
def test_a_stop_between_any_two_writes_changes_nothing(spark, root, monkeypatch, stop):
    """Stops before the counts, amid the second append, before the third, and before the report."""
    calls = []

    def stopping_append(rows, path):
        calls.append(path)
        if len(calls) == (stop + 1) // 2:
            if stop % 2:
                # Only some of the files had arrived.
                rows.limit(2).write.mode("append").parquet(path)
            raise KeyboardInterrupt
        rows.write.mode("append").parquet(path)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "append_rows", stopping_append)
        if stop == 0:
            patch.setattr(deliveries, "load_counts", stopped)
        if stop == 7:
            patch.setattr(deliveries, "append_rows", lambda rows, path: rows.write.mode("append").parquet(path))
            patch.setattr(deliveries, "REPORT_COLUMNS", ("missing",))
        with pytest.raises((KeyboardInterrupt, Exception)):
            deliveries.append_raw_batch(spark, tables(spark, NEW, "new_"), root)
    # Another delivery comes first: it finishes the stopped one, if that was planned.
    other = {"patients": [("p9", None, None)], "encounters": [], "labs": []}
    deliveries.append_raw_batch(spark, tables(spark, other, "new_"), root)
    deliveries.append_raw_batch(spark, tables(spark, NEW, "new_"), root)
    assert ("p9", None, None) in contents(spark, root)["patients"]
    assert len(contents(spark, root)["labs"]) == 11 and len({r[0] for r in contents(spark, root)["labs"]}) == 11
    deliveries.update_risk_mart(spark, root)
    check_mart(spark, root)


def check_mart(spark, root: str) -> None:
    anew = {r.enc_id: tuple(r) for r in risk_mart(stored_raw(spark, root)).collect()}
    assert {r.enc_id: tuple(r) for r in deliveries.current_risk_mart(spark, root).collect()} == anew


def test_the_mart_follows_each_delivery(spark, root):
    with pytest.raises(FileNotFoundError):
        deliveries.update_risk_mart(spark, root)
    deliveries.append_raw_batch(spark, tables(spark, NEW, "new_"), root)
    for _ in range(2):
        touched = {r.enc_id: r for r in deliveries.update_risk_mart(spark, root).collect()}
        assert {e: r.change for e, r in touched.items()} == {"e1": "changed", "e2": "changed", "e4": "added", "e5": "added"}
        assert touched["e1"].avg_wbc == 8.0 and touched["e4"].avg_glucose == 90.0 and touched["e5"].avg_hemo is None
        check_mart(spark, root)
    more = {"patients": [], "encounters": [], "labs": [(1, "e4", "glucose", 110.0, T1)]}
    deliveries.append_raw_batch(spark, tables(spark, more, "new_"), root)
    touched = deliveries.update_risk_mart(spark, root).collect()
    assert [(r.enc_id, r.change, r.avg_glucose) for r in touched] == [("e4", "changed", 100.0)]
    check_mart(spark, root)
