"""Load rules, the clean mart, key reports and dense surrogate ids."""

import pytest
from pyspark.sql import functions as F

from carepath.functions.ranking import dense_ids
from carepath.operators import keys
from carepath.plans import loading
from carepath.schemas import ENCOUNTERS, LABS, PATIENTS
from tests.conftest import ts


@pytest.fixture()
def dirty(spark):
    patients = spark.createDataFrame([
        ("a", "M", 30), ("a", "M", 30),          # exact copy: loads once
        ("b", "F", 40), ("b", "F", 41),          # re-registration: both rejected
        ("c", "m", 50),                          # invalid sex
        ("d", None, None),                       # NULLs are allowed
        (None, "F", 20),                         # NULL key
    ], PATIENTS)
    encounters = spark.createDataFrame([
        ("e1", "a", ts("2025-01-01 00:00:00"), ts("2025-01-02 00:00:00"), True),
        ("e2", "b", ts("2025-01-01 00:00:00"), None, False),     # parent rejected
        ("e3", None, ts("2025-01-01 00:00:00"), None, None),     # NULL parent is allowed
        ("e4", "d", ts("2025-01-01 00:00:00"), ts("2025-01-01 12:00:00"), False),
        ("e4", "d", ts("2025-01-01 00:00:00"), ts("2025-01-01 12:00:00"), False),
    ], ENCOUNTERS)
    labs = spark.createDataFrame([
        (1, "e1", "glucose", 100.0, None), (1, "e1", "glucose", 100.0, None),
        (2, "e2", "glucose", 90.0, None),        # encounter rejected
        (3, None, "wbc", 5.0, None),             # NULL encounter is allowed
        (4, "e4", "wbc", 5.0, None), (4, "e4", "wbc", 6.0, None),   # conflicting key
        (5, "e4", "wbc", 7.0, None),
    ], LABS)
    return {"patients": patients, "encounters": encounters, "labs": labs}


def test_load_counts(spark, dirty):
    counts = {r["table_name"]: r for r in loading.load_rule_counts(dirty).collect()}
    assert tuple(counts["patients"][1:]) == (7, 2, 1, 4)
    assert tuple(counts["encounters"][1:]) == (5, 3, 1, 1)
    assert tuple(counts["labs"][1:]) == (7, 3, 1, 3)
    for r in counts.values():
        assert r["rows_read"] == r["rows_loaded"] + r["rows_duplicate"] + r["rows_rejected"]


def test_clean_mart_laws(spark, dirty):
    m = keys.clean_mart(dirty)
    rows = {r["enc_id"]: r for r in m.collect()}
    assert set(rows) == {"e1", "e4"}
    assert rows["e1"]["avg_glucose"] == 100.0
    assert rows["e4"]["avg_wbc"] == 7.0


def test_load_job_writes_tables_and_quarantine(spark, dirty, scratch_dir):
    counts = loading.load_raw_tables(spark, dirty, scratch_dir)
    assert counts.count() == 3
    stored = loading.stored_raw(spark, scratch_dir)
    assert sorted(r["patient_id"] for r in stored["patients"].collect()) == ["a", "d"]
    q = spark.read.parquet(f"{scratch_dir}/hc.db/quarantine")
    assert q.where(F.col("table_name") == "patients").count() == 4
    assert {r["reason"] for r in q.collect()} >= {"null_key", "conflicting_key", "invalid_value", "unknown_parent"}
    # A rerun in append mode loads no row twice.
    loading.load_raw_tables(spark, dirty, scratch_dir, full_refresh=False)
    assert loading.stored_raw(spark, scratch_dir)["labs"].count() == 3


def test_primary_key_report(spark, dirty):
    rep = {r["table_name"]: tuple(r[1:]) for r in keys.primary_key_report(dirty).collect()}
    assert rep["patients"] == (1, 2, 1)
    assert rep["encounters"] == (0, 1, 0)
    assert rep["labs"] == (0, 2, 1)


def test_dense_ids_keep_order_without_gaps(spark):
    ids = [5, 5, 9, 1, 1000, 77, None, 3]
    df = spark.createDataFrame([(i,) for i in ids], "lab_id long").repartition(5)
    out = {r["lab_id"]: r["new_id"] for r in dense_ids(df, "lab_id", "new_id", n_buckets=3).collect()}
    assert out == {1: 1, 3: 2, 5: 3, 9: 4, 77: 5, 1000: 6}


def test_dense_ids_continue_after_stored_maximum(spark):
    df = spark.createDataFrame([(30,), (10,), (20,), (10,)], "lab_id long")
    out = {r["lab_id"]: r["new_id"] for r in dense_ids(df, "lab_id", start_after=500).collect()}
    assert out == {10: 501, 20: 502, 30: 503}
