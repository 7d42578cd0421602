"""Declared checks, the quality report, data tests and the starter models."""

import pytest
from pyspark.sql import functions as F

from carepath.operators import quality, staging
from carepath.plans import mart_jobs
from carepath.schemas import CHECK_RULES


def rules_df(spark, rows):
    return spark.createDataFrame(rows, CHECK_RULES)


def failures(df):
    return {r["rule_id"]: r["failures"] for r in df.collect()}


def test_each_check_type_on_staged_edge_rows(spark, edge_tables):
    st = staging.publish_staging(edge_tables)
    tables = {"patients": st["stg_patients"], "encounters": st["stg_encounters"], "labs": st["stg_labs"]}
    rules = quality.rules_from_table(rules_df(spark, [
        (1, "patients", "sex", "accepted_values", ["M", "F"], None, None, None, None),
        (2, "patients", "age", "range", None, 0.0, 120.0, None, None),
        (3, "encounters", "readmit_30d", "not_null", None, None, None, None, None),
        (4, "labs", "value", "not_null", None, None, None, None, None),
        (5, "encounters", "patient_id", "foreign_key", None, None, None, "patients", "patient_id"),
        (6, "labs", "enc_id", "foreign_key", None, None, None, "encounters", "enc_id"),
        (7, "patients", "patient_id", "unique", None, None, None, None, None),
    ]))
    assert failures(quality.evaluate_rules(spark, rules, tables)) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 0}


def test_accepted_values_counts_distinct_values_and_passes_null(spark):
    df = spark.createDataFrame([("m",), ("m",), (" F",), ("",), (None,), ("M",)], "sex string")
    rules = [quality.Rule(1, "t", "sex", "accepted_values", ("M", "F"))]
    assert failures(quality.evaluate_rules(spark, rules, {"t": df})) == {1: 3}


def test_unique_counts_repeated_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",), (None,), (None,)], "k string")
    rules = [quality.Rule(1, "t", "k", "unique")]
    assert failures(quality.evaluate_rules(spark, rules, {"t": df})) == {1: 2}


def test_range_bounds_are_inclusive_and_copies_count(spark):
    df = spark.createDataFrame([(0,), (120,), (121,), (121,), (-1,), (None,)], "age int")
    rules = [quality.Rule(1, "t", "age", "range", min_value=0.0, max_value=120.0)]
    assert failures(quality.evaluate_rules(spark, rules, {"t": df})) == {1: 3}


def test_unknown_check_type_is_an_error(spark):
    with pytest.raises(ValueError):
        quality.rules_from_table(rules_df(spark, [(1, "patients", "sex", "looks_fine", None, None, None, None, None)]))


def test_quality_report_on_sf001(spark, sf001):
    from carepath.plans import queries as q
    report = q.q_quality_report(spark, sf001)
    rows = report.collect()
    assert len(rows) == 16
    assert all(r["passed"] == (r["failures"] == 0) for r in rows)
    # Each report row equals that rule's row in its own check query.
    per_type = {}
    for t in ("not_null", "unique", "accepted_values", "range", "foreign_key"):
        per_type.update(failures(getattr(q, f"q_check_{t}")(spark, sf001)))
    assert {r["rule_id"]: r["failures"] for r in rows} == per_type


def test_starter_models(spark):
    first = quality.starter_first(spark)
    assert sorted(first.collect(), key=lambda r: r["id"] is None) == [(1,), (None,)]
    assert [r["id"] for r in quality.starter_second(first).collect()] == [1]


def test_run_data_tests(spark, edge_tables, scratch_dir):
    results = mart_jobs.run_data_tests(spark, edge_tables, scratch_dir)
    rows = {(r["model"], r["column_name"], r["test"]): r for r in results.collect()}
    assert len(rows) == 19
    assert rows[("starter_first", "id", "not_null")]["failures"] == 1
    assert rows[("starter_first", "id", "unique")]["status"] == "pass"
    assert rows[("starter_second", "id", "not_null")]["status"] == "pass"
    assert rows[("stg_patients", "sex", "accepted_values")]["failures"] == 1
    assert rows[("stg_encounters", "readmit_30d", "not_null")]["failures"] == 1
    assert rows[("stg_labs", "value", "not_null")]["failures"] == 1
    with pytest.raises(RuntimeError):
        mart_jobs.run_data_tests(spark, edge_tables, scratch_dir, fail_on_error=True)
