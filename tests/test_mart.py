"""Staging, the risk mart and cohort KPIs on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from carepath.operators import labs, mart, staging


def by_id(df, key="enc_id"):
    return {r[key]: r for r in df.collect()}


def test_staging_keeps_rows_and_folds_case(spark, edge_tables):
    st = staging.publish_staging(edge_tables)
    assert st["stg_patients"].count() == 4
    assert {r["sex"] for r in st["stg_patients"].collect()} == {"F", "M", None, "X"}
    assert st["stg_labs"].count() == 6
    assert "lab_id" not in st["stg_labs"].columns
    assert spark.catalog.tableExists("stg_patients")


def test_staging_does_not_trim_or_fold_lookalikes(spark):
    # Made-up lab names: padded, tab, full-width and dotted capital I variants.
    rows = [(1, "e", " glucose", 1.0, None), (2, "e", "glucose\t", 1.0, None),
            (3, "e", "ＧＬＵＣＯＳＥ", 1.0, None), (4, "e", "HEMOGLOBİN", 1.0, None), (5, "e", "GLUCOSE", 3.0, None)]
    df = spark.createDataFrame(rows, "lab_id long, enc_id string, test_name string, value double, taken_ts timestamp")
    out = labs.lab_pivot_avg(staging.stg_labs(df)).collect()[0]
    assert out["avg_glucose"] == 3.0
    assert out["avg_hemo"] is None
    upper = spark.createDataFrame([("a", " F", 1), ("b", "male", 2), ("c", "", 3)], "patient_id string, sex string, age int")
    assert [r["sex"] for r in staging.stg_patients(upper).orderBy("patient_id").collect()] == [" F", "MALE", ""]


def test_stay_in_fractional_days(spark, edge_tables):
    st = by_id(staging.stg_encounters(edge_tables["encounters"]))
    assert st["e1"]["length_of_stay_days"] == pytest.approx(1.5)
    assert st["e2"]["length_of_stay_days"] == pytest.approx(0.25)
    assert st["e3"]["length_of_stay_days"] is None
    assert st["e4"]["length_of_stay_days"] == pytest.approx(-1.0)


def test_mart_over_edge_rows(spark, edge_tables):
    m = by_id(mart.risk_mart(edge_tables))
    assert set(m) == {"e1", "e2", "e3", "e4"}
    assert m["e1"]["sex"] == "F" and m["e1"]["avg_glucose"] == pytest.approx(120.5)
    assert m["e1"]["avg_wbc"] is None
    assert all(m["e2"][c] is None for c in ("avg_hemo", "avg_glucose", "avg_creatinine", "avg_wbc", "avg_platelets"))
    assert m["e3"]["length_of_stay_days"] is None
    assert m["e4"]["sex"] is None and m["e4"]["avg_hemo"] == 12.55


def test_mart_column_order(spark, edge_tables):
    from carepath.schemas import MART_COLUMNS
    assert mart.risk_mart(edge_tables).columns == MART_COLUMNS


def test_joins_multiply_repeated_rows(spark, edge_tables):
    pats = edge_tables["patients"].union(edge_tables["patients"].where(F.col("patient_id") == "p1"))
    joined = mart.join_patients(staging.stg_encounters(edge_tables["encounters"]), staging.stg_patients(pats))
    assert joined.where(F.col("patient_id") == "p1").count() == 4
    jl = mart.join_labs(staging.stg_encounters(edge_tables["encounters"]),
                        labs.lab_pivot_avg(staging.stg_labs(edge_tables["labs"])))
    assert jl.count() == edge_tables["encounters"].count()


def test_cohort_overview(spark, edge_tables):
    row = mart.cohort_overview(mart.risk_mart(edge_tables)).collect()[0]
    assert (row["encounters"], row["readmits"]) == (4, 1)
    assert row["readmit_rate_pct"] == 25.0
    assert row["avg_age"] == 58.75
    assert row["avg_los"] == 0.25


def test_cohort_overview_of_empty_mart(spark, edge_tables):
    empty = mart.risk_mart(edge_tables).where(F.lit(False))
    row = mart.cohort_overview(empty).collect()[0]
    assert row["encounters"] == 0
    assert [row[c] for c in ("readmits", "readmit_rate_pct", "avg_age", "avg_los")] == [None] * 4


def test_late_results(spark, edge_tables):
    m = mart.risk_mart(edge_tables)
    out = by_id(labs.late_results(m, staging.stg_labs(edge_tables["labs"])))
    # e1's second glucose comes after discharge; e4 was "discharged" before admission, so its lab is late too.
    assert {k: r["late_results"] for k, r in out.items()} == {"e1": 1, "e4": 1}


def test_derived_readmissions_against_brute_force(spark):
    import datetime as dt
    import random

    from carepath.operators.mart import derive_readmissions

    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for p in range(40):
        t = base + dt.timedelta(days=rng.randint(0, 200))
        for i in range(rng.randint(1, 5)):
            stay = dt.timedelta(hours=rng.randint(-10, 200))
            discharge = None if rng.random() < 0.1 else t + stay
            rows.append((f"p{p}e{i}", f"p{p}", t, discharge, rng.random() < 0.2))
            gap = rng.choice([dt.timedelta(days=30), dt.timedelta(days=30, microseconds=1),
                              dt.timedelta(days=rng.randint(1, 60)), dt.timedelta(0)])
            t = (discharge or t) + gap
    df = spark.createDataFrame(rows, "enc_id string, patient_id string, admit_ts timestamp, "
                                     "discharge_ts timestamp, readmit_30d boolean")
    got = {r["enc_id"]: r["readmit_30d_derived"] for r in derive_readmissions(df).collect()}
    window = dt.timedelta(days=30)
    for enc, pat, admit, discharge, _ in rows:
        if discharge is None or discharge < admit:
            want = None
        else:
            want = any(p2 == pat and discharge < a2 <= discharge + window for _, p2, a2, _, _ in rows)
        assert got[enc] == want, enc


def test_calendar_reports_ignore_the_session_time_zone(spark):
    import datetime as dt

    from carepath.operators.mart import cohort_by_month
    from carepath.operators.requests import daily_summary

    # Instants near month and day boundaries, where local calendars differ from UTC.
    times = [dt.datetime(2025, 1, 31, 23, 30, tzinfo=dt.timezone.utc),
             dt.datetime(2025, 2, 1, 2, 0, tzinfo=dt.timezone.utc),
             dt.datetime(2025, 3, 1, 0, 0, 1, tzinfo=dt.timezone.utc)]
    enc = spark.createDataFrame([(t, True, 1.0) for t in times], "admit_ts timestamp, readmit_30d boolean, "
                                                                 "length_of_stay_days double")
    scored = spark.createDataFrame([(t, True, 0.5, 1) for t in times],
                                   "received_ts timestamp, valid boolean, probability double, label int")
    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            months = sorted((r["admit_month"], r["encounters"]) for r in cohort_by_month(enc).collect())
            days = sorted((str(r["day"]), r["requests"]) for r in daily_summary(scored).collect())
            results.append((months, days))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == [("2025-01", 1), ("2025-02", 1), ("2025-03", 1)]


def test_daily_summary_ignores_scores_of_rejected_requests(spark):
    from carepath.operators.requests import daily_summary

    scored = spark.sql("""
        select timestamp '2025-01-01 10:00:00Z' as received_ts, valid, probability, label
        from values (true, 0.2D, 0), (true, 0.6D, 1), (false, 0.9D, 1), (false, 0.9D, 1) as t(valid, probability, label)""")
    row = daily_summary(scored).collect()[0]
    assert (row["requests"], row["valid_requests"], row["valid_share"]) == (4, 2, 0.5)
    assert row["mean_probability"] == pytest.approx(0.4) and row["high_risk_share"] == 0.5
