"""Physical plans: no Python in the row path, no cartesian products, pruned scans."""

import pytest

from carepath.operators import keys, mart, requests
from carepath.plans import queries as q
from carepath.sources.tables import read_raw, read_table

PLANNED = ["risk_mart", "predict_proba", "labs_after_discharge", "check_primary_key", "lab_pivot_avg",
           "assemble_features", "check_foreign_key", "load_rejections", "lab_test_coverage"]


def plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def assert_clean(text, name):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian(spark, sf0001, name):
    assert_clean(plan_text(getattr(q, f"q_{name}")(spark, sf0001)), name)


def test_cohort_overview_never_reads_labs(spark, sf0001):
    text = plan_text(mart.cohort_overview(keys.clean_mart(read_raw(spark, sf0001))))
    assert_clean(text, "cohort_overview")
    assert "labs.parquet" not in text


def test_request_validation_stays_in_the_jvm(spark, sf0001):
    text = plan_text(requests.validate_requests(read_table(spark, sf0001, "score_requests")))
    assert_clean(text, "validate_requests")


def test_lab_pivot_reads_only_needed_columns(spark, sf0001):
    text = plan_text(q.q_lab_pivot_avg(spark, sf0001))
    read_schema = text.split("ReadSchema: ")[-1].split("\n")[0]
    assert "taken_ts" not in read_schema and "lab_id" not in read_schema
