"""Request validation, batch scoring and the streaming scorer."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from carepath.operators import requests, scoring
from carepath.schemas import MODEL_PARAMS, SCORE_REQUESTS
from carepath.streaming import requests as stream

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def body(**fields):
    base = {"sex": "F", "age": 60, "length_of_stay_days": 2.5}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


# Made-up request bodies for the test, valid and invalid.
CASES = {
    "age0": (body(age=0), []),
    "age120": (body(age=120), []),
    "age_text": (body(age="67"), []),
    "age_float": (body(age=67.0), []),
    "sex_x": (body(sex="X"), []),
    "sex_empty": (body(sex=""), []),
    "neg_stay": (body(length_of_stay_days=-1), []),
    "stay_text": (body(length_of_stay_days="2.4"), []),
    "lab_null": (body(avg_hemo=None), []),
    "lab_text": (body(avg_wbc="8.5"), []),
    "extra": (body(note="x" * 300, submitted_by="u1"), []),
    "age_neg": (body(age=-1), ["age"]),
    "age_121": (body(age=121), ["age"]),
    "age_half": (body(age=67.5), ["age"]),
    "age_word": (body(age="sixty"), ["age"]),
    "no_sex": (body(sex=...), ["sex"]),
    "sex_null": (body(sex=None), ["sex"]),
    "sex_number": (body(sex=1), ["sex"]),
    "no_stay": (body(length_of_stay_days=...), ["length_of_stay_days"]),
    "stay_word": (body(length_of_stay_days="long"), ["length_of_stay_days"]),
    "lab_abc": (body(avg_hemo="abc"), ["avg_hemo"]),
    "many": (body(age="n/a", sex=..., avg_platelets="abc"), ["sex", "age", "avg_platelets"]),
    "array": ("[" + body() + "]", ["body"]),
    "truncated": (body()[:-5], ["body"]),
    "empty": ("", ["body"]),
    "null": (None, ["body"]),
}


@pytest.fixture()
def request_rows(spark):
    rows = [(k, NOW, "api", b) for k, (b, _) in CASES.items()]
    rows.append(("age0", NOW, "api", CASES["age0"][0]))          # a redelivered copy
    return spark.createDataFrame(rows, SCORE_REQUESTS)


def test_validation_reasons(spark, request_rows):
    out = {r["request_id"]: r for r in requests.validate_requests(request_rows).collect()}
    assert len(out) == len(CASES)
    for k, (_, reasons) in CASES.items():
        assert out[k]["reasons"] == reasons, k
        assert out[k]["valid"] == (not reasons)
        if reasons:
            assert out[k]["sex"] is None and out[k]["age"] is None
    assert out["age_text"]["age"] == 67 and out["age_float"]["age"] == 67
    assert out["stay_text"]["length_of_stay_days"] == 2.4
    assert out["lab_null"]["avg_hemo"] is None and out["lab_text"]["avg_wbc"] == 8.5


PARAMS = [("intercept", None, None, None, None, None, None, -0.2),
          ("age", "age", None, 50.0, None, 50.0, 10.0, 0.5),
          ("sex__M", "sex", "M", None, "M", None, None, 0.1)]


def test_stream_equals_batch_and_survives_restart(spark, request_rows, scratch_dir):
    spec = scoring.spec_from_params(spark.createDataFrame(PARAMS, MODEL_PARAMS))
    landing = f"{scratch_dir}/landing"
    rows = request_rows.orderBy("request_id").collect()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], SCORE_REQUESTS).coalesce(1).write.mode("append").parquet(landing)
    first = stream.score_request_stream(spark, landing, spec, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    first.awaitTermination()
    # More requests arrive, including a redelivery of one already scored; the job restarts.
    more = rows[half:] + [rows[0]]
    spark.createDataFrame(more, SCORE_REQUESTS).coalesce(1).write.mode("append").parquet(landing)
    second = stream.score_request_stream(spark, landing, spec, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    second.awaitTermination()
    got = stream.read_scores(spark, f"{scratch_dir}/out")
    valid = requests.validate_requests(request_rows).where("valid")
    want = scoring.score(valid, spec, keep=["request_id"])
    assert got.count() == got.select("request_id").distinct().count()
    assert sorted(got.collect()) == sorted(want.collect())
    quarantined = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert quarantined.select("request_id").distinct().count() == sum(1 for _, r in CASES.values() if r)


def test_batch_query_scores_each_request_once(spark, sf0001):
    from carepath.plans import queries as q
    out = q.q_score_requests_batch(spark, sf0001)
    assert out.count() == out.select("request_id").distinct().count()
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_stream_with_dedup_horizon(spark, request_rows, scratch_dir):
    spec = scoring.spec_from_params(spark.createDataFrame(PARAMS, MODEL_PARAMS))
    landing = f"{scratch_dir}/landing"
    request_rows.coalesce(1).write.mode("append").parquet(landing)
    q = stream.score_request_stream(spark, landing, spec, f"{scratch_dir}/out", f"{scratch_dir}/ck",
                                    dedup_horizon="30 days")
    q.awaitTermination()
    got = stream.read_scores(spark, f"{scratch_dir}/out")
    want = scoring.score(requests.validate_requests(request_rows).where("valid"), spec, keep=["request_id"])
    assert sorted(got.collect()) == sorted(want.collect())
