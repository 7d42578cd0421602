"""The linear model from a parameter table, its scores, display form and persistence."""

import math

import pytest

from carepath.operators import scoring
from carepath.schemas import MODEL_PARAMS

PARAMS = [
    ("intercept", None, None, None, None, None, None, -0.2),
    ("age", "age", None, 50.0, None, 50.0, 10.0, 0.5),
    ("length_of_stay_days", "length_of_stay_days", None, 3.0, None, 3.0, 2.0, -0.3),
    ("sex__M", "sex", "M", None, "M", None, None, 0.1),
    ("sex__F", "sex", "F", None, None, None, None, -0.1),
]


@pytest.fixture()
def spec(spark):
    return scoring.spec_from_params(spark.createDataFrame(PARAMS, MODEL_PARAMS))


def by_key(df, key="enc_id"):
    return {r[key]: r for r in df.collect()}


def expected(age, los, sex):
    a = (50.0 if age is None else age) - 50.0
    logit = -0.2 + 0.5 * a / 10.0 - 0.3 * ((3.0 if los is None else los) - 3.0) / 2.0
    logit += 0.1 * ((sex if sex is not None else "M") == "M") - 0.1 * (sex == "F")
    return 1 / (1 + math.exp(-logit))


def test_slot_order_and_names(spec):
    assert spec.slot_names == ["age", "length_of_stay_days", "sex__F", "sex__M"]


def test_scores_follow_the_formula(spark, spec):
    rows = [("a", 70, 5.0, "F"), ("b", None, None, None), ("c", 20, -1.0, "f")]
    df = spark.createDataFrame(rows, "enc_id string, age int, length_of_stay_days double, sex string")
    out = by_key(scoring.score(df, spec))
    for k, age, los, sex in rows:
        assert out[k]["probability"] == pytest.approx(expected(age, los, sex), abs=1e-12)
        assert out[k]["label"] == int(out[k]["probability"] >= 0.5)


def test_unknown_term_is_an_error(spark):
    bad = PARAMS + [("bmi", "bmi", None, 1.0, None, 1.0, 1.0, 0.1)]
    with pytest.raises(ValueError):
        scoring.spec_from_params(spark.createDataFrame(bad, MODEL_PARAMS))


def test_risk_band(spark):
    df = spark.createDataFrame([("a", 0.372549, 0), ("b", 0.5, 1)], "enc_id string, probability double, label int")
    out = by_key(scoring.risk_band(df))
    assert (out["a"]["risk_pct"], out["a"]["risk_band"]) == ("37.25%", "LOW RISK")
    assert (out["b"]["risk_pct"], out["b"]["risk_band"]) == ("50.00%", "HIGH RISK")


def test_model_roundtrip(spark, spec, scratch_dir):
    model = scoring.LinearRiskModel.from_spec(spec)
    model.write().overwrite().save(f"{scratch_dir}/model")
    loaded = scoring.load_model(spark, f"{scratch_dir}/model")
    assert loaded.spec() == spec
    df = spark.createDataFrame([("a", 70, 5.0, "F"), ("b", None, None, None)],
                               "enc_id string, age int, length_of_stay_days double, sex string")
    assert by_key(loaded.transform(df).select("enc_id", "probability")) == \
        by_key(scoring.score(df, spec).select("enc_id", "probability"))


def test_missing_model_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        scoring.load_model(spark, f"{scratch_dir}/nothing-here")


def test_roundtrip_query_equals_predict_proba(spark, sf0001):
    from carepath.plans import queries as q
    assert sorted(q.q_model_roundtrip(spark, sf0001).collect()) == sorted(q.q_predict_proba(spark, sf0001).collect())


def test_feature_names_and_linear_importance(spark, spec):
    from carepath.plans import modeling
    assert scoring.feature_names(spec) == [(0, "age"), (1, "length_of_stay_days"), (2, "sex__F"), (3, "sex__M")]
    rows = modeling.linear_importance(spark, spec).collect()
    assert [r["feature"] for r in rows] == ["age", "length_of_stay_days", "sex__F", "sex__M"]
    assert [r["raw_weight"] for r in rows] == [0.5, -0.3, -0.1, 0.1]
    assert all(r["importance"] == abs(r["raw_weight"]) for r in rows)
