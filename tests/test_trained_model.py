"""Training, saving, cross-validating and explaining the readmission model on the given tables."""

import math

import pytest

from carepath.operators import scoring
from carepath.operators.requests import validate_requests
from carepath.plans import modeling
from carepath.plans import queries as q
from carepath.sources.tables import read_table


def test_a_saved_model_scores_in_a_later_run(spark, sf001, scratch_dir):
    model = f"{scratch_dir}/model"
    with pytest.raises(FileNotFoundError):
        q.q_score_with_saved_model(spark, sf001, model)
    first = {r.request_id: r.probability for r in q.q_serve_trained_model(spark, sf001, model).collect()}
    assert {r.request_id: r.probability for r in q.q_score_with_saved_model(spark, sf001, model).collect()} == first
    valid = validate_requests(read_table(spark, sf001, "score_requests")).where("valid").collect()
    assert {r.request_id for r in valid} == set(first)
    # The log-odds are one linear function of the numbers, with one offset for each sex; unseen ones share theirs.
    spec = scoring.load_model(spark, model).spec()
    offsets = {s.level: s.weight for s in spec.levels}
    for r in valid[:200]:
        slots = [((s.fill_value if r[s.source_column] is None else r[s.source_column]) - s.center) / s.spread for s in spec.numeric]
        logit = spec.intercept + offsets.get(r.sex, 0.0) + sum(s.weight * x for s, x in zip(spec.numeric, slots, strict=True))
        assert first[r.request_id] == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-12)


def test_cross_validation_counts_every_labeled_stay_once(spark, sf001):
    mart = q.clean_mart_once(spark, sf001)
    rows = modeling.cross_validate(mart).orderBy("fold").collect()
    assert [r.fold for r in rows] == list(range(5))
    assert sum(r.encounters for r in rows) == mart.where("readmit_30d is not null").count()
    assert max(r.patients for r in rows) - min(r.patients for r in rows) <= 1
    for r in rows:
        (tn, fp), (fn, tp) = r.confusion_matrix
        assert tn + fp + fn + tp == r.encounters
        assert r.accuracy == pytest.approx((tp + tn) / r.encounters) and r.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn))
        assert 0.5 < r.auc_roc < 0.75


def test_explanations_add_up_to_the_log_odds(spark, sf0001):
    spec = q.params_spec(spark, sf0001)
    scored = {r.enc_id: r.probability for r in q.q_predict_proba(spark, sf0001).collect()}
    parts = {}
    for r in q.q_explain_scores(spark, sf0001).collect():
        parts.setdefault(r.enc_id, []).append((r.rank, r.feature, r.contribution))
    assert set(parts) == set(scored)
    for enc, own in parts.items():
        assert 1 / (1 + math.exp(-spec.intercept - sum(c for *_, c in own))) == pytest.approx(scored[enc], abs=1e-12)
        assert [r for r, *_ in sorted(own)] == list(range(1, 9))
        assert sorted(own) == [(i, f, c) for i, (_, f, c) in enumerate(sorted((-round(abs(c), 9), f, c) for _, f, c in own), 1)]
