"""Classification metrics against hand-computed values."""

import pytest

from carepath.operators import metrics


def scored(spark, ps, ys, split=None):
    rows = [(float(p), int(y)) if split is None else (split, float(p), int(y)) for p, y in zip(ps, ys)]
    schema = "p double, y int" if split is None else "split string, p double, y int"
    return spark.createDataFrame(rows, schema)


def test_auc_and_average_precision(spark):
    r = metrics.rank_metrics(scored(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])).collect()[0]
    assert r["auc_roc"] == pytest.approx(0.75)
    assert r["avg_precision"] == pytest.approx(0.833333, abs=1e-6)


def test_ties_are_exact(spark):
    r = metrics.rank_metrics(scored(spark, [0.9, 0.5, 0.5, 0.5, 0.1], [1, 1, 0, 0, 0])).collect()[0]
    assert r["auc_roc"] == pytest.approx(0.833333, abs=1e-6)
    assert r["avg_precision"] == pytest.approx(0.75)


def test_single_class_gives_null(spark):
    r = metrics.rank_metrics(scored(spark, [0.2, 0.3], [0, 0])).collect()[0]
    assert r["auc_roc"] is None and r["avg_precision"] is None


def test_rank_metrics_with_many_buckets_match_brute_force(spark):
    import random
    rng = random.Random(7)
    ps = [round(rng.random(), 2) for _ in range(400)]
    ys = [int(rng.random() < p) for p in ps]
    pairs = [(a, b) for a, ya in zip(ps, ys) if ya for b, yb in zip(ps, ys) if not yb]
    auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / len(pairs)
    r = metrics.rank_metrics(scored(spark, ps, ys).repartition(7), n_buckets=16).collect()[0]
    assert r["auc_roc"] == pytest.approx(auc, abs=1e-12)


def test_threshold_half_predicts_positive(spark):
    rows = metrics.with_prediction(scored(spark, [0.5, 0.4999], [1, 1])).collect()
    assert [r["pred"] for r in rows] == [1, 0]


def counts_frame(spark, tn, fp, fn, tp):
    rows = [(0.1, 0)] * tn + [(0.9, 0)] * fp + [(0.1, 1)] * fn + [(0.9, 1)] * tp
    return spark.createDataFrame(rows, "p double, y int")


def test_f1_accuracy_and_matrix(spark):
    df = metrics.with_prediction(counts_frame(spark, 35, 19, 4, 6))
    r = metrics.confusion_counts(df).select(metrics.f1_from_counts().alias("f1"), metrics.accuracy_from_counts().alias("a"),
                                            metrics.matrix_from_counts().alias("m")).collect()[0]
    assert r["f1"] == pytest.approx(0.342857, abs=1e-6)
    assert r["a"] == pytest.approx(0.640625)
    assert r["m"] == [[35, 19], [4, 6]]


def test_classification_report(spark):
    rep = {r["class"]: r for r in metrics.classification_report(counts_frame(spark, 32, 36, 4, 8)).collect()}
    assert [round(rep["0"][c], 2) for c in ("precision", "recall", "f1")] == [0.89, 0.47, 0.62]
    assert [round(rep["1"][c], 2) for c in ("precision", "recall", "f1")] == [0.18, 0.67, 0.29]
    assert [round(rep["macro avg"][c], 2) for c in ("precision", "recall", "f1")] == [0.54, 0.57, 0.45]
    assert [round(rep["weighted avg"][c], 2) for c in ("precision", "recall", "f1")] == [0.78, 0.50, 0.57]
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["support"] == 80


def test_performance_per_split(spark):
    df = scored(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1], "val").union(
        scored(spark, [0.9, 0.5, 0.5, 0.5, 0.1], [1, 1, 0, 0, 0], "test"))
    out = {r["split"]: r for r in metrics.performance(df, group=["split"]).collect()}
    assert out["val"]["auc_roc"] == pytest.approx(0.75)
    assert out["test"]["confusion_matrix"] == [[1, 2], [0, 2]]
    for r in out.values():
        m = r["confusion_matrix"]
        assert r["accuracy"] == pytest.approx((m[0][0] + m[1][1]) / sum(map(sum, m)))


def test_rank_metrics_of_no_rows_are_null(spark):
    r = metrics.rank_metrics(scored(spark, [], [])).collect()
    assert r == [] or (r[0]["auc_roc"] is None and r[0]["avg_precision"] is None)
