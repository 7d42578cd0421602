"""Whole jobs: feature files, training, reports and per-split performance, checked by their laws."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath import schemas
from carepath.config import local_path
from carepath.operators import keys, mart, scoring
from carepath.plans import modeling
from carepath.sources import files
from carepath.sources.tables import read_raw


@pytest.fixture(scope="module")
def sf001_mart(spark, sf001):
    return keys.clean_mart(read_raw(spark, sf001)).persist()


def test_feature_splits_round_trip(spark, sf001_mart, scratch_dir):
    stored = modeling.make_feature_splits(spark, sf001_mart, scratch_dir)
    labeled = sf001_mart.where(F.col("readmit_30d").isNotNull())
    assert stored.count() == labeled.count() == stored.select("enc_id").distinct().count()
    for s in ("train", "val", "test"):
        back = files.read_csv(spark, f"{scratch_dir}/splits/split={s}", schemas.FEATURE_ROWS)
        want = stored.where(F.col("split") == s).select(*schemas.FEATURES, "readmit_30d")
        assert sorted(back.collect(), key=str) == sorted(want.collect(), key=str)
        header = spark.read.text(f"{scratch_dir}/splits/split={s}").first()["value"]
        assert header.split(",")[-1] == "readmit_30d" and "enc_id" not in header
    meta_dir = local_path(f"{scratch_dir}/meta")
    meta = json.loads(open(os.path.join(meta_dir, [f for f in os.listdir(meta_dir) if f.endswith(".json")][0])).read())
    sizes = {r["split"]: r["count"] for r in stored.groupBy("split").count().collect()}
    assert meta["rows"] == sizes and meta["label"] == "readmit_30d" and meta["categoricals"] == ["sex"]
    assert meta["rows_unlabeled"] == sf001_mart.count() - labeled.count()


def test_training_job_laws_and_artifacts(spark, sf001_mart, scratch_dir):
    modeling.make_feature_splits(spark, sf001_mart, f"{scratch_dir}/f")
    perf = {r["split"]: r for r in modeling.train_readmission_model(spark, f"{scratch_dir}/f", f"{scratch_dir}/ml").collect()}
    assert set(perf) == {"val", "test"}
    for s, r in perf.items():
        part = files.read_csv(spark, f"{scratch_dir}/f/splits/split={s}", schemas.FEATURE_ROWS)
        m = r["confusion_matrix"]
        assert sum(map(sum, m)) == part.count()
        assert sum(m[0]) == part.where("readmit_30d = 0").count()
        tn, fp, fn, tp = m[0][0], m[0][1], m[1][0], m[1][1]
        assert r["accuracy"] == pytest.approx((tp + tn) / (tn + fp + fn + tp))
        assert r["f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    model = scoring.load_model(spark, f"{scratch_dir}/ml/model")
    assert model.spec().slot_names[:2] == ["age", "length_of_stay_days"]
    report = files.read_csv(spark, f"{scratch_dir}/ml/classification_report",
                            "class string, precision double, recall double, f1 double, support long")
    assert [r["class"] for r in report.collect()] == ["0", "1", "accuracy", "macro avg", "weighted avg"]


def test_reports_job(spark, sf001_mart, scratch_dir):
    modeling.make_feature_splits(spark, sf001_mart, f"{scratch_dir}/f")
    modeling.train_readmission_model(spark, f"{scratch_dir}/f", f"{scratch_dir}/ml")
    with pytest.raises(FileNotFoundError):
        modeling.export_bi_reports(spark, sf001_mart, f"{scratch_dir}/ml/metrics", f"{scratch_dir}/none",
                                   f"{scratch_dir}/bi")
    with pytest.raises(FileNotFoundError):
        modeling.export_bi_reports(spark, sf001_mart, f"{scratch_dir}/nothing", f"{scratch_dir}/ml/model",
                                   f"{scratch_dir}/bi")
    row = modeling.export_bi_reports(spark, sf001_mart, f"{scratch_dir}/ml/metrics", f"{scratch_dir}/ml/model",
                                     f"{scratch_dir}/bi").collect()
    assert row == mart.cohort_overview(sf001_mart).collect()
    perf = spark.read.option("header", "true").csv(f"{scratch_dir}/bi/model_performance").collect()
    assert [r["split"] for r in perf] == ["val", "test"]
    assert perf[0]["confusion_matrix"].startswith("[[")
    imp = spark.read.option("header", "true").option("inferSchema", "true").csv(f"{scratch_dir}/bi/feature_importance")
    values = [r["importance"] for r in imp.collect()]
    assert values == sorted(values, reverse=True) and len(values) == 9


def test_model_performance_laws(spark, sf001):
    from carepath.plans import queries as q
    perf = {r["split"]: r for r in q.q_model_performance(spark, sf001).collect()}
    sizes = {r["split"]: r for r in q.q_stratified_split(spark, sf001).groupBy("split").count().collect()}
    for s in ("val", "test"):
        m = perf[s]["confusion_matrix"]
        assert sum(map(sum, m)) == sizes[s]["count"]
        assert 0.0 <= perf[s]["auc_roc"] <= 1.0
