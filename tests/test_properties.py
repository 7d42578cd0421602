"""Properties: partition independence, train-only statistics, quota allocation and exact medians."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carepath.operators import keys, prep
from carepath.plans import modeling
from carepath.sources.tables import read_raw


def test_clean_mart_survives_repartitioning(spark, data_root):
    raw = read_raw(spark, f"{data_root}/odd")
    one = {t: df.coalesce(1) for t, df in raw.items()}
    many = {t: df.repartition(13) for t, df in raw.items()}
    a = keys.clean_mart(one).collect()
    b = keys.clean_mart(many).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_training_ignores_held_out_rows(spark, data_root, scratch_dir):
    from carepath import schemas
    from carepath.operators import scoring
    from carepath.sources import files

    mart = keys.clean_mart(read_raw(spark, f"{data_root}/sf0.001"))
    modeling.make_feature_splits(spark, mart, f"{scratch_dir}/a")
    from pyspark.sql import types as T
    with_split = T.StructType([*schemas.FEATURE_ROWS.fields, T.StructField("split", T.StringType())])
    rows = spark.read.schema(with_split).options(**files.READ_OPTIONS).csv(f"{scratch_dir}/a/splits")
    # The same train rows, with every held-out row's numbers and sex replaced.
    held = F.col("split") != "train"
    edited = rows.select(
        F.when(held, F.lit("X")).otherwise(F.col("sex")).alias("sex"),
        F.when(held, F.lit(119)).otherwise(F.col("age")).alias("age"),
        *[F.when(held, F.lit(-5.0)).otherwise(F.col(c)).alias(c)
          for c in ["length_of_stay_days", *schemas.LAB_AVERAGES]],
        "readmit_30d", "split")
    files.write_csv(edited, f"{scratch_dir}/b/splits", partition_by="split")
    modeling.train_readmission_model(spark, f"{scratch_dir}/a", f"{scratch_dir}/ma")
    modeling.train_readmission_model(spark, f"{scratch_dir}/b", f"{scratch_dir}/mb")
    a = scoring.load_model(spark, f"{scratch_dir}/ma/model").spec()
    b = scoring.load_model(spark, f"{scratch_dir}/mb/model").spec()
    assert a.slot_names == b.slot_names
    assert np.allclose(a.weights, b.weights) and a.intercept == pytest.approx(b.intercept)
    assert [s.fill_value for s in a.numeric] == [s.fill_value for s in b.numeric]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float),
                                 st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=60))
def test_exact_median_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = prep.exact_medians(df, ["x"], n_buckets=4)["x"]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
    else:
        assert got == pytest.approx(float(np.median(present)), rel=1e-12, abs=1e-12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5)), min_size=1, max_size=80),
       n_buckets=st.integers(1, 9))
def test_bucketed_running_sums_equal_brute_force(spark, values, n_buckets):
    from carepath.functions.ranking import quantile_bucket, running_sums

    rows = [(g, i, v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, pos long, v long").repartition(3)
    bucketed = quantile_bucket(df, "pos", "_b", n_buckets)
    out = running_sums(bucketed, [F.col("pos").asc()], "_b", ["v"], ["g"]).collect()
    got = {r["pos"]: r["v_cum"] for r in out}
    totals: dict[int, int] = {}
    for g, i, v in rows:
        totals[g] = totals.get(g, 0) + v
        assert got[i] == totals[g]
