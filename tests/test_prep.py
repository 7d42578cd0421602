"""Medians, scaling, mode, one-hot and class weights."""

import random

import numpy as np
import pytest

from carepath.operators import prep


def col_df(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_median_averages_middle_pair(spark):
    assert prep.exact_medians(col_df(spark, [1.0, 2.0, 3.0, 4.0, None]), ["x"]) == {"x": 2.5}


def test_median_of_all_null_is_null(spark):
    assert prep.exact_medians(col_df(spark, [None, None]), ["x"]) == {"x": None}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_matches_numpy(spark, seed):
    rng = random.Random(seed)
    values = [round(rng.gauss(50, 20), rng.choice([0, 2, 4])) for _ in range(rng.randint(1, 3000))]
    values += [values[0]] * rng.randint(0, 500)          # a heavy repeated value
    df = col_df(spark, values + [None] * 5).repartition(4)
    got = prep.exact_medians(df, ["x"], n_buckets=8)["x"]
    assert got == pytest.approx(float(np.median(values)), abs=1e-12)


def test_approx_median_rank_error(spark):
    values = [float(i) for i in range(10001)]
    got = prep.approx_medians(col_df(spark, values), ["x"], rel_error=0.01).collect()[0]["fill_value"]
    assert abs(got - 5000) <= 0.01 * len(values)


def test_scale_after_fill(spark):
    df = col_df(spark, [1.0, 2.0, 3.0, 4.0])
    m, s = prep.scale_stats(df, {"x": 2.5})["x"]
    assert (m, s) == (pytest.approx(2.5), pytest.approx(1.118034, abs=1e-6))
    m, s = prep.scale_stats(col_df(spark, [1.0, 2.0, 3.0, 4.0, None]), {"x": 2.5})["x"]
    assert (m, s) == (pytest.approx(2.5), pytest.approx(1.0))
    assert prep.scale_stats(col_df(spark, [3.0, 3.0]), {"x": 3.0})["x"][1] == 1.0


def test_mode_and_one_hot(spark):
    df = spark.createDataFrame([("a", "M"), ("b", "F"), ("c", None)], "enc_id string, sex string")
    fill = prep.mode_level(df, "sex").collect()[0]["fill_level"]
    assert fill == "F"
    levels = prep.levels_of(df, "sex", fill)
    assert levels == ["F", "M"]
    other = spark.createDataFrame([("x", "F"), ("y", "M"), ("z", "X")], "enc_id string, sex string")
    assert [r["onehot"] for r in prep.one_hot(other, "sex", fill, levels).orderBy("enc_id").collect()] == \
        [[1, 0], [0, 1], [0, 0]]


def test_mode_of_all_null(spark):
    df = spark.createDataFrame([(None,)], "sex string")
    assert prep.mode_level(df, "sex").collect()[0]["fill_level"] is None


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 213 + [(1,)] * 39, "y int")
    w = {r["label"]: r for r in prep.class_weights(df, "y").collect()}
    assert w[0]["weight"] == pytest.approx(0.591549, abs=1e-6)
    assert w[1]["weight"] == pytest.approx(3.230769, abs=1e-6)
    assert sum(r["rows"] * r["weight"] for r in w.values()) == pytest.approx(252)


def test_fused_scales_equal_fill_then_scan(spark):
    rng = random.Random(11)
    values = [None if rng.random() < 0.2 else round(rng.gauss(10, 3), 2) for _ in range(2000)]
    df = col_df(spark, values)
    medians, scales = prep.medians_and_scales(df, ["x"])
    direct = prep.scale_stats(df, medians)
    assert scales["x"][0] == pytest.approx(direct["x"][0], rel=1e-12)
    assert scales["x"][1] == pytest.approx(direct["x"][1], rel=1e-12)


def test_mode_and_levels_from_counts():
    assert prep.mode_and_levels([("M", 3), ("F", 3), (None, 9)]) == ("F", ["F", "M"])
    assert prep.mode_and_levels([(None, 2)]) == (None, [])
