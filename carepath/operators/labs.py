"""Lab aggregates: the five-test pivot of means, late results and test names that no mean reads."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lab tests the model reads, with the mart column of each test's mean.
LAB_TESTS = {
    "hemoglobin": "avg_hemo",
    "glucose": "avg_glucose",
    "creatinine": "avg_creatinine",
    "wbc": "avg_wbc",
    "platelets": "avg_platelets",
}


def lab_pivot_avg(staged_labs: DataFrame) -> DataFrame:
    """One row per ``enc_id`` with the mean value of each listed test.

    A single hash aggregate with conditional means: the partial aggregate runs
    before the shuffle, so an encounter holding a large share of all lab rows
    costs one partial row per input partition, not a hot reducer.
    """
    aggs = [
        F.avg(F.when(F.col("test_name") == F.lit(test), F.col("value"))).alias(out)
        for test, out in LAB_TESTS.items()
    ]
    return staged_labs.groupBy("enc_id").agg(*aggs)


def late_results(mart: DataFrame, staged_labs: DataFrame) -> DataFrame:
    """Per mart encounter, the results entering its averages taken after discharge.

    Labs are filtered before the join, and the mart side carries only
    ``enc_id`` and ``discharge_ts``; a hot encounter is split by AQE's skew join.
    """
    listed = staged_labs.where(
        F.col("test_name").isin(list(LAB_TESTS))
        & F.col("value").isNotNull()
        & F.col("taken_ts").isNotNull()
        & F.col("enc_id").isNotNull()
    ).select("enc_id", "taken_ts")
    stays = mart.where(F.col("discharge_ts").isNotNull()).select("enc_id", "discharge_ts")
    return (
        listed.join(stays, "enc_id", "inner")
        .where(F.col("taken_ts") > F.col("discharge_ts"))
        # Without this exchange the count would reuse the join's partitions, and Spark would not split a hot one.
        .repartition("taken_ts")
        .groupBy("enc_id")
        .agg(F.count(F.lit(1)).alias("late_results"))
    )


def test_coverage(staged_labs: DataFrame, mart: DataFrame) -> DataFrame:
    """Per listed test: mart encounters with at least one non-NULL result, results, and the share.

    Results are first reduced to one row per (encounter, test) with partial
    aggregation, so a hot encounter costs one row before the join.
    """
    per_enc = (staged_labs.where(F.col("test_name").isin(list(LAB_TESTS)) & F.col("value").isNotNull())
               .groupBy("enc_id", "test_name").agg(F.count(F.lit(1)).alias("results")))
    ids = mart.select("enc_id")
    joined = per_enc.join(ids, "enc_id", "inner")
    stats = joined.groupBy("test_name").agg(
        F.count(F.lit(1)).cast("long").alias("encounters_tested"), F.sum("results").cast("long").alias("results"))
    total = mart.agg(F.lit(None).cast("string").alias("test_name"), F.count(F.lit(1)).cast("long").alias("encounters_tested"),
                     F.lit(0).cast("long").alias("results"))
    listed = stats.sparkSession.createDataFrame([(t, 0, 0) for t in LAB_TESTS],
                                                "test_name string, encounters_tested long, results long")
    # At most six rows meet here (five tests and the mart total), so one small window finishes it.
    rows = stats.unionByName(listed).unionByName(total).groupBy("test_name").agg(
        F.sum("encounters_tested").alias("encounters_tested"), F.sum("results").alias("results"))
    mart_total = F.max(F.when(F.col("test_name").isNull(), F.col("encounters_tested"))).over(Window.partitionBy())
    return rows.select(
        "test_name", "encounters_tested", "results",
        F.try_divide(F.col("encounters_tested").cast("double") * 100, mart_total.cast("double")).alias("coverage_pct"),
    ).where(F.col("test_name").isNotNull())


def lab_trends(labs: DataFrame, mart: DataFrame) -> DataFrame:
    """Per mart encounter and listed test: results, first and last value in time, and the change.

    ``labs`` are accepted lab rows with ``lab_id``. Results without a value or a sample time are
    left out; ties in time go to the smaller ``lab_id``. One hash aggregate with partial
    aggregation (min_by/max_by), so an encounter with a large share of the rows stays cheap.
    """
    rows = (labs.select("lab_id", "enc_id", F.lower("test_name").alias("test_name"), "value", "taken_ts")
            .where(F.col("test_name").isin(list(LAB_TESTS)) & F.col("value").isNotNull()
                   & F.col("taken_ts").isNotNull() & F.col("enc_id").isNotNull()))
    order_first = F.struct(F.col("taken_ts"), F.col("lab_id"))
    order_last = F.struct(F.col("taken_ts"), -F.col("lab_id"))
    per = rows.groupBy("enc_id", "test_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.min_by("value", order_first).alias("first_value"),
        F.max_by("value", order_last).alias("last_value"),
    )
    return per.join(mart.select("enc_id"), "enc_id", "inner").select(
        "enc_id", "test_name", "results", "first_value", "last_value",
        (F.col("last_value") - F.col("first_value")).alias("change"))


def unmatched_test_names(accepted: DataFrame) -> DataFrame:
    """Test names that no average reads, with their results, encounters and the listed test each may mean.

    ``probable_test`` is the listed test with the fewest changed characters, if those are at most a fifth of
    its length. Only distinct names are compared. Results are first counted for each name and encounter, so
    an encounter with very many results is one row by the time encounters are counted.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda name: unicodedata.normalize("NFKC", name).strip())

    names = accepted.select(F.lower("test_name").alias("test_name"), "enc_id").where(
        F.col("test_name").isNotNull() & ~F.col("test_name").isin(list(LAB_TESTS)))
    counts = names.groupBy("test_name", "enc_id").agg(F.count(F.lit(1)).alias("n")).groupBy("test_name").agg(
        F.sum("n").alias("results"), F.count("enc_id").alias("encounters")).withColumn("_plain", plain("test_name"))
    near = []
    for test in LAB_TESTS:
        changes = F.levenshtein("_plain", F.lit(test))
        near.append(F.when(changes * 5 <= len(test), F.struct(changes.alias("changes"), F.lit(test).alias("test"))))
    return counts.select("test_name", "results", "encounters", F.least(*near)["test"].alias("probable_test"))
