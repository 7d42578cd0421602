"""How far the scoring feed differs from the data that the model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.functions.ranking import buckets_for, quantile_bucket, running_sums
from carepath.schemas import FEATURES, NUMERIC_FEATURES

SIDES = ("requests", "mart")


def _feature_values(df: DataFrame, side: str) -> DataFrame:
    """One row per row and feature: its value as ``number`` or as ``level``, counted for ``side``."""
    cells = [F.struct(F.lit(f).alias("feature"),
                      (F.col(f) if f in NUMERIC_FEATURES else F.lit(None)).cast("double").alias("number"),
                      (F.lit(None) if f in NUMERIC_FEATURES else F.col(f)).cast("string").alias("level"))
             for f in FEATURES]
    return df.select(F.inline(F.array(*cells))).select("*", *[F.lit(int(s == side)).cast("long").alias(s) for s in SIDES])


def feed_vs_training(valid_requests: DataFrame, labeled_mart: DataFrame) -> DataFrame:
    """Per model feature, the share of NULLs on both sides and the distance of the two distributions.

    The distance is 0 for equal distributions and 1 for separate ones: the largest gap between the
    cumulative shares for a number (Kolmogorov-Smirnov), half the summed differences of the shares for a
    level. NULLs don't take part in it, and it is NULL if a side has nothing else. Equal values are counted
    before anything is sorted, and the sorted values are cut into ranges, so no task sees a whole feature.
    """
    spark = valid_requests.sparkSession
    none = spark.createDataFrame([(f, None, None, 0, 0) for f in FEATURES],
                                 "feature string, number double, level string, requests long, mart long")
    counts = materialize(
        _feature_values(valid_requests, "requests").unionByName(_feature_values(labeled_mart, "mart")).unionByName(none)
        .groupBy("feature", "number", "level").agg(*[F.sum(s).alias(s) for s in SIDES]), "feature_values")
    known = F.col("number").isNotNull() | F.col("level").isNotNull()
    # One row for each feature.
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_all") for s in SIDES],
        *[F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0)).alias(f"{s}_known") for s in SIDES])

    def gap(suffix: str = ""):
        shares = [F.try_divide(F.col(f"{s}{suffix}").cast("double"), F.col(f"{s}_known").cast("double")) for s in SIDES]
        return F.abs(shares[0] - shares[1])

    numbers = quantile_bucket(counts.where("number is not null"), "number", n_buckets=buckets_for(counts.count()))
    summed = running_sums(numbers, [F.col("number")], "_bucket", SIDES, ["feature"])
    numeric = summed.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap("_cum")).alias("distance"))
    levels = counts.where("level is not null").join(F.broadcast(totals), "feature").groupBy("feature").agg(
        (F.sum(gap()) / 2).alias("distance"))
    missing = [(1 - F.try_divide(F.col(f"{s}_known").cast("double"), F.col(f"{s}_all").cast("double"))).alias(f"{s}_missing")
               for s in SIDES]
    return totals.join(F.broadcast(numeric.unionByName(levels)), "feature", "left").select("feature", *missing, "distance")
