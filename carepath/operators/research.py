"""The mart in a form that may leave the house: no ids, no dates, nobody who stands out."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.operators.stays import DAY
from carepath.schemas import LAB_AVERAGES

SMALLEST_GROUP = 5
OLDEST_BAND = 90


def keyed_code(purpose: str, secret: bytes):
    """A column function that turns ids into codes which only the holder of the secret can repeat.

    The secret travels inside the function. As part of an expression it would show in plans and event logs.
    """
    @F.pandas_udf("string")
    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(secret, f"{purpose}:{i}".encode(), "sha256").hex()[:32])

    return code


def research_extract(mart: DataFrame, secret: str) -> DataFrame:
    """Mart encounters with a coded patient, a ten-year age band, and days since the patient's first admission.

    Patients of one sex and age band form a group; groups of fewer than five patients are left out. Rows come
    in an order that depends on the secret alone, not on ids or dates. An empty secret is an error.
    """
    if not secret:
        raise ValueError("a secret is needed to code the patients")
    key = secret.encode()
    band = F.least(F.floor(F.col("age") / 10) * 10, F.lit(OLDEST_BAND)).cast("int")
    mart = mart.withColumn("age_from", F.when(F.col("age").isNotNull(), band))
    # Stored before it is joined, so that Spark can still split a patient with very many encounters.
    patients = materialize(mart.groupBy("patient_id", "sex", "age_from").agg(F.min("admit_ts").alias("first_admit")), "patients")
    large = patients.groupBy("sex", "age_from").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= SMALLEST_GROUP)
    shown = patients.alias("p").join(
        large.alias("g"), F.col("p.sex").eqNullSafe(F.col("g.sex")) & F.col("p.age_from").eqNullSafe(F.col("g.age_from")),
        "left_semi").select("patient_id", "first_admit")
    since = F.floor((F.unix_micros("admit_ts") - F.unix_micros("first_admit")) / F.lit(DAY)).cast("int")
    coded = mart.join(shown, "patient_id").select(
        keyed_code("order", key)("enc_id").alias("_place"), keyed_code("patient", key)("patient_id").alias("patient_code"),
        "sex", "age_from", since.alias("start_day"), "length_of_stay_days", *LAB_AVERAGES, "readmit_30d")
    return coded.orderBy("_place").drop("_place")
