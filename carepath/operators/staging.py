"""Staging: row-preserving cleaned copies of the raw tables.

Each staged view keeps one output row per raw row. Nothing is trimmed,
deduplicated or validated here; the data tests report what is wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.columns import elapsed_days


def stg_patients(patients: DataFrame) -> DataFrame:
    """Upper-case ``sex`` (Unicode case mapping, no trimming), keep ``age`` as an integer."""
    return patients.select(
        "patient_id",
        F.upper("sex").alias("sex"),
        F.col("age").cast("int").alias("age"),
    )


def stg_encounters(encounters: DataFrame) -> DataFrame:
    """Add ``length_of_stay_days``; open or reversed stays are kept as NULL or negative."""
    return encounters.select(
        "enc_id",
        "patient_id",
        "admit_ts",
        "discharge_ts",
        elapsed_days("admit_ts", "discharge_ts").alias("length_of_stay_days"),
        F.col("readmit_30d").cast("boolean").alias("readmit_30d"),
    )


def stg_labs(labs: DataFrame) -> DataFrame:
    """Lower-case ``test_name`` (no trimming or folding), value as double, drop the source key."""
    return labs.select(
        "enc_id",
        F.lower("test_name").alias("test_name"),
        F.col("value").cast("double").alias("value"),
        "taken_ts",
    )


def publish_staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish the three staged tables as temporary views and return them."""
    staged = {
        "stg_patients": stg_patients(raw["patients"]),
        "stg_encounters": stg_encounters(raw["encounters"]),
        "stg_labs": stg_labs(raw["labs"]),
    }
    for name, df in staged.items():
        df.createOrReplaceTempView(name)
    return staged
