"""The per-encounter risk mart and its cohort KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.columns import elapsed_days, round_half_up, safe_ratio
from carepath.operators.labs import lab_pivot_avg
from carepath.operators.staging import stg_encounters, stg_labs, stg_patients
from carepath.schemas import LAB_AVERAGES, MART_COLUMNS

ENCOUNTER_COLUMNS = ["enc_id", "patient_id", "admit_ts", "discharge_ts", "length_of_stay_days", "readmit_30d"]


def join_patients(staged_encounters: DataFrame, staged_patients: DataFrame) -> DataFrame:
    """Inner equi-join on ``patient_id``: encounters with a NULL or unknown patient drop out.

    Repeated rows on either side multiply, as in SQL. No join hint: both sides
    grow with the data, so the planner and AQE pick the algorithm at run time.
    """
    pats = staged_patients.select("patient_id", "sex", "age")
    return staged_encounters.select(*ENCOUNTER_COLUMNS).join(pats, "patient_id", "inner").select(
        *ENCOUNTER_COLUMNS, "sex", "age")


def join_labs(staged_encounters: DataFrame, lab_averages: DataFrame) -> DataFrame:
    """Left equi-join on ``enc_id``: every encounter row survives, with NULL averages if unmatched."""
    return staged_encounters.select("enc_id").join(lab_averages, "enc_id", "left").select(
        "enc_id", *LAB_AVERAGES)


def build_mart(staged_encounters: DataFrame, staged_patients: DataFrame, lab_averages: DataFrame) -> DataFrame:
    """The 13-column mart: encounters, their patient's sex and age, five lab means and the label.

    Labs are aggregated to one row per encounter before the join, which keeps
    the join 1:1 on the lab side and lets the aggregate's hash partitioning on
    ``enc_id`` be reused by the join.
    """
    return (
        join_patients(staged_encounters, staged_patients)
        .join(lab_averages, "enc_id", "left")
        .select(*MART_COLUMNS)
    )


def risk_mart(raw: dict[str, DataFrame]) -> DataFrame:
    """Mart over the raw tables as given (no load rules applied)."""
    return build_mart(
        stg_encounters(raw["encounters"]),
        stg_patients(raw["patients"]),
        lab_pivot_avg(stg_labs(raw["labs"])),
    )


def cohort_overview(mart: DataFrame) -> DataFrame:
    """One-row KPIs: encounters, readmissions, rate in percent, mean age, mean stay.

    A NULL label counts as not readmitted. Age is averaged per encounter. An
    empty mart gives a count of 0 and four NULLs.
    """
    stats = mart.agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(F.when(F.col("readmit_30d"), 1).otherwise(0)).cast("long").alias("readmits"),
        F.avg("age").alias("_age"),
        F.avg("length_of_stay_days").alias("_los"),
    )
    return stats.select(
        "encounters",
        "readmits",
        round_half_up(safe_ratio(F.col("readmits") * 100, F.col("encounters"), None), 2).alias("readmit_rate_pct"),
        round_half_up(F.col("_age"), 2).alias("avg_age"),
        round_half_up(F.col("_los"), 2).alias("avg_los"),
    )


# Age bands of the segment report: (label, lowest age, highest age), inclusive.
AGE_BANDS = (("0-17", 0, 17), ("18-39", 18, 39), ("40-64", 40, 64), ("65-79", 65, 79), ("80+", 80, 200))


def age_band(age: str = "age"):
    band = None
    for label, lo, hi in AGE_BANDS:
        cond = F.col(age).between(lo, hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return band


def cohort_by_segment(mart: DataFrame) -> DataFrame:
    """Cohort KPIs per (sex, age band): the dashboard's breakdown of the overview row.

    One hash aggregate over a handful of groups; partial aggregation makes it a
    tiny shuffle whatever the mart size.
    """
    return mart.withColumn("age_band", age_band()).groupBy("sex", "age_band").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(F.when(F.col("readmit_30d"), 1).otherwise(0)).cast("long").alias("readmits"),
        F.avg("length_of_stay_days").alias("_los"),
    ).select(
        "sex", "age_band", "encounters", "readmits",
        round_half_up(safe_ratio(F.col("readmits") * 100, F.col("encounters"), None), 2).alias("readmit_rate_pct"),
        round_half_up(F.col("_los"), 2).alias("avg_los"),
    )


def cohort_by_month(mart: DataFrame) -> DataFrame:
    """Cohort KPIs per calendar month of admission (UTC), for trend charts."""
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("admit_ts").cast("timestamp_ntz"))
    month = F.date_format(utc_wall_clock, "yyyy-MM")
    return mart.groupBy(month.alias("admit_month")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(F.when(F.col("readmit_30d"), 1).otherwise(0)).cast("long").alias("readmits"),
        F.avg("length_of_stay_days").alias("_los"),
    ).select(
        "admit_month", "encounters", "readmits",
        round_half_up(safe_ratio(F.col("readmits") * 100, F.col("encounters"), None), 2).alias("readmit_rate_pct"),
        round_half_up(F.col("_los"), 2).alias("avg_los"),
    )


READMIT_WINDOW_DAYS = 30


def derive_readmissions(mart: DataFrame, window_days: int = READMIT_WINDOW_DAYS) -> DataFrame:
    """Per encounter: was the same patient admitted again within ``window_days`` after discharge?

    Time is cut into buckets of ``window_days``. An admission in (discharge, discharge + window]
    lies in the discharge's bucket (then it is any admission there later than the discharge) or in
    the next bucket (then the bucket's earliest admission decides). So only the earliest and latest
    admission per (patient, bucket) are needed: one partially aggregated group-by and two joins on
    unique keys, with no per-patient window and no pairs of encounters. Open stays and stays that
    end before they start get NULL.
    """
    width = window_days * 86_400_000_000
    admit_us = F.unix_micros("admit_ts")
    adm = (mart.where(F.col("patient_id").isNotNull() & F.col("admit_ts").isNotNull())
           .groupBy("patient_id", F.floor(admit_us / F.lit(width)).alias("bucket"))
           .agg(F.min(admit_us).alias("first_us"), F.max(admit_us).alias("last_us")))
    d_us = F.unix_micros("discharge_ts")
    enc = mart.select("enc_id", "patient_id", "admit_ts", "discharge_ts", "readmit_30d",
                      d_us.alias("d_us"), F.floor(d_us / F.lit(width)).alias("k"))
    same = adm.select("patient_id", F.col("bucket").alias("k"), F.col("last_us").alias("same_last"))
    nxt = adm.select("patient_id", (F.col("bucket") - 1).alias("k"), F.col("first_us").alias("next_first"))
    joined = enc.join(same, ["patient_id", "k"], "left").join(nxt, ["patient_id", "k"], "left")
    evaluable = F.col("discharge_ts").isNotNull() & (F.col("discharge_ts") >= F.col("admit_ts"))
    found = (F.coalesce(F.col("same_last") > F.col("d_us"), F.lit(False))
             | F.coalesce(F.col("next_first") <= F.col("d_us") + F.lit(width), F.lit(False)))
    return joined.select("enc_id", "readmit_30d", F.when(evaluable, found).alias("readmit_30d_derived"))


def patient_history(mart: DataFrame) -> DataFrame:
    """Per patient: encounters, readmissions, first and last admission, mean days between admissions.

    The mean gap between consecutive admissions is (last − first) / (encounters − 1): the gaps
    add up to the span, so no per-patient ordering or window is needed, and a patient with a
    large share of the encounters is one partially aggregated group like any other.
    """
    agg = mart.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(F.col("readmit_30d")).alias("readmits"),
        F.first("sex", ignorenulls=True).alias("sex"),
        F.first("age", ignorenulls=True).alias("age"),
        F.min("admit_ts").alias("first_admit_ts"),
        F.max("admit_ts").alias("last_admit_ts"),
        F.count("admit_ts").alias("_dated"),
        F.sum("length_of_stay_days").alias("total_stay_days"),
    )
    span_days = elapsed_days("first_admit_ts", "last_admit_ts")
    return agg.select(
        "patient_id", "sex", "age", "encounters", "readmits", "first_admit_ts", "last_admit_ts",
        F.when(F.col("_dated") > 1, span_days / (F.col("_dated") - 1)).alias("mean_days_between_admissions"),
        "total_stay_days",
    )
