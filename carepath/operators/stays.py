"""Questions about a patient's stays in time: overlaps, the next admission, what was known at admission, the census.

None of them pairs up all stays of a patient or sorts all of a patient's rows in one task. Time is cut
into days or bins; rows meet within those, and only one summary per patient and day takes part in a
window, so a patient with a large share of all rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.operators.labs import LAB_TESTS

DAY = 86_400_000_000
MINUTE = 60_000_000
STILL_OPEN = 2**63 - 1
OVERLAP_BIN_DAYS = 30


def day_of(ts: str | Column, days: int = 1) -> Column:
    """Number of the UTC day, or of the stretch of ``days`` days, that a time lies in."""
    return F.floor(F.unix_micros(ts) / F.lit(days * DAY)).cast("long")


def overlapping_stays(mart: DataFrame) -> DataFrame:
    """Pairs of one patient's stays that share time: ``patient_id, first_enc_id, second_enc_id`` and the overlap.

    Two stays overlap if the later one begins inside the earlier one and lasts. So each stay is listed in
    every 30-day bin that it covers, and the other one only in the bin where it begins: a pair meets once.
    A stay without a discharge covers all bins up to the last admission.
    """
    stays = mart.where(F.col("patient_id").isNotNull() & F.col("admit_ts").isNotNull()
                       & (F.col("discharge_ts").isNull() | (F.col("discharge_ts") > F.col("admit_ts"))))
    stays = materialize(stays.select("patient_id", "enc_id", "admit_ts", "discharge_ts",
                                     day_of("admit_ts", OVERLAP_BIN_DAYS).alias("bin")), "stays")
    last = stays.agg(F.max("bin")).first()[0]
    until = F.least(F.coalesce(day_of("discharge_ts", OVERLAP_BIN_DAYS), F.lit(last)), F.lit(last))
    a = stays.select("patient_id", F.explode(F.sequence("bin", until)).alias("bin"), F.col("enc_id").alias("first_enc_id"),
                     F.col("admit_ts").alias("first_admit"), F.col("discharge_ts").alias("first_end"))
    b = stays.withColumnRenamed("enc_id", "second_enc_id")
    after = (F.col("admit_ts") > F.col("first_admit")) | (
        (F.col("admit_ts") == F.col("first_admit")) & (F.col("second_enc_id") > F.col("first_enc_id")))
    inside = F.col("first_end").isNull() | (F.col("admit_ts") < F.col("first_end"))
    return a.join(b, ["patient_id", "bin"]).where(after & inside).select(
        "patient_id", "first_enc_id", "second_enc_id", F.col("admit_ts").alias("overlap_start"),
        F.least("first_end", "discharge_ts").alias("overlap_end"))


def labs_at_admission(mart: DataFrame, labs: DataFrame) -> DataFrame:
    """Per mart encounter, the patient's latest result of each listed test from before the admission.

    ``labs`` are accepted results with ``lab_id``; of results taken at the same time, the largest id counts.
    Results of the day of admission are compared with its time; of earlier days only the last result of
    each day is carried forward.
    """
    columns = {test: out.replace("avg_", "last_") for test, out in LAB_TESTS.items()}
    listed = labs.withColumn("test_name", F.lower("test_name")).where(
        F.col("test_name").isin(list(LAB_TESTS)) & F.col("value").isNotNull() & F.col("taken_ts").isNotNull())
    results = materialize(listed.join(mart.select("enc_id", "patient_id"), "enc_id").select(
        "patient_id", day_of("taken_ts").alias("day"), "test_name", "taken_ts", "lab_id", "value"), "results")
    stays = materialize(mart.select("enc_id", "patient_id", "admit_ts", day_of("admit_ts").alias("day")), "admissions")
    latest = [F.max(F.when(F.col("test_name") == test, F.struct("taken_ts", "lab_id", "value"))).alias(out)
              for test, out in columns.items()]
    daily = results.groupBy("patient_id", "day").agg(*latest)
    # Days with an admission but no result take part too, so that each admission finds its day.
    days = daily.unionByName(stays.select("patient_id", "day").distinct(), allowMissingColumns=True)
    before = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.groupBy("patient_id", "day").agg(*[F.max(c).alias(c) for c in columns.values()]).select(
        "patient_id", "day", *[F.max(c).over(before).alias(f"before_{c}") for c in columns.values()])
    same_day = results.join(stays, ["patient_id", "day"]).where("taken_ts < admit_ts").groupBy("enc_id").agg(*latest)
    return stays.join(carried, ["patient_id", "day"], "left").join(same_day, "enc_id", "left").select(
        "enc_id", *[F.coalesce(F.col(c), F.col(f"before_{c}"))["value"].alias(c) for c in columns.values()])


def readmission_curve(mart: DataFrame) -> DataFrame:
    """Share of stays followed by another admission within each number of days after discharge.

    Stays that ended lately have been followed for a short time only; they count among those at risk up to
    then, and the shares of the remaining ones are multiplied (the Kaplan-Meier estimate). One row for each
    number of whole days after which a next admission occurs.
    """
    stays = materialize(mart.where("admit_ts is not null").select("patient_id", "admit_ts", "discharge_ts"), "stays")
    end = stays.agg(F.max("admit_ts").alias("t")).first()["t"]
    done = stays.where((F.col("discharge_ts") >= F.col("admit_ts")) & (F.col("discharge_ts") <= F.lit(end))).select(
        F.monotonically_increasing_id().alias("stay"), "patient_id", "discharge_ts", day_of("discharge_ts").alias("day"))
    done = materialize(done, "discharges")
    admissions = stays.select("patient_id", "admit_ts", day_of("admit_ts").alias("day"))
    first = admissions.groupBy("patient_id", "day").agg(F.min("admit_ts").alias("first"))
    days = first.unionByName(done.select("patient_id", "day").distinct(), allowMissingColumns=True)
    after = Window.partitionBy("patient_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    later = days.groupBy("patient_id", "day").agg(F.min("first").alias("first")).select(
        "patient_id", "day", F.min("first").over(after).alias("later"))
    same_day = done.join(admissions, ["patient_id", "day"]).where("admit_ts > discharge_ts").groupBy("stay").agg(
        F.min("admit_ts").alias("same_day"))
    followed = done.join(later, ["patient_id", "day"], "left").join(same_day, "stay", "left").select(
        "discharge_ts", F.coalesce("same_day", "later").alias("next"))
    until = F.coalesce(F.unix_micros("next"), F.unix_micros(F.lit(end)))
    counts = followed.groupBy(F.floor((until - F.unix_micros("discharge_ts")) / F.lit(DAY)).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("stays"), F.count("next").alias("readmitted"))
    # At most one row for each day since the first discharge.
    longer = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("stays").over(longer)).where("readmitted > 0")
    return at_risk.select("day", "at_risk", "readmitted",
                          (1 - F.product(1 - F.col("readmitted") / F.col("at_risk")).over(up_to)).alias("readmitted_share"))


def daily_census(mart: DataFrame) -> DataFrame:
    """Per UTC day: admissions, discharges, patients in hospital when the day ends, and the most at any moment.

    Stays without a discharge are still open; those that end before they begin, or at once, don't count.
    A patient with several stays at once counts once: each stay only adds the time that none admitted
    before it covers. Changes are then summed within minutes, minutes within days, and days in order, so no
    task sorts more than one minute, one day of minutes, or the list of days.
    """
    start, end = F.unix_micros("admit_ts"), F.unix_micros("discharge_ts")
    stays = materialize(mart.where("admit_ts is not null and (discharge_ts is null or discharge_ts > admit_ts)").select(
        "patient_id", start.alias("start"), F.coalesce(end, F.lit(STILL_OPEN)).alias("end"),
        day_of("admit_ts").alias("day"), day_of("discharge_ts").alias("end_day")), "stays")

    by_day = stays.groupBy("patient_id", "day").agg(F.max("end").alias("end"))
    days_before = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    covered = by_day.select("patient_id", "day", F.max("end").over(days_before).alias("covered"))
    same_day = Window.partitionBy("patient_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = stays.withColumn("earlier", F.max("end").over(same_day)).join(covered, ["patient_id", "day"]).select(
        F.greatest("start", "covered", "earlier").alias("start"), "end").where("start < end")

    counts = stays.select(F.inline(F.array(
        F.struct("day", F.lit(1).alias("admitted"), F.lit(0).alias("discharged")),
        F.struct(F.col("end_day").alias("day"), F.lit(0).alias("admitted"), F.lit(1).alias("discharged"))))) \
        .where("day is not null").groupBy("day").agg(F.sum("admitted").alias("admissions"), F.sum("discharged").alias("discharges"))
    calendar = counts.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))

    changes = added.select(F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                            F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))) \
        .where(F.col("at") < STILL_OPEN)
    # Every day is also looked at when it begins.
    moments = changes.unionByName(calendar.select((F.col("day") * DAY).alias("at"), F.lit(0).alias("change"))) \
        .groupBy("at").agg(F.sum("change").alias("change"))
    midnight = F.pmod("at", F.lit(DAY))
    moments = moments.select("at", "change", ((F.col("at") - midnight) / DAY).cast("long").alias("day"),
                             F.floor(midnight / MINUTE).alias("minute"), (midnight == 0).alias("midnight"))
    in_minute = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minutes = moments.withColumn("level", F.sum("change").over(in_minute)).groupBy("day", "minute").agg(
        F.sum("change").alias("change"), F.max("level").alias("top"), F.sum(F.when(F.col("midnight"), F.col("change"))).alias("first"))
    in_day = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.withColumn("top", F.col("top") + F.coalesce(F.sum("change").over(in_day), F.lit(0))).groupBy("day").agg(
        F.sum("change").alias("change"), F.max("top").alias("top"), F.sum("first").alias("first"))
    # One row for each day.
    in_order = Window.orderBy("day")
    before = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return days.select(
        "day", (before + F.col("change") + F.lead("first", 1, 0).over(in_order)).alias("patients_midnight"),
        (before + F.col("top")).alias("patients_peak"),
    ).join(counts, "day", "left").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.coalesce("admissions", F.lit(0)).alias("admissions"),
        F.coalesce("discharges", F.lit(0)).alias("discharges"), "patients_midnight", "patients_peak")
