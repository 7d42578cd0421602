"""Key and reference rules of the raw tables, and the clean mart built on them.

A key gets its verdict from one aggregation per table: the number of rows carrying it
and the smallest and largest full row under Spark's row ordering. The key is
consistent exactly when those two rows are equal (two NULLs count as equal),
so exact copies collapse to one row and a key with two different rows is
caught, in a single shuffle whose partial aggregation keeps hot keys cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.operators.labs import lab_pivot_avg
from carepath.operators.mart import build_mart
from carepath.operators.staging import stg_encounters, stg_labs, stg_patients
from carepath.schemas import KEYS

PARENT = {"encounters": ("patient_id", "patients"), "labs": ("enc_id", "encounters")}


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Per key value: ``copies`` (rows), ``lo`` and ``hi`` (smallest and largest full row)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("lo"),
        F.max(row).alias("hi"),
    )


def consistent(profile_key: str) -> Column:
    return F.col(profile_key).isNotNull() & F.col("lo").eqNullSafe(F.col("hi"))


def patient_values_ok(sex: Column, age: Column) -> Column:
    """Declared value rules of a patient row: sex NULL, 'M' or 'F'; age NULL or 0 to 120."""
    return (sex.isNull() | sex.isin("M", "F")) & (age.isNull() | age.between(0, 120))


def _beside_stored(profile: DataFrame, key: str, stored: DataFrame | None) -> DataFrame:
    """Add ``stored`` (this very row is stored already) and ``changed`` (another row is, under the key)."""
    if stored is None:
        return profile.withColumns({"stored": F.lit(False), "changed": F.lit(False)})
    rows = stored.select(F.col(key).alias("_key"), F.struct(*profile.schema["lo"].dataType.names).alias("_row"))
    known, same = F.col("_key").isNotNull(), F.col("lo").eqNullSafe(F.col("_row"))
    return (profile.join(rows, F.col(key) == F.col("_key"), "left")
            .withColumns({"stored": known & same, "changed": known & ~same}).drop("_key", "_row"))


def patient_verdicts(patients: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    prof = _beside_stored(key_profile(patients, "patient_id"), "patient_id", stored)
    reason = (
        F.when(F.col("patient_id").isNull(), "null_key")
        .when(~F.col("lo").eqNullSafe(F.col("hi")), "conflicting_key")
        .when(F.col("changed"), "changed_row")
        .when(~patient_values_ok(F.col("lo.sex"), F.col("lo.age")), "invalid_value")
    )
    # ``hi`` only serves the verdict; dropping it halves what later steps carry.
    return prof.withColumn("reason", reason).drop("hi", "changed")


def _child_verdicts(child: DataFrame, table: str, accepted_parent_ids: DataFrame,
                    stored: DataFrame | None = None) -> DataFrame:
    key = KEYS[table]
    ref, _ = PARENT[table]
    prof = _beside_stored(key_profile(child, key), key, stored)
    parents = accepted_parent_ids.select(F.col(accepted_parent_ids.columns[0]).alias("_parent"),
                                         F.lit(True).alias("_parent_ok"))
    # Accepted parent ids are unique, so this left join never multiplies rows.
    joined = prof.join(parents, F.col(f"lo.{ref}") == F.col("_parent"), "left")
    reason = (
        F.when(F.col(key).isNull(), "null_key")
        .when(~F.col("lo").eqNullSafe(F.col("hi")), "conflicting_key")
        .when(F.col("changed"), "changed_row")
        .when(F.col(f"lo.{ref}").isNotNull() & F.col("_parent_ok").isNull(), "unknown_parent")
    )
    return joined.withColumn("reason", reason).drop("_parent", "_parent_ok", "hi", "changed")


@dataclass
class Verdicts:
    """Per-key verdicts of the three raw tables (columns: key, copies, lo, stored, reason)."""

    patients: DataFrame
    encounters: DataFrame
    labs: DataFrame

    def accepted(self, table: str) -> DataFrame:
        """Accepted rows that aren't stored yet, one per key, with the raw table's columns."""
        return getattr(self, table).where(F.col("reason").isNull() & ~F.col("stored")).select("lo.*")


def apply_load_rules(raw: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None) -> Verdicts:
    """Apply the load rules: keys, patient values, then references, parents first.

    With ``stored`` tables, children may also name a stored parent, and a row that differs from the
    one stored under its key is rejected.
    """
    stored = stored or {}

    def parent_ids(verdicts: DataFrame, table: str) -> DataFrame:
        new = verdicts.where(F.col("reason").isNull() & ~F.col("stored")).select(KEYS[table])
        return new.unionAll(stored[table].select(KEYS[table])) if stored else new

    patients = patient_verdicts(raw["patients"], stored.get("patients"))
    encounters = _child_verdicts(raw["encounters"], "encounters", parent_ids(patients, "patients"),
                                 stored.get("encounters"))
    labs = _child_verdicts(raw["labs"], "labs", parent_ids(encounters, "encounters"), stored.get("labs"))
    return Verdicts(patients, encounters, labs)


def load_counts(verdicts: Verdicts) -> DataFrame:
    """Per table: rows read, loaded (distinct accepted), duplicate (extra copies, stored rows) and rejected."""
    parts = []
    for name in ("patients", "encounters", "labs"):
        j = getattr(verdicts, name)
        ok = F.col("reason").isNull()
        stats = j.agg(
            F.sum("copies").alias("rows_read"),
            F.count_if(ok & ~F.col("stored")).alias("rows_loaded"),
            F.sum(F.when(ok, F.col("copies") - F.when(F.col("stored"), 0).otherwise(1)).otherwise(0)).alias("rows_duplicate"),
        )
        parts.append(stats.select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
            F.col("rows_loaded").cast("long").alias("rows_loaded"),
            F.coalesce("rows_duplicate", F.lit(0)).cast("long").alias("rows_duplicate"),
        ))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("rows_rejected", F.col("rows_read") - F.col("rows_loaded") - F.col("rows_duplicate"))


def rejection_summary(verdicts: Verdicts) -> DataFrame:
    """Rejected raw rows per table and reason (each key's rows counted with its verdict)."""
    parts = []
    for name in ("patients", "encounters", "labs"):
        j = getattr(verdicts, name)
        parts.append(j.where(F.col("reason").isNotNull()).groupBy("reason")
                     .agg(F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("keys"))
                     .select(F.lit(name).alias("table_name"), "reason", "rows", "keys"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def clean_mart(raw: dict[str, DataFrame]) -> DataFrame:
    """The mart over accepted rows only: every key once, values and references valid.

    Reference checks need no extra joins here: the inner join to accepted
    patients keeps exactly the accepted encounters with a patient, and lab
    groups join only those encounters, whose labs pass the reference rule.
    """
    patients = patient_verdicts(raw["patients"]).where(F.col("reason").isNull()).select("lo.*")
    encounters = key_profile(raw["encounters"], "enc_id").where(consistent("enc_id")).select("lo.*")
    labs = key_profile(raw["labs"], "lab_id").where(consistent("lab_id")).select("lo.*")
    return build_mart(stg_encounters(encounters), stg_patients(patients), lab_pivot_avg(stg_labs(labs)))


def accepted_labs(raw: dict[str, DataFrame]) -> DataFrame:
    """Labs with a consistent key, one row per key (reference rule left to a later join)."""
    return key_profile(raw["labs"], "lab_id").where(consistent("lab_id")).select("lo.*")


def primary_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: NULL keys, repeated keys and keys whose rows disagree."""
    parts = []
    for name in ("patients", "encounters", "labs"):
        key = KEYS[name]
        prof = key_profile(raw[name], key)
        nonnull = F.col(key).isNotNull()
        parts.append(prof.agg(
            F.coalesce(F.sum(F.when(~nonnull, F.col("copies"))), F.lit(0)).cast("long").alias("null_keys"),
            F.count_if(nonnull & (F.col("copies") > 1)).cast("long").alias("repeated_keys"),
            F.count_if(nonnull & ~F.col("lo").eqNullSafe(F.col("hi"))).cast("long").alias("conflicting_keys"),
        ).select(F.lit(name).alias("table_name"), "null_keys", "repeated_keys", "conflicting_keys"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# DuckDB oracle of the clean mart: load rules, then the mart over accepted rows.
CLEAN_MART_SQL = """
with p_prof as (
  select patient_id, count(*) as copies, count(distinct (patient_id, sex, age)) as variants,
         any_value(sex) as sex, any_value(age) as age
  from patients group by patient_id
), p_ok as (
  select patient_id, upper(sex) as sex, age from p_prof
  where patient_id is not null and variants = 1
    and (sex is null or sex in ('M', 'F')) and (age is null or age between 0 and 120)
), e_prof as (
  select enc_id, count(distinct (enc_id, patient_id, admit_ts, discharge_ts, readmit_30d)) as variants,
         any_value(patient_id) as patient_id, any_value(admit_ts) as admit_ts,
         any_value(discharge_ts) as discharge_ts, any_value(readmit_30d) as readmit_30d
  from encounters group by enc_id
), e_ok as (
  select * from e_prof where enc_id is not null and variants = 1
), l_prof as (
  select lab_id, count(distinct (lab_id, enc_id, test_name, value, taken_ts)) as variants,
         any_value(enc_id) as enc_id, any_value(test_name) as test_name, any_value(value) as value
  from labs group by lab_id
), l_avg as (
  select enc_id,
    avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'hemoglobin' then value end) as avg_hemo,
    avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'glucose' then value end) as avg_glucose,
    avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'creatinine' then value end) as avg_creatinine,
    avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'wbc' then value end) as avg_wbc,
    avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'platelets' then value end) as avg_platelets
  from l_prof where lab_id is not null and variants = 1 group by enc_id
)
select e.enc_id, e.patient_id, p.sex, p.age, e.admit_ts, e.discharge_ts,
       (epoch_us(e.discharge_ts) - epoch_us(e.admit_ts)) / 86400000000.0 as length_of_stay_days,
       l.avg_hemo, l.avg_glucose, l.avg_creatinine, l.avg_wbc, l.avg_platelets, e.readmit_30d
from e_ok e join p_ok p on p.patient_id = e.patient_id
left join l_avg l on l.enc_id = e.enc_id
"""
