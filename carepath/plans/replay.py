"""The quarantine: rows rejected for a missing patient or stay are loaded once that has arrived.

A replay is planned and finished like a delivery, so it survives a stop at any point, its rows are
loaded once, and the mart follows it. The quarantine it leaves takes the place of all earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath import schemas
from carepath.config import materialize
from carepath.functions.ranking import buckets_for, quantile_bucket, running_sums
from carepath.operators.keys import consistent, key_profile
from carepath.plans.deliveries import close_plan, delivery_path, finish_delivery, finish_stopped, loaded_deliveries
from carepath.plans.loading import LOAD_ORDER, ROW_JSON, stored_raw
from carepath.sources import catalog

PREFIX = "replay-"
QUARANTINE = "table_name string, reason string, row_json string"


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows that are still not loaded, with the ``delivery`` that they came in ('' for the first load)."""
    parts = [spark.read.schema(QUARANTINE).parquet(catalog.stored_path(root, "quarantine")).withColumn("delivery", F.lit(""))]
    for _, name in loaded_deliveries(spark, root):
        folder = delivery_path(root, name, "quarantine")
        if name.startswith(PREFIX):
            parts = [spark.read.schema(f"{QUARANTINE}, delivery string").parquet(folder)]
        else:
            parts.append(spark.read.schema(QUARANTINE).parquet(folder).withColumn("delivery", F.lit(name)))
    return reduce(DataFrame.unionByName, parts)


def _rows(rejected: DataFrame, table: str) -> DataFrame:
    """The quarantined rows of a table, typed again."""
    row = F.from_json("row_json", schemas.RAW[table], ROW_JSON)
    return rejected.where(F.col("table_name") == table).select("delivery", row.alias("row")).select("delivery", "row.*")


def _known(stored: DataFrame, key: str, waiting: DataFrame) -> DataFrame:
    """Those stored keys that the waiting rows name; only they are compared further."""
    return materialize(stored.select(key).join(waiting.select(key).distinct(), key, "left_semi"), f"known_{key}")


def _loadable_stays(stays: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    agreed = materialize(key_profile(stays.drop("delivery"), "enc_id").where(consistent("enc_id")).select("lo.*"), "waiting_stays")
    return (agreed.join(_known(stored["encounters"], "enc_id", agreed), "enc_id", "left_anti")
            .join(_known(stored["patients"], "patient_id", agreed), "patient_id", "left_semi").select(*agreed.columns))


def _loadable_results(results: DataFrame, stays: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """One row for each result of a stored or newly loaded stay; its number is only unique in its delivery."""
    row = F.struct(*[c for c in results.columns if c != "delivery"])
    agreed = (results.where(F.col("lab_id").isNotNull()).groupBy("delivery", "lab_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
              .where(F.col("lo").eqNullSafe(F.col("hi"))).select("delivery", "lo.*"))
    agreed = materialize(agreed, "waiting_results")
    known = _known(stored["encounters"], "enc_id", agreed).unionByName(stays.select("enc_id"))
    return materialize(agreed.join(known, "enc_id", "left_semi").select(*results.columns), "replayed_results")


def _numbered(results: DataFrame, n: int, last_id: int) -> DataFrame:
    """New ids after ``last_id``, in the order of the results' own numbers."""
    placed = quantile_bucket(results, "lab_id", "_bucket", buckets_for(n)).withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(placed, [F.col("lab_id"), F.col("delivery")], "_bucket", ["_one"])
    return ranked.withColumn("lab_id", F.col("_one_cum") + F.lit(last_id)).select(*schemas.RAW["labs"].names)


def _plan(spark: SparkSession, root: str, name: str) -> bool:
    """Store what a replay loads, what it leaves and its report; False if there is nothing to load."""
    stored = stored_raw(spark, root)
    rejected = quarantine(spark, root)

    def write(df: DataFrame, part: str) -> None:
        df.write.mode("overwrite").parquet(delivery_path(root, name, part))

    stays = materialize(_loadable_stays(_rows(rejected, "encounters"), stored), "replayed_stays")
    results = _loadable_results(_rows(rejected, "labs"), stays, stored)
    loaded = {"patients": 0, "encounters": stays.count(), "labs": results.count()}
    if not any(loaded.values()):
        return False
    last_id = stored["labs"].agg(F.max("lab_id")).first()[0] or 0
    write(stored["patients"].limit(0), "patients")
    write(stays, "encounters")
    write(_numbered(results, loaded["labs"], last_id), "labs")

    def left(table: str, key: str, on: list[str], gone: DataFrame) -> DataFrame:
        keyed = rejected.where(F.col("table_name") == table).withColumn(key, F.from_json("row_json", schemas.RAW[table], ROW_JSON)[key])
        return keyed.join(gone.select(*on), on, "left_anti").select(*rejected.columns)

    kept = (rejected.where("table_name = 'patients'").unionByName(left("encounters", "enc_id", ["enc_id"], stays))
            .unionByName(left("labs", "lab_id", ["delivery", "lab_id"], results)))
    write(kept, "quarantine")

    touched = stays.select("enc_id", F.lit(True).alias("stay"), F.lit(0).alias("n")) \
        .unionAll(results.select("enc_id", F.lit(False), F.lit(1)))
    write(touched.groupBy("enc_id").agg(F.max("stay").alias("stay_loaded"), F.sum("n").alias("results_loaded")), "replayed")

    kept = spark.read.schema(f"{QUARANTINE}, delivery string").parquet(delivery_path(root, name, "quarantine"))
    sizes = [{r["table_name"]: r["count"] for r in df.groupBy("table_name").count().collect()} for df in (rejected, kept)]
    counts = []
    for t in LOAD_ORDER:
        read, rest = (size.get(t, 0) for size in sizes)
        counts.append((t, read, loaded[t], read - rest - loaded[t], rest))
    close_plan(spark, root, name, spark.createDataFrame(
        counts, "table_name string, rows_read long, rows_loaded long, rows_duplicate long, rows_rejected long"), last_id)
    return True


def replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load quarantined stays and results under ``root`` whose patient or stay is stored by now.

    A stay is loaded once if its id isn't stored and all its quarantined rows, from whatever delivery,
    are equal. A result is loaded once if its stay is stored or loaded here, with an id after the largest
    stored one. Rows without a key, and rows that contradict each other, stay in quarantine. Returns a row
    for each encounter that is loaded or gets results: ``enc_id``, ``stay_loaded``, ``results_loaded``.
    A replay that was stopped is finished, and its rows are returned; a second run loads nothing.
    """
    names = [d for d in finish_stopped(spark, root) if d.startswith(PREFIX)]
    if not names:
        name = f"{PREFIX}{len(loaded_deliveries(spark, root)) + 1:08d}"
        if _plan(spark, root, name):
            finish_delivery(spark, root, name, resumed=False)
            names = [name]
    catalog.point_tables(spark, root)
    schema = "enc_id string, stay_loaded boolean, results_loaded bigint"
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(delivery_path(root, names[-1], "replayed"))


# What a replay returns after the first load and one delivery.
REPLAY_QUARANTINE_SQL = """
with sent_patients as (
  select 1 as load, * from patients union all by name select 2 as load, * from new_patients
), good_patients as (
  select load, patient_id from sent_patients where patient_id is not null group by load, patient_id
  having count(distinct (sex, age)) = 1 and coalesce(any_value(sex) in ('M', 'F'), true)
     and coalesce(any_value(age) between 0 and 120, true)
), sent_stays as (
  select 1 as load, * from encounters union all by name select 2 as load, * from new_encounters
), good_stays as (
  select load, enc_id from (
    select load, enc_id, any_value(patient_id) as patient_id from sent_stays where enc_id is not null
    group by load, enc_id having count(distinct (patient_id, admit_ts, discharge_ts, readmit_30d)) = 1) s
  where patient_id is null or exists (from good_patients p where p.patient_id = s.patient_id and p.load <= s.load)
), replayed_stays as (
  select enc_id from (
    select enc_id, any_value(patient_id) as patient_id from sent_stays
    where enc_id is not null and enc_id not in (select enc_id from good_stays)
    group by enc_id having count(distinct (patient_id, admit_ts, discharge_ts, readmit_30d)) = 1)
  where patient_id in (select patient_id from good_patients)
), sent_results as (
  select 1 as load, lab_id as number, enc_id, test_name, value, taken_ts from labs
  union all select 2, result_no, enc_id, test_name, value, taken_ts from new_labs
), rejected_results as (
  select enc_id from (
    select load, number, any_value(enc_id) as enc_id from sent_results where number is not null
    group by load, number having count(distinct (enc_id, test_name, value, taken_ts)) = 1) r
  where enc_id is not null and not exists (from good_stays s where s.enc_id = r.enc_id and s.load <= r.load)
), replayed_results as (
  select enc_id, count(*) as n from rejected_results
  where enc_id in (select enc_id from good_stays union all select enc_id from replayed_stays) group by enc_id
)
select coalesce(s.enc_id, r.enc_id) as enc_id, s.enc_id is not null as stay_loaded, coalesce(r.n, 0) as results_loaded
from replayed_stays s full join replayed_results r on r.enc_id = s.enc_id
"""
