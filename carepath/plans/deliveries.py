"""Deliveries: a batch is added to the stored tables exactly once, and the mart is kept current with it.

A delivery is first planned: its accepted rows, with their final ids, are written to a folder of its
own. Only then are they appended to the stored tables, parents first, and a report closes the delivery.
A run that stops anywhere is taken up from the last finished step, so no row is loaded twice and no id
is given twice. Deliveries are told apart by their content, whatever they are called.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath import schemas
from carepath.config import child_names, materialize, run_concurrently, write_completed
from carepath.functions.ranking import dense_ids
from carepath.operators.keys import apply_load_rules, load_counts
from carepath.operators.labs import LAB_TESTS
from carepath.operators.mart import join_patients
from carepath.operators.staging import stg_encounters, stg_labs, stg_patients
from carepath.plans.loading import LOAD_ORDER, quarantined_rows, stored_raw
from carepath.schemas import KEYS, MART_COLUMNS
from carepath.sources import catalog

REPORT_COLUMNS = ("rows_read", "rows_loaded", "rows_duplicate", "rows_rejected", "rows_stored", "first_new_id", "last_new_id")


def fingerprint(batch: dict[str, DataFrame]) -> str:
    """A name for the content of a delivery: the same rows give the same name in any order."""
    sums = [batch[t].agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*batch[t].columns).cast("decimal(38,0)")).alias("h"))
            for t in LOAD_ORDER]
    rows = sums[0].unionAll(sums[1]).unionAll(sums[2])
    # Three rows; their order in a union is that of its parts.
    return "-".join(f"{r.n:x}.{int(r.h or 0) & (1 << 64) - 1:x}" for r in rows.collect())


def delivery_path(root: str, delivery: str = "", name: str = "") -> str:
    return "/".join(filter(None, [catalog.stored_path(root, "deliveries"), delivery, name]))


def plan_delivery(spark: SparkSession, batch: dict[str, DataFrame], root: str, delivery: str) -> None:
    """Judge a delivery against the stored tables; store its new rows, its quarantine and its counts.

    Only stored rows that the delivery names take part, so the shuffles follow the delivery's size and
    not that of the tables.
    """
    stored = stored_raw(spark, root)
    given = {**batch, "labs": batch["labs"].withColumnRenamed("result_no", "lab_id")}

    def named(table: str, key: str, child: str) -> DataFrame:
        ids = batch[table].select(key).unionAll(batch[child].select(key)).distinct()
        return materialize(stored[table].join(ids, key, "left_semi").select(*stored[table].columns), f"stored_{table}")

    beside = {"patients": named("patients", "patient_id", "encounters"), "encounters": named("encounters", "enc_id", "labs")}
    verdicts = apply_load_rules(given, beside)
    for t in LOAD_ORDER:
        getattr(verdicts, t).persist(StorageLevel.MEMORY_AND_DISK)
    last_id = stored["labs"].agg(F.max("lab_id")).first()[0] or 0

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(delivery_path(root, delivery, name))

    def write_labs() -> None:
        new = verdicts.accepted("labs")
        ids = dense_ids(new, "lab_id", "new_id", start_after=last_id)
        write(new.join(ids, "lab_id").withColumn("lab_id", F.col("new_id")).drop("new_id"), "labs")

    def write_quarantine() -> None:
        parts = [quarantined_rows(given[t], getattr(verdicts, t), t) for t in LOAD_ORDER]
        write(parts[0].unionByName(parts[1]).unionByName(parts[2]), "quarantine")

    try:
        run_concurrently(lambda: write(verdicts.accepted("patients"), "patients"),
                         lambda: write(verdicts.accepted("encounters"), "encounters"), write_labs, write_quarantine)
        close_plan(spark, root, delivery, load_counts(verdicts), last_id)
    finally:
        for t in LOAD_ORDER:
            getattr(verdicts, t).unpersist()


def close_plan(spark: SparkSession, root: str, delivery: str, counts: DataFrame, last_id: int) -> None:
    """Write the counts of a planned delivery. They come last and tell that the plan is complete."""
    earlier = [d for d in child_names(spark, delivery_path(root))
               if d != delivery and write_completed(spark, delivery_path(root, d, "counts"))]
    counts = counts.withColumns({"last_id_before": F.lit(last_id).cast("long"), "sequence": F.lit(len(earlier) + 1)})
    counts.write.mode("overwrite").parquet(delivery_path(root, delivery, "counts"))


def finish_stopped(spark: SparkSession, root: str) -> list[str]:
    """Finish deliveries that were planned but stopped before their report; return their names."""
    stopped = [d for d in child_names(spark, delivery_path(root)) if write_completed(spark, delivery_path(root, d, "counts"))
               and not write_completed(spark, delivery_path(root, d, "report"))]
    for delivery in stopped:
        finish_delivery(spark, root, delivery)
    return stopped


def loaded_deliveries(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and name of each delivery that was loaded to its end, in order."""
    return sorted((spark.read.parquet(delivery_path(root, d, "report")).first()["sequence"], d)
                  for d in child_names(spark, delivery_path(root)) if write_completed(spark, delivery_path(root, d, "report")))


def finish_delivery(spark: SparkSession, root: str, delivery: str, resumed: bool = True) -> None:
    """Append the planned rows to the stored tables and write the report that closes the delivery.

    After a stop, rows that had reached a table already are left out.
    """
    counts = spark.read.parquet(delivery_path(root, delivery, "counts"))
    last_id = counts.first()["last_id_before"]
    for t in LOAD_ORDER:
        rows = spark.read.schema(schemas.RAW[t]).parquet(delivery_path(root, delivery, t))
        if resumed:
            there = stored_raw(spark, root)[t].select(KEYS[t])
            rows = rows.join(there.where(F.col("lab_id") > last_id) if t == "labs" else there, KEYS[t], "left_anti") \
                .select(*rows.columns)
        append_rows(rows, catalog.stored_path(root, t))
    sizes = [rows.agg(F.count(F.lit(1)).alias("rows_stored")).withColumn("table_name", F.lit(t))
             for t, rows in stored_raw(spark, root).items()]
    ids = (F.col("table_name") == "labs") & (F.col("rows_loaded") > 0)
    report = counts.join(sizes[0].unionByName(sizes[1]).unionByName(sizes[2]), "table_name").withColumns({
        "first_new_id": F.when(ids, F.col("last_id_before") + 1),
        "last_new_id": F.when(ids, F.col("last_id_before") + F.col("rows_loaded"))})
    report.select("table_name", *REPORT_COLUMNS, "sequence").write.mode("overwrite").parquet(delivery_path(root, delivery, "report"))


def append_rows(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def append_raw_batch(spark: SparkSession, batch: dict[str, DataFrame], root: str) -> DataFrame:
    """Add a delivery to the tables stored under ``root``; return one row of counts for each table.

    ``batch`` holds ``patients``, ``encounters`` and ``labs``, the last with ``result_no`` instead of
    ``lab_id``. All rows of a key are rejected if they differ from each other or from the row stored under
    it, and quarantined with their reason; rows equal to the stored one are duplicates. Value rules and
    references are those of the first load. New results get the ids after the largest stored one, in the
    order of ``result_no``. A delivery that was loaded before loads nothing and gives its report again; one
    that was stopped is finished first, also when another one is given.
    """
    delivery = fingerprint(batch)
    finish_stopped(spark, root)
    if not write_completed(spark, delivery_path(root, delivery, "report")):
        plan_delivery(spark, batch, root, delivery)
        finish_delivery(spark, root, delivery, resumed=False)
    catalog.point_tables(spark, root)
    return spark.read.parquet(delivery_path(root, delivery, "report")).select("table_name", *REPORT_COLUMNS)


# --- the mart, kept current ------------------------------------------------------------------------

SUMS = {out: (f"sum_{test}", f"n_{test}") for test, out in LAB_TESTS.items()}
SUM_COLUMNS = [c for pair in SUMS.values() for c in pair]


def lab_sums(staged_labs: DataFrame) -> DataFrame:
    """Sum and count of each listed test for each encounter that has any: two of these can be added up."""
    listed = staged_labs.where(F.col("test_name").isin(list(LAB_TESTS)) & F.col("value").isNotNull() & F.col("enc_id").isNotNull())
    own = {test: F.when(F.col("test_name") == test, F.col("value")) for test in LAB_TESTS}
    return listed.groupBy("enc_id").agg(*[
        f(own[test]).alias(c) for test, out in LAB_TESTS.items() for f, c in zip((F.sum, F.count), SUMS[out])])


def _mart_state(encounters: DataFrame, patients: DataFrame, sums: DataFrame) -> DataFrame:
    """Mart rows with sums and counts in place of the averages."""
    return join_patients(stg_encounters(encounters), stg_patients(patients)).join(sums, "enc_id", "left")


def _mart_path(root: str, version: int) -> str:
    return f"{catalog.stored_path(root, 'mart_versions')}/{version:08d}"


def mart_rows(state: DataFrame, *more: str | Column) -> DataFrame:
    """The 13 mart columns of a stored mart version."""
    averages = {out: F.try_divide(F.col(total), F.col(n)) for out, (total, n) in SUMS.items()}
    return state.withColumns(averages).select(*more, *MART_COLUMNS)


def start_risk_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the first version of the updatable mart from the stored tables, before any delivery."""
    stored = stored_raw(spark, root)
    state = _mart_state(stored["encounters"], stored["patients"], lab_sums(stg_labs(stored["labs"])))
    state.withColumn("change", F.lit(None).cast("string")).write.mode("overwrite").parquet(_mart_path(root, 0))
    return current_risk_mart(spark, root)


def current_risk_mart(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the updatable mart."""
    versions = [v for v in child_names(spark, catalog.stored_path(root, "mart_versions"))
                if write_completed(spark, _mart_path(root, int(v)))]
    if not versions:
        raise FileNotFoundError(f"no risk mart under {root}; start one before the first delivery")
    return mart_rows(spark.read.parquet(_mart_path(root, int(versions[-1]))))


def update_risk_mart(spark: SparkSession, root: str) -> DataFrame:
    """Bring the mart up to date with all loaded deliveries; return the rows that the last one touched.

    ``change`` is ``added`` for a new encounter of a known patient, and ``changed`` for one that was in the
    mart and got results of a listed test. Averages are kept as sums and counts, so the stored lab results
    are not read again. Every delivery gives a new version beside the old one, made from the version
    before and the delivery alone; a rerun after a stop therefore gives the same mart, and readers see
    either version whole.
    """
    reports = loaded_deliveries(spark, root)
    if not reports:
        raise FileNotFoundError(f"no delivery has been loaded under {root}")
    for version, delivery in reports:
        if write_completed(spark, _mart_path(root, version)):
            continue
        if not write_completed(spark, _mart_path(root, version - 1)):
            raise FileNotFoundError(f"no risk mart from before delivery {version} under {root}")
        new = {t: spark.read.schema(schemas.RAW[t]).parquet(delivery_path(root, delivery, t)) for t in LOAD_ORDER}
        sums = materialize(lab_sums(stg_labs(new["labs"])), "new_lab_sums")
        before = spark.read.parquet(_mart_path(root, version - 1))
        more = sums.select("enc_id", *[F.col(c).alias(f"_{c}") for c in SUM_COLUMNS], F.lit("changed").alias("_change"))
        # A sum stays NULL only while neither side has a result.
        added_up = {c: F.coalesce(F.col(c) + F.col(f"_{c}"), F.col(c), F.col(f"_{c}")) for c in SUM_COLUMNS}
        kept = before.join(more, "enc_id", "left").withColumns(added_up | {"change": F.col("_change")}).select(*before.columns)
        owners = new["encounters"].select("patient_id").distinct()
        patients = stored_raw(spark, root)["patients"].join(owners, "patient_id", "left_semi")
        added = _mart_state(new["encounters"], patients, sums).withColumn("change", F.lit("added"))
        kept.unionByName(added).write.mode("overwrite").parquet(_mart_path(root, version))
    state = spark.read.parquet(_mart_path(root, reports[-1][0]))
    return mart_rows(state.where("change is not null"), "change")
