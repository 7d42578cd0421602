"""Jobs from the clean mart to a model, its scores and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath import schemas
from carepath.config import materialize, path_exists, run_concurrently
from carepath.operators import metrics, prep, requests, scoring, split, stays, training
from carepath.operators.mart import cohort_overview
from carepath.sources import catalog, files

# A label is known once this many days have passed since the discharge.
LABEL_DAYS = 30


def labeled(mart: DataFrame) -> DataFrame:
    """Mart rows with a label, plus ``y`` as 0/1."""
    return mart.where(F.col(schemas.LABEL).isNotNull()).withColumn("y", F.col(schemas.LABEL).cast("int"))


def assign_splits(mart: DataFrame, seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Labeled rows with their ``split``."""
    return split.stratified_split(labeled(mart), "enc_id", "y", seed)


def scored_with(df: DataFrame, spec: scoring.LinearSpec, keep=("enc_id",)) -> DataFrame:
    """``keep`` columns, ``y`` and the probability ``p`` under ``spec``."""
    return df.select(*keep, "y", scoring.probability_column(spec).alias("p"))


def make_feature_splits(spark: SparkSession, mart: DataFrame, out_dir: str,
                        seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Write train/val/test feature CSVs (no ids, label last) and a JSON manifest.

    Rows with a NULL label are left out and counted in the manifest file. The
    assignment itself is stored as Parquet first, so the CSVs, the manifest
    and the returned rows all read one materialised result.
    """
    assigned = assign_splits(mart, seed)
    out_cols = ["enc_id", "split", *schemas.FEATURES]
    stored_path = f"{out_dir}/assignment"
    assigned.select(*out_cols, F.col("y").alias(schemas.LABEL)).write.mode("overwrite").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    # One write, one folder per split (split=train, split=val, split=test); the split is the folder,
    # so the files hold the features and the label only. The files and both counts are independent
    # Spark jobs over stored data, so they run side by side.
    def write_files() -> None:
        files.write_csv(stored.select(*schemas.FEATURES, schemas.LABEL, "split"), f"{out_dir}/splits",
                        partition_by="split")

    def split_sizes() -> dict:
        return {r["split"]: r["count"] for r in stored.groupBy("split").count().collect()}

    def unlabeled_rows() -> int:
        return mart.where(F.col(schemas.LABEL).isNull()).count()

    _, sizes, unlabeled = run_concurrently(write_files, split_sizes, unlabeled_rows)
    manifest = prep.manifest_frame(spark, sizes).withColumn("rows_unlabeled", F.lit(unlabeled).cast("long"))
    files.write_json(manifest, f"{out_dir}/meta")
    return stored


def split_path(folder: str, name: str) -> str:
    """The folder of one split inside a folder partitioned by ``split``."""
    return f"{folder}/split={name}"


def read_split(spark: SparkSession, features_dir: str, name: str) -> DataFrame:
    """One split's feature rows as written by :func:`make_feature_splits`, with the declared schema."""
    return files.read_csv(spark, split_path(f"{features_dir}/splits", name), schemas.FEATURE_ROWS)


def train_readmission_model(spark: SparkSession, features_dir: str, out_dir: str) -> DataFrame:
    """Fit preprocessing and the weighted logistic model on train; measure val and test.

    Saves the model (preprocessing and weights as one artifact), per-split
    metrics as JSON records and the test classification report; returns the
    val and test metric rows.
    """
    train = read_split(spark, features_dir, "train").withColumn("y", F.col(schemas.LABEL)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spec = training.fit_logistic(train, "y")
    finally:
        train.unpersist()
    model = scoring.LinearRiskModel.from_spec(spec)
    model.write().overwrite().save(f"{out_dir}/model")
    held_out = None
    for s in ("val", "test"):
        part = read_split(spark, features_dir, s).withColumn("split", F.lit(s))
        held_out = part if held_out is None else held_out.unionByName(part)
    scored = held_out.select("split", F.col(schemas.LABEL).alias("y"),
                             scoring.probability_column(spec).alias("p")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        perf = metrics.performance(scored, "y", "p", ["split"])
        perf.write.mode("overwrite").parquet(f"{out_dir}/performance")
        stored = spark.read.parquet(f"{out_dir}/performance")
        # One record per split, in folders split=val and split=test.
        files.write_json(stored, f"{out_dir}/metrics", partition_by="split")
        report = metrics.classification_report(scored.where(F.col("split") == "test"), "y", "p")
        files.write_csv(report, f"{out_dir}/classification_report", single_file=True)
    finally:
        scored.unpersist()
    order = F.when(F.col("split") == "val", 0).otherwise(1)
    return stored.orderBy(order).select(*[f.name for f in schemas.METRICS.fields])


def cross_validate(mart: DataFrame, folds: int = 5, seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Metrics of the logistic model on each fold, fitted on the others; a patient's stays share a fold.

    One row per fold with ``patients``, ``encounters`` and the metrics of :func:`metrics.performance`. The
    fits are independent Spark jobs and run side by side. Every stay is scored by the model that has not
    seen its patient, all in one pass.
    """
    rows = labeled(mart)
    dealt = materialize(rows.join(split.deal_groups(rows, "patient_id", folds, seed), "patient_id"), "folds")
    sizes = dealt.groupBy("fold").agg(F.countDistinct("patient_id").alias("patients"), F.count(F.lit(1)).alias("encounters"))
    used = [r["fold"] for r in dealt.select("fold").distinct().collect()]
    specs = run_concurrently(*[lambda k=k: training.fit_logistic(dealt.where(F.col("fold") != k).drop("fold"), "y") for k in used])
    p = F.lit(None).cast("double")
    for k, spec in zip(used, specs, strict=True):
        p = F.when(F.col("fold") == k, scoring.probability_column(spec)).otherwise(p)
    measured = metrics.performance(dealt.select("fold", "y", p.alias("p")), "y", "p", ["fold"])
    return sizes.join(measured, "fold").select("fold", "patients", "encounters", *[f.name for f in schemas.METRICS.fields[1:]])


def backtest(spark: SparkSession, mart: DataFrame, root: str) -> DataFrame:
    """How the logistic model would have done in use: each month is scored by a model of what was known before it.

    A month's model learns from stays that were over at least 30 days before the month began, since their
    label was known by then. The first three calendar months are only learned from. Without both labels
    among its training rows, a month has no metrics. Results are stored as a table, one row per month.
    """
    day = F.floor(F.unix_micros("admit_ts") / F.lit(stays.DAY)).cast("int")
    rows = materialize(labeled(mart.where("admit_ts is not null")).withColumn(
        "month", F.trunc(F.date_from_unix_date(day), "month")), "months")
    sizes = {r["month"]: r["n"] for r in rows.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    opening = min(sizes, default=None)
    months = [m for m in sorted(sizes) if (m.year - opening.year) * 12 + m.month - opening.month > 2]

    def known_before(month: dt.date) -> DataFrame:
        begin = (month - dt.date(1970, 1, 1)).days * stays.DAY
        return rows.where((F.unix_micros("admit_ts") < begin)
                          & (F.unix_micros("discharge_ts") <= begin - LABEL_DAYS * stays.DAY)).drop("month")

    def fit(month: dt.date) -> tuple[int, scoring.LinearSpec | None]:
        train = known_before(month)
        n = {r["y"]: r["n"] for r in train.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
        return sum(n.values()), training.fit_logistic(train, "y") if len(n) == 2 else None

    fits = dict(zip(months, run_concurrently(*[lambda m=m: fit(m) for m in months]), strict=True)) if months else {}
    p = F.lit(None).cast("double")
    for month, (_, spec) in fits.items():
        if spec:
            p = F.when(F.col("month") == month, scoring.probability_column(spec)).otherwise(p)
    scored = rows.select("month", "y", p.alias("p")).where("p is not null")
    measured = metrics.performance(scored, "y", "p", ["month"])
    tested = spark.createDataFrame([(m, n, sizes[m]) for m, (n, _) in fits.items()],
                                   "month date, train_encounters long, test_encounters long")
    result = tested.join(measured, "month", "left").select(*tested.columns, *[f.name for f in schemas.METRICS.fields[1:]])
    return catalog.store_table(spark, result, "model_backtest", root)


def train_and_save(mart: DataFrame, model_path: str, seed: int = split.DEFAULT_SEED) -> scoring.LinearSpec:
    """Fit the logistic model on the mart's train split and save it, preprocessing included, at ``model_path``."""
    assigned = materialize(assign_splits(mart, seed), "assigned")
    spec = training.fit_logistic(assigned.where(F.col("split") == "train"), "y")
    scoring.LinearRiskModel.from_spec(spec).write().overwrite().save(model_path)
    return spec


def score_requests(spark: SparkSession, raw_requests: DataFrame, model_path: str, root: str) -> DataFrame:
    """Score valid requests with the model saved at ``model_path``; quarantine the others with their reasons.

    Nothing is fitted here, and a missing model is an error. Scores are stored under ``root``.
    """
    spec = scoring.load_model(spark, model_path).spec()
    checked = requests.validate_requests(raw_requests)
    checked.write.mode("overwrite").parquet(f"{root}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{root}/checked")
    stored.where(~F.col("valid")).select("request_id", "received_ts", "reasons") \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    return catalog.store_table(spark, scoring.score(stored.where("valid"), spec, keep=["request_id"]), "request_scores", root)


def score_encounters(spark: SparkSession, mart: DataFrame, model_path: str, root: str) -> DataFrame:
    """Score every mart encounter with the stored model (loaded once); store the scores as a table."""
    model = scoring.load_model(spark, model_path)
    scored = scoring.score(mart, model.spec(), keep=["enc_id"])
    return catalog.store_table(spark, scored, "encounter_scores", root)


def export_bi_reports(spark: SparkSession, mart: DataFrame, metrics_dir: str, model_path: str,
                      out_dir: str) -> DataFrame:
    """Cohort overview, model performance and feature importance as one-file CSV reports.

    A missing model or metrics record is an error, not an empty report.
    Returns the cohort overview row as written.
    """
    for s in ("val", "test"):
        if not path_exists(spark, split_path(metrics_dir, s)):
            raise FileNotFoundError(f"no {s} metrics at {split_path(metrics_dir, s)}")
    spec = scoring.load_model(spark, model_path).spec()
    perf_schema = schemas.METRICS
    record = type(perf_schema)([f for f in perf_schema.fields if f.name != "split"])
    perf = None
    for i, s in enumerate(("val", "test")):
        rec = files.read_json(spark, split_path(metrics_dir, s), record).select(
            F.lit(s).alias("split"), F.lit(i).alias("_o"), "*")
        perf = rec if perf is None else perf.unionByName(rec)
    importance = linear_importance(spark, spec)
    # Three independent reports, written side by side.
    run_concurrently(
        lambda: files.write_csv(cohort_overview(mart), f"{out_dir}/cohort_overview", single_file=True),
        lambda: files.write_csv(perf.orderBy("_o").drop("_o"), f"{out_dir}/model_performance", single_file=True),
        lambda: files.write_csv(importance, f"{out_dir}/feature_importance", single_file=True),
    )
    return files.read_csv(spark, f"{out_dir}/cohort_overview", schemas.COHORT)


def linear_importance(spark: SparkSession, spec: scoring.LinearSpec) -> DataFrame:
    """Absolute and signed weight per slot, without the intercept, sorted by importance."""
    return training.importance_frame(spark, spec.slot_names, [abs(w) for w in spec.weights], spec.weights)


def seed_synthetic_tables(spark: SparkSession, root: str, n: int = 200, seed: int = 42,
                          now: dt.datetime | None = None, empty_first: bool = True,
                          like: dict[str, DataFrame] | None = None) -> DataFrame:
    """Generate related tables and store them, parents first; report stored row counts.

    With ``empty_first`` the tables are emptied children first, then written,
    so a rerun with the same arguments gives the same tables. Otherwise the
    new rows are appended: patients follow the stored ones of the seed, and lab ids
    continue after the largest.
    """
    from carepath.operators import generate
    now = now or dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)
    catalog.create_tables(spark, root)
    first, last_lab = 0, 0
    if not empty_first:
        first = spark.read.parquet(catalog.stored_path(root, "patients")).count()
        last_lab = spark.read.parquet(catalog.stored_path(root, "labs")).agg(F.max("lab_id")).first()[0] or 0
    patients = generate.generate_patients(spark, n, seed, first=first)
    encounters = generate.generate_encounters(patients, now, seed)
    labs = generate.generate_labs(encounters, seed, n_patients=first + n, start_after=last_lab)
    made = {
        "patients": patients.select("patient_id", "sex", "age"),
        "encounters": encounters.select("enc_id", "patient_id", "admit_ts", "discharge_ts", "readmit_30d"),
        "labs": labs,
    }
    if like:
        made = {t: generate.conform(df, like[t]) for t, df in made.items()}
    if empty_first:
        for t in ("labs", "encounters", "patients"):
            spark.createDataFrame([], spark.table(catalog.qualified(t)).schema) \
                .write.mode("overwrite").parquet(catalog.stored_path(root, t))
    for t in ("patients", "encounters", "labs"):
        made[t].write.mode("append").parquet(catalog.stored_path(root, t))
    parts = [spark.read.parquet(catalog.stored_path(root, t)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in ("patients", "encounters", "labs")]
    return parts[0].union(parts[1]).union(parts[2])
