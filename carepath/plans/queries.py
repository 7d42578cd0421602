"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. Queries that are
whole jobs write their tables under a fresh folder of the shared root
(``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt
import secrets

from carepath import schemas
from carepath.config import materialize, new_work_dir
from carepath.functions.ranking import dense_ids
from carepath.operators import (drift, intervals, keys, labs, mart, metrics, prep, quality, requests, research, scoring,
                                staging, stays)
from carepath.plans import deliveries, loading, mart_jobs, modeling, replay
from carepath.plans.replay import REPLAY_QUARANTINE_SQL
from carepath.sources import catalog, files
from carepath.sources.tables import read_delivery, read_raw, read_table, table_path
from carepath.streaming import feed, vitals


# --- staging and the mart over the tables as given ---------------------------------------------

def q_stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.publish_staging(read_raw(spark, data_dir))["stg_patients"]


def q_stg_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.publish_staging(read_raw(spark, data_dir))["stg_encounters"]


def q_stg_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.publish_staging(read_raw(spark, data_dir))["stg_labs"]


def q_lab_pivot_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return labs.lab_pivot_avg(staging.stg_labs(read_table(spark, data_dir, "labs")))


def q_join_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return mart.join_patients(staging.stg_encounters(raw["encounters"]), staging.stg_patients(raw["patients"]))


def q_join_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return mart.join_labs(staging.stg_encounters(raw["encounters"]),
                          labs.lab_pivot_avg(staging.stg_labs(raw["labs"])))


def q_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging published as views, the mart stored as a table and returned."""
    root = new_work_dir(spark, "risk_mart")
    models = mart_jobs.build_models(spark, read_raw(spark, data_dir), root)
    return models["mart_risk_base"]


# --- load rules and the clean mart ---------------------------------------------------------------

def clean_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart over the rows the load rules accept (not stored)."""
    return keys.clean_mart(read_raw(spark, data_dir))


def labeled_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean mart rows with a label."""
    return clean_mart(spark, data_dir).where(F.col(schemas.LABEL).isNotNull())


def clean_mart_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean mart written once to the checkpoint folder, for jobs that read it several times."""
    return materialize(clean_mart(spark, data_dir))


def q_refresh_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "refresh_risk_mart")
    return mart_jobs.refresh_risk_mart(spark, read_raw(spark, data_dir), root)


def q_load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "load_raw_tables")
    return loading.load_raw_tables(spark, read_raw(spark, data_dir), root, full_refresh=True)


def _loaded(spark: SparkSession, data_dir: str, job: str) -> str:
    """A fresh work folder with the raw tables loaded."""
    root = new_work_dir(spark, job)
    loading.load_raw_tables(spark, read_raw(spark, data_dir), root, full_refresh=True)
    return root


def q_append_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables, then add the next delivery to them."""
    return deliveries.append_raw_batch(spark, read_delivery(spark, data_dir), _loaded(spark, data_dir, "append_raw_batch"))


def q_update_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mart, add the next delivery, and bring the mart up to date with it."""
    root = _loaded(spark, data_dir, "update_risk_mart")
    deliveries.start_risk_mart(spark, root)
    deliveries.append_raw_batch(spark, read_delivery(spark, data_dir), root)
    return deliveries.update_risk_mart(spark, root)


def q_replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables and the next delivery, then the quarantined rows that the delivery has mended."""
    root = _loaded(spark, data_dir, "replay_quarantine")
    deliveries.append_raw_batch(spark, read_delivery(spark, data_dir), root)
    return replay.replay_quarantine(spark, root)


def q_cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI row, written as a one-row CSV report with a header and returned as written."""
    out = new_work_dir(spark, "cohort_overview")
    files.write_csv(mart.cohort_overview(clean_mart(spark, data_dir)), out, single_file=True)
    return files.read_csv(spark, out, schemas.COHORT)


def q_labs_after_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return labs.late_results(keys.clean_mart(raw), staging.stg_labs(keys.accepted_labs(raw)))


def q_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    parts = [raw[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t in ("patients", "encounters", "labs")]
    return parts[0].union(parts[1]).union(parts[2])


def q_surrogate_lab_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_ids(read_table(spark, data_dir, "labs"), "lab_id", "new_id")


# --- data quality --------------------------------------------------------------------------------

def _rules_of(spark: SparkSession, data_dir: str, check_type: str | None = None):
    rules = quality.rules_from_table(read_table(spark, data_dir, "check_rules"))
    return [r for r in rules if check_type is None or r.check_type == check_type]


def _check(spark: SparkSession, data_dir: str, check_type: str) -> DataFrame:
    rules = _rules_of(spark, data_dir, check_type)
    return quality.evaluate_rules(spark, rules, read_raw(spark, data_dir))


def q_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check(spark, data_dir, "not_null")


def q_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check(spark, data_dir, "unique")


def q_check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check(spark, data_dir, "accepted_values")


def q_check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check(spark, data_dir, "range")


def q_check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check(spark, data_dir, "foreign_key")


def q_check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.primary_key_report(read_raw(spark, data_dir))


def q_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared rule evaluated, the report stored as a table and returned."""
    root = new_work_dir(spark, "quality_report")
    report = quality.quality_report(spark, _rules_of(spark, data_dir), read_raw(spark, data_dir))
    return catalog.store_table(spark, report, "quality_report", root)


def q_run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "run_data_tests")
    return mart_jobs.run_data_tests(spark, read_raw(spark, data_dir), root)


# --- model_params scores and their metrics ---------------------------------------------------------

def params_spec(spark: SparkSession, data_dir: str) -> scoring.LinearSpec:
    return scoring.spec_from_params(read_table(spark, data_dir, "model_params"))


def scored_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled clean-mart rows with ``y`` and the model_params probability ``p``."""
    return modeling.scored_with(modeling.labeled(clean_mart(spark, data_dir)), params_spec(spark, data_dir))


def _threshold_metric(spark: SparkSession, data_dir: str, column) -> DataFrame:
    rows = metrics.with_prediction(scored_labeled(spark, data_dir))
    return metrics.confusion_counts(rows).select(column)


def q_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rank_metrics(scored_labeled(spark, data_dir)).select("auc_roc")


def q_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rank_metrics(scored_labeled(spark, data_dir)).select("avg_precision")


def q_f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _threshold_metric(spark, data_dir, metrics.f1_from_counts().alias("f1"))


def q_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _threshold_metric(spark, data_dir, metrics.accuracy_from_counts().alias("accuracy"))


def q_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _threshold_metric(spark, data_dir, metrics.matrix_from_counts().alias("confusion_matrix"))


def q_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(scored_labeled(spark, data_dir))


def q_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """val and test metrics of the model_params scores, stored as one record per split."""
    spec = params_spec(spark, data_dir)
    assigned = modeling.assign_splits(clean_mart_once(spark, data_dir)).where(F.col("split").isin("val", "test"))
    perf = metrics.performance(modeling.scored_with(assigned, spec, keep=("split",)), "y", "p", ["split"])
    root = new_work_dir(spark, "model_performance")
    return catalog.store_table(spark, perf, "model_performance", root)


def q_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = params_spec(spark, data_dir)
    return clean_mart(spark, data_dir).select("enc_id", scoring.probability_column(spec).alias("probability"))


def q_explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.explain(clean_mart(spark, data_dir), params_spec(spark, data_dir))


def q_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = params_spec(spark, data_dir)
    return clean_mart(spark, data_dir).select("enc_id", scoring.features_array(spec).alias("features"))


def _saved_params_model(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    root = new_work_dir(spark, job)
    path = f"{root}/model"
    scoring.LinearRiskModel.from_spec(params_spec(spark, data_dir)).write().overwrite().save(path)
    return root, path


def q_score_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    root, path = _saved_params_model(spark, data_dir, "score_encounters")
    return modeling.score_encounters(spark, clean_mart(spark, data_dir), path, root)


def q_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.risk_band(q_score_encounters(spark, data_dir))


def q_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    _, path = _saved_params_model(spark, data_dir, "model_roundtrip")
    reloaded = scoring.load_model(spark, path)
    return reloaded.transform(clean_mart(spark, data_dir)).select("enc_id", "probability")


# --- splits and feature preparation ---------------------------------------------------------------

def q_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.feature_table(labeled_mart(spark, data_dir))


def q_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = materialize(clean_mart(spark, data_dir).select("enc_id", schemas.LABEL))
    return modeling.assign_splits(labels).select("enc_id", "split")


def q_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    medians = prep.exact_medians(labeled_mart(spark, data_dir), schemas.NUMERIC_FEATURES)
    return prep.medians_frame(spark, medians)


def q_impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.approx_medians(labeled_mart(spark, data_dir), schemas.NUMERIC_FEATURES)


def q_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scales = prep.medians_and_scales(materialize(labeled_mart(spark, data_dir)), schemas.NUMERIC_FEATURES)
    return prep.scale_frame(spark, scales)


def q_impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.mode_level(labeled_mart(spark, data_dir), "sex")


def q_one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = materialize(labeled_mart(spark, data_dir).select("enc_id", "sex"))
    fill, levels = prep.mode_and_levels(prep.level_counts(rows, "sex"))
    return prep.one_hot(rows, "sex", fill, levels)


def q_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.class_weights(modeling.labeled(clean_mart(spark, data_dir)), "y")


def q_make_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "make_feature_splits")
    return modeling.make_feature_splits(spark, clean_mart_once(spark, data_dir), out)


# --- training ---------------------------------------------------------------------------------------


def q_train_readmission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "train_readmission_model")
    modeling.make_feature_splits(spark, clean_mart_once(spark, data_dir), f"{out}/features")
    return modeling.train_readmission_model(spark, f"{out}/features", f"{out}/ml")


def q_cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.cross_validate(clean_mart_once(spark, data_dir))


def q_backtest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.backtest(spark, clean_mart_once(spark, data_dir), new_work_dir(spark, "backtest_model"))


def q_export_bi_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports from the clean mart, the trained model's stored metrics and the model_params model."""
    out = new_work_dir(spark, "export_bi_reports")
    mart_df = clean_mart_once(spark, data_dir)
    modeling.make_feature_splits(spark, mart_df, f"{out}/features")
    modeling.train_readmission_model(spark, f"{out}/features", f"{out}/ml")
    model_path = f"{out}/params_model"
    scoring.LinearRiskModel.from_spec(params_spec(spark, data_dir)).write().overwrite().save(model_path)
    return modeling.export_bi_reports(spark, mart_df, f"{out}/ml/metrics", model_path, f"{out}/bi")


# --- requests --------------------------------------------------------------------------------------

def q_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed features or reasons per request; rejected requests are quarantined with their reasons."""
    root = new_work_dir(spark, "validate_requests")
    checked = requests.validate_requests(read_table(spark, data_dir, "score_requests"))
    checked.write.mode("overwrite").parquet(f"{root}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{root}/checked")
    stored.where(~F.col("valid")).select("request_id", "received_ts", "reasons") \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    return stored


def q_score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests scored once each; rejects quarantined with their reasons."""
    root, path = _saved_params_model(spark, data_dir, "score_requests_batch")
    return modeling.score_requests(spark, read_table(spark, data_dir, "score_requests"), path, root)


def q_serve_trained_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the model, save it at ``model_path``, and score the requests with the saved copy."""
    root = new_work_dir(spark, "serve_trained_model")
    model_path = model_path or f"{root}/model"
    modeling.train_and_save(clean_mart_once(spark, data_dir), model_path)
    return modeling.score_requests(spark, read_table(spark, data_dir, "score_requests"), model_path, root)


def q_score_with_saved_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score the requests with the model that an earlier run saved at ``model_path``."""
    return modeling.score_requests(spark, read_table(spark, data_dir, "score_requests"), model_path,
                                   new_work_dir(spark, "score_with_saved_model"))


def q_score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request table through the scorer to completion and return its scores."""
    from carepath.streaming import requests as stream
    root, path = _saved_params_model(spark, data_dir, "score_request_stream")
    spec = scoring.load_model(spark, path).spec()
    query = stream.score_request_stream(spark, table_path(data_dir, "score_requests"), spec,
                                        f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return stream.read_scores(spark, f"{root}/out")


def q_live_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lab results to completion and return each encounter's current score."""
    root = new_work_dir(spark, "live_risk_stream")
    query = vitals.live_risk_stream(spark, table_path(data_dir, "labs"), clean_mart(spark, data_dir),
                                    params_spec(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return vitals.current_risk(spark, f"{root}/out")


def q_request_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrival log to its end and return the hours published per channel."""
    root = new_work_dir(spark, "request_feed_stream")
    for last in (False, True):
        if last:
            feed.end_feed(spark, f"{root}/out")
        for query in feed.watch_feed(spark, table_path(data_dir, "request_arrivals"), f"{root}/out", f"{root}/checkpoint"):
            query.awaitTermination()
    return feed.read_hours(spark, f"{root}/out")


# --- files ------------------------------------------------------------------------------------------

def q_export_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "export_mart_csv")
    files.write_csv(clean_mart(spark, data_dir), f"{out}/mart")
    return files.read_csv(spark, f"{out}/mart", schemas.MART)


# --- synthetic tables -------------------------------------------------------------------------------

def _synthetic_size(spark: SparkSession, data_dir: str) -> int:
    """As many synthetic patients as the given registry holds distinct non-NULL ids."""
    return read_table(spark, data_dir, "patients").select("patient_id").where(F.col("patient_id").isNotNull()) \
        .distinct().count()


SYNTHETIC_NOW = dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)


def q_seed_synthetic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "seed_synthetic_tables")
    return modeling.seed_synthetic_tables(spark, root, n=_synthetic_size(spark, data_dir), now=SYNTHETIC_NOW,
                                          like=read_raw(spark, data_dir))


# --- further reports of the readmission workload ------------------------------------------------------

def q_cohort_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.cohort_by_segment(clean_mart(spark, data_dir))


def q_load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.rejection_summary(keys.apply_load_rules(read_raw(spark, data_dir)))


def q_lab_test_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return labs.test_coverage(staging.stg_labs(keys.accepted_labs(raw)), keys.clean_mart(raw))


def q_calibration_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_by_bin(scored_labeled(spark, data_dir))


def q_cohort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.cohort_by_month(clean_mart(spark, data_dir))


def q_derived_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.derive_readmissions(clean_mart(spark, data_dir))


def q_request_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, validity and mean score of the scoring requests under model_params."""
    checked = requests.validate_requests(read_table(spark, data_dir, "score_requests"))
    return requests.daily_summary(scoring.score(checked, params_spec(spark, data_dir), keep=["received_ts", "valid"]))


def q_lab_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return labs.lab_trends(keys.accepted_labs(raw), keys.clean_mart(raw))


def q_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.patient_history(clean_mart(spark, data_dir))


def q_labs_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.labs_at_admission(clean_mart_once(spark, data_dir), keys.accepted_labs(read_raw(spark, data_dir)))


def q_overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.overlapping_stays(clean_mart(spark, data_dir))


def q_readmission_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.readmission_curve(clean_mart(spark, data_dir))


def q_research_extract(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The extract, published as CSV with a header and returned as written.

    Without a secret a new one is drawn and forgotten, so codes of two extracts can't be linked.
    """
    out = new_work_dir(spark, "research_extract")
    extract = research.research_extract(clean_mart_once(spark, data_dir), secret or secrets.token_hex(32))
    files.write_csv(extract, out)
    return files.read_csv(spark, out, extract.schema)


def q_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.daily_census(clean_mart(spark, data_dir))


def q_unmatched_test_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return labs.unmatched_test_names(keys.apply_load_rules(read_raw(spark, data_dir)).accepted("labs"))


def q_feed_vs_training(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored first: within the comparison's plan, every use of a field would parse the request again.
    checked = materialize(requests.validate_requests(read_table(spark, data_dir, "score_requests")), "checked_requests")
    return drift.feed_vs_training(checked.where("valid"), labeled_mart(spark, data_dir))


def q_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.metric_intervals(materialize(scored_labeled(spark, data_dir), "scored"))


def q_score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution drift per admission month (UTC) under model_params, against the first month."""
    spec = params_spec(spark, data_dir)
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("admit_ts").cast("timestamp_ntz"))
    scored = clean_mart(spark, data_dir).select(F.date_format(utc, "yyyy-MM").alias("admit_month"),
                                                scoring.probability_column(spec).alias("p"))
    return metrics.score_shift(scored, "admit_month")


# --- DuckDB reference SQL over the raw tables (views named as the tables) -------------------------

STG_PATIENTS_SQL = "select patient_id, upper(sex) as sex, cast(age as integer) as age from patients"

STG_ENCOUNTERS_SQL = """
select enc_id, patient_id, admit_ts, discharge_ts,
       (epoch_us(discharge_ts) - epoch_us(admit_ts)) / 86400000000.0 as length_of_stay_days, readmit_30d
from encounters
"""

STG_LABS_SQL = "select enc_id, lower(replace(test_name, chr(304), 'i' || chr(775))) as test_name, cast(value as double) as value, taken_ts from labs"

LAB_PIVOT_AVG_SQL = """
select enc_id,
  avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'hemoglobin' then value end) as avg_hemo,
  avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'glucose' then value end) as avg_glucose,
  avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'creatinine' then value end) as avg_creatinine,
  avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'wbc' then value end) as avg_wbc,
  avg(case when lower(replace(test_name, chr(304), 'i' || chr(775))) = 'platelets' then value end) as avg_platelets
from labs group by enc_id
"""

JOIN_PATIENTS_SQL = f"""
select e.enc_id, e.patient_id, e.admit_ts, e.discharge_ts, e.length_of_stay_days, e.readmit_30d, p.sex, p.age
from ({STG_ENCOUNTERS_SQL}) e join ({STG_PATIENTS_SQL}) p on p.patient_id = e.patient_id
"""

JOIN_LABS_SQL = f"""
select e.enc_id, l.avg_hemo, l.avg_glucose, l.avg_creatinine, l.avg_wbc, l.avg_platelets
from encounters e left join ({LAB_PIVOT_AVG_SQL}) l on l.enc_id = e.enc_id
"""

COHORT_OVERVIEW_SQL = f"""
select cast(count(*) as bigint) as encounters,
       cast(sum(case when readmit_30d then 1 else 0 end) as bigint) as readmits,
       round(100.0 * sum(case when readmit_30d then 1 else 0 end) / nullif(count(*), 0), 2) as readmit_rate_pct,
       round(avg(age), 2) as avg_age,
       round(avg(length_of_stay_days), 2) as avg_los
from ({keys.CLEAN_MART_SQL}) m
"""

ROW_COUNTS_SQL = """
select 'patients' as table_name, cast(count(*) as bigint) as row_count from patients
union all select 'encounters', cast(count(*) as bigint) from encounters
union all select 'labs', cast(count(*) as bigint) from labs
"""

SURROGATE_LAB_IDS_SQL = """
select lab_id, cast(dense_rank() over (order by lab_id) as bigint) as new_id
from (select distinct lab_id from labs where lab_id is not null)
"""

LABS_AFTER_DISCHARGE_SQL = f"""
with m as ({keys.CLEAN_MART_SQL}),
l as (
  select lab_id, count(distinct (lab_id, enc_id, test_name, value, taken_ts)) as variants,
         any_value(enc_id) as enc_id, any_value(test_name) as test_name,
         any_value(value) as value, any_value(taken_ts) as taken_ts
  from labs where lab_id is not null group by lab_id
)
select m.enc_id, cast(count(*) as bigint) as late_results
from l join m on l.enc_id = m.enc_id
where l.variants = 1 and lower(replace(l.test_name, chr(304), 'i' || chr(775))) in ('hemoglobin', 'glucose', 'creatinine', 'wbc', 'platelets')
  and l.value is not null and l.taken_ts > m.discharge_ts
group by m.enc_id
"""

LOAD_RAW_TABLES_SQL = """
with p as (
  select patient_id as k, count(*) as n, count(distinct (patient_id, sex, age)) as variants,
         any_value(sex) as sex, any_value(age) as age
  from patients group by patient_id
), p_ok as (
  select k, n from p where k is not null and variants = 1
    and (sex is null or sex in ('M', 'F')) and (age is null or age between 0 and 120)
), e as (
  select enc_id as k, count(*) as n,
         count(distinct (enc_id, patient_id, admit_ts, discharge_ts, readmit_30d)) as variants,
         any_value(patient_id) as parent
  from encounters group by enc_id
), e_ok as (
  select k, n from e where k is not null and variants = 1
    and (parent is null or parent in (select k from p_ok))
), l as (
  select lab_id as k, count(*) as n, count(distinct (lab_id, enc_id, test_name, value, taken_ts)) as variants,
         any_value(enc_id) as parent
  from labs group by lab_id
), l_ok as (
  select k, n from l where k is not null and variants = 1
    and (parent is null or parent in (select k from e_ok))
), stats as (
  select 'patients' as table_name, (select count(*) from patients) as rows_read,
         (select count(*) from p_ok) as rows_loaded, (select coalesce(sum(n - 1), 0) from p_ok) as rows_duplicate
  union all
  select 'encounters', (select count(*) from encounters), (select count(*) from e_ok),
         (select coalesce(sum(n - 1), 0) from e_ok)
  union all
  select 'labs', (select count(*) from labs), (select count(*) from l_ok), (select coalesce(sum(n - 1), 0) from l_ok)
)
select table_name, cast(rows_read as bigint) as rows_read, cast(rows_loaded as bigint) as rows_loaded,
       cast(rows_duplicate as bigint) as rows_duplicate,
       cast(rows_read - rows_loaded - rows_duplicate as bigint) as rows_rejected
from stats
"""

CHECK_PRIMARY_KEY_SQL = quality.PRIMARY_KEY_SQL

REFRESH_RISK_MART_SQL = keys.CLEAN_MART_SQL

# Labeled clean mart with the model_params probability p and label y, for DuckDB.
_SCORED_SQL = f"""
with m as ({keys.CLEAN_MART_SQL}),
long as (
  select enc_id, 'age' as f, cast(age as double) as v from m
  union all select enc_id, 'length_of_stay_days', length_of_stay_days from m
  union all select enc_id, 'avg_hemo', avg_hemo from m
  union all select enc_id, 'avg_glucose', avg_glucose from m
  union all select enc_id, 'avg_creatinine', avg_creatinine from m
  union all select enc_id, 'avg_wbc', avg_wbc from m
  union all select enc_id, 'avg_platelets', avg_platelets from m
),
num as (
  select l.enc_id, sum(p.weight * (coalesce(l.v, p.fill_value) - p.center) / p.spread) as s
  from long l join model_params p on p.term = l.f and p.source_column = l.f group by l.enc_id
),
lvl as (
  select m.enc_id, sum(p.weight * case when coalesce(m.sex, p.fill_level) = p.level then 1 else 0 end) as s
  from m join model_params p on p.source_column = 'sex' and p.level is not null group by m.enc_id
)
select m.*, 1.0 / (1.0 + exp(-((select weight from model_params where term = 'intercept')
                               + coalesce(num.s, 0) + coalesce(lvl.s, 0)))) as p
from m left join num on num.enc_id = m.enc_id left join lvl on lvl.enc_id = m.enc_id
"""

PREDICT_PROBA_SQL = f"select enc_id, p as probability from ({_SCORED_SQL}) s"

MODEL_ROUNDTRIP_SQL = PREDICT_PROBA_SQL

SCORE_ENCOUNTERS_SQL = f"select enc_id, p as probability, cast(p >= 0.5 as integer) as label from ({_SCORED_SQL}) s"

RISK_BAND_SQL = f"""
select enc_id, printf('%.2f%%', round(p * 100, 2)) as risk_pct,
       case when p >= 0.5 then 'HIGH RISK' else 'LOW RISK' end as risk_band
from ({_SCORED_SQL}) s
"""

_LABELED_SCORES_SQL = f"select cast(readmit_30d as integer) as y, p from ({_SCORED_SQL}) s where readmit_30d is not null"

_COUNTS_SQL = f"""
select count(*) filter (where y = 0 and p < 0.5) as tn, count(*) filter (where y = 0 and p >= 0.5) as fp,
       count(*) filter (where y = 1 and p < 0.5) as fn, count(*) filter (where y = 1 and p >= 0.5) as tp,
       count(*) as n
from ({_LABELED_SCORES_SQL}) s
"""

ROC_AUC_SQL = f"""
with g as (select p, sum(y) as pos, sum(1 - y) as neg from ({_LABELED_SCORES_SQL}) s group by p),
c as (select pos, neg, sum(pos) over (order by p desc) as tp from g)
select sum(neg * (tp - pos / 2.0)) / nullif(sum(pos) * sum(neg), 0) as auc_roc from c
"""

AVERAGE_PRECISION_SQL = f"""
with g as (select p, sum(y) as pos, sum(1 - y) as neg from ({_LABELED_SCORES_SQL}) s group by p),
c as (select pos, sum(pos) over (order by p desc) as tp, sum(neg) over (order by p desc) as fp from g)
select sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0) as avg_precision from c
"""

F1_SCORE_SQL = f"select coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0) as f1 from ({_COUNTS_SQL}) c"

ACCURACY_SQL = f"select (tp + tn) * 1.0 / nullif(n, 0) as accuracy from ({_COUNTS_SQL}) c"

CONFUSION_MATRIX_SQL = f"""
select [[cast(tn as bigint), cast(fp as bigint)], [cast(fn as bigint), cast(tp as bigint)]] as confusion_matrix
from ({_COUNTS_SQL}) c
"""

CLASSIFICATION_REPORT_SQL = f"""
with c as ({_COUNTS_SQL}),
k as (
  select '0' as class, coalesce(tn * 1.0 / nullif(tn + fn, 0), 0) as precision,
         coalesce(tn * 1.0 / nullif(tn + fp, 0), 0) as recall,
         coalesce(2.0 * tn / nullif(2 * tn + fn + fp, 0), 0) as f1, tn + fp as support, n from c
  union all
  select '1', coalesce(tp * 1.0 / nullif(tp + fp, 0), 0), coalesce(tp * 1.0 / nullif(tp + fn, 0), 0),
         coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0), tp + fn, n from c
)
select class, precision, recall, f1, cast(support as bigint) as support from k
union all select 'accuracy', null, null, (select (tp + tn) * 1.0 / nullif(n, 0) from c), (select n from c)
union all select 'macro avg', avg(precision), avg(recall), avg(f1), max(n) from k
union all select 'weighted avg', sum(precision * support) / max(n), sum(recall * support) / max(n),
                 sum(f1 * support) / max(n), max(n) from k
"""

ASSEMBLE_FEATURES_SQL = f"""
with m as ({keys.CLEAN_MART_SQL}),
p as (select * from model_params),
num(f, ord) as (values ('age', 1), ('length_of_stay_days', 2), ('avg_hemo', 3), ('avg_glucose', 4),
                       ('avg_creatinine', 5), ('avg_wbc', 6), ('avg_platelets', 7)),
long as (
  select enc_id, 'age' as f, cast(age as double) as v from m
  union all select enc_id, 'length_of_stay_days', length_of_stay_days from m
  union all select enc_id, 'avg_hemo', avg_hemo from m
  union all select enc_id, 'avg_glucose', avg_glucose from m
  union all select enc_id, 'avg_creatinine', avg_creatinine from m
  union all select enc_id, 'avg_wbc', avg_wbc from m
  union all select enc_id, 'avg_platelets', avg_platelets from m
),
slots as (
  select l.enc_id, num.ord as ord, '' as lvl, (coalesce(l.v, p.fill_value) - p.center) / p.spread as x
  from long l join p on p.term = l.f and p.source_column = l.f join num on num.f = l.f
  union all
  select m.enc_id, 100, p.level, case when coalesce(m.sex, p.fill_level) = p.level then 1.0 else 0.0 end
  from m join p on p.source_column = 'sex' and p.level is not null
)
select enc_id, list(x order by ord, lvl) as features from slots group by enc_id
"""

FEATURE_TABLE_SQL = f"""
select sex, age, length_of_stay_days, avg_hemo, avg_glucose, avg_creatinine, avg_wbc, avg_platelets,
       cast(readmit_30d as integer) as readmit_30d
from ({keys.CLEAN_MART_SQL}) m where readmit_30d is not null
"""

_LABELED_MART_SQL = f"select * from ({keys.CLEAN_MART_SQL}) m where readmit_30d is not null"

_NUMERIC_LONG_SQL = f"""
select 'age' as feature, cast(age as double) as v from ({_LABELED_MART_SQL}) a
union all select 'length_of_stay_days', length_of_stay_days from ({_LABELED_MART_SQL}) a
union all select 'avg_hemo', avg_hemo from ({_LABELED_MART_SQL}) a
union all select 'avg_glucose', avg_glucose from ({_LABELED_MART_SQL}) a
union all select 'avg_creatinine', avg_creatinine from ({_LABELED_MART_SQL}) a
union all select 'avg_wbc', avg_wbc from ({_LABELED_MART_SQL}) a
union all select 'avg_platelets', avg_platelets from ({_LABELED_MART_SQL}) a
"""

IMPUTE_MEDIAN_SQL = f"select feature, median(v) as fill_value from ({_NUMERIC_LONG_SQL}) l group by feature"

STANDARD_SCALE_SQL = f"""
with l as ({_NUMERIC_LONG_SQL}), med as (select feature, median(v) as m from l group by feature)
select l.feature, avg(coalesce(l.v, med.m)) as center,
       case when stddev_pop(coalesce(l.v, med.m)) = 0 then 1.0 else stddev_pop(coalesce(l.v, med.m)) end as spread
from l join med on med.feature = l.feature where med.m is not null group by l.feature
"""

IMPUTE_MODE_SQL = f"""
select 'sex' as feature,
       (select sex from ({_LABELED_MART_SQL}) a where sex is not null group by sex
        order by count(*) desc, sex limit 1) as fill_level
"""

ONE_HOT_ENCODE_SQL = f"""
with a as ({_LABELED_MART_SQL}),
mode as ({IMPUTE_MODE_SQL}),
f as (select enc_id, coalesce(sex, (select fill_level from mode)) as lvl from a),
levels as (select list(distinct lvl order by lvl) as lv from f where lvl is not null)
select enc_id, lvl as sex_level,
       list_transform((select lv from levels), lambda x: case when x = lvl then 1 else 0 end) as onehot
from f
"""

CLASS_WEIGHTS_SQL = f"""
with c as (select cast(readmit_30d as integer) as label, count(*) as rows from ({_LABELED_MART_SQL}) a group by 1)
select label, cast(rows as bigint) as rows,
       (select sum(rows) from c) * 1.0 / ((select count(*) from c) * rows) as weight from c
"""

EXPORT_MART_CSV_SQL = keys.CLEAN_MART_SQL

VALIDATE_REQUESTS_SQL = """
with r as (
  select request_id, any_value(received_ts) as received_ts, any_value(body) as body
  from score_requests group by request_id
), j as (
  select request_id, received_ts,
         case when json_valid(body) then (case when json_type(body::json) = 'OBJECT' then body::json end) end as j
  from r
), t as (
  select request_id, received_ts, j,
         json_type(j, '$.sex') as t_sex, json_type(j, '$.age') as t_age,
         json_type(j, '$.length_of_stay_days') as t_los, json_type(j, '$.avg_hemo') as t_hemo,
         json_type(j, '$.avg_glucose') as t_glucose, json_type(j, '$.avg_creatinine') as t_creatinine,
         json_type(j, '$.avg_wbc') as t_wbc, json_type(j, '$.avg_platelets') as t_platelets
  from j
), v as (
  select *,
    case when t_sex = 'VARCHAR' then json_extract_string(j, '$.sex') end as sex,
    case when t_age in ('UBIGINT', 'BIGINT', 'DOUBLE') then cast(json_extract(j, '$.age') as double)
         when t_age = 'VARCHAR' and regexp_full_match(trim(json_extract_string(j, '$.age')), '[+-]?[0-9]+')
           then cast(trim(json_extract_string(j, '$.age')) as double) end as age_d,
    case when t_los in ('UBIGINT', 'BIGINT', 'DOUBLE') then cast(json_extract(j, '$.length_of_stay_days') as double)
         when t_los = 'VARCHAR' and regexp_full_match(trim(json_extract_string(j, '$.length_of_stay_days')),
              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           then cast(trim(json_extract_string(j, '$.length_of_stay_days')) as double) end as los,
    case when t_hemo in ('UBIGINT', 'BIGINT', 'DOUBLE') then cast(json_extract(j, '$.avg_hemo') as double)
         when t_hemo = 'VARCHAR' and regexp_full_match(trim(json_extract_string(j, '$.avg_hemo')),
              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           then cast(trim(json_extract_string(j, '$.avg_hemo')) as double) end as hemo,
    case when t_glucose in ('UBIGINT', 'BIGINT', 'DOUBLE') then cast(json_extract(j, '$.avg_glucose') as double)
         when t_glucose = 'VARCHAR' and regexp_full_match(trim(json_extract_string(j, '$.avg_glucose')),
              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           then cast(trim(json_extract_string(j, '$.avg_glucose')) as double) end as glucose,
    case when t_creatinine in ('UBIGINT', 'BIGINT', 'DOUBLE') then cast(json_extract(j, '$.avg_creatinine') as double)
         when t_creatinine = 'VARCHAR' and regexp_full_match(trim(json_extract_string(j, '$.avg_creatinine')),
              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           then cast(trim(json_extract_string(j, '$.avg_creatinine')) as double) end as creatinine,
    case when t_wbc in ('UBIGINT', 'BIGINT', 'DOUBLE') then cast(json_extract(j, '$.avg_wbc') as double)
         when t_wbc = 'VARCHAR' and regexp_full_match(trim(json_extract_string(j, '$.avg_wbc')),
              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           then cast(trim(json_extract_string(j, '$.avg_wbc')) as double) end as wbc,
    case when t_platelets in ('UBIGINT', 'BIGINT', 'DOUBLE') then cast(json_extract(j, '$.avg_platelets') as double)
         when t_platelets = 'VARCHAR' and regexp_full_match(trim(json_extract_string(j, '$.avg_platelets')),
              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           then cast(trim(json_extract_string(j, '$.avg_platelets')) as double) end as platelets
  from t
), reasons as (
  select *,
    case when j is null then ['body'] else list_filter([
      case when sex is null then 'sex' end,
      case when not coalesce(age_d = floor(age_d) and age_d between 0 and 120, false) then 'age' end,
      case when los is null then 'length_of_stay_days' end,
      case when t_hemo is not null and t_hemo <> 'NULL' and hemo is null then 'avg_hemo' end,
      case when t_glucose is not null and t_glucose <> 'NULL' and glucose is null then 'avg_glucose' end,
      case when t_creatinine is not null and t_creatinine <> 'NULL' and creatinine is null then 'avg_creatinine' end,
      case when t_wbc is not null and t_wbc <> 'NULL' and wbc is null then 'avg_wbc' end,
      case when t_platelets is not null and t_platelets <> 'NULL' and platelets is null then 'avg_platelets' end
    ], lambda x: x is not null) end as reasons
  from v
)
select request_id, received_ts, len(reasons) = 0 as valid, reasons,
       case when len(reasons) = 0 then sex end as sex,
       case when len(reasons) = 0 then cast(age_d as integer) end as age,
       case when len(reasons) = 0 then los end as length_of_stay_days,
       case when len(reasons) = 0 then hemo end as avg_hemo,
       case when len(reasons) = 0 then glucose end as avg_glucose,
       case when len(reasons) = 0 then creatinine end as avg_creatinine,
       case when len(reasons) = 0 then wbc end as avg_wbc,
       case when len(reasons) = 0 then platelets end as avg_platelets
from reasons
"""

_REQUEST_SCORES_SQL = f"""
with v as (select * from ({VALIDATE_REQUESTS_SQL}) x where valid),
long as (
  select request_id, 'age' as f, cast(age as double) as val from v
  union all select request_id, 'length_of_stay_days', length_of_stay_days from v
  union all select request_id, 'avg_hemo', avg_hemo from v
  union all select request_id, 'avg_glucose', avg_glucose from v
  union all select request_id, 'avg_creatinine', avg_creatinine from v
  union all select request_id, 'avg_wbc', avg_wbc from v
  union all select request_id, 'avg_platelets', avg_platelets from v
),
num as (
  select l.request_id, sum(p.weight * (coalesce(l.val, p.fill_value) - p.center) / p.spread) as s
  from long l join model_params p on p.term = l.f and p.source_column = l.f group by l.request_id
),
lvl as (
  select v.request_id, sum(p.weight * case when coalesce(v.sex, p.fill_level) = p.level then 1 else 0 end) as s
  from v join model_params p on p.source_column = 'sex' and p.level is not null group by v.request_id
)
select v.request_id, 1.0 / (1.0 + exp(-((select weight from model_params where term = 'intercept')
                               + coalesce(num.s, 0) + coalesce(lvl.s, 0)))) as p
from v left join num on num.request_id = v.request_id left join lvl on lvl.request_id = v.request_id
"""

SCORE_REQUESTS_BATCH_SQL = f"""
select request_id, p as probability, cast(p >= 0.5 as integer) as label from ({_REQUEST_SCORES_SQL}) s
"""

SCORE_REQUEST_STREAM_SQL = SCORE_REQUESTS_BATCH_SQL

COHORT_BY_SEGMENT_SQL = f"""
select sex,
       case when age between 0 and 17 then '0-17' when age between 18 and 39 then '18-39'
            when age between 40 and 64 then '40-64' when age between 65 and 79 then '65-79'
            when age between 80 and 200 then '80+' end as age_band,
       cast(count(*) as bigint) as encounters,
       cast(sum(case when readmit_30d then 1 else 0 end) as bigint) as readmits,
       round(100.0 * sum(case when readmit_30d then 1 else 0 end) / count(*), 2) as readmit_rate_pct,
       round(avg(length_of_stay_days), 2) as avg_los
from ({keys.CLEAN_MART_SQL}) m group by all
"""

LOAD_REJECTIONS_SQL = """
with p as (
  select patient_id as k, count(*) as n, count(distinct (patient_id, sex, age)) as variants,
         any_value(sex) as sex, any_value(age) as age
  from patients group by patient_id
), p_v as (
  select k, n, case when k is null then 'null_key' when variants > 1 then 'conflicting_key'
                    when not ((sex is null or sex in ('M', 'F')) and (age is null or age between 0 and 120))
                      then 'invalid_value' end as reason from p
), e as (
  select enc_id as k, count(*) as n, count(distinct (enc_id, patient_id, admit_ts, discharge_ts, readmit_30d)) as variants,
         any_value(patient_id) as parent from encounters group by enc_id
), e_v as (
  select k, n, case when k is null then 'null_key' when variants > 1 then 'conflicting_key'
                    when parent is not null and parent not in (select k from p_v where reason is null and k is not null)
                      then 'unknown_parent' end as reason from e
), l as (
  select lab_id as k, count(*) as n, count(distinct (lab_id, enc_id, test_name, value, taken_ts)) as variants,
         any_value(enc_id) as parent from labs group by lab_id
), l_v as (
  select k, n, case when k is null then 'null_key' when variants > 1 then 'conflicting_key'
                    when parent is not null and parent not in (select k from e_v where reason is null and k is not null)
                      then 'unknown_parent' end as reason from l
)
select 'patients' as table_name, reason, cast(sum(n) as bigint) as rows, cast(count(*) as bigint) as keys
from p_v where reason is not null group by reason
union all select 'encounters', reason, cast(sum(n) as bigint), cast(count(*) as bigint) from e_v
  where reason is not null group by reason
union all select 'labs', reason, cast(sum(n) as bigint), cast(count(*) as bigint) from l_v
  where reason is not null group by reason
"""

LAB_TEST_COVERAGE_SQL = f"""
with m as ({keys.CLEAN_MART_SQL}),
l as (
  select lab_id, count(distinct (lab_id, enc_id, test_name, value, taken_ts)) as variants,
         any_value(enc_id) as enc_id, any_value(lower(replace(test_name, chr(304), 'i' || chr(775)))) as test_name,
         any_value(value) as value
  from labs where lab_id is not null group by lab_id
),
t(test_name) as (values ('hemoglobin'), ('glucose'), ('creatinine'), ('wbc'), ('platelets')),
per as (
  select l.test_name, l.enc_id, count(*) as results from l join m on m.enc_id = l.enc_id
  where l.variants = 1 and l.value is not null group by l.test_name, l.enc_id
)
select t.test_name, cast(count(per.enc_id) as bigint) as encounters_tested,
       cast(coalesce(sum(per.results), 0) as bigint) as results,
       count(per.enc_id) * 100.0 / (select count(*) from m) as coverage_pct
from t left join per on per.test_name = t.test_name group by t.test_name
"""

# Every cell of the three raw tables as (table, column, text value), for rule-driven checks in DuckDB.
_CELLS_SQL = """
select 'patients' as t, 'patient_id' as c, patient_id as v from patients
union all select 'patients', 'sex', sex from patients
union all select 'patients', 'age', cast(age as varchar) from patients
union all select 'encounters', 'enc_id', enc_id from encounters
union all select 'encounters', 'patient_id', patient_id from encounters
union all select 'encounters', 'admit_ts', cast(admit_ts as varchar) from encounters
union all select 'encounters', 'discharge_ts', cast(discharge_ts as varchar) from encounters
union all select 'encounters', 'readmit_30d', cast(readmit_30d as varchar) from encounters
union all select 'labs', 'lab_id', cast(lab_id as varchar) from labs
union all select 'labs', 'enc_id', enc_id from labs
union all select 'labs', 'test_name', test_name from labs
union all select 'labs', 'value', cast(value as varchar) from labs
union all select 'labs', 'taken_ts', cast(taken_ts as varchar) from labs
"""

_RULE_FAILURES_SQL = f"""
with cells as ({_CELLS_SQL}),
nn as (
  select r.rule_id, count(*) filter (where x.v is null) as failures
  from check_rules r join cells x on x.t = r.table_name and x.c = r.column_name
  where r.check_type = 'not_null' group by r.rule_id
),
rg as (
  select r.rule_id, count(*) filter (where x.v is not null and (cast(x.v as double) < coalesce(r.min_value, '-inf'::double)
                                      or cast(x.v as double) > coalesce(r.max_value, 'inf'::double))) as failures
  from check_rules r join cells x on x.t = r.table_name and x.c = r.column_name
  where r.check_type = 'range' group by r.rule_id
),
av as (
  select r.rule_id, count(distinct x.v) filter (where x.v is not null and not list_contains(r.accepted, x.v)) as failures
  from check_rules r join cells x on x.t = r.table_name and x.c = r.column_name
  where r.check_type = 'accepted_values' group by r.rule_id
),
uq_values as (
  select r.rule_id, x.v, count(*) as n
  from check_rules r join cells x on x.t = r.table_name and x.c = r.column_name
  where r.check_type = 'unique' and x.v is not null group by r.rule_id, x.v
),
uq as (select rule_id, count(*) filter (where n > 1) as failures from uq_values group by rule_id),
fk as (
  select r.rule_id, count(*) as failures
  from check_rules r join cells x on x.t = r.table_name and x.c = r.column_name
  where r.check_type = 'foreign_key' and x.v is not null
    and not exists (select 1 from cells p where p.t = r.ref_table and p.c = r.ref_column and p.v = x.v)
  group by r.rule_id
),
all_failures as (
  select * from nn union all select * from rg union all select * from av
  union all select * from uq union all select * from fk
)
select r.rule_id, r.table_name, r.column_name, r.check_type,
       cast(coalesce(sum(f.failures), 0) as bigint) as failures
from check_rules r left join all_failures f on f.rule_id = r.rule_id
group by r.rule_id, r.table_name, r.column_name, r.check_type
"""

CHECK_NOT_NULL_SQL = f"select rule_id, failures from ({_RULE_FAILURES_SQL}) f where check_type = 'not_null'"
CHECK_UNIQUE_SQL = f"select rule_id, failures from ({_RULE_FAILURES_SQL}) f where check_type = 'unique'"
CHECK_ACCEPTED_VALUES_SQL = f"select rule_id, failures from ({_RULE_FAILURES_SQL}) f where check_type = 'accepted_values'"
CHECK_RANGE_SQL = f"select rule_id, failures from ({_RULE_FAILURES_SQL}) f where check_type = 'range'"
CHECK_FOREIGN_KEY_SQL = f"select rule_id, failures from ({_RULE_FAILURES_SQL}) f where check_type = 'foreign_key'"
QUALITY_REPORT_SQL = f"""
select rule_id, table_name, column_name, check_type, failures, failures = 0 as passed from ({_RULE_FAILURES_SQL}) f
"""

RUN_DATA_TESTS_SQL = f"""
with sp as ({STG_PATIENTS_SQL}), se as ({STG_ENCOUNTERS_SQL}), sl as ({STG_LABS_SQL}),
mr as (select se.enc_id, se.patient_id, se.readmit_30d from se join sp on sp.patient_id = se.patient_id),
s1 as (select 1 as id union all select cast(null as integer)),
s2 as (select id from s1 where id = 1),
t(model, column_name, test, failures) as (
  select 'stg_patients', 'patient_id', 'not_null', count(*) filter (where patient_id is null) from sp
  union all select 'stg_patients', 'patient_id', 'unique',
    (select count(*) from (select patient_id from sp where patient_id is not null group by 1 having count(*) > 1))
  union all select 'stg_patients', 'age', 'not_null', count(*) filter (where age is null) from sp
  union all select 'stg_patients', 'sex', 'accepted_values',
    count(distinct sex) filter (where sex is not null and sex not in ('M', 'F')) from sp
  union all select 'stg_encounters', 'enc_id', 'not_null', count(*) filter (where enc_id is null) from se
  union all select 'stg_encounters', 'enc_id', 'unique',
    (select count(*) from (select enc_id from se where enc_id is not null group by 1 having count(*) > 1))
  union all select 'stg_encounters', 'patient_id', 'not_null', count(*) filter (where patient_id is null) from se
  union all select 'stg_encounters', 'readmit_30d', 'not_null', count(*) filter (where readmit_30d is null) from se
  union all select 'stg_labs', 'enc_id', 'not_null', count(*) filter (where enc_id is null) from sl
  union all select 'stg_labs', 'test_name', 'not_null', count(*) filter (where test_name is null) from sl
  union all select 'stg_labs', 'value', 'not_null', count(*) filter (where value is null) from sl
  union all select 'mart_risk_base', 'enc_id', 'not_null', count(*) filter (where enc_id is null) from mr
  union all select 'mart_risk_base', 'enc_id', 'unique',
    (select count(*) from (select enc_id from mr where enc_id is not null group by 1 having count(*) > 1))
  union all select 'mart_risk_base', 'patient_id', 'not_null', count(*) filter (where patient_id is null) from mr
  union all select 'mart_risk_base', 'readmit_30d', 'not_null', count(*) filter (where readmit_30d is null) from mr
  union all select 'starter_first', 'id', 'not_null', count(*) filter (where id is null) from s1
  union all select 'starter_first', 'id', 'unique',
    (select count(*) from (select id from s1 where id is not null group by 1 having count(*) > 1))
  union all select 'starter_second', 'id', 'not_null', count(*) filter (where id is null) from s2
  union all select 'starter_second', 'id', 'unique',
    (select count(*) from (select id from s2 where id is not null group by 1 having count(*) > 1))
)
select model, column_name, test, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' else 'fail' end as status
from t
"""

# Exact split assignment in DuckDB: quotas by largest remainder (ties to label 0), rows ranked
# within label by md5('42:' || enc_id), then enc_id.
_SPLIT_SQL = f"""
with lab as (
  select enc_id, cast(readmit_30d as integer) as y, md5(concat_ws(':', '42', enc_id)) as h
  from ({keys.CLEAN_MART_SQL}) m where readmit_30d is not null
),
cnt as (select y, count(*) as n_c from lab group by y),
tot as (select sum(n_c) as n, (sum(n_c) + 4) // 5 as t from cnt),
q1 as (select c.y, c.n_c, (tot.t * c.n_c) // tot.n as base, (tot.t * c.n_c) % tot.n as rem, tot.t
       from cnt c, tot),
q1r as (select *, row_number() over (order by rem desc, y) as r, t - sum(base) over () as left_over from q1),
tq as (select y, n_c, base + case when r <= left_over then 1 else 0 end as test_c from q1r),
rest as (select y, n_c - test_c as m_c, test_c from tq),
tot2 as (select sum(m_c) as m, (sum(m_c) + 4) // 5 as v from rest),
q2 as (select r.y, r.m_c, r.test_c, (tot2.v * r.m_c) // tot2.m as base, (tot2.v * r.m_c) % tot2.m as rem, tot2.v
       from rest r, tot2),
q2r as (select *, row_number() over (order by rem desc, y) as r, v - sum(base) over () as left_over from q2),
quota as (select y, test_c, base + case when r <= left_over then 1 else 0 end as val_c from q2r),
ranked as (select l.*, row_number() over (partition by l.y order by l.h, l.enc_id) as rn from lab l)
select r.enc_id, r.y,
       case when r.rn <= q.test_c then 'test' when r.rn <= q.test_c + q.val_c then 'val' else 'train' end as split
from ranked r join quota q on q.y = r.y
"""

STRATIFIED_SPLIT_SQL = f"select enc_id, split from ({_SPLIT_SQL}) s"

FEATURE_MANIFEST_SQL = f"""
with c as (select count(*) as n from ({keys.CLEAN_MART_SQL}) m where readmit_30d is not null),
s as (select n, (n + 4) // 5 as t from c),
s2 as (select n, t, (n - t + 4) // 5 as v from s)
select 'readmit_30d' as label, ['sex'] as categoricals,
       ['age', 'length_of_stay_days', 'avg_hemo', 'avg_glucose', 'avg_creatinine', 'avg_wbc', 'avg_platelets']
         as numericals,
       {{'train': cast(n - t - v as bigint), 'val': cast(v as bigint), 'test': cast(t as bigint)}} as rows
from s2
"""

MAKE_FEATURE_SPLITS_SQL = f"""
select m.enc_id, s.split, m.sex, m.age, m.length_of_stay_days, m.avg_hemo, m.avg_glucose, m.avg_creatinine,
       m.avg_wbc, m.avg_platelets, cast(m.readmit_30d as integer) as readmit_30d
from ({keys.CLEAN_MART_SQL}) m join ({_SPLIT_SQL}) s on s.enc_id = m.enc_id
"""

MODEL_PERFORMANCE_SQL = f"""
with sc as (
  select s.split, s.y, p.p
  from ({_SPLIT_SQL}) s join ({_SCORED_SQL}) p on p.enc_id = s.enc_id
  where s.split in ('val', 'test')
),
g as (select split, p, sum(y) as pos, sum(1 - y) as neg from sc group by split, p),
c as (select split, pos, neg, sum(pos) over (partition by split order by p desc) as tp,
             sum(neg) over (partition by split order by p desc) as fp from g),
r as (select split, sum(neg * (tp - pos / 2.0)) / nullif(sum(pos) * sum(neg), 0) as auc_roc,
             sum(pos * tp / (tp + fp)) / nullif(sum(pos), 0) as avg_precision from c group by split),
k as (select split, count(*) filter (where y = 0 and p < 0.5) as tn, count(*) filter (where y = 0 and p >= 0.5) as fp,
             count(*) filter (where y = 1 and p < 0.5) as fn, count(*) filter (where y = 1 and p >= 0.5) as tp,
             count(*) as n from sc group by split)
select k.split, r.auc_roc, r.avg_precision,
       coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0) as f1, (tp + tn) * 1.0 / nullif(n, 0) as accuracy,
       [[cast(tn as bigint), cast(fp as bigint)], [cast(fn as bigint), cast(tp as bigint)]] as confusion_matrix
from k join r on r.split = k.split
"""

EXPORT_BI_REPORTS_SQL = COHORT_OVERVIEW_SQL

CALIBRATION_BY_BIN_SQL = f"""
select cast(least(floor(p * 10), 9) as integer) as bin,
       cast(least(floor(p * 10), 9) as integer) / 10.0 as bin_low,
       (cast(least(floor(p * 10), 9) as integer) + 1) / 10.0 as bin_high,
       cast(count(*) as bigint) as rows, avg(p) as mean_predicted, avg(cast(y as double)) as observed_rate
from ({_LABELED_SCORES_SQL}) s where p is not null group by 1
"""

COHORT_BY_MONTH_SQL = f"""
select strftime(admit_ts, '%Y-%m') as admit_month, cast(count(*) as bigint) as encounters,
       cast(sum(case when readmit_30d then 1 else 0 end) as bigint) as readmits,
       round(100.0 * sum(case when readmit_30d then 1 else 0 end) / count(*), 2) as readmit_rate_pct,
       round(avg(length_of_stay_days), 2) as avg_los
from ({keys.CLEAN_MART_SQL}) m group by 1
"""

DERIVED_READMISSIONS_SQL = f"""
with m as ({keys.CLEAN_MART_SQL})
select e.enc_id, e.readmit_30d,
       case when e.discharge_ts is null or e.admit_ts is null or e.discharge_ts < e.admit_ts then null
            else exists (select 1 from m o where o.patient_id = e.patient_id and o.admit_ts > e.discharge_ts
                         and o.admit_ts <= e.discharge_ts + interval 30 day) end as readmit_30d_derived
from m e
"""

REQUEST_DAILY_SUMMARY_SQL = f"""
with v as ({VALIDATE_REQUESTS_SQL}),
s as ({_REQUEST_SCORES_SQL})
select cast(v.received_ts as date) as day, cast(count(*) as bigint) as requests,
       cast(count(*) filter (where v.valid) as bigint) as valid_requests,
       count(*) filter (where v.valid) * 1.0 / count(*) as valid_share,
       avg(s.p) as mean_probability, avg(case when s.p >= 0.5 then 1.0 when s.p is not null then 0.0 end) as high_risk_share
from v left join s on s.request_id = v.request_id
group by 1
"""

# Generated rows in DuckDB: the same md5 draws and the same 48-bit id mixing (multiply by an odd
# constant, rotate, multiply, rotate, multiply, xor a seed mask), sized like the given registry.
_MIX48 = "((cast({x} as hugeint) * 2654435761) % 281474976710656)"
_ROT48 = "(((cast({x} as hugeint) << {r}) & 281474976710655) | (cast({x} as hugeint) >> {s}))"


def _hex_id_sql(key: str, salt: str) -> str:
    x = _MIX48.format(x=key)
    x = _ROT48.format(x=x, r=23, s=25)
    x = _MIX48.format(x=x)
    x = _ROT48.format(x=x, r=29, s=19)
    x = _MIX48.format(x=x)
    mask = f"cast('0x' || substr(md5('42:{salt}'), 1, 12) as bigint)"
    return f"lower(lpad(hex(xor(cast({x} as bigint), {mask})), 12, '0'))"


def _uniform_sql(column: str, key: str) -> str:
    return f"(cast('0x' || substr(md5('42:{column}:' || cast({key} as varchar)), 1, 8) as bigint) / 4294967296.0)"


_PATIENT_KEYS_SQL = """
select range as k from range((select count(distinct patient_id) from patients))
"""

GENERATE_PATIENTS_SQL = f"""
select {_hex_id_sql('k', 'patient')} as patient_id,
       case when {_uniform_sql('sex', 'k')} < 0.5 then 'M' else 'F' end as sex,
       cast(18 + floor({_uniform_sql('age', 'k')} * 72) as integer) as age
from ({_PATIENT_KEYS_SQL}) p
"""

SEED_SYNTHETIC_TABLES_SQL = f"""
with p as ({_PATIENT_KEYS_SQL}),
e as (
  select p.k * 3 + i as ek
  from p, range(cast(1 + floor({_uniform_sql('encounters', 'p.k')} * 3) as bigint)) t(i)
)
select 'patients' as table_name, cast((select count(*) from p) as bigint) as row_count
union all select 'encounters', cast((select count(*) from e) as bigint)
union all select 'labs', cast((select sum(3 + floor({_uniform_sql('labs', 'ek')} * 8)) from e) as bigint)
"""

LAB_TRENDS_SQL = f"""
with m as ({keys.CLEAN_MART_SQL}),
l as (
  select lab_id, count(distinct (lab_id, enc_id, test_name, value, taken_ts)) as variants,
         any_value(enc_id) as enc_id, any_value(lower(replace(test_name, chr(304), 'i' || chr(775)))) as test_name,
         any_value(value) as value, any_value(taken_ts) as taken_ts
  from labs where lab_id is not null group by lab_id
),
r as (
  select l.* from l join m on m.enc_id = l.enc_id
  where l.variants = 1 and l.test_name in ('hemoglobin', 'glucose', 'creatinine', 'wbc', 'platelets')
    and l.value is not null and l.taken_ts is not null
),
ranked as (
  select *, row_number() over (partition by enc_id, test_name order by taken_ts, lab_id) as up,
            row_number() over (partition by enc_id, test_name order by taken_ts desc, lab_id) as down
  from r
)
select enc_id, test_name, cast(count(*) as bigint) as results,
       max(case when up = 1 then value end) as first_value, max(case when down = 1 then value end) as last_value,
       max(case when down = 1 then value end) - max(case when up = 1 then value end) as change
from ranked group by enc_id, test_name
"""

PATIENT_HISTORY_SQL = f"""
select patient_id, any_value(sex) as sex, any_value(age) as age, cast(count(*) as bigint) as encounters,
       cast(count(*) filter (where readmit_30d) as bigint) as readmits,
       min(admit_ts) as first_admit_ts, max(admit_ts) as last_admit_ts,
       case when count(admit_ts) > 1
            then (epoch_us(max(admit_ts)) - epoch_us(min(admit_ts))) / 86400000000.0 / (count(admit_ts) - 1) end
         as mean_days_between_admissions,
       sum(length_of_stay_days) as total_stay_days
from ({keys.CLEAN_MART_SQL}) m where patient_id is not null group by patient_id
"""

SCORE_SHIFT_SQL = f"""
with sc as (select strftime(admit_ts, '%Y-%m') as admit_month, p from ({_SCORED_SQL}) x
            where p is not null and admit_ts is not null),
per as (
  select admit_month, cast(count(*) as bigint) as rows,
  count(*) filter (where least(floor(p * 10), 9) = 0) * 1.0 / count(*) as s0,
  count(*) filter (where least(floor(p * 10), 9) = 1) * 1.0 / count(*) as s1,
  count(*) filter (where least(floor(p * 10), 9) = 2) * 1.0 / count(*) as s2,
  count(*) filter (where least(floor(p * 10), 9) = 3) * 1.0 / count(*) as s3,
  count(*) filter (where least(floor(p * 10), 9) = 4) * 1.0 / count(*) as s4,
  count(*) filter (where least(floor(p * 10), 9) = 5) * 1.0 / count(*) as s5,
  count(*) filter (where least(floor(p * 10), 9) = 6) * 1.0 / count(*) as s6,
  count(*) filter (where least(floor(p * 10), 9) = 7) * 1.0 / count(*) as s7,
  count(*) filter (where least(floor(p * 10), 9) = 8) * 1.0 / count(*) as s8,
  count(*) filter (where least(floor(p * 10), 9) = 9) * 1.0 / count(*) as s9,
  from sc group by admit_month
),
b as (select * from per order by admit_month limit 1)
select per.admit_month, per.rows,
       (per.s0 - b.s0) * ln((per.s0 + 1e-4) / (b.s0 + 1e-4)) +
       (per.s1 - b.s1) * ln((per.s1 + 1e-4) / (b.s1 + 1e-4)) +
       (per.s2 - b.s2) * ln((per.s2 + 1e-4) / (b.s2 + 1e-4)) +
       (per.s3 - b.s3) * ln((per.s3 + 1e-4) / (b.s3 + 1e-4)) +
       (per.s4 - b.s4) * ln((per.s4 + 1e-4) / (b.s4 + 1e-4)) +
       (per.s5 - b.s5) * ln((per.s5 + 1e-4) / (b.s5 + 1e-4)) +
       (per.s6 - b.s6) * ln((per.s6 + 1e-4) / (b.s6 + 1e-4)) +
       (per.s7 - b.s7) * ln((per.s7 + 1e-4) / (b.s7 + 1e-4)) +
       (per.s8 - b.s8) * ln((per.s8 + 1e-4) / (b.s8 + 1e-4)) +
       (per.s9 - b.s9) * ln((per.s9 + 1e-4) / (b.s9 + 1e-4)) as psi
from per, b
"""
