"""Declared schemas of the raw tables and of the derived tables."""

from pyspark.sql import types as T

PATIENTS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

ENCOUNTERS = T.StructType([
    T.StructField("enc_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("admit_ts", T.TimestampType()),
    T.StructField("discharge_ts", T.TimestampType()),
    T.StructField("readmit_30d", T.BooleanType()),
])

LABS = T.StructType([
    T.StructField("lab_id", T.LongType()),
    T.StructField("enc_id", T.StringType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("taken_ts", T.TimestampType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("body", T.StringType()),
])

MODEL_PARAMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("source_column", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("fill_value", T.DoubleType()),
    T.StructField("fill_level", T.StringType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

CHECK_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("accepted", T.ArrayType(T.StringType())),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("ref_table", T.StringType()),
    T.StructField("ref_column", T.StringType()),
])

# Results of a delivery are numbered within it; they get their ``lab_id`` when they are stored.
NEW_LABS = T.StructType([T.StructField("result_no", T.LongType()), *LABS.fields[1:]])

REQUEST_ARRIVALS = T.StructType([
    T.StructField("arrival_no", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("arrived_ts", T.TimestampType()),
])

RAW = {
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "labs": LABS,
    "score_requests": SCORE_REQUESTS,
    "model_params": MODEL_PARAMS,
    "check_rules": CHECK_RULES,
    "new_patients": PATIENTS,
    "new_encounters": ENCOUNTERS,
    "new_labs": NEW_LABS,
    "request_arrivals": REQUEST_ARRIVALS,
}

# Key column of each raw table.
KEYS = {"patients": "patient_id", "encounters": "enc_id", "labs": "lab_id"}

LAB_AVERAGES = ["avg_hemo", "avg_glucose", "avg_creatinine", "avg_wbc", "avg_platelets"]

MART_COLUMNS = [
    "enc_id", "patient_id", "sex", "age", "admit_ts", "discharge_ts", "length_of_stay_days",
    *LAB_AVERAGES, "readmit_30d",
]

MART = T.StructType([
    T.StructField("enc_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("admit_ts", T.TimestampType()),
    T.StructField("discharge_ts", T.TimestampType()),
    T.StructField("length_of_stay_days", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in LAB_AVERAGES],
    T.StructField("readmit_30d", T.BooleanType()),
])

LABEL = "readmit_30d"
CATEGORICAL_FEATURES = ["sex"]
NUMERIC_FEATURES = ["age", "length_of_stay_days", *LAB_AVERAGES]
FEATURES = ["sex", "age", "length_of_stay_days", *LAB_AVERAGES]

FEATURE_ROWS = T.StructType([
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("length_of_stay_days", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in LAB_AVERAGES],
    T.StructField("readmit_30d", T.IntegerType()),
])

METRICS = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("auc_roc", T.DoubleType()),
    T.StructField("avg_precision", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
])

COHORT = T.StructType([
    T.StructField("encounters", T.LongType()),
    T.StructField("readmits", T.LongType()),
    T.StructField("readmit_rate_pct", T.DoubleType()),
    T.StructField("avg_age", T.DoubleType()),
    T.StructField("avg_los", T.DoubleType()),
])
