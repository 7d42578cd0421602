"""Files, catalog tables and JDBC round trips."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from carepath.schemas import MART
from carepath.sources import catalog, files


def test_csv_roundtrip_keeps_nulls_quotes_and_micros(spark, scratch_dir):
    t = dt.datetime(2025, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    rows = [("e,1", 'p"1', None, 7, t, None, 1.0000000000000002, None, 0.1, None, None, 3.3333333333333335, True),
            ("e2", "", "F", None, None, t, -2.5, 1e-300, None, None, None, None, None)]
    df = spark.createDataFrame(rows, MART)
    files.write_csv(df, f"{scratch_dir}/m")
    back = files.read_csv(spark, f"{scratch_dir}/m", MART)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    header = spark.read.text(f"{scratch_dir}/m").first()["value"]
    assert header.startswith("enc_id,patient_id,sex")


def test_create_tables_is_idempotent(spark, scratch_dir):
    first = sorted(catalog.create_tables(spark, scratch_dir).collect())
    assert len(first) == 13
    spark.createDataFrame([("p1", "M", 40)], "patient_id string, sex string, age int") \
        .write.mode("append").parquet(catalog.stored_path(scratch_dir, "patients"))
    again = sorted(catalog.create_tables(spark, scratch_dir).collect())
    assert first == again
    assert spark.read.parquet(catalog.stored_path(scratch_dir, "patients")).count() == 1
    assert ("labs", "lab_id", "bigint", 1) in first


def test_pretty_printed_json_record(spark, scratch_dir):
    import json
    import os

    from carepath.config import local_path
    from carepath.schemas import METRICS

    record = {"auc_roc": 0.6722, "avg_precision": 0.3254, "f1": 0.3429, "accuracy": 0.6406,
              "confusion_matrix": [[35, 19], [4, 6]]}
    folder = local_path(f"{scratch_dir}/metrics")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "val.json"), "w") as fh:
        fh.write(json.dumps(record, indent=2))
    schema = type(METRICS)([f for f in METRICS.fields if f.name != "split"])
    row = files.read_json(spark, folder, schema, multiline=True).collect()[0]
    assert row["confusion_matrix"] == [[35, 19], [4, 6]] and row["auc_roc"] == 0.6722
