"""Namespace, tables and views: the catalog side of the workload.

Tables are external Parquet tables under a folder the caller names (on a
cluster, shared storage), so a rerun replaces them in place and nothing is
written to the process's working directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NAMESPACE = "hc"

# Typed raw tables, columns in declared order.
RAW_TABLE_DDL = {
    "patients": "patient_id STRING, sex STRING, age INT",
    "encounters": "enc_id STRING, patient_id STRING, admit_ts TIMESTAMP, discharge_ts TIMESTAMP, readmit_30d BOOLEAN",
    "labs": "lab_id BIGINT, enc_id STRING, test_name STRING, value DOUBLE, taken_ts TIMESTAMP",
}


def qualified(name: str, namespace: str = NAMESPACE) -> str:
    return f"{namespace}.{name}"


def ensure_namespace(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> None:
    """Create the namespace if absent, located under ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root.rstrip('/')}/{namespace}.db'")


def create_tables(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Create the namespace and the three raw tables unless present; report their columns.

    Existing tables and rows are left untouched, so a second run changes nothing.
    Output: ``table_name, column_name, data_type, position`` as the catalog reports them.
    """
    ensure_namespace(spark, root, namespace)
    for name, ddl in RAW_TABLE_DDL.items():
        # An empty dataset at the table's folder, unless one is there: path reads then always work.
        spark.createDataFrame([], ddl).write.mode("ignore").parquet(stored_path(root, name, namespace))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified(name, namespace)} ({ddl}) USING parquet "
            f"LOCATION '{stored_path(root, name, namespace)}'"
        )
    rows = []
    for name in RAW_TABLE_DDL:
        fields = spark.table(qualified(name, namespace)).schema.fields
        for pos, field in enumerate(fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString(), pos))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, schema)


def point_tables(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> None:
    """Let the catalog's raw tables read the files now stored under ``root``.

    A table may have been created for another folder, or hold a list of files that a load replaced.
    """
    for name in RAW_TABLE_DDL:
        table = qualified(name, namespace)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{stored_path(root, name, namespace)}'")
        spark.catalog.refreshTable(table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query as a temporary view (no stored copy)."""
    df.createOrReplaceTempView(name)
    return df


def store_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                namespace: str = NAMESPACE, mode: str = "overwrite") -> DataFrame:
    """Store ``df`` as an external Parquet table, replacing it on each run; return the stored table."""
    ensure_namespace(spark, root, namespace)
    path = f"{root.rstrip('/')}/{namespace}.db/{name}"
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(qualified(name, namespace))
    return spark.read.schema(df.schema).parquet(path)


def stored_path(root: str, name: str, namespace: str = NAMESPACE) -> str:
    return f"{root.rstrip('/')}/{namespace}.db/{name}"
