"""Read raw tables with their declared schemas.

A table lives at ``<data_dir>/<name>.parquet``: a single file or a folder of
part files. The declared schema means no inference pass and no surprise types;
Catalyst prunes the columns a plan does not use and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, using its declared schema when there is one."""
    reader = spark.read
    schema = schemas.RAW.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three clinical tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in ("patients", "encounters", "labs")}


def read_delivery(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The next delivery of the clinical tables, keyed by the table that it belongs to."""
    return {name: read_table(spark, data_dir, f"new_{name}") for name in ("patients", "encounters", "labs")}
