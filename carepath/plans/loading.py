"""Load jobs: raw rows into the typed tables under key, value and reference rules."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.keys import Verdicts, apply_load_rules, load_counts
from carepath import schemas
from carepath.config import run_concurrently
from carepath.schemas import KEYS
from carepath.sources import catalog

log = logging.getLogger(__name__)

LOAD_ORDER = ("patients", "encounters", "labs")
# Times keep their microseconds, so that a quarantined row can be read back unchanged.
ROW_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def quarantined_rows(raw: DataFrame, verdicts: DataFrame, table: str) -> DataFrame:
    """Every rejected raw row with its table and reason, the row kept as JSON text."""
    key = KEYS[table]
    rejected_keys = verdicts.where(F.col("reason").isNotNull() & F.col(key).isNotNull()).select(key, "reason")
    keyed = raw.where(F.col(key).isNotNull()).join(rejected_keys, key, "inner")
    nulls = raw.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    rows = keyed.unionByName(nulls)
    return rows.select(
        F.lit(table).alias("table_name"),
        "reason",
        F.to_json(F.struct(*[F.col(c) for c in raw.columns]), ROW_JSON).alias("row_json"),
    )


def load_raw_tables(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                    full_refresh: bool = True) -> DataFrame:
    """Load the three raw tables into ``hc.*`` under ``root``; return per-table counts.

    Exact copies load once; a NULL key, or a key carrying two different rows,
    rejects all its rows; patients must have a valid sex and age; children must
    name an accepted parent. Parents are written first. Rejected rows are
    quarantined with their reason. With ``full_refresh`` the tables are
    replaced. Otherwise the batch is added to them: children may name a stored
    parent, a row that is stored already counts as a duplicate, so a rerun never
    loads it twice, and one that differs from the stored row of its key is
    quarantined as ``changed_row``.
    """
    catalog.create_tables(spark, root)
    verdicts = apply_load_rules(raw, None if full_refresh else stored_raw(spark, root))
    # Each verdict table feeds the write, the quarantine and the counts: keep it rather than recompute.
    for t in LOAD_ORDER:
        getattr(verdicts, t).persist(StorageLevel.MEMORY_AND_DISK)
    def write_tables() -> None:
        if full_refresh:
            # Empty all three tables, children first, so no stored child ever names a missing parent.
            for t in reversed(LOAD_ORDER):
                spark.createDataFrame([], schemas.RAW[t]).write.mode("overwrite").parquet(catalog.stored_path(root, t))
        for t in LOAD_ORDER:
            verdicts.accepted(t).write.mode("append").parquet(catalog.stored_path(root, t))

    def write_quarantine() -> None:
        quarantine = None
        for t in LOAD_ORDER:
            q = quarantined_rows(raw[t], getattr(verdicts, t), t)
            quarantine = q if quarantine is None else quarantine.unionByName(q)
        quarantine.write.mode("overwrite").parquet(catalog.stored_path(root, "quarantine"))

    def write_counts() -> None:
        load_counts(verdicts).write.mode("overwrite").parquet(catalog.stored_path(root, "load_counts"))

    try:
        # Three independent outputs of the same cached verdicts, submitted as concurrent Spark jobs;
        # the tables themselves are still written parents first.
        run_concurrently(write_tables, write_quarantine, write_counts)
        catalog.point_tables(spark, root)
        counts = spark.read.parquet(catalog.stored_path(root, "load_counts"))
    finally:
        for t in LOAD_ORDER:
            getattr(verdicts, t).unpersist()
    return counts


def stored_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The loaded tables, as stored by :func:`load_raw_tables`."""
    return {t: spark.read.schema(schemas.RAW[t]).parquet(catalog.stored_path(root, t)) for t in LOAD_ORDER}


def load_rule_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per-table counts of the load rules, computed without writing anything."""
    return load_counts(apply_load_rules(raw))


__all__ = ["Verdicts", "load_raw_tables", "stored_raw", "load_rule_counts"]
