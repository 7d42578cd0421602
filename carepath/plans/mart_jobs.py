"""Mart jobs: build and store the risk mart, and run the declared data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import run_concurrently
from carepath.operators.labs import lab_pivot_avg
from carepath.operators.mart import build_mart
from carepath.operators.quality import DECLARED_TESTS, run_tests, starter_first, starter_second
from carepath.operators.staging import publish_staging
from carepath.plans.loading import load_raw_tables, stored_raw
from carepath.sources import catalog


def build_models(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """One model run: staging views, the stored mart, and the two starter models."""
    staged = publish_staging(raw)
    mart = build_mart(staged["stg_encounters"], staged["stg_patients"], lab_pivot_avg(staged["stg_labs"]))
    # The mart and the first starter model are independent writes.
    stored_mart, first = run_concurrently(
        lambda: catalog.store_table(spark, mart, "mart_risk_base", root),
        lambda: catalog.store_table(spark, starter_first(spark), "starter_first", root),
    )
    second = catalog.publish_view(starter_second(first), "starter_second")
    return {**staged, "mart_risk_base": stored_mart, "starter_first": first, "starter_second": second}


def run_data_tests(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                   fail_on_error: bool = False) -> DataFrame:
    """Run the declared tests on the staged tables, the mart and the starter models.

    Results are stored as ``hc.data_test_results``. With ``fail_on_error`` a
    failing test raises after the results are stored.
    """
    models = build_models(spark, raw, root)
    results = catalog.store_table(spark, run_tests(spark, DECLARED_TESTS, models), "data_test_results", root)
    if fail_on_error:
        failed = results.where(F.col("status") == "fail").count()
        if failed:
            raise RuntimeError(f"{failed} data test(s) failed; see hc.data_test_results")
    return results


def refresh_risk_mart(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Whole job: load under the rules, stage, store the clean mart, run and store its tests.

    Every step replaces its outputs, so a rerun after a stop gives the same tables.
    """
    load_raw_tables(spark, raw, root, full_refresh=True)
    loaded = stored_raw(spark, root)
    models = build_models(spark, loaded, root)
    catalog.store_table(spark, run_tests(spark, DECLARED_TESTS, models), "data_test_results", root)
    return models["mart_risk_base"]
