"""Data-quality checks: declared rules evaluated into failure counts.

Row-level rules (not NULL, range, accepted values) of one table are computed
in a single aggregation, so each table is scanned once for all of them.
Uniqueness needs a grouping per column and reference rules an anti join
against the parent's keys; both run as ordinary shuffles, with partial
aggregation before the exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_TYPES = ("not_null", "unique", "accepted_values", "range", "foreign_key")
ROW_CHECKS = ("not_null", "accepted_values", "range")


@dataclass(frozen=True)
class Rule:
    """One declared check on one column of one table."""

    rule_id: int
    table_name: str
    column_name: str
    check_type: str
    accepted: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None
    ref_table: str | None = None
    ref_column: str | None = None


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Read the declared rules; a rule of an unknown type is an error.

    The rule table is configuration (one row per declared check), so it is
    read on the driver to build the checking plan; the checks themselves run
    on the executors.
    """
    rules = []
    for r in rules_df.collect():
        if r["check_type"] not in CHECK_TYPES:
            raise ValueError(f"rule {r['rule_id']}: unknown check type {r['check_type']!r}")
        rules.append(Rule(
            rule_id=int(r["rule_id"]), table_name=r["table_name"], column_name=r["column_name"],
            check_type=r["check_type"],
            accepted=tuple(r["accepted"]) if r["accepted"] is not None else None,
            min_value=r["min_value"], max_value=r["max_value"],
            ref_table=r["ref_table"], ref_column=r["ref_column"],
        ))
    return rules


def _row_failure(rule: Rule, c: Column) -> Column:
    if rule.check_type == "not_null":
        return F.count_if(c.isNull())
    if rule.check_type == "range":
        outside = F.lit(False)
        if rule.min_value is not None:
            outside = outside | (c < F.lit(rule.min_value))
        if rule.max_value is not None:
            outside = outside | (c > F.lit(rule.max_value))
        return F.count_if(c.isNotNull() & outside)
    if rule.check_type == "accepted_values":
        allowed = list(rule.accepted or ())
        bad = c.isNotNull() & (~c.isin(allowed) if allowed else F.lit(True))
        return F.count_distinct(F.when(bad, c))
    raise ValueError(rule.check_type)


def _failures_schema() -> T.StructType:
    return T.StructType([T.StructField("rule_id", T.IntegerType()), T.StructField("failures", T.LongType())])


def evaluate_rules(spark: SparkSession, rules: Sequence[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(rule_id, failures)`` for every rule, in one plan over the given tables."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.check_type not in CHECK_TYPES:
            raise ValueError(f"rule {rule.rule_id}: unknown check type {rule.check_type!r}")
        if rule.table_name not in tables:
            raise ValueError(f"rule {rule.rule_id}: unknown table {rule.table_name!r}")
        by_table.setdefault(rule.table_name, []).append(rule)

    for table_name, table_rules in by_table.items():
        df = tables[table_name]
        row_rules = [r for r in table_rules if r.check_type in ROW_CHECKS]
        if row_rules:
            agg = df.agg(*[_row_failure(r, F.col(r.column_name)).cast("long").alias(f"r{r.rule_id}")
                           for r in row_rules])
            stacked = agg.select(F.explode(F.array(*[
                F.struct(F.lit(r.rule_id).cast("int").alias("rule_id"), F.col(f"r{r.rule_id}").alias("failures"))
                for r in row_rules])).alias("x")).select("x.*")
            parts.append(stacked)
        for r in table_rules:
            if r.check_type == "unique":
                repeated = (df.select(F.col(r.column_name).alias("v")).where(F.col("v").isNotNull())
                            .groupBy("v").count().where(F.col("count") > 1))
                parts.append(repeated.agg(F.count(F.lit(1)).cast("long").alias("failures"))
                             .select(F.lit(r.rule_id).cast("int").alias("rule_id"), "failures"))
            elif r.check_type == "foreign_key":
                if r.ref_table not in tables:
                    raise ValueError(f"rule {r.rule_id}: unknown parent table {r.ref_table!r}")
                parent = tables[r.ref_table].select(F.col(r.ref_column).alias("v")).where(F.col("v").isNotNull())
                # Child values are counted first (partial aggregation), so a value held by a
                # large share of the rows reaches the anti join as a single row.
                child = (df.select(F.col(r.column_name).alias("v")).where(F.col("v").isNotNull())
                         .groupBy("v").agg(F.count(F.lit(1)).alias("n")))
                orphans = child.join(parent, "v", "left_anti")
                parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))
                             .select(F.lit(r.rule_id).cast("int").alias("rule_id"), "failures"))
    if not parts:
        return spark.createDataFrame([], _failures_schema())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, rules: Sequence[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule: the rule's identity, its failure count and whether it passed."""
    failures = evaluate_rules(spark, rules, tables)
    ids = spark.createDataFrame(
        [(r.rule_id, r.table_name, r.column_name, r.check_type) for r in rules],
        "rule_id int, table_name string, column_name string, check_type string",
    )
    # One row per declared rule on each side: a tiny join, bounded by the rule count.
    return ids.join(F.broadcast(failures), "rule_id", "left").select(
        "rule_id", "table_name", "column_name", "check_type",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        (F.coalesce("failures", F.lit(0)) == 0).alias("passed"),
    )


# --- declared data tests of the staged models and the mart -------------------------------------

@dataclass(frozen=True)
class DataTest:
    model: str
    column_name: str
    test: str
    accepted: tuple[str, ...] | None = None


# The project's declared tests: (model, column, test[, accepted values]).
DECLARED_TESTS = (
    DataTest("stg_patients", "patient_id", "not_null"),
    DataTest("stg_patients", "patient_id", "unique"),
    DataTest("stg_patients", "age", "not_null"),
    DataTest("stg_patients", "sex", "accepted_values", ("M", "F")),
    DataTest("stg_encounters", "enc_id", "not_null"),
    DataTest("stg_encounters", "enc_id", "unique"),
    DataTest("stg_encounters", "patient_id", "not_null"),
    DataTest("stg_encounters", "readmit_30d", "not_null"),
    DataTest("stg_labs", "enc_id", "not_null"),
    DataTest("stg_labs", "test_name", "not_null"),
    DataTest("stg_labs", "value", "not_null"),
    DataTest("mart_risk_base", "enc_id", "not_null"),
    DataTest("mart_risk_base", "enc_id", "unique"),
    DataTest("mart_risk_base", "patient_id", "not_null"),
    DataTest("mart_risk_base", "readmit_30d", "not_null"),
    DataTest("starter_first", "id", "not_null"),
    DataTest("starter_first", "id", "unique"),
    DataTest("starter_second", "id", "not_null"),
    DataTest("starter_second", "id", "unique"),
)


def run_tests(spark: SparkSession, tests: Sequence[DataTest], models: Mapping[str, DataFrame]) -> DataFrame:
    """``model, column_name, test, failures, status`` for each declared test."""
    rules = [Rule(rule_id=i, table_name=t.model, column_name=t.column_name, check_type=t.test,
                  accepted=t.accepted) for i, t in enumerate(tests)]
    failures = evaluate_rules(spark, rules, models)
    ids = spark.createDataFrame([(i, t.model, t.column_name, t.test) for i, t in enumerate(tests)],
                                "rule_id int, model string, column_name string, test string")
    return ids.join(F.broadcast(failures), "rule_id", "left").select(
        "model", "column_name", "test",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        F.when(F.coalesce("failures", F.lit(0)) == 0, "pass").otherwise("fail").alias("status"),
    ).orderBy("rule_id")


def starter_first(spark: SparkSession) -> DataFrame:
    """The first starter model: a bag union of two one-row selects, ids 1 and NULL."""
    one = spark.sql("SELECT 1 AS id")
    nothing = spark.sql("SELECT CAST(NULL AS INT) AS id")
    return one.union(nothing)


def starter_second(first: DataFrame) -> DataFrame:
    """The second starter model: rows of the first whose id equals 1 (NULL is dropped)."""
    return first.where(F.col("id") == 1)


# DuckDB oracle of the per-table primary-key report.
PRIMARY_KEY_SQL = """
with k as (
  select 'patients' as table_name, patient_id as k, count(*) as n,
         count(distinct (patient_id, sex, age)) as variants
  from patients group by patient_id
  union all
  select 'encounters', enc_id, count(*),
         count(distinct (enc_id, patient_id, admit_ts, discharge_ts, readmit_30d))
  from encounters group by enc_id
  union all
  select 'labs', cast(lab_id as varchar), count(*),
         count(distinct (lab_id, enc_id, test_name, value, taken_ts))
  from labs group by lab_id
)
select table_name,
       cast(coalesce(sum(case when k is null then n end), 0) as bigint) as null_keys,
       cast(count(*) filter (where k is not null and n > 1) as bigint) as repeated_keys,
       cast(count(*) filter (where k is not null and variants > 1) as bigint) as conflicting_keys
from k group by table_name
"""
