"""Helpers shared by the corpus operators: reading tables, gapless ranks, connected components."""

from __future__ import annotations

import json
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.config import materialize

# The six ASCII white-space characters; every other character belongs to a word.
WHITE_SPACE = " \\t\\n\\x0b\\f\\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, whether or not their machines have it installed."""
    context, package = spark.sparkContext, Path(__file__).resolve().parents[1]
    name = f"{package.name}-workers"
    if not any(name in path for path in context._python_includes):
        archive = Path(tempfile.mkdtemp(prefix="ship-")) / name
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))


def words_of(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space. NULL gives no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+"), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of parameters computed in the Spark driver, kept inside the plan as one literal."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def gapless_ranks(df: DataFrame, groups: list[str], key: str, out: str, n_rows: int,
                  rows_per_task: int = 200_000) -> DataFrame:
    """Add ``out``: a rank from 0 without gaps within each group, in an order drawn from ``key``.

    ``key`` is a column of well-mixed 64-bit values. Each group is dealt into chunks by its key, the
    chunks' row counts give every chunk its first rank, and rows are then numbered within chunks. So
    a group that holds most of the rows is still shared by many tasks. ``df`` is read twice and must
    give the same rows both times: pass a stored table.
    """
    chunks = max(1, -(-n_rows // rows_per_task))
    chunk, first = free_name(df, "_chunk"), free_name(df, "_first")
    dealt = df.withColumn(chunk, F.pmod(F.col(key), F.lit(chunks)))
    before = Window.partitionBy(*groups).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*groups, chunk).agg(F.count(F.lit(1)).alias("_n"))
              .select(*groups, chunk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(first)))
    within = Window.partitionBy(*groups, chunk).orderBy(key)
    return (dealt.join(starts, [*groups, chunk])
            .withColumn(out, (F.col(first) + F.row_number().over(within) - 1).cast("long"))
            .drop(chunk, first))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Alternates two star steps: each node links its larger neighbours, then its smaller ones, to the
    smallest node it knows, until no link changes. The links shrink towards stars, so the number of
    passes grows with the logarithm of the longest chain. Each pass is stored in the shared folder,
    which keeps the plans short and survives lost executors; only two sums per pass reach the driver.
    """
    edges = materialize(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionAll(least.select("u", F.col("m").alias("v"))).distinct())
        edges = materialize(small, "links")
        now = tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("node"), "component").distinct())
