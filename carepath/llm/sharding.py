"""Uniform random sharding with exact shard sizes, by a hypergeometric communication matrix."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.llm.common import free_name, gapless_ranks, read_table, small_table

SHARDS = 40
SEED = 20_250_101
# numpy draws hypergeometric numbers from populations below this size only.
NUMPY_POPULATION = 1_000_000_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` items drawn without replacement are good."""
    if good == 0 or sample == 0:
        return 0
    if good + bad < NUMPY_POPULATION:
        return int(rng.hypergeometric(good, bad, sample))
    # Inversion over the values within 12 standard deviations of the mean.
    total = good + bad
    mean = sample * good / total
    spread = 12 * math.sqrt(mean * (bad / total) * (total - sample) / max(total - 1, 1)) + 12
    k = np.arange(max(0, sample - bad, int(mean - spread)), min(good, sample, int(mean + spread)) + 1)
    steps = np.log((good - k[:-1]) / (k[1:]) * ((sample - k[:-1]) / (bad - sample + k[1:])))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(weight, rng.random() * weight[-1], side="right")])


def communication_matrix(rows_per_partition: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard when all rows are shuffled uniformly.

    Shard sizes differ by one row at most. The draw is exact: row by row, a partition's rows fall on
    the shards' free places without replacement.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows_per_partition)
    free = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    matrix = []
    for rows in rows_per_partition:
        places, row = sum(free), []
        for shard in range(n_shards):
            places -= free[shard]
            row.append(draw_hypergeometric(rng, free[shard], places, rows - sum(row)))
        free = [f - r for f, r in zip(free, row, strict=True)]
        matrix.append(row)
    return matrix


def shard_uniformly(df: DataFrame, n_shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Deal all rows to ``n_shards`` shards in uniformly random order; adds ``shard`` and ``slot``.

    Each partition is put in random order and stored, its rows are cut into runs of the lengths that
    the communication matrix gives, and each shard's rows are put in random order again. Shard sizes
    differ by one row at most; ``slot`` counts from 0 without gaps in each shard. Columns of those
    names in the input are replaced. NULLs and repeated rows are rows like any other; an empty table
    gives an empty result. The Spark driver holds one count for each partition and shard, never rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    place, draw = free_name(df, "_place"), free_name(df, "_draw")
    # Once stored, a row's place no longer depends on how often a task was run.
    local = materialize(
        df.withColumn(draw, F.rand(seed)).sortWithinPartitions(draw)
        .withColumn(place, F.monotonically_increasing_id()).drop(draw), "permuted")
    partition, at = F.shiftright(place, 33), F.col(place).bitwiseAND(F.lit((1 << 33) - 1))
    counts = local.groupBy(partition.alias("p")).count().orderBy("p").collect()
    matrix = communication_matrix([r["count"] for r in counts], n_shards, seed)
    ends = [{"_p": r["p"], "_ends": np.cumsum(row).tolist()} for r, row in zip(counts, matrix, strict=True)]
    # One row for each input partition, so its size is bounded by the number of tasks.
    runs = F.broadcast(small_table(spark, ends, "_p: bigint, _ends: array<bigint>"))
    dealt = (local.join(runs, partition == F.col("_p"))
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= at)))
             .withColumn(draw, F.xxhash64(F.lit(seed), F.col(place))).drop("_p", "_ends"))
    out = gapless_ranks(dealt, ["shard"], draw, "slot", sum(r["count"] for r in counts))
    return out.select(*df.columns, "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    text = F.col("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    return shard_uniformly(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
