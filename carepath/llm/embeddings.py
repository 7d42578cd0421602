"""Near duplicates among embeddings: random-hyperplane hashing, exact cosines, connected components.

The signs of a vector's products with random directions tell on which side of each hyperplane it lies.
Vectors at a small angle agree in most signs, so they share a bucket in at least one of several tables.
Within buckets all cosines are computed exactly, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.llm.common import connected_components, read_table, ship_package

MIN_COSINE = 0.9
# Chance of missing a pair whose cosine is just the least one; closer pairs are missed less often.
MISS_RATE = 0.001
ROWS_PER_BUCKET = 4096
SEED = 42


def plan_tables(n_vectors: int, min_cosine: float = MIN_COSINE, miss_rate: float = MISS_RATE,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[int, int]:
    """``(tables, bits)``: enough bits for buckets of bounded size, enough tables for the miss rate."""
    bits = max(0, math.ceil(math.log2(max(1, n_vectors) / rows_per_bucket)))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return (1 if meet == 1 else math.ceil(math.log(miss_rate) / math.log1p(-meet))), bits


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow for very large components."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """The bucket of each vector in each table: one bit for the side of each hyperplane."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def close_pairs(left: np.ndarray, right: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of all pairs of unit rows with a cosine of ``min_cosine`` or more, a strip at a time."""
    for at in range(0, len(left), 256):
        i, j = np.nonzero(left[at:at + 256] @ right.T >= min_cosine)
        yield i + at, j


def least_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links ``(i, j)``."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[i], least[j])
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
        least = least[least]
        if (least == before).all():
            return least


def pack_vectors(vector: Column, kind: str) -> Column:
    """A vector's components as bytes of numpy type ``kind``; NULL for vectors that can't link."""
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            # Adding 0.0 turns -0.0 into 0.0, so that equal vectors have equal bytes.
            vectors = [np.zeros(0) if v is None else np.asarray(v, kind) + np.zeros(1, kind) for v in batch]
            yield pd.Series([v.tobytes() if np.isfinite(v).all() and v.any() else None for v in vectors])

    pack.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(pack, "binary")(vector)


def find_links(nodes: DataFrame, kind: str, min_cosine: float = MIN_COSINE, miss_rate: float = MISS_RATE) -> DataFrame:
    """``(node, reached, links)`` from each bucket: a node that ``node`` reaches there, and its links.

    ``nodes`` has ``node``, ``packed`` and ``n``, the number of rows with this vector; each link counts
    the rows at its other end. A pair is counted in the first table where it shares a bucket. A bucket
    of many vectors is cut into slices, and each pair of slices is a task of its own.
    """
    tables, bits = plan_tables(nodes.count(), min_cosine, miss_rate)

    def read(packed: pd.Series) -> np.ndarray:
        return unit_rows(np.frombuffer(b"".join(packed), kind).astype(np.float64).reshape(len(packed), -1))

    def hash_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["packed"].map(len)):
                yield rows.assign(width=width, keys=list(bucket_keys(read(rows["packed"]), tables, bits)))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, first_slice, across = int(key[1]), key[3], key[3] != key[4]
        rows = rows.sort_values("own", kind="stable")
        cut = int((rows["own"] == first_slice).sum()) if across else 0
        vectors, keys = read(rows["packed"]), np.stack(rows["keys"])[:, :table]
        n, links = rows["n"].to_numpy(), np.zeros(len(rows))
        every = reached = np.arange(len(rows))
        for i, j in close_pairs(vectors[:cut] if across else vectors, vectors[cut:], min_cosine):
            new = i < j + cut
            i, j = i[new], j[new] + cut
            new = ~(keys[i] == keys[j]).any(1)
            i, j = i[new], j[new]
            links += np.bincount(i, n[j], len(rows)) + np.bincount(j, n[i], len(rows))
            reached = least_reachable(len(rows), np.append(i, every), np.append(j, reached))
        node, linked = rows["node"].to_numpy(), links > 0
        return pd.DataFrame({"node": node[linked], "reached": node[reached[linked]], "links": links[linked].astype(np.int64)})

    hashed = materialize(nodes.select("node", "n", "packed").mapInPandas(
        hash_all, "node binary, n long, packed binary, width int, keys array<long>"), "hashed_vectors")
    place = ["width", "t", "bucket"]
    # Stored before the join: its size then decides how Spark joins, and a hot bucket can be split.
    large = materialize(
        hashed.select("width", F.posexplode("keys").alias("t", "bucket")).groupBy(*place).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 2 * ROWS_PER_BUCKET)
        .select(*place, F.ceil(F.col("rows") / ROWS_PER_BUCKET).cast("int").alias("slices")), "large_buckets")
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    dealt = (hashed.select("*", F.posexplode("keys").alias("t", "bucket")).join(large, place, "left")
             .withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")}))
    return dealt.groupBy(*place, "a", "b").applyInPandas(compare, "node binary, reached binary, links long")


def group_near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       min_cosine: float = MIN_COSINE, miss_rate: float = MISS_RATE) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the cosine of their vectors is at least ``min_cosine``; a link of just that
    cosine is missed with a chance of ``miss_rate``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest key reachable over links, and ``kept`` marks the rows that have
    it. Vectors that are NULL, empty, zero or hold a NULL or non-finite component link with nothing, and
    vectors only link with those of their own length. Rows that repeat a vector are linked; a NULL key
    is greater than all others. Other columns are ignored, and no rows give no rows.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    spark = rows.sparkSession
    ship_package(spark)
    kind = "<f4" if rows.schema[vector].dataType.elementType.typeName() == "float" else "<f8"
    packed = rows.select(F.col(key).alias("key"), pack_vectors(F.col(vector), kind).alias("packed"))
    marked = materialize(packed.withColumn("node", F.unhex(F.sha2("packed", 256))), "vectors")
    nodes = materialize(marked.where("node is not null").groupBy("node").agg(
        F.first("packed").alias("packed"), F.count(F.lit(1)).alias("n"), F.min("key").alias("least")), "distinct_vectors")
    links = materialize(find_links(nodes, kind, min_cosine, miss_rate), "vector_links")
    groups = connected_components(links, "node", "reached")
    named = materialize(
        nodes.select("node", "n", "least").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "vector_groups")
    least = materialize(named.groupBy("component").agg(F.min("least").alias("component_id")), "vector_components")
    found = materialize(named.join(least, "component").select(
        "node", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"), "vector_results")
    alone = F.col("node").isNull()
    joined = marked.select("key", "node").join(found, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
    return joined.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, near-duplicate group and survivor mark of every stored embedding."""
    return group_near_vectors(read_table(spark, data_dir, "embeddings"))
