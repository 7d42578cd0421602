"""Global ranks and running sums without a single-partition window.

A window with no partition, or partitioned by a low-cardinality column such
as a binary label, runs in one or two tasks. Instead, rows are put into
order-preserving buckets; each bucket's total is computed in parallel, the
running offset of every bucket is derived from a table with one row per bucket
(bounded by the bucket count, so it is safe to broadcast), and the window
then runs within buckets, many tasks at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.config import materialize

DEFAULT_BUCKETS = 1024
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 1 << 16


def buckets_for(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET, lo: int = 16, hi: int = MAX_BUCKETS) -> int:
    """Bucket count keeping about ``rows_per_bucket`` rows per window task, within [lo, hi].

    The upper bound keeps the broadcast offset table small (one row per bucket).
    """
    return max(lo, min(hi, -(-n_rows // rows_per_bucket)))


def quantile_bucket(df: DataFrame, order_col: str, out_col: str = "_bucket",
                    n_buckets: int = DEFAULT_BUCKETS, rel_error: float | None = None) -> DataFrame:
    """Add ``out_col``: an integer bucket, non-decreasing in ``order_col``.

    Boundaries are approximate quantiles, so buckets hold similar row counts
    whatever the value distribution; only the ``n_buckets`` boundaries reach
    the driver. NULLs of ``order_col`` get bucket NULL. Unless ``rel_error`` is
    given, boundaries are exact to a quarter of a bucket.
    """
    rel_error = rel_error or 0.25 / n_buckets
    probs = [i / n_buckets for i in range(1, n_buckets)]
    as_double = df.withColumn("_order_d", F.col(order_col).cast("double"))
    bounds = as_double.approxQuantile("_order_d", probs, rel_error) if n_buckets > 1 else []
    splits = [float("-inf")] + sorted({b for b in bounds if b is not None}) + [float("inf")]
    if len(splits) < 3:
        # No inner boundary (one bucket asked for, or no rows): everything is bucket 0.
        return as_double.withColumn(out_col, F.when(F.col("_order_d").isNotNull(), F.lit(0))).drop("_order_d")
    bucketizer = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket_d", handleInvalid="keep")
    out = bucketizer.transform(as_double)
    return out.withColumn(out_col, F.when(F.col("_order_d").isNotNull(), F.col("_bucket_d").cast("int"))) \
              .drop("_order_d", "_bucket_d")


def running_sums(df: DataFrame, order: Sequence[Column], bucket_col: str, value_cols: Sequence[str],
                 partition_cols: Sequence[str] = (), descending_buckets: bool = False,
                 suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``value_cols`` in the given row order, per partition.

    ``bucket_col`` must be consistent with ``order``: every row of an earlier
    bucket comes before every row of a later one (later buckets first when
    ``descending_buckets``). ``order`` should make rows unique within a
    partition, or tied rows get arbitrary but distinct running sums.
    """
    parts = list(partition_cols)
    bucket_order = F.col(bucket_col).desc() if descending_buckets else F.col(bucket_col).asc()
    totals = df.groupBy(*parts, bucket_col).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*parts).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, bucket_col,
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    # One row per (partition, bucket): bounded by the bucket count times the partition groups.
    joined = df.join(F.broadcast(offsets), [*parts, bucket_col], "inner")
    within = Window.partitionBy(*parts, bucket_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    for v in value_cols:
        out = out.withColumn(f"{v}{suffix}", F.sum(v).over(within) + F.col(f"_off_{v}"))
    return out.drop(*[f"_off_{v}" for v in value_cols])


def dense_ids(df: DataFrame, key: str, out_col: str = "new_id", n_buckets: int | None = None,
              start_after: int = 0) -> DataFrame:
    """One row per distinct non-NULL ``key`` with its dense rank in ascending order.

    Numbering starts at ``start_after + 1``: 0 after a full refresh, or the largest id already
    stored when new rows are appended.
    """
    # Written once: the bucket boundaries and the ranking both read it.
    distinct = materialize(df.select(key).where(F.col(key).isNotNull()).distinct(), "distinct_keys")
    if n_buckets is None:
        n_buckets = buckets_for(distinct.count())
    bucketed = quantile_bucket(distinct, key, "_bucket", n_buckets)
    ranked = running_sums(bucketed.withColumn("_one", F.lit(1).cast("long")), [F.col(key).asc()],
                          "_bucket", ["_one"])
    return ranked.select(key, (F.col("_one_cum") + F.lit(start_after)).cast("long").alias(out_col))
