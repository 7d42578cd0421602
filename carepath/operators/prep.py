"""Feature preparation statistics, learned on one set of rows and applied unchanged.

* Exact medians by distributed histogram refinement: each pass groups the
  values still in play into at most ``n_buckets`` order-preserving buckets,
  and only those bucket summaries reach the driver. No task ever holds a
  whole column, unlike the ``median`` aggregate, which buffers every value of
  a group in one task.
* Centres and population spreads in one aggregate over the filled values.
* Mode and one-hot levels of the categorical input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions.columns import nan_to_null
from carepath.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(f, v): one row per non-NULL value, ``f`` the column's position. NaN counts as missing."""
    pairs = F.array(*[F.struct(F.lit(i).alias("f"), nan_to_null(F.col(c).cast("double")).alias("v"))
                      for i, c in enumerate(cols)])
    return df.select(F.explode(pairs).alias("x")).select("x.*").where(F.col("v").isNotNull())


@dataclass
class _Range:
    f: int
    lo: float
    hi: float
    below: int                     # values of this column smaller than lo
    targets: list[int]             # 0-based ranks still sought inside [lo, hi]
    seed_lo: float | None = None   # first pass only: a band around the targets from a sketch
    seed_hi: float | None = None


def _bucket_of(r: _Range, n_buckets: int):
    v = F.col("v")
    if r.seed_lo is None:
        width = F.lit(r.hi - r.lo)
        return F.least(F.floor((v - F.lit(r.lo)) / width * F.lit(n_buckets)), F.lit(n_buckets - 1)).cast("int")
    # Seeded pass: everything below the band is bucket -1, above it bucket n_buckets.
    span = r.seed_hi - r.seed_lo
    inner = (F.lit(0) if span <= 0 else
             F.least(F.floor((v - F.lit(r.seed_lo)) / F.lit(span) * F.lit(n_buckets)), F.lit(n_buckets - 1)))
    return (F.when(v < F.lit(r.seed_lo), F.lit(-1)).when(v > F.lit(r.seed_hi), F.lit(n_buckets))
            .otherwise(inner)).cast("int")


def exact_quantile_ranks(df: DataFrame, cols: Sequence[str], ranks_of: callable,
                         n_buckets: int = 4096, max_passes: int = 64,
                         sketch_error: float = 1e-3, moments: dict | None = None) -> dict[str, dict[int, float]]:
    """Values at chosen 0-based ranks of each column's non-NULL values, exactly.

    ``ranks_of(n)`` gives the ranks wanted for a column with ``n`` values.
    Returns ``{column: {rank: value}}``; a column without values maps to ``{}``.

    The first pass also takes a quantile sketch, whose band around the wanted
    ranks holds a small share of the values; the next pass counts the values
    below the band and builds a histogram inside it. Each later pass narrows
    to the one bucket holding a wanted rank, until that bucket holds a single
    distinct value. The driver only ever sees bucket summaries. If ``moments``
    is a dict, it receives each column's non-NULL count, mean and population
    variance from the first pass.
    """
    long = _long_values(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accuracy = max(1, int(round(1.0 / sketch_error)))
        band = [max(0.0, 0.5 - 2 * sketch_error), min(1.0, 0.5 + 2 * sketch_error)]
        stats = {r["f"]: r for r in long.groupBy("f").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
            F.percentile_approx("v", band, accuracy).alias("band"),
            F.avg("v").alias("mean"), F.var_pop("v").alias("var")).collect()}
        if moments is not None:
            for i, c in enumerate(cols):
                r = stats.get(i)
                moments[c] = (0, None, None) if r is None else (
                    # Sums of a repeated value are inexact; its mean and variance are not.
                    (int(r["n"]), float(r["lo"]), 0.0) if r["lo"] == r["hi"] else (int(r["n"]), r["mean"], r["var"]))
        found: dict[int, dict[int, float]] = {i: {} for i in range(len(cols))}
        active: list[_Range] = []
        for i in range(len(cols)):
            if i not in stats:
                continue
            s = stats[i]
            ranks = sorted(set(ranks_of(int(s["n"]))))
            if s["lo"] == s["hi"]:
                found[i].update({k: float(s["lo"]) for k in ranks})
                continue
            seeded = all(0.4 <= k / max(1, int(s["n"]) - 1) <= 0.6 for k in ranks)
            b_lo, b_hi = (float(s["band"][0]), float(s["band"][1])) if seeded else (None, None)
            active.append(_Range(i, float(s["lo"]), float(s["hi"]), 0, ranks, b_lo, b_hi))
        passes = 0
        while active:
            passes += 1
            if passes > max_passes:
                raise RuntimeError("exact quantile search did not converge")
            which = None
            bucket = None
            for sid, r in enumerate(active):
                inside = (F.col("f") == r.f) & (F.col("v") >= F.lit(r.lo)) & (F.col("v") <= F.lit(r.hi))
                b = _bucket_of(r, n_buckets)
                which = F.when(inside, F.lit(sid)) if which is None else which.when(inside, F.lit(sid))
                bucket = F.when(inside, b) if bucket is None else bucket.when(inside, b)
            hist = (long.select(which.alias("s"), bucket.alias("b"), "v").where(F.col("s").isNotNull())
                    .groupBy("s", "b").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                                           F.max("v").alias("hi"))
                    .collect())
            by_state: dict[int, list] = {}
            for row in hist:
                by_state.setdefault(row["s"], []).append(row)
            nxt: list[_Range] = []
            for sid, r in enumerate(active):
                buckets = sorted(by_state.get(sid, []), key=lambda x: x["b"])
                narrowed: dict[int, _Range] = {}
                before = r.below
                for bk in buckets:
                    for k in r.targets:
                        if before <= k < before + bk["n"]:
                            if bk["lo"] == bk["hi"]:
                                found[r.f][k] = float(bk["lo"])
                            else:
                                rng = narrowed.setdefault(bk["b"], _Range(r.f, float(bk["lo"]), float(bk["hi"]), before, []))
                                rng.targets.append(k)
                    before += bk["n"]
                nxt.extend(narrowed.values())
            active = nxt
        return {c: found[i] for i, c in enumerate(cols)}
    finally:
        long.unpersist()


def exact_medians(df: DataFrame, cols: Sequence[str], n_buckets: int = 4096) -> dict[str, float | None]:
    """Median of each column's non-NULL values; the middle pair averaged for an even count."""
    picked = exact_quantile_ranks(df, cols, lambda n: [(n - 1) // 2, n // 2], n_buckets)
    out: dict[str, float | None] = {}
    for c, vals in picked.items():
        if not vals:
            out[c] = None
        else:
            ks = sorted(vals)
            out[c] = (vals[ks[0]] + vals[ks[-1]]) / 2.0
    return out


def medians_and_scales(df: DataFrame, cols: Sequence[str], n_buckets: int = 4096
                       ) -> tuple[dict[str, float | None], dict[str, tuple[float, float]]]:
    """Medians, and the centre and population spread of each column after filling NULLs with them.

    The moments come from the median search's first pass: with ``k`` non-NULL
    values of mean ``a`` and population variance ``v`` among ``n`` rows, filling
    ``n − k`` NULLs with ``m`` gives mean ``c = (k·a + (n − k)·m) / n`` and variance
    ``(k·v + k·(a − c)² + (n − k)·(m − c)²) / n``. One aggregate fewer than
    filling and re-scanning.
    """
    n_rows = df.count()
    moments: dict = {}
    picked = exact_quantile_ranks(df, cols, lambda n: [(n - 1) // 2, n // 2], n_buckets, moments=moments)
    medians: dict[str, float | None] = {}
    scales: dict[str, tuple[float, float]] = {}
    for c in cols:
        vals = picked[c]
        if not vals:
            medians[c] = None
            continue
        ks = sorted(vals)
        m = (vals[ks[0]] + vals[ks[-1]]) / 2.0
        medians[c] = m
        k, a, v = moments[c]
        if v == 0 and a == m:
            scales[c] = (m, 1.0)
            continue
        nulls = n_rows - k
        center = (k * a + nulls * m) / n_rows
        var = (k * v + k * (a - center) ** 2 + nulls * (m - center) ** 2) / n_rows
        spread = var ** 0.5
        scales[c] = (center, 1.0 if spread == 0 else spread)
    return medians, scales


def level_counts(df: DataFrame, col: str) -> list[tuple[str | None, int]]:
    """Rows per value of a categorical column, NULL included; categorical levels are few, so read on the driver."""
    return [(r[col], int(r["count"])) for r in df.groupBy(col).count().collect()]


def mode_and_levels(counts: list[tuple[str | None, int]]) -> tuple[str | None, list[str]]:
    """Commonest non-NULL level (ties to the smallest by code point) and the sorted filled levels."""
    present = [(v, n) for v, n in counts if v is not None]
    if not present:
        return None, []
    fill = min(present, key=lambda x: (-x[1], x[0].encode("utf-8")))[0]
    return fill, sorted({v for v, _ in present}, key=lambda x: x.encode("utf-8"))


def approx_medians(df: DataFrame, cols: Sequence[str], rel_error: float = 0.001) -> DataFrame:
    """``(feature, fill_value)`` by ``percentile_approx``: one pass, rank error within ``rel_error``·n."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    agg = df.agg(*[F.percentile_approx(nan_to_null(F.col(c).cast("double")), 0.5, accuracy).alias(c) for c in cols])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("fill_value")) for c in cols
    ])).alias("x")).select("x.*")


def medians_frame(spark: SparkSession, medians: dict[str, float | None]) -> DataFrame:
    return spark.createDataFrame(list(medians.items()), "feature string, fill_value double")


def scale_stats(df: DataFrame, fills: dict[str, float | None]) -> dict[str, tuple[float, float]]:
    """Centre and population spread of each filled column (spread 1 when 0); all-NULL columns left out."""
    cols = [c for c, v in fills.items() if v is not None]
    if not cols:
        return {}
    filled = {c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(fills[c])) for c in cols}
    row = df.agg(*[F.avg(filled[c]).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(filled[c]).alias(f"s_{c}") for c in cols]).collect()[0]
    out = {}
    for c in cols:
        spread = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if spread is None or spread == 0 else spread)
    return out


def scale_frame(spark: SparkSession, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame([(c, m, s) for c, (m, s) in stats.items()], "feature string, center double, spread double")


def mode_level(df: DataFrame, col: str) -> DataFrame:
    """One row: ``feature`` and ``fill_level``, the commonest non-NULL value; ties to the smallest."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).count()
    return counts.agg(F.min_by(F.col(col), F.struct((-F.col("count")).alias("c"), F.col(col).alias("v")))
                      .alias("fill_level")).select(F.lit(col).alias("feature"), "fill_level")


def levels_of(df: DataFrame, col: str, fill_level: str | None) -> list[str]:
    """Distinct filled levels, by code point. Categorical levels are few by nature; they are read on the driver."""
    filled = F.coalesce(F.col(col), F.lit(fill_level).cast("string"))
    return [r["lvl"] for r in df.select(filled.alias("lvl")).where(F.col("lvl").isNotNull())
            .distinct().orderBy("lvl").collect()]


def one_hot(df: DataFrame, col: str, fill_level: str | None, levels: Sequence[str], key: str = "enc_id") -> DataFrame:
    filled = F.coalesce(F.col(col), F.lit(fill_level).cast("string"))
    return df.select(
        key,
        filled.alias(f"{col}_level"),
        F.array(*[F.when(filled == F.lit(lv), 1).otherwise(0) for lv in levels]).cast("array<int>").alias("onehot"),
    )


def class_weights(df: DataFrame, label: str = "y") -> DataFrame:
    """Balanced weights ``n / (k · n_c)`` per label present: ``label, rows, weight``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The window spans one row per label present, so it stays tiny whatever the data size.
    everything = Window.partitionBy()
    n = F.sum("rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.select(
        F.col(label).cast("int").alias("label"),
        F.col("rows").cast("long").alias("rows"),
        (n / (k * F.col("rows"))).cast("double").alias("weight"),
    )


# Mart columns that are identifiers or timestamps, never features.
NON_FEATURES = ("enc_id", "patient_id", "admit_ts", "discharge_ts")


def feature_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Every column except identifiers, timestamps and the label, in table order."""
    return [c for c in df.columns if c not in NON_FEATURES and c != label and not c.startswith("_")]


def feature_roles(df: DataFrame, label: str = LABEL) -> tuple[list[str], list[str]]:
    """(categorical, numeric) feature columns: text columns are categorical, the rest numeric."""
    types = dict(df.dtypes)
    feats = feature_columns(df, label)
    return [c for c in feats if types[c] == "string"], [c for c in feats if types[c] != "string"]


def feature_table(labeled: DataFrame, label: str = LABEL) -> DataFrame:
    """The features unchanged, then the label as 0/1; ids and timestamps dropped (absent ones ignored)."""
    return labeled.select(*feature_columns(labeled, label), F.col(label).cast("int").alias(label))


MANIFEST_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("categoricals", T.ArrayType(T.StringType())),
    T.StructField("numericals", T.ArrayType(T.StringType())),
    T.StructField("rows", T.StructType([T.StructField(s, T.LongType()) for s in ("train", "val", "test")])),
])


def manifest_frame(spark: SparkSession, sizes: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(LABEL, list(CATEGORICAL_FEATURES), list(NUMERIC_FEATURES),
          (sizes.get("train", 0), sizes.get("val", 0), sizes.get("test", 0)))], MANIFEST_SCHEMA)
