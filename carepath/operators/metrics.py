"""Classification metrics computed as distributed aggregates.

Threshold metrics come from one aggregation of four conditional counts.
ROC AUC and average precision need running totals in descending score order;
rows are first grouped by distinct score (partial aggregation), then the
running totals use order-preserving buckets instead of one global window.
Both formulas treat tied scores exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.functions.columns import safe_ratio
from carepath.functions.ranking import buckets_for, quantile_bucket, running_sums
from carepath.operators.scoring import THRESHOLD


def confusion_counts(df: DataFrame, y: str = "y", pred: str = "pred", group: Sequence[str] = ()) -> DataFrame:
    """``tn, fp, fn, tp`` (and ``n``) per group, in one aggregation."""
    yc, pc = F.col(y), F.col(pred)
    return df.groupBy(*group).agg(
        F.count_if((yc == 0) & (pc == 0)).alias("tn"),
        F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"),
        F.count_if((yc == 1) & (pc == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"),
    )


def f1_from_counts() -> Column:
    """Positive-class F1, 0 when undefined."""
    return safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"), 0.0)


def accuracy_from_counts() -> Column:
    """Share of correct predictions; NULL for no rows."""
    return safe_ratio(F.col("tp") + F.col("tn"), F.col("n"), None)


def matrix_from_counts() -> Column:
    return F.array(F.array(F.col("tn").cast("long"), F.col("fp").cast("long")),
                   F.array(F.col("fn").cast("long"), F.col("tp").cast("long")))


def rank_metrics(df: DataFrame, y: str = "y", score: str = "p", group: Sequence[str] = (),
                 n_buckets: int | None = None) -> DataFrame:
    """``auc_roc`` and ``avg_precision`` per group, exact, ties included.

    With ``pos``/``neg`` the positives and negatives at one distinct score and
    ``tp``/``fp`` their running sums from the highest score down:
    AUC = Σ neg·(tp − pos/2) / (P·N) and AP = Σ pos·tp/(tp + fp) / P.
    AUC is NULL when a class is absent; AP is NULL without positives.
    """
    # Written once: the bucket boundaries and the running sums both read it.
    by_score = materialize(df.groupBy(*group, score).agg(
        F.sum(F.col(y).cast("long")).alias("pos"),
        F.sum((1 - F.col(y)).cast("long")).alias("neg"),
    ), "scores")
    if n_buckets is None:
        n_buckets = buckets_for(by_score.count())
    bucketed = quantile_bucket(by_score, score, "_b", n_buckets)
    cum = running_sums(bucketed, [F.col(score).desc()], "_b", ["pos", "neg"], group, descending_buckets=True)
    out = cum.groupBy(*group).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("pos") * F.try_divide(F.col("pos_cum").cast("double"),
                                          (F.col("pos_cum") + F.col("neg_cum")).cast("double"))).alias("_ap_num"),
    )
    return out.select(
        *group,
        F.try_divide(F.col("_auc_num"), F.col("P").cast("double") * F.col("N").cast("double")).alias("auc_roc"),
        F.try_divide(F.col("_ap_num"), F.col("P").cast("double")).alias("avg_precision"),
    )


def with_prediction(scored: DataFrame, y: str = "y", p: str = "p", threshold: float = THRESHOLD) -> DataFrame:
    return scored.withColumn("pred", (F.col(p) >= F.lit(threshold)).cast("int"))


def performance(scored: DataFrame, y: str = "y", p: str = "p", group: Sequence[str] = (),
                threshold: float = THRESHOLD) -> DataFrame:
    """Per group: ``auc_roc, avg_precision, f1, accuracy, confusion_matrix``."""
    rows = with_prediction(scored, y, p, threshold)
    counts = confusion_counts(rows, y, "pred", group).select(
        *group, f1_from_counts().alias("f1"), accuracy_from_counts().alias("accuracy"),
        matrix_from_counts().alias("confusion_matrix"))
    ranks = rank_metrics(rows, y, p, group)
    if group:
        joined = ranks.join(counts, list(group), "full")
        return joined.select(*group, "auc_roc", "avg_precision", "f1", "accuracy", "confusion_matrix")
    # Two one-row results: stack them and keep each column's non-NULL value.
    cols = ["auc_roc", "avg_precision", "f1", "accuracy", "confusion_matrix"]
    stacked = ranks.unionByName(counts, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def classification_report(scored: DataFrame, y: str = "y", p: str = "p", threshold: float = THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    c = confusion_counts(with_prediction(scored, y, p, threshold), y, "pred")
    tn, fp, fn, tp, n = (F.col(x) for x in ("tn", "fp", "fn", "tp", "n"))

    def cls(name: str, correct: Column, predicted: Column, actual: Column) -> Column:
        prec = safe_ratio(correct, predicted, 0.0)
        rec = safe_ratio(correct, actual, 0.0)
        f1 = safe_ratio(2 * correct, predicted + actual, 0.0)
        return F.struct(F.lit(name).alias("class"), prec.alias("precision"), rec.alias("recall"),
                        f1.alias("f1"), actual.cast("long").alias("support"))

    per = c.select(
        cls("0", tn, tn + fn, tn + fp).alias("c0"),
        cls("1", tp, tp + fp, fn + tp).alias("c1"),
        safe_ratio(tp + tn, n, None).alias("acc"),
        n.alias("n"),
    )
    w0 = safe_ratio(F.col("c0.support"), F.col("n"), 0.0)
    w1 = safe_ratio(F.col("c1.support"), F.col("n"), 0.0)

    def avg_row(name: str, a: Column, b: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            (a * F.col("c0.precision") + b * F.col("c1.precision")).alias("precision"),
            (a * F.col("c0.recall") + b * F.col("c1.recall")).alias("recall"),
            (a * F.col("c0.f1") + b * F.col("c1.f1")).alias("f1"),
            F.col("n").cast("long").alias("support"),
        )

    rows = per.select(F.explode(F.array(
        F.col("c0"), F.col("c1"),
        F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                 F.col("n").cast("long").alias("support")),
        avg_row("macro avg", F.lit(0.5), F.lit(0.5)),
        avg_row("weighted avg", w0, w1),
    )).alias("r")).select("r.*")
    return rows


def calibration_by_bin(scored: DataFrame, y: str = "y", p: str = "p", n_bins: int = 10) -> DataFrame:
    """Reliability table: per equal-width probability bin, rows, mean predicted and observed rate.

    One hash aggregate over at most ``n_bins`` groups; a probability of exactly 1 falls in the last bin.
    """
    b = F.least(F.floor(F.col(p) * n_bins), F.lit(n_bins - 1)).cast("int")
    return scored.where(F.col(p).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(p).alias("mean_predicted"),
        F.avg(F.col(y).cast("double")).alias("observed_rate"),
    ).select(
        "bin",
        (F.col("bin") / F.lit(float(n_bins))).alias("bin_low"),
        ((F.col("bin") + 1) / F.lit(float(n_bins))).alias("bin_high"),
        "rows", "mean_predicted", "observed_rate",
    )


PSI_EPSILON = 1e-4


def score_shift(scored: DataFrame, period: str, p: str = "p", n_bins: int = 10) -> DataFrame:
    """Population stability index of the score distribution per period, against the first period.

    Scores fall into ``n_bins`` equal-width bins; with ``s`` and ``b`` a bin's share in the period
    and in the first period, PSI = Σ (s − b) · ln((s + ε) / (b + ε)), ε = 1e-4 so empty bins stay
    finite. One aggregate gives each period its bin counts; a window over the period rows (one
    per period) carries the first period's shares.
    """
    b = F.least(F.floor(F.col(p) * n_bins), F.lit(n_bins - 1))
    rows = scored.where(F.col(p).isNotNull() & F.col(period).isNotNull())
    counts = rows.groupBy(period).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(b == i).alias(f"_c{i}") for i in range(n_bins)])
    first = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    psi = F.lit(0.0)
    for i in range(n_bins):
        share = F.col(f"_c{i}") / F.col("rows")
        base = F.first(F.col(f"_c{i}")).over(first) / F.first(F.col("rows")).over(first)
        psi = psi + (share - base) * F.log((share + F.lit(PSI_EPSILON)) / (base + F.lit(PSI_EPSILON)))
    return counts.select(period, "rows", psi.alias("psi"))
