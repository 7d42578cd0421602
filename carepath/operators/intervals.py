"""Confidence intervals of the model's metrics by a Poisson bootstrap.

Drawing n of n rows with replacement takes each row about Poisson(1) times, and a group of k equal rows
about Poisson(k) times. So rows are first counted by label and score; the samples are then drawn from
these counts, whose number doesn't grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators import metrics
from carepath.operators.scoring import THRESHOLD

SCORE_STEPS = 16_384
METRICS = ("auc_roc", "avg_precision", "f1", "accuracy")


def metrics_of_counts(pos: np.ndarray, neg: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The four metrics (columns) of samples (rows) given as counts by score, highest score first."""
    tp, fp = pos.cumsum(1), neg.cumsum(1)
    all_pos, all_neg = tp[:, -1], fp[:, -1]
    with np.errstate(divide="ignore", invalid="ignore"):
        auc = (neg * (tp - pos / 2)).sum(1) / (all_pos * all_neg)
        precision = (pos * np.nan_to_num(tp / (tp + fp))).sum(1) / all_pos
        hits, alarms = pos[:, high].sum(1), neg[:, high].sum(1)
        f1 = np.nan_to_num(2 * hits / (hits + alarms + all_pos))
        accuracy = (hits + all_neg - alarms) / (all_pos + all_neg)
    return np.column_stack([auc, precision, f1, accuracy])


def metric_intervals(scored: DataFrame, samples: int = 1000, seed: int = 42, y: str = "y", p: str = "p") -> DataFrame:
    """``metric, value, lower, upper``: each metric with its 95% confidence interval.

    ``value`` is exact. For the samples, scores are rounded to steps of 1/16384; what rounding does to the
    metric itself is taken off again. The counts reach the driver: two for each step at most. Samples in
    which a metric isn't defined don't count for it. The same rows and seed always give the same interval.
    """
    value = metrics.performance(scored, y, p).first()
    step = F.floor(F.col(p) * SCORE_STEPS).cast("int").alias("step")
    counts = scored.groupBy(step, (F.col(p) >= THRESHOLD).alias("high")).agg(
        F.sum(F.col(y).cast("long")).alias("pos"), F.sum(1 - F.col(y).cast("long")).alias("neg")).collect()
    counts = sorted(counts, key=lambda r: (-r.step, not r.high))
    rows: list[tuple] = [(m, value[m], None, None) for m in METRICS]
    if counts:
        pos, neg = (np.array([[r[c] for r in counts]], np.float64) for c in ("pos", "neg"))
        high = np.array([r.high for r in counts])
        rng, drawn = np.random.default_rng(seed), []
        for at in range(0, samples, 50):
            size = (min(50, samples - at), len(counts))
            drawn.append(metrics_of_counts(rng.poisson(pos, size).astype(float), rng.poisson(neg, size).astype(float), high))
        shift = np.concatenate(drawn) - metrics_of_counts(pos, neg, high)
        for i, m in enumerate(METRICS):
            known = shift[np.isfinite(shift[:, i]), i]
            if value[m] is not None and len(known):
                low, high_end = np.percentile(known, [2.5, 97.5])
                rows[i] = (m, value[m], float(value[m] + low), float(value[m] + high_end))
    return scored.sparkSession.createDataFrame(rows, "metric string, value double, lower double, upper double")
