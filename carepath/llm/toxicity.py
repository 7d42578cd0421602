"""Toxicity: a character n-gram linear classifier on naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.common import read_table, ship_package

GRAM_LENGTHS = (3, 4, 5)
HASH_BITS = 20
FIT_ROWS_PER_CLASS = 3_000
MIN_ROWS = 3
MIN_RATIO = 0.7
STEPS = 300
PENALTY = 1e-5
FOLDS = 5
THRESHOLD_FOLDS = 8


def gram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` of every character n-gram of whole texts in lower case, repeats included."""
    gap = max(GRAM_LENGTHS)
    padded = [f" {t.lower()}{' ' * gap}" for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.uint32), [len(p) for p in padded])
    rows, features = [], []
    value = chars
    for n in range(2, gap + 1):
        value = value[:-1] * np.uint32(0x01000193) + chars[n - 1:]
        if n in GRAM_LENGTHS:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            features.append(mixed >> np.uint32(32 - HASH_BITS))
            # A gram belongs to the text that it ends in: only padding lies between two texts.
            rows.append(row[n - 1:])
    return np.concatenate(rows), np.concatenate(features)


def present_features(texts: list[str], weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, feature)`` pairs, of features with a weight if weights are given."""
    row, feature = gram_features(texts)
    if weights is not None:
        used = weights[feature] != 0
        row, feature = row[used], feature[used]
    pairs = np.sort(row.astype(np.uint64) << np.uint64(HASH_BITS) | feature)
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]]
    return (pairs >> np.uint64(HASH_BITS)).astype(np.int64), (pairs & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)


def best_threshold(margins: np.ndarray, labels: np.ndarray, positive_share: float) -> float:
    """The margin that separates the classes best by F1, halfway to the next row.

    Rows are weighed so that the classes have the shares that they have among all labelled rows.
    """
    order = np.argsort(-margins)
    margins, hit = margins[order], labels[order] == 1
    found = np.cumsum(hit) * positive_share / hit.sum()
    alarms = np.cumsum(~hit) * (1 - positive_share) / (~hit).sum()
    f1 = 2 * found / (found + alarms + positive_share)
    f1[:-1][margins[1:] == margins[:-1]] = 0
    best = int(f1.argmax())
    return float(margins[best] + margins[min(best + 1, len(margins) - 1)]) / 2


def fit_model(features: list[np.ndarray], labels: np.ndarray, positive_share: float) -> tuple[np.ndarray, float]:
    """Weights and a bias that puts the best threshold at a score of 0.5.

    The threshold is found by cross-validation: every row is scored by a fit that hasn't seen it, nor any
    copy of its text. ``positive_share`` is the share of label 1 among all labelled rows. With too few
    rows for that, the bias follows from that share alone.
    """
    weights, bias = fit_weights(features, labels)
    fold = np.array([crc32(own.tobytes()) % THRESHOLD_FOLDS for own in features])
    margins = np.zeros(len(labels))
    for k in range(THRESHOLD_FOLDS):
        seen, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        if len(set(labels[seen])) < 2:
            return weights, bias + np.log(positive_share / (1 - positive_share)) - np.log((labels == 1).sum() / (labels != 1).sum())
        other, other_bias = fit_weights([features[i] for i in seen], labels[seen])
        margins[own] = [other[features[i]].sum() + other_bias for i in own]
    return weights, bias - best_threshold(margins, labels, positive_share)


def fit_weights(features: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each hashed n-gram and the bias, for classes in the proportions of the given rows.

    Each present n-gram counts as its log-count ratio between the classes, and a logistic regression
    with a quadratic penalty weighs those values. N-grams of few rows or with a ratio near zero are
    left out.
    """
    size = 1 << HASH_BITS
    toxic, clean = np.zeros(size, np.int32), np.zeros(size, np.int32)
    for own, label in zip(features, labels, strict=True):
        (toxic if label == 1 else clean)[own] += 1
    n1, n0 = (labels == 1).sum(), (labels == 0).sum()
    ratio = np.log((toxic + 1) / (n1 + 2)) - np.log((clean + 1) / (n0 + 2))
    ratio[(toxic + clean < MIN_ROWS) | (np.abs(ratio) < MIN_RATIO)] = 0
    names = np.flatnonzero(ratio)
    place = np.zeros(size, np.int64)
    place[names] = np.arange(len(names))
    # Most n-grams are left out here, row by row, so that only small arrays cover all rows.
    features = [own[ratio[own] != 0] for own in features]
    row = np.repeat(np.arange(len(features)), [len(own) for own in features])
    feature = np.concatenate(features)
    value, feature = ratio[feature], place[feature]
    # Scaled so that a row's squared length is about 1 on average; keeps the step size independent of the data.
    scale = 1 / np.sqrt(max(1.0, np.square(value).sum() / max(1, len(labels))))
    value = value * scale
    w, bias, last, last_bias = np.zeros(len(names)), 0.0, np.zeros(len(names)), 0.0
    for step in range(1, STEPS + 1):
        momentum = (step - 1) / (step + 2)
        ahead, ahead_bias = w + momentum * (w - last), bias + momentum * (bias - last_bias)
        margin = np.bincount(row, value * ahead[feature], len(labels)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        gradient = np.bincount(feature, value * error[row], len(names)) / len(labels) + PENALTY * ahead
        last, last_bias = w, bias
        w, bias = ahead - 2 * gradient, ahead_bias - 2 * error.mean()
    weights = np.zeros(size, np.float32)
    weights[names] = w * ratio[names] * scale
    return weights, float(bias)


def _chosen(place: Callable[[int], Column], label: str, shares: dict[int, float]) -> Column:
    """Whether a row's place, a number from 0 to 1 for each label that it may have, lies in its class's share."""
    own = F.col(label).cast("int")
    return F.when(own == 0, place(0) < shares[0]).when(own == 1, place(1) < shares[1])


def _place(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_000)) / 1_000_000


def class_counts(labels: DataFrame, label: str = "toxic") -> dict[int, int]:
    """Number of rows of label 0 and 1; both must occur."""
    counts = {r["label"]: r["count"] for r in labels.groupBy(F.col(label).cast("int").alias("label")).count().collect()}
    if not counts.get(0) or not counts.get(1):
        raise ValueError("labelled rows of both classes are needed")
    return counts


def labelled_texts(docs: DataFrame, labels: DataFrame, counts: dict[int, int], key: str = "doc_id", text: str = "text",
                   label: str = "toxic", rows_per_class: int = FIT_ROWS_PER_CLASS) -> DataFrame:
    """``key``, ``text`` and ``label`` of about ``rows_per_class`` rows of each class of ``docs`` joined to ``labels``.

    Rows are chosen by a hash of the whole row, before texts are moved: the join to all labels carries
    keys and hashes only, and the chosen keys, which are few, are sent to the texts.
    """
    docs, labels = docs.select(key, text), labels.select(key, label)
    shares = {c: min(1.0, rows_per_class / counts[c]) for c in (0, 1)}
    # The label isn't known before the join, so a row is hashed with either one.
    as_labelled = {c: _place(key, text, F.lit(c).cast(labels.schema[label].dataType)) for c in (0, 1)}
    places = docs.select(key, *[p.alias(f"_place_{c}") for c, p in as_labelled.items()])
    keys = F.broadcast(places.join(labels, key).where(_chosen(lambda c: F.col(f"_place_{c}"), label, shares)).select(key).distinct())
    few = docs.join(keys, key, "left_semi").join(labels.join(keys, key, "left_semi"), key)
    return few.where(_chosen(as_labelled.__getitem__, label, shares)).select(key, text, label)


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic",
                 rows_per_class: int = FIT_ROWS_PER_CLASS) -> tuple[np.ndarray, float]:
    """Fit on about ``rows_per_class`` labelled rows of each class, chosen by a hash of the whole row.

    Rows with a NULL label are left out; a NULL text is an empty one. Both labels must occur. Where texts
    and labels are apart, :func:`labelled_texts` joins the chosen rows only.
    """
    counts = class_counts(labelled, label)
    shares = {c: min(1.0, rows_per_class / counts[c]) for c in (0, 1)}
    # A threshold on the hash picks about the wanted number without sorting texts.
    return fit_chosen(labelled.where(_chosen(lambda _: _place(*labelled.columns), label, shares)), counts, text, label)


def fit_chosen(chosen: DataFrame, counts: dict[int, int], text: str = "text", label: str = "toxic") -> tuple[np.ndarray, float]:
    """Fit on all given rows; ``counts`` are those of the classes among all labelled rows.

    Features are taken on the executors; the Spark driver holds those of the chosen rows only.
    """
    ship_package(chosen.sparkSession)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            row, feature = present_features(b["content"].tolist())
            cuts = np.searchsorted(row, np.arange(1, len(b)))
            yield pd.DataFrame({"label": b["label"], "features": [
                f.astype("<u4").tobytes() for f in np.split(feature, cuts)]})

    rows = chosen.select(F.coalesce(F.col(text), F.lit("")).alias("content"), F.col(label).cast("int").alias("label"))
    got = rows.mapInPandas(extract, "label int, features binary").toArrow()
    features = [np.frombuffer(f.as_buffer(), "<u4") for f in got["features"]]
    return fit_model(features, got["label"].to_numpy(), counts[1] / (counts[0] + counts[1]))


def score_toxicity(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability of label 1 for each whole text; NULL and empty texts get the score of no n-grams."""
    weights, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            total = np.zeros(len(texts))
            # A few megabytes of text at a time bound the memory of long texts.
            ends = np.cumsum([len(t) for t in texts]) // 2_000_000
            for part in np.unique(ends):
                at = np.flatnonzero(ends == part)
                row, feature = present_features([texts[i] for i in at], weights)
                total[at] = np.bincount(row, weights[feature], len(at))
            yield pd.Series(1 / (1 + np.exp(-np.clip(total + bias, -30, 30))))

    return score(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    counts = class_counts(docs.select("doc_id").join(labels, "doc_id"))
    model = fit_chosen(labelled_texts(docs, labels, counts), counts)
    return (docs.select("doc_id", held_out.alias("held_out"), score_toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
