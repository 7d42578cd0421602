"""The linear readmission model as column expressions, and its persisted form.

A model is an intercept plus weighted slots: numeric slots are filled,
centred and scaled inputs; level slots are 1 when a categorical input (or its
fill level when NULL) equals the slot's level. Scoring is a projection with no
shuffle and no Python in the row path, so it runs unchanged on batches and
streams. :class:`LinearRiskModel` is a ``pyspark.ml`` model holding the
preprocessing statistics and the weights together, saved and loaded as one
artifact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.columns import percent_text
from carepath.schemas import NUMERIC_FEATURES

THRESHOLD = 0.5


@dataclass(frozen=True)
class NumericSlot:
    name: str
    source_column: str
    fill_value: float | None
    center: float
    spread: float
    weight: float = 0.0


@dataclass(frozen=True)
class LevelSlot:
    name: str
    source_column: str
    level: str
    fill_level: str | None
    weight: float = 0.0


@dataclass(frozen=True)
class LinearSpec:
    """Preprocessing and weights of a linear model, in slot order: numerics, then levels."""

    intercept: float
    numeric: tuple[NumericSlot, ...]
    levels: tuple[LevelSlot, ...] = field(default_factory=tuple)

    @property
    def slot_names(self) -> list[str]:
        return [s.name for s in self.numeric] + [s.name for s in self.levels]

    @property
    def weights(self) -> list[float]:
        return [s.weight for s in self.numeric] + [s.weight for s in self.levels]


def spec_from_params(params: DataFrame) -> LinearSpec:
    """Read a ``model_params`` table: intercept, numeric terms in feature order, ``sex__`` terms by level.

    The table is a fitted model's description (one row per term), so it is
    read on the driver once per job. A term that is neither the intercept, a
    known numeric feature nor a level term is an error.
    """
    rows = params.collect()
    intercept = None
    numeric: dict[str, NumericSlot] = {}
    levels: list[LevelSlot] = []
    for r in rows:
        term = r["term"]
        if term == "intercept":
            intercept = float(r["weight"])
        elif r["level"] is not None and r["source_column"] is not None:
            if term != f"{r['source_column']}__{r['level']}":
                raise ValueError(f"level term {term!r} does not match {r['source_column']}__{r['level']}")
            levels.append(LevelSlot(term, r["source_column"], r["level"], r["fill_level"], float(r["weight"])))
        elif term in NUMERIC_FEATURES and r["source_column"] == term:
            numeric[term] = NumericSlot(term, term, r["fill_value"], float(r["center"]),
                                        float(r["spread"]), float(r["weight"]))
        else:
            raise ValueError(f"model term {term!r} fits neither the numeric nor the level terms")
    if intercept is None:
        raise ValueError("model has no intercept term")
    ordered = tuple(numeric[f] for f in NUMERIC_FEATURES if f in numeric)
    return LinearSpec(intercept, ordered, tuple(sorted(levels, key=lambda s: (s.source_column, s.level))))


def slot_columns(spec: LinearSpec) -> list[Column]:
    """One column per slot, in slot order."""
    cols = []
    for s in spec.numeric:
        filled = F.coalesce(F.col(s.source_column).cast("double"), F.lit(s.fill_value).cast("double"))
        cols.append(F.try_divide(filled - F.lit(s.center), F.lit(s.spread)).alias(s.name))
    for s in spec.levels:
        filled = F.coalesce(F.col(s.source_column), F.lit(s.fill_level).cast("string"))
        cols.append(F.when(filled == F.lit(s.level), F.lit(1.0)).otherwise(F.lit(0.0)).alias(s.name))
    return cols


def logit_column(spec: LinearSpec) -> Column:
    total = F.lit(spec.intercept)
    for c, w in zip(slot_columns(spec), spec.weights):
        total = total + F.lit(w) * c
    return total


def probability_column(spec: LinearSpec) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit_column(spec)))


def label_column(p: Column, threshold: float = THRESHOLD) -> Column:
    """1 when the probability is at least the threshold (0.5 gives 1)."""
    return (p >= F.lit(threshold)).cast("int")


def features_array(spec: LinearSpec) -> Column:
    return F.array(*slot_columns(spec))


def score(df: DataFrame, spec: LinearSpec, keep: list[str] | tuple[str, ...] = ("enc_id",)) -> DataFrame:
    """``keep`` columns plus ``probability`` and 0/1 ``label``."""
    p = probability_column(spec)
    return df.select(*keep, p.alias("probability")).withColumn("label", label_column(F.col("probability")))


def explain(df: DataFrame, spec: LinearSpec, key: str = "enc_id") -> DataFrame:
    """What each input column adds to a row's log-odds: ``key, feature, contribution, rank``.

    A column's contribution is the sum of weight times slot over its slots, so a missing value counts
    through its fill. Rank 1 has the largest absolute contribution, compared to nine decimals; ties go by
    name. With the intercept, a row's contributions add up to its log-odds. Each row is ranked inside an
    array, without a shuffle.
    """
    slots = [*spec.numeric, *spec.levels]
    parts: dict[str, Column] = {}
    for slot, column in zip(slots, slot_columns(spec), strict=True):
        part = F.lit(slot.weight) * column
        parts[slot.source_column] = parts[slot.source_column] + part if slot.source_column in parts else part
    # Sorted upwards: the strongest first, and one that can't be computed last.
    entries = F.array(*[F.struct(F.coalesce(-F.round(F.abs(part), 9), F.lit(1.0)).alias("order"), F.lit(name).alias("feature"),
                                 part.alias("contribution")) for name, part in parts.items()])
    ranked = df.select(key, F.posexplode(F.sort_array(entries)).alias("place", "entry"))
    return ranked.select(key, "entry.feature", "entry.contribution", (F.col("place") + 1).alias("rank"))


def risk_band(scored: DataFrame, key: str = "enc_id") -> DataFrame:
    """Display form: percentage text with two decimals and a HIGH or LOW band."""
    return scored.select(
        key,
        percent_text("probability").alias("risk_pct"),
        F.when(F.col("label") == 1, "HIGH RISK").otherwise("LOW RISK").alias("risk_band"),
    )


def feature_names(spec: LinearSpec) -> list[tuple[int, str]]:
    return list(enumerate(spec.slot_names))


# --- persisted form -------------------------------------------------------------------------------

class LinearRiskModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A saved linear readmission model: preprocessing statistics and weights in one artifact."""

    _floats = TypeConverters.toListFloat
    _strings = TypeConverters.toListString
    intercept = Param(Params._dummy(), "intercept", "bias term", typeConverter=TypeConverters.toFloat)
    numericColumns = Param(Params._dummy(), "numericColumns", "numeric inputs", typeConverter=_strings)
    fillValues = Param(Params._dummy(), "fillValues", "fill value per numeric input")
    centers = Param(Params._dummy(), "centers", "centre per numeric input", typeConverter=_floats)
    spreads = Param(Params._dummy(), "spreads", "spread per numeric input", typeConverter=_floats)
    numericWeights = Param(Params._dummy(), "numericWeights", "weight per numeric slot", typeConverter=_floats)
    levelColumns = Param(Params._dummy(), "levelColumns", "categorical input per level slot", typeConverter=_strings)
    levels = Param(Params._dummy(), "levels", "level per level slot", typeConverter=_strings)
    fillLevels = Param(Params._dummy(), "fillLevels", "fill level per level slot")
    levelWeights = Param(Params._dummy(), "levelWeights", "weight per level slot", typeConverter=_floats)
    threshold = Param(Params._dummy(), "threshold", "probability at or above which the label is 1",
                      typeConverter=TypeConverters.toFloat)
    del _floats, _strings

    @keyword_only
    def __init__(self, intercept=0.0, numericColumns=None, fillValues=None, centers=None, spreads=None,
                 numericWeights=None, levelColumns=None, levels=None, fillLevels=None, levelWeights=None,
                 threshold=THRESHOLD):
        super().__init__()
        self._setDefault(threshold=THRESHOLD, intercept=0.0, numericColumns=[], fillValues=[], centers=[],
                         spreads=[], numericWeights=[], levelColumns=[], levels=[], fillLevels=[], levelWeights=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @classmethod
    def from_spec(cls, spec: LinearSpec, threshold: float = THRESHOLD) -> "LinearRiskModel":
        return cls(
            intercept=spec.intercept,
            numericColumns=[s.source_column for s in spec.numeric],
            fillValues=[s.fill_value for s in spec.numeric],
            centers=[s.center for s in spec.numeric],
            spreads=[s.spread for s in spec.numeric],
            numericWeights=[s.weight for s in spec.numeric],
            levelColumns=[s.source_column for s in spec.levels],
            levels=[s.level for s in spec.levels],
            fillLevels=[s.fill_level for s in spec.levels],
            levelWeights=[s.weight for s in spec.levels],
            threshold=threshold,
        )

    def spec(self) -> LinearSpec:
        g = self.getOrDefault
        numeric = tuple(
            NumericSlot(c, c, None if f is None else float(f), float(m), float(s), float(w))
            for c, f, m, s, w in zip(g(self.numericColumns), g(self.fillValues), g(self.centers),
                                     g(self.spreads), g(self.numericWeights)))
        levels = tuple(
            LevelSlot(f"{c}__{lv}", c, lv, fl, float(w))
            for c, lv, fl, w in zip(g(self.levelColumns), g(self.levels), g(self.fillLevels), g(self.levelWeights)))
        return LinearSpec(float(g(self.intercept)), numeric, levels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = self.spec()
        p = probability_column(spec)
        return dataset.withColumn("probability", p).withColumn(
            "label", label_column(F.col("probability"), self.getOrDefault(self.threshold)))


def load_model(spark: SparkSession, path: str) -> LinearRiskModel:
    """Load a saved model; a folder without one is an error, not an empty model."""
    from carepath.config import path_exists
    if not path_exists(spark, f"{path.rstrip('/')}/metadata"):
        raise FileNotFoundError(f"no model saved at {path}")
    return LinearRiskModel.load(path)
