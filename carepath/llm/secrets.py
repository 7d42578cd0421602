"""Secret scanning: a random forest removes the false positives among secret-like strings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.llm.common import free_name, let

# A run of at least 16 characters of keys, tokens and encoded bytes that holds a digit.
CANDIDATE = r"(?=[A-Za-z_+/=.-]{0,200}[0-9])[A-Za-z0-9_+/=.-]{16,}"
# Neighbouring words that name a secret, and ones that name a harmless identifier.
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|credential|bearer|private|auth)"
HARMLESS_WORDS = r"(?i)(commit|sha\d*|md5|digest|checksum|hash|uuid|version|example|sample|revision|etag|build)"
# The name of a secret with its sign of assignment, up to the value or the value's opening quote. Nothing
# in it gives characters back, so that it ends at the same place with or without the value behind it.
ASSIGNMENT = (SECRET_WORDS.replace("(?i)(", "(?i:") + r"""[A-Za-z0-9_-]{0,60}+["']?+[ \t]*+[:=]{1,2}+>?+[ \t]*+"""
              r"""(?:(?i:bearer|basic)[ \t]++)?+["']?+""")
# A quoted value ends at its quote, another one at white space, a quote, a comma or a semicolon.
VALUE = r"""(?:(?<=")[^"\n]++|(?<=')[^'\n]++|[^\s"',;]++)"""
NEIGHBOUR_CHARS = 40
FIT_ROWS = 20_000
DICTIONARY_TRIGRAMS = 3_000
TREES, DEPTH, SEED = 40, 8, 7
FEATURES = ["length", "transitions", "digit_share", "upper_share", "coverage", "in_path",
            "secret_word", "harmless_word", "assigned"]


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each secret-like string of each whole text, in the order of the text.

    These are long runs of characters with a digit, and all values assigned to a word that names a
    secret, whatever their length. A run inside a longer value is a candidate of its own.
    Adds ``candidate``, ``position`` (characters before it), ``before`` and ``after`` (its
    neighbourhood). Columns of those names are replaced. Texts without candidates, NULL and empty
    texts give no rows.
    """
    docs = docs.drop(*[c for c in ("candidate", "position", "before", "after") if c != text])
    runs = F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0))
    assignments = F.regexp_extract_all(F.col(text), F.lit(ASSIGNMENT + VALUE), F.lit(0))

    def placed(strings: Column) -> Column:
        """Each string with its place: the search goes on behind the string before it."""
        start = F.struct(F.lit(1).alias("next"), F.array().cast(
            "array<struct<candidate:string,position:int>>").alias("all"))

        def step(done: Column, string: Column) -> Column:
            return let(F.call_function("locate", string, F.col(text), done["next"]), lambda a: F.struct(
                (a + F.char_length(string)).alias("next"),
                F.concat(done["all"], F.array(F.struct(string.alias("candidate"), (a - 1).alias("position")))).alias("all")))

        return F.aggregate(strings, start, step, lambda done: done["all"])

    def value_of(whole: Column) -> Column:
        return let(F.regexp_replace(whole["candidate"], f"^{ASSIGNMENT}", ""), lambda value: F.struct(
            value.alias("candidate"),
            (whole["position"] + F.char_length(whole["candidate"]) - F.char_length(value)).alias("position")))

    # A run of a name and its value ("token=...") is left to the value.
    alone = F.filter(let(runs, placed), lambda run: ~run["candidate"].rlike(f"^[A-Za-z_.-]*?{ASSIGNMENT}."))
    found = F.array_sort(F.array_union(alone, F.transform(let(assignments, placed), value_of)),
                         lambda a, b: a["position"] - b["position"])
    found_name = free_name(docs, "_found")
    rows = docs.withColumn(found_name, F.explode(found))
    at, string = F.col(f"{found_name}.position"), F.col(f"{found_name}.candidate")
    from_place = F.greatest(at - NEIGHBOUR_CHARS, F.lit(0))
    return (rows.withColumn("before", F.substring(F.col(text), from_place + 1, at - from_place))
            .withColumn("after", F.substring(F.col(text), at + F.char_length(string) + 1, F.lit(NEIGHBOUR_CHARS)))
            .withColumn("candidate", string).withColumn("position", at).drop(found_name))


def trigrams(text: Column) -> Column:
    letters = F.lower(text)
    return F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(letters) - 2, F.lit(1))),
                                lambda i: F.substring(letters, i, F.lit(3))), lambda g: g.rlike("^[a-z]{3}$"))


def candidate_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features; ``dictionary`` holds trigrams of ordinary words."""
    c, length = F.col("candidate"), F.char_length("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]+", "a"), "[A-Z]+", "B"), "[0-9]+", "0")
    known = F.size(F.filter(trigrams(c), lambda g: g.isin(*dictionary))) if dictionary else F.lit(0)
    values = {
        "length": length,
        "transitions": F.char_length(kinds) / length,
        "digit_share": F.regexp_count(c, F.lit("[0-9]")) / length,
        "upper_share": F.regexp_count(c, F.lit("[A-Z]")) / length,
        "coverage": known / length,
        "in_path": (F.col("before").rlike(r"[/\\]$") | c.rlike(r"/[a-z]+/|\.[a-z]{1,4}$")).cast("double"),
        "secret_word": F.col("before").rlike(SECRET_WORDS + r"[^\n]{0,12}$").cast("double"),
        "harmless_word": F.col("before").rlike(HARMLESS_WORDS + r"[^\n]{0,12}$").cast("double"),
        "assigned": F.col("before").rlike("[=:] ?[\"']?$").cast("double"),
    }
    return candidates.select("*", *[value.cast("double").alias(f"_{name}") for name, value in values.items()])


class SecretFilter:
    """A fitted forest with the dictionary of its features."""

    def __init__(self, model: PipelineModel, dictionary: list[str]):
        self.model, self.dictionary = model, dictionary

    def probability(self, candidates: DataFrame) -> DataFrame:
        scored = self.model.transform(candidate_features(candidates, self.dictionary))
        return scored.select(*candidates.columns, vector_to_array("_probability")[1].alias("probability"))


def fit_secret_filter(findings: DataFrame) -> SecretFilter:
    """Fit on labelled findings: ``candidate``, ``before``, ``after`` and ``is_secret`` (0 or 1).

    About ``FIT_ROWS`` findings are used, chosen by a hash. Rows with a NULL label or candidate are
    left out. The dictionary is the commonest letter trigrams of the findings' neighbourhoods.
    """
    usable = findings.where("is_secret is not null and candidate is not null").select(
        "candidate", F.coalesce("before", F.lit("")).alias("before"), F.coalesce("after", F.lit("")).alias("after"),
        F.col("is_secret").cast("double").alias("is_secret"))
    n = usable.count()
    place = F.pmod(F.xxhash64("candidate", "before"), F.lit(1_000_000)) / 1_000_000
    chosen = materialize(usable.where(place < min(1.0, FIT_ROWS / max(n, 1))), "findings")
    grams = chosen.select(F.explode(trigrams(F.concat_ws(" ", "before", "after"))).alias("g")).groupBy("g").count()
    dictionary = [r["g"] for r in grams.orderBy(F.desc("count"), "g").limit(DICTIONARY_TRIGRAMS).collect()]
    columns = [f"_{name}" for name in FEATURES]
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="is_secret", probabilityCol="_probability", rawPredictionCol="_raw",
        predictionCol="_prediction", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="_features"), forest]).fit(
        candidate_features(chosen, dictionary))
    return SecretFilter(model, dictionary)


def scan_secrets(docs: DataFrame, secret_filter: SecretFilter, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The secrets of all texts: candidates that the forest gives at least ``threshold``.

    Returns the other columns of ``docs`` with ``candidate``, ``position`` and ``probability``.
    """
    found = secret_filter.probability(find_candidates(docs, text))
    return found.where(F.col("probability") >= threshold).drop("before", "after", text)
