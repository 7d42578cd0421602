"""Quality rules: a threshold table compiled into one projection of built-in functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.common import WHITE_SPACE, let, read_table, words_of

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"
# Signs that may stand around a word.
PUNCTUATION = string.punctuation + "¡¿«»‹›“”„‘’‚…–—"

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = """
the of and to in is that it was for on are as with his they at be this from by not or have an
de la le les des et un une du en que pour dans est qui sur pas par au ne se
el los las y del con una para no su al lo como más
der die und das den von zu mit sich auf ist im dem ein eine nicht für als auch an
""".split()

# metric, least and greatest allowed value (None: no bound).
THRESHOLDS = [
    ("mean_word_chars", 2.0, 12.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.05, None),
    ("dup_line_share", None, 0.4),
]


def count_repeat_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words found at least twice in the text.

    Windows are compared by 64-bit hashes. Where all hashes differ, which is the usual case, nothing
    is sorted; otherwise equal windows meet in a sort and the words they cover are counted once.
    """
    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            def twin(x, i):
                return ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | F.coalesce(
                    F.get(s, i + 1)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, twin), lambda x: x["i"]))

        def spans(at: Column) -> Column:
            gap = F.transform(at, lambda p, i: F.least(
                F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window))))
            return F.aggregate(gap, F.lit(0), lambda total, x: total + x)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(pairs, repeated), spans))

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - window),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]))

    return F.when(F.size(words) <= window, 0).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered))


def text_counts(text: Column) -> dict[str, Column]:
    """Counts over a whole text, as two structs and a number; NULL counts as an empty text."""
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return {
        "n_symbols": F.regexp_count(full, F.lit(f"[{SYMBOLS}]")),
        "lines": let(lines, lambda x: F.struct(
            F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))),
        "words": let(words_of(text), lambda w: F.struct(
            F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"),
            count_repeat_words(w).alias("repeat"),
            F.size(F.filter(w, lambda x: F.lower(F.btrim(x, F.lit(PUNCTUATION))).isin(
                *dict.fromkeys(STOP_WORDS)))).alias("stop"))),
    }


def apply_quality_rules(docs: DataFrame, text: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """Judge every text by the threshold table; adds the counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ten words or with over a fifth of their words in repeated
    five-word windows. ``kept`` also asks for every metric of ``thresholds`` to lie in its range. The least
    stop-word share only counts for texts that need more than one stop word to reach it: in shorter ones
    a single word would decide. NULL and empty texts have no words and fail. Columns of the added names
    are replaced; each row is judged by itself, so repeated rows get equal verdicts.
    """
    m = text_counts(F.col(text))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             *[name for name, _, _ in thresholds]]
    kept_columns = [c for c in docs.columns if c == text or c not in added]
    counted = docs.select(*kept_columns, *[column.alias(f"_{name}") for name, column in m.items()])
    n = F.col("_words.n")
    metrics = {
        "mean_word_chars": F.try_divide("_words.chars", n),
        "symbols_per_word": F.try_divide("_n_symbols", n),
        "stop_word_share": F.try_divide("_words.stop", n),
        "dup_line_share": F.try_divide("_lines.dup", "_lines.n"),
    }
    failed = (n < MIN_WORDS) | (100 * F.col("_words.repeat").cast("long")
                                > MAX_REPEAT_PERCENT * n.cast("long"))
    verdict = ~failed
    for name, least, greatest in thresholds:
        if least is not None:
            enough = metrics[name] >= least
            verdict = verdict & (enough | (n * least <= 1) if name == "stop_word_share" else enough)
        if greatest is not None:
            verdict = verdict & (metrics[name] <= greatest)
    return counted.select(
        *kept_columns, n.cast("long").alias("n_words"), F.col("_words.chars").cast("long").alias("word_chars"),
        F.col("_n_symbols").cast("long").alias("n_symbols"), F.col("_lines.dup").cast("long").alias("n_dup_lines"),
        F.col("_words.repeat").cast("long").alias("n_repeat_words"), failed.alias("base_failed"),
        F.coalesce(verdict, F.lit(False)).alias("kept"),
        *[metrics[name].alias(name) for name, _, _ in thresholds])


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).drop("text")
