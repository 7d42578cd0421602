"""Filter interaction audit: what each filter removes, whatever order the filters are applied in.

Filters overlap, so how much one removes depends on those before it. Documents are counted by the set
of filters that they fail. A Gray-code walk then visits every subset of filters by switching one filter
at a time, and notes how many documents survive each. Any order of filters is a path through those
subsets, and the differences along it are the order's steps.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from itertools import pairwise, permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.config import materialize
from carepath.llm.common import let, read_table, ship_package, words_of

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKUP_SIGNS = "[#$%&*|]"
STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def walk_subsets(failed: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """Survivors of every subset of filters (row: bit set of active filters; columns as in ``counts``).

    ``failed`` is the bit set of filters that the rows of a cell fail. In Gray-code order one filter is
    switched at a time, so only cells that fail it change their number of active failures.
    """
    survivors = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    failures = np.zeros(len(failed), np.int64)
    active, running = 0, counts.sum(0)
    survivors[0] = running
    for step in range(1, 1 << n_filters):
        switched = (step & -step).bit_length() - 1
        active ^= 1 << switched
        own = np.flatnonzero(failed >> switched & 1)
        if active >> switched & 1:
            running = running - counts[own[failures[own] == 0]].sum(0)
            failures[own] += 1
        else:
            failures[own] -= 1
            running = running + counts[own[failures[own] == 0]].sum(0)
        survivors[active] = running
    return survivors


def order_steps(failed: np.ndarray, counts: np.ndarray, names: Sequence[str]) -> pd.DataFrame:
    """One row per order of the filters and step; ``counts`` holds all, good and toxic documents by cell."""
    survivors = walk_subsets(failed, counts, len(names))
    fails = [int(counts[failed >> f & 1 == 1, 0].sum()) for f in range(len(names))]
    alone = [int(counts[failed == 1 << f, 0].sum()) for f in range(len(names))]
    rows, shapley = [], [0] * len(names)
    for order in permutations(range(len(names))):
        subsets = np.cumsum([0, *(1 << f for f in order)])
        for step, (f, (before, after)) in enumerate(zip(order, pairwise(subsets), strict=True), 1):
            removed, good, toxic = (survivors[before] - survivors[after]).tolist()
            shapley[f] += removed
            rows.append(("".join(names[g] for g in order), step, f, int(survivors[after, 0]), removed,
                         fails[f] - removed, alone[f], good, toxic))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "f", *STEP_COLUMNS[:-1]])
    return steps.assign(shapley=np.array(shapley, np.int64)[steps["f"]]).drop(columns="f")


def audit_filters(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """The steps of every order of the filters ``names`` (one letter each), for each ``part``.

    ``cells`` has ``part``, ``failed`` (bit set of the filters failed, the first name in the lowest bit)
    and the counts ``docs``, ``good`` and ``toxic``, in any number of rows; they are added up first, so
    a part's task gets at most one row for each set of filters. No rows give no parts. The number of
    orders is the factorial of the number of filters, so more than seven are refused.
    """
    if math.factorial(len(names)) > 5040 or len(set(names)) < len(names) or any(len(n) != 1 for n in names):
        raise ValueError("up to seven filters with different names of one letter can be audited")
    ship_package(cells.sparkSession)

    def steps(rows: pd.DataFrame) -> pd.DataFrame:
        found = order_steps(rows["failed"].to_numpy(), rows[["docs", "good", "toxic"]].to_numpy(), names)
        return found.assign(part=rows["part"].iloc[0])[["part", "filter_order", "step", *STEP_COLUMNS]]

    summed = cells.groupBy("part", "failed").agg(*[F.sum(c).cast("long").alias(c) for c in ("docs", "good", "toxic")])
    return summed.groupBy("part").applyInPandas(
        steps, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in STEP_COLUMNS))


def text_failures(text: Column) -> Column:
    """Bit set of the filters that a text fails by itself: few words, repetitive, capitals, markup signs."""
    capitals = F.char_length(text) - F.char_length(F.translate(text, string.ascii_uppercase, ""))
    sizes = let(words_of(text), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))
    tests = let(sizes, lambda s: (s["words"] < MIN_WORDS).cast("int") + F.when(
        100 * s["distinct"] < MIN_DISTINCT_PERCENT * s["words"], 2).otherwise(0))
    return (tests + F.when(100 * capitals > MAX_CAPITAL_PERCENT * F.char_length(text), 4).otherwise(0)
            + F.when(text.rlike(MARKUP_SIGNS), 8).otherwise(0))


def count_failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   part: str = "lang") -> DataFrame:
    """Cells for :func:`audit_filters` under five filters, named A to E in this order.

    A fails under 200 words; B if under half of the words are distinct; C if over 3% of the characters
    are A to Z; D with any of ``# $ % & * |``; E if a row with a smaller key has the same text. NULL
    counts as an empty text, and a NULL part as an empty one; a NULL key is greater than all others. Of
    rows that share the smallest key of a text, one passes E. Other columns of ``docs`` are ignored.
    ``labels`` gives ``quality`` and ``toxic`` by ``doc_id``; if an id has several, the larger ones count.

    Copies are counted without joining them: every document is first counted as failing E, and the
    first one of each distinct text is then moved to the cell without E. So a text that a large share of
    all documents have is reduced before it is shuffled.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    judged = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                         text_failures(content).alias("failed"), F.unhex(F.sha2(content, 256)).alias("digest"))
    known = labels.groupBy(F.col("doc_id").alias("key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = materialize(judged.join(known, "key", "left").fillna(0, ["good", "toxic"]), "judged")
    cell = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("key").isNull(), "key", *cell)).alias("first")).select("first.*")
    totals = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("docs")).withColumn("failed", F.col("failed") + 16)
    moved = first.groupBy(*cell).agg(F.count(F.lit(1)).alias("docs"))
    signed = totals.unionByName(moved).unionByName(
        moved.withColumns({"failed": F.col("failed") + 16, "docs": -F.col("docs")}))
    return signed.select("part", "failed", "docs", *[(F.col(c) * F.col("docs")).alias(c) for c in ("good", "toxic")])


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from the documents of each language, for all 120 orders."""
    cells = count_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_filters(cells, "ABCDE")
