"""Near-duplicate vectors, against all cosines on made-up vectors."""

import math

import numpy as np
import pytest

from carepath.llm import embeddings


def made_up_vectors(n_groups: int, size: int, width: int = 16) -> list[tuple]:
    """Groups of vectors around random centres, with copies, odd vectors and clashing column names."""
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(n_groups):
        centre = rng.standard_normal(width)
        rows += [(centre + rng.standard_normal(width) * rng.uniform(0, 0.5)).tolist() for _ in range(size)]
    rows += [rows[0], rows[0], [2 * x for x in rows[0]], None, [], [0.0] * width, [-0.0] * width, [math.nan] * width,
             [None] + [1.0] * (width - 1), [math.inf] * width, [1e300] * width, [1e299] * width, [1.0, 2.0], [2.0, 4.0]]
    return [(i, v, "x", 1) for i, v in enumerate(rows)]


@pytest.mark.parametrize("bucket", [4096, 20])
def test_links_and_groups_match_all_cosines(spark, monkeypatch, bucket):
    monkeypatch.setattr(embeddings, "ROWS_PER_BUCKET", bucket)
    monkeypatch.setattr(embeddings.plan_tables, "__defaults__", (0.9, 0.001, bucket))
    rows = made_up_vectors(12, 15)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string, key int").repartition(3)
    usable = {i: np.array(v, float) / max(map(abs, v)) for i, v, *_ in rows
              if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    near = {i: {j for j, w in usable.items() if j != i and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.9} for i, v in usable.items()}
    group = {i: i for i, *_ in rows}
    for _ in rows:
        group = {i: min([g, *(group[j] for j in near.get(i, ()))]) for i, g in group.items()}
    found = {r.vec_id: r for r in embeddings.group_near_vectors(table).collect()}
    assert len(found) == len(rows)
    missed = sum(len(near.get(i, ())) - r.n_links for i, r in found.items())
    assert 0 <= missed <= 0.002 * sum(map(len, near.values()))
    assert all(r.component_id == group[i] and r.kept == (group[i] == i) for i, r in found.items())


def test_no_vectors_and_repeated_or_missing_keys(spark):
    schema = "vec_id long, embedding array<float>"
    assert embeddings.group_near_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [1.0, 0.0]), (None, [0.0, 1.0]), (7, [1.0, 0.0]), (7, [0.0, 1.0]), (None, None)]
    found = embeddings.group_near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 1, 7, False), (0, 1, 7, False), (7, 1, 7, True), (7, 1, 7, True)]


def test_more_vectors_take_more_bits_and_tables():
    assert embeddings.plan_tables(4096) == (1, 0)
    tables, bits = embeddings.plan_tables(1_000_000_000)
    assert bits == 18 and 1_000_000_000 / 2**bits <= 4096
    assert (1 - (1 - math.acos(0.9) / math.pi) ** bits) ** tables <= 0.001
