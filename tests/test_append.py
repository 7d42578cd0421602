"""Adding a batch to stored tables."""

import datetime as dt

from carepath import schemas
from carepath.functions.ranking import quantile_bucket
from carepath.plans.loading import load_raw_tables, stored_raw
from carepath.plans.modeling import seed_synthetic_tables

T0 = dt.datetime(2025, 3, 1)


def batch(spark, patients=(), encounters=(), labs=()):
    rows = {"patients": patients, "encounters": encounters, "labs": labs}
    return {t: spark.createDataFrame(list(r), schemas.RAW[t]) for t, r in rows.items()}


def test_a_batch_is_added_to_the_stored_tables(spark, tmp_path):
    root = str(tmp_path)
    load_raw_tables(spark, batch(spark, [("p1", "M", 50), ("p2", "F", None)], [("e1", "p1", T0, None, None)],
                                 [(1, "e1", "wbc", 5.0, T0)]), root)
    counts = load_raw_tables(spark, batch(
        spark, [("p1", "M", 51), ("p2", "F", None), ("p3", "F", 30)],
        [("e2", "p1", T0, None, True), ("e3", "nobody", T0, None, True)],
        [(1, "e1", "wbc", 5.0, T0), (2, "e1", "wbc", 6.0, T0), (3, "e3", "wbc", 6.0, T0)]), root, full_refresh=False)
    assert {r.table_name: (r.rows_read, r.rows_loaded, r.rows_duplicate, r.rows_rejected) for r in counts.collect()} == {
        "patients": (3, 1, 1, 1), "encounters": (2, 1, 0, 1), "labs": (3, 1, 1, 1)}
    stored = stored_raw(spark, root)
    assert sorted(map(tuple, stored["patients"].collect())) == [("p1", "M", 50), ("p2", "F", None), ("p3", "F", 30)]
    assert sorted(r.enc_id for r in stored["encounters"].collect()) == ["e1", "e2"]
    assert sorted(r.lab_id for r in spark.table("hc.labs").collect()) == [1, 2]


def test_seeding_twice_continues_all_ids(spark, tmp_path):
    for empty in (True, False):
        seed_synthetic_tables(spark, str(tmp_path), n=20, empty_first=empty)
    for name, key in schemas.KEYS.items():
        rows = stored_raw(spark, str(tmp_path))[name]
        assert rows.count() == rows.select(key).distinct().count() >= 40


def test_buckets_are_as_many_and_as_even_as_asked_for(spark):
    sizes = [r["count"] for r in quantile_bucket(spark.range(200_000), "id", "b", 4096).groupBy("b").count().collect()]
    assert len(sizes) > 3800 and max(sizes) < 4 * 200_000 / 4096
