"""Synthetic tables: sizes, ranges, keys and independence from partitioning."""

import datetime as dt
from carepath.operators import keys
from carepath.plans import modeling

NOW = dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)


def test_seed_job_rerun_is_stable(spark, scratch_dir):
    first = sorted(modeling.seed_synthetic_tables(spark, scratch_dir, n=100, now=NOW).collect())
    again = sorted(modeling.seed_synthetic_tables(spark, scratch_dir, n=100, now=NOW).collect())
    assert first == again and dict(first)["patients"] == 100
    grown = dict(modeling.seed_synthetic_tables(spark, scratch_dir, n=100, now=NOW, empty_first=False).collect())
    assert grown["patients"] == 200
