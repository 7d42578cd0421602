"""Test helper: compare a Spark result with DuckDB reference SQL over the same Parquet tables.

Used by the tests: each raw table is registered in DuckDB as a view under its
own name, the reference SQL runs there, and both results are compared as
multisets of rows after rounding floating values.
"""

from __future__ import annotations

import datetime
import math
from collections import Counter
from collections.abc import Iterable

TABLES = ("patients", "encounters", "labs", "score_requests", "model_params", "check_rules",
          "new_patients", "new_encounters", "new_labs")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    return v


def normalise(rows: Iterable, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def diff(spark_rows: Iterable, duck_rows: Iterable, places: int = 6) -> tuple[Counter, Counter]:
    a, b = normalise(spark_rows, places), normalise(duck_rows, places)
    return a - b, b - a
