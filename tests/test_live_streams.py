"""Streams of lab results and request arrivals: any grouping of files and a restart give the same rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carepath import schemas
from carepath.operators import scoring
from carepath.operators.labs import LAB_TESTS
from carepath.streaming import feed, vitals

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SPEC = scoring.LinearSpec(-1.0, (scoring.NumericSlot("age", "age", 50.0, 50.0, 10.0, 0.3),
                                 scoring.NumericSlot("avg_wbc", "avg_wbc", 7.0, 7.0, 2.0, 0.5)),
                          (scoring.LevelSlot("sex__F", "sex", "F", "M", -0.1),))


def write_files(spark, rows: list, schema, folder: str, parts: int) -> None:
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("shuffled", [False, True])
def test_live_risk_is_the_same_for_any_deliveries(spark, scratch_dir, shuffled):
    rng = random.Random(4)
    tests = [*LAB_TESTS, "WBC", "sodium", None]
    labs = [(i, rng.choice(["e1", "e2", "e3", "e9", None]), rng.choice(tests), rng.choice([None, 1.5, 7.25, 8.0]),
             rng.choice([None, T0 + dt.timedelta(hours=i)])) for i in range(60)]
    delivered = labs + labs[:20]
    if shuffled:
        rng.shuffle(delivered)
    stays = spark.createDataFrame([("e1", "F", 70, 1.0), ("e2", None, None, None), ("e3", "M", 20, 2.0), ("e4", "M", 20, 2.0)],
                                  "enc_id string, sex string, age int, length_of_stay_days double")
    places = f"{scratch_dir}/labs", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    for half in (delivered[:35], delivered[35:]):
        write_files(spark, half, schemas.LABS, places[0], 2)
        vitals.live_risk_stream(spark, places[0], stays, SPEC, *places[1:], max_files_per_trigger=1).awaitTermination()
    found = {r.enc_id: r for r in vitals.current_risk(spark, places[1]).collect()}
    own = defaultdict(list)
    for _, enc, test, value, taken in labs:
        if enc in ("e1", "e2", "e3") and test and test.lower() in LAB_TESTS and value is not None:
            own[enc].append((test.lower(), value, taken))
    assert set(found) == set(own)
    for enc, results in own.items():
        wbc = [v for t, v, _ in results if t == "wbc"]
        row = stays.where(F.col("enc_id") == enc).withColumn("avg_wbc", F.lit(sum(wbc) / len(wbc) if wbc else None).cast("double"))
        expected = scoring.score(row, SPEC).first()
        last = max((t.replace(tzinfo=None) for *_, t in results if t), default=None)
        assert (found[enc].results, found[enc].last_taken_ts, found[enc].label) == (len(results), last, expected.label)
        assert found[enc].probability == pytest.approx(expected.probability, abs=1e-12)


def test_hours_are_published_once_and_late_deliveries_set_aside(spark, scratch_dir):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        received = T0 + dt.timedelta(minutes=rng.randrange(6000))
        delay = rng.choice([dt.timedelta(seconds=rng.uniform(0, 9))] * 8 + [dt.timedelta(hours=24), dt.timedelta(hours=24, microseconds=1)])
        rows.append((f"r{i}", rng.choice(["api", "web_form"]), received, received + delay))
        if i % 9 == 0:
            rows.append((*rows[-1][:3], received + dt.timedelta(hours=rng.choice([1, 30]))))
    rows = [(n, *r) for n, r in enumerate(sorted(rows, key=lambda r: r[3]))]
    rows += [rows[-1]]
    counted = defaultdict(dict)
    for _, request, channel, received, arrived in rows:
        if arrived - received <= dt.timedelta(hours=24):
            hour = received.replace(minute=0, second=0, microsecond=0, tzinfo=None)
            counted[hour, channel].setdefault(request, (arrived - received).total_seconds())
    out, checkpoint, source = (f"{scratch_dir}/{n}" for n in ("out", "checkpoint", "arrivals"))
    published = 0
    for step in range(4):
        if step < 3:
            part = rows[step * len(rows) // 3:(step + 1) * len(rows) // 3]
            spark.createDataFrame(part, schemas.REQUEST_ARRIVALS).coalesce(1).write.mode("append").parquet(source)
        else:
            feed.end_feed(spark, out)
        for query in feed.watch_feed(spark, source, out, checkpoint):
            query.awaitTermination()
        found = feed.read_hours(spark, out).collect()
        assert len(found) > published
        published = len(found)
        # What is published is final from the start.
        for r in found:
            delays = counted[r.hour_start, r.channel].values()
            assert r.requests == len(delays) and r.mean_delay_s == pytest.approx(sum(delays) / len(delays), abs=1e-6)
    assert published == len(counted)
    late = spark.read.parquet(f"{out}/late")
    assert late.count() == sum(r[4] - r[3] > dt.timedelta(hours=24) for r in rows)
