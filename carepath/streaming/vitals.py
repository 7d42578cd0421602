"""Live risk: each encounter's lab averages and score, renewed as results arrive.

Sums and counts of each test are kept as streaming state, keyed by encounter, so a delivery costs only
what it brings, however late its results are. Every micro-batch writes the encounters it touched to a
folder named by its number; a batch repeated after a stop replaces its own folder. The current table is
the newest row of each encounter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepath.config import materialize
from carepath.operators.labs import LAB_TESTS
from carepath.operators.scoring import LinearSpec, score
from carepath.schemas import LAB_AVERAGES, LABS
from carepath.streaming.requests import keep_state_on_disk, stream_source_path

LIVE_ROWS = "enc_id string, results long, last_taken_ts timestamp, probability double, label int"


def listed_results(labs: DataFrame) -> DataFrame:
    """One row for each result of a listed test that has a value, once per ``lab_id``."""
    named = labs.withColumn("test_name", F.lower("test_name"))
    return (named.where(F.col("test_name").isin(list(LAB_TESTS)) & F.col("value").isNotNull() & F.col("enc_id").isNotNull())
            .dropDuplicates(["lab_id"]))


def live_risk_stream(spark: SparkSession, source: str, stays: DataFrame, spec: LinearSpec, out_dir: str,
                     checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over lab files in ``source``; read its table with :func:`current_risk`.

    ``stays`` are the mart's encounters with sex, age and length of stay, complete at the start. Results
    of other encounters are left out before they reach the state. There is deliberately no watermark,
    since late results count: state holds one key for each result and one row for each encounter.
    """
    keep_state_on_disk(spark)
    # The table can be read before the first result arrives.
    spark.createDataFrame([], LIVE_ROWS).write.mode("ignore").parquet(f"{out_dir}/batch_id=-1")
    known = materialize(stays.select("enc_id", "sex", "age", "length_of_stay_days"), "stays")
    reader = spark.readStream.schema(LABS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    labs = reader.parquet(stream_source_path(spark, source)).join(known.select("enc_id"), "enc_id", "left_semi")
    totals = listed_results(labs).groupBy("enc_id").agg(
        F.count(F.lit(1)).alias("results"), F.max("taken_ts").alias("last_taken_ts"),
        *[F.avg(F.when(F.col("test_name") == test, F.col("value"))).alias(out) for test, out in LAB_TESTS.items()])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("enc_id", "results", "last_taken_ts", *LAB_AVERAGES).join(known, "enc_id")
        score(rows, spec, keep=["enc_id", "results", "last_taken_ts"]).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_risk(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest row of every encounter that has had a result; readable while the stream runs."""
    rows = spark.read.schema(f"{LIVE_ROWS}, batch_id long").parquet(out_dir)
    newest = F.max_by(F.struct("results", "last_taken_ts", "probability", "label"), "batch_id")
    return rows.groupBy("enc_id").agg(newest.alias("r")).select("enc_id", "r.*")
