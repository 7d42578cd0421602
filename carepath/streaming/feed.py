"""Watch over the scoring feed: hourly requests and delays per channel, published once they are final.

A delivery counts if it arrives within the allowed delay. The stream's watermark follows the requests'
own time at that distance, so an hour is published when nothing that counts can still arrive for it.
Later deliveries go to a side output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepath.schemas import REQUEST_ARRIVALS
from carepath.streaming.requests import keep_state_on_disk, stream_source_path

ALLOWED_DELAY_HOURS = 24
HOUR_ROWS = "hour_start timestamp, channel string, requests long, mean_delay_s double"
# Ends a feed: its time is later than that of any request.
FEED_END = "9999-12-31 00:00:00"


def delay_micros() -> Column:
    return F.unix_micros("arrived_ts") - F.unix_micros("received_ts")


def _arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, source))


def hourly_feed(arrivals: DataFrame, allowed_hours: int = ALLOWED_DELAY_HOURS) -> DataFrame:
    """Per hour of ``received_ts`` and channel: distinct requests and the mean delay of their first deliveries.

    Works on a stream, given in order of ``arrived_ts``, and on a table alike. A request that is delivered
    again, or a log line that is written twice, changes nothing.
    """
    timed = arrivals.withWatermark("received_ts", f"{allowed_hours} hours")
    # The end of a feed must reach the watermark. Spark moves conditions in front of it unless they read the
    # requests' time, so the end is told by its time.
    counted = timed.where((delay_micros() <= allowed_hours * 3_600_000_000) & F.col("request_id").isNotNull()
                          & (F.col("received_ts") < F.lit(FEED_END).cast("timestamp")))
    first = counted.groupBy(F.window("received_ts", "1 hour").alias("hour"), "channel", "request_id").agg(
        F.min(F.struct("arrived_ts", "arrival_no", delay_micros().alias("delay"))).alias("first"))
    return first.groupBy("hour", "channel").agg(
        F.count(F.lit(1)).alias("requests"), (F.avg(F.col("first.delay")) / 1e6).alias("mean_delay_s")
    ).select(F.col("hour.start").alias("hour_start"), "channel", "requests", "mean_delay_s")


def watch_feed(spark: SparkSession, source: str, out_dir: str, checkpoint: str, allowed_hours: int = ALLOWED_DELAY_HOURS,
               max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start both streams: final hours to ``out_dir/hours``, late deliveries to ``out_dir/late``.

    State holds the requests of the hours that are still open. Both outputs are written exactly once,
    also over stops. After the last delivery, :func:`end_feed` lets the next run publish the open hours.
    """
    keep_state_on_disk(spark)
    ends = f"{out_dir}/ends"
    spark.createDataFrame([], REQUEST_ARRIVALS).write.mode("ignore").parquet(ends)
    arrivals = _arrivals(spark, source, max_files_per_trigger)
    hours = hourly_feed(arrivals.unionByName(spark.readStream.schema(REQUEST_ARRIVALS).parquet(ends)), allowed_hours)
    late = arrivals.where(delay_micros() > allowed_hours * 3_600_000_000)
    started = []
    for name, rows in (("hours", hours), ("late", late)):
        writer = rows.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/{name}") \
            .option("checkpointLocation", f"{checkpoint}/{name}")
        started.append((writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start())
    return started


def end_feed(spark: SparkSession, out_dir: str) -> None:
    """Declare that no delivery follows; the next run then publishes all hours that are still open."""
    end = F.lit(FEED_END).cast("timestamp")
    spark.range(1, numPartitions=1).select(
        F.lit(None).cast("long").alias("arrival_no"), F.lit("").alias("request_id"),
        F.lit(None).cast("string").alias("channel"), end.alias("received_ts"), end.alias("arrived_ts"),
    ).write.mode("append").parquet(f"{out_dir}/ends")


def read_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(HOUR_ROWS).parquet(f"{out_dir}/hours")
