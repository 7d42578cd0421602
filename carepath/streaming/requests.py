"""Streaming scorer: requests are validated and scored as they arrive.

The model is loaded once, before the stream starts, and compiled into column
expressions. A redelivered request is dropped by keyed streaming state on
``request_id``; there is deliberately no watermark, because a request that
arrives days late must still be scored, so the state keeps one key per
distinct request (held in RocksDB, on disk, not in the JVM heap). Each
micro-batch writes its scores and its rejects to folders named by the batch
id with overwrite, so a batch replayed after a failure replaces its own
output: a restart from the checkpoint neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepath.config import path_is_dir
from carepath.operators.requests import parse_requests
from carepath.operators.scoring import LinearSpec, score
from carepath.schemas import SCORE_REQUESTS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state, which grows with distinct keys, in RocksDB and off the JVM heap."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or ""
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder is streamed as is. A single file is given as a one-file glob,
    because the file source treats a plain path as its base folder.
    """
    if path_is_dir(spark, path):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def score_request_stream(spark: SparkSession, source: str, spec: LinearSpec, out_dir: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         dedup_horizon: str | None = None) -> StreamingQuery:
    """Start the stream; scores go to ``out_dir/scores``, rejects to ``out_dir/quarantine``.

    By default a request id is remembered for ever, so any redelivery is dropped and no late
    request is lost. Where redeliveries are known to arrive within a bounded time, a
    ``dedup_horizon`` such as ``"7 days"`` lets the state expire: ids are kept until the
    watermark on ``received_ts`` passes them by that much, and rows older than the watermark
    are no longer accepted.
    """
    keep_state_on_disk(spark)
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(stream_source_path(spark, source))
    if dedup_horizon:
        unique = requests.withWatermark("received_ts", dedup_horizon).dropDuplicatesWithinWatermark(["request_id"])
    else:
        unique = requests.dropDuplicates(["request_id"])
    checked = parse_requests(unique)
    scores_dir, quarantine_dir = f"{out_dir}/scores", f"{out_dir}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored = score(batch.where("valid"), spec, keep=["request_id"])
            scored.write.mode("overwrite").parquet(f"{scores_dir}/batch_id={batch_id}")
            (batch.where(~F.col("valid")).select("request_id", "received_ts", "reasons")
             .write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("request_id string, probability double, label int, batch_id long") \
        .parquet(f"{out_dir}/scores").select("request_id", "probability", "label")
