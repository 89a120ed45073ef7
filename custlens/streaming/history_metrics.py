"""Rolling serving metrics per hour of event time over the audit log read as a stream.

A 1-hour watermark bounds the state: rows later than that are dropped, and each
window is emitted once, when the watermark passes its end (append mode into
Spark's exactly-once Parquet sink). Percentile and distinct counts are the
mergeable sketches (`percentile_approx`, HyperLogLog), so state per window is
small however many rows it holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.sources.tables import table_path
from custlens.streaming.sources import table_stream
from custlens.session import path_exists

WINDOW = "1 hour"
LATENESS = "1 hour"
RESULT_SCHEMA = "window_start timestamp, predictions bigint, avg_latency_ms double, p95_latency_ms double, unique_customers bigint"


def hourly_metrics(log: DataFrame, watermark: bool = True) -> DataFrame:
    src = log.withWatermark("timestamp", LATENESS) if watermark else log
    return src.groupBy(F.window("timestamp", WINDOW)).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.percentile_approx("latency_ms", 0.95, 10_000).alias("p95_latency_ms"),
        F.approx_count_distinct("customer_id", 0.01).alias("unique_customers"),
    ).select(F.col("window.start").alias("window_start"), "predictions", "avg_latency_ms", "p95_latency_ms", "unique_customers")


def run_history_stream_metrics(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Replay the log as a stream until all input is consumed; return the per-window result.

    Closed windows come from the stream's sink. Windows still open when a
    bounded replay ends (their end is past the final watermark) are computed
    from the same rows in one batch aggregation, so the result covers every
    window.
    """
    sink, ckpt = os.path.join(out_dir, "closed"), os.path.join(out_dir, "checkpoint")
    stream = hourly_metrics(table_stream(spark, data_dir, "prediction_log"))
    q = (
        stream.writeStream.outputMode("append").format("parquet")
        .option("path", sink).option("checkpointLocation", ckpt)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    closed = spark.read.schema(RESULT_SCHEMA).parquet(sink) if path_exists(spark, sink) else spark.createDataFrame([], RESULT_SCHEMA)
    watermark = None
    for progress in q.recentProgress:
        wm = (progress.get("eventTime") or {}).get("watermark")
        if wm:
            watermark = wm
    log = spark.read.parquet(table_path(data_dir, "prediction_log"))
    pending = hourly_metrics(log, watermark=False)
    if watermark:
        pending = pending.where(F.col("window_start") + F.expr(f"INTERVAL {WINDOW}") > F.to_timestamp(F.lit(watermark)))
    pending = pending.join(closed.select("window_start"), "window_start", "left_anti")
    return closed.unionByName(pending)


def history_stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    import uuid

    from custlens.session import work_path

    return run_history_stream_metrics(spark, data_dir, work_path(spark, "history_metrics", uuid.uuid4().hex))
