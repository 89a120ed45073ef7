"""Ingest dropped CSV files as they arrive, each line exactly once.

Inside `foreachBatch` the batch is parsed with the same rules as the batch
reader; lines of accepted files are written to the batch's own folder (a
replayed batch replaces only its folder, so a restart never duplicates). Lines
already ingested are skipped, later lines of a known file are parsed with its
stored header, and rejected files are recorded with their missing columns. The checkpoint keeps source progress across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.sources.csv_drops import parse_csv_drops, rejected_files
from custlens.streaming.sources import read_batches, table_stream, write_batch
from custlens.session import path_exists

RAW_SCHEMA = (
    "file_name string, line_no bigint, invoice string, stock_code string, description string, quantity string, "
    "invoice_date string, price string, customer_id string, country string"
)


def ingest_stream(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    raw_dir, rejected_dir, header_dir = (os.path.join(out_dir, x) for x in ("raw_lines", "rejected_files", "headers"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known = _earlier(spark, raw_dir, batch_id)
        fresh = batch if known is None else batch.join(known.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        headers = _earlier(spark, header_dir, batch_id)
        if headers is not None:  # later lines of a file whose header came before
            fresh = fresh.unionByName(headers.join(fresh.select("file_name").distinct(), "file_name", "left_semi").select(fresh.columns))
            fresh = fresh.dropDuplicates(["file_name", "line_no"])
        write_batch(batch.where("line_no = 1"), header_dir, batch_id)
        write_batch(parse_csv_drops(fresh), raw_dir, batch_id)
        write_batch(rejected_files(fresh), rejected_dir, batch_id)
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _earlier(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """What batches before this one wrote (a replay of this batch is not 'earlier')."""
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).where(F.col("batch_id") < batch_id)


def ingest_csv_drops_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    import uuid

    from custlens.session import work_path

    out = work_path(spark, "csv_ingest", uuid.uuid4().hex)
    q = ingest_stream(spark, table_stream(spark, data_dir, "invoice_csv"), out, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return read_batches(spark, os.path.join(out, "raw_lines"), RAW_SCHEMA)
