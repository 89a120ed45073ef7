"""Streams over the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from custlens.sources.tables import table_path
from custlens.session import is_folder, path_exists


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table's Parquet files read as a stream; each batch takes all files that are there.

    Files say nothing about event time, so a replay in several batches could pass the
    watermark before older rows arrive.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={int(batch_id)}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replayed batch replaces only its own folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch_id")
