"""Streams give the same result however a table is cut into files; quantile plans pair no tables."""

import os

from pyspark.sql import functions as F

from custlens.operators.ranking import exact_quantiles
from custlens.streaming.history_metrics import run_history_stream_metrics


def _cut(spark, source, scratch, name, order, files=8):
    table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    table.repartitionByRange(files, order).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return f"file:{scratch}"


def test_hourly_metrics_count_all_rows_of_many_files(spark, sf001, scratch):
    folder = _cut(spark, sf001, scratch, "prediction_log", "timestamp")
    total = run_history_stream_metrics(spark, folder, os.path.join(scratch, "out")).agg(F.sum("predictions")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/prediction_log.parquet").where("timestamp is not null").count()


def test_quantiles_without_cartesian_product(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantiles(spark.range(101).select(F.col("id").cast("double").alias("v")), "v", [0.25, 0.5])
        assert tuple(found.first()) == (25.0, 50.0)
        assert "CartesianProduct" not in found._jdf.queryExecution().toString()
        assert tuple(exact_quantiles(spark.range(0).select(F.col("id").cast("double").alias("v")), "v", [0.5]).first()) == (None,)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
