"""Keep the customer feature table current while CSV files arrive.

Files are read once. Each batch adds sums of its clean lines to three summary tables: by
customer, invoice and date; by customer and product; by customer and country. Only the
customers in a batch get a new purchase history from those summaries. The feature table is
then a projection of all histories at the new snapshot time.

Every table has one folder per batch, and a batch counts once its commit row is written. A
batch that runs again after a stop replaces its own folders, so no file is lost or counted
twice. Sums don't depend on order, so neither does the result. Every `MERGE_EVERY` batches
the summaries are merged into one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import plus_days
from custlens.plans.cleaning import clean_with_source
from custlens.plans.features import FEATURE_COLUMNS, RECENT_WINDOW_DAYS, country_counts, features_at, purchase_history
from custlens.session import materialize, path_exists, work_path
from custlens.sources.csv_drops import parse_csv_drops, rejected_files
from custlens.streaming.sources import table_stream, write_batch

KEY = "CustomerID"
MERGE_EVERY = 20
SUMMARIES = {"invoices": [KEY, "Invoice", "InvoiceDate"], "products": [KEY, "StockCode"], "countries": [KEY, "Country"]}


def last_commit(spark: SparkSession, root: str, before: int | None = None) -> Row | None:
    """batch_id, since (first batch whose summaries count) and latest (newest InvoiceDate) of the newest commit."""
    path = os.path.join(root, "commits")
    if not path_exists(spark, path):
        return None
    commits = spark.read.parquet(path)
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return commits.orderBy(F.desc("batch_id")).first()


def _summed(parts: DataFrame, name: str) -> DataFrame:
    keys = SUMMARIES[name]
    sums = [F.sum(c).alias(c) for c in parts.columns if c not in (*keys, "batch_id")]
    return parts.groupBy(*keys).agg(*sums) if sums else parts.select(*keys).distinct()


def _summaries(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "invoices": _summed(clean.select(*SUMMARIES["invoices"], "Quantity", "TotalAmount"), "invoices"),
        "products": _summed(clean.select(*SUMMARIES["products"]), "products"),
        "countries": country_counts(clean),
    }


def add_files(lines: DataFrame, root: str, batch_id: int) -> None:
    """Take in whole files (file_name, line_no, line) as one batch and bring the feature table up to date.

    Files that lack required columns change nothing but the table of rejected files.
    """
    spark = lines.sparkSession
    last = last_commit(spark, root, batch_id)
    write_batch(rejected_files(lines), os.path.join(root, "rejected_files"), batch_id)
    clean = materialize(clean_with_source(parse_csv_drops(lines)))
    latest = clean.agg(F.max("InvoiceDate")).first()[0]
    if latest is None:  # no clean line: everything stays as it is
        return
    latest = max(latest, last.latest) if last else latest
    since = last.since if last else batch_id
    merge = batch_id - since >= MERGE_EVERY

    def stored(name: str, first: int, end: int) -> DataFrame:
        rows = spark.read.parquet(os.path.join(root, name))
        return rows.where(F.col("batch_id").between(first, end)).drop("batch_id")

    for name, rows in _summaries(clean).items():
        if merge:
            rows = _summed(rows.unionByName(stored(name, since, batch_id - 1)), name)
        write_batch(rows, os.path.join(root, name), batch_id)
    since = batch_id if merge else since
    changed = clean.select(KEY).distinct()
    parts = {name: stored(name, since, batch_id).join(changed, KEY, "left_semi") for name in SUMMARIES}
    history = purchase_history(parts["invoices"], parts["products"], _summed(parts["countries"], "countries"))
    if last:
        history = history.unionByName(stored("history", last.batch_id, last.batch_id).join(changed, KEY, "left_anti"))
    write_batch(history, os.path.join(root, "history"), batch_id)

    snapshot = plus_days(F.lit(latest), 1)
    recent = stored("invoices", since, batch_id).where(F.col("InvoiceDate") >= plus_days(snapshot, -RECENT_WINDOW_DAYS))
    recent = recent.groupBy(KEY).agg(F.sum("TotalAmount").alias("recent"))
    whole = stored("history", batch_id, batch_id).join(recent, KEY, "left").fillna(0.0, ["recent"])
    write_batch(features_at(whole, snapshot), os.path.join(root, "features"), batch_id)
    commit = spark.range(1).select(F.lit(since).cast("bigint").alias("since"), F.lit(latest).alias("latest"))
    write_batch(commit, os.path.join(root, "commits"), batch_id)


def feature_stream(lines: DataFrame, root: str, available_now: bool = True):
    """Start the stream that takes in files and keeps the feature table under `root` current."""
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: add_files(batch, root, batch_id))
    writer = writer.option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table after the last finished batch; empty before the first one."""
    last = last_commit(spark, root)
    if last is None:
        types = {"CustomerID": "bigint", "Country": "string", "Frequency": "bigint", "DistinctProducts": "bigint"}
        types |= {"FirstPurchaseDate": "timestamp_ntz", "LastPurchaseDate": "timestamp_ntz"}
        return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'double')}" for c in FEATURE_COLUMNS))
    return spark.read.parquet(os.path.join(root, "features")).where(F.col("batch_id") == last.batch_id).drop("batch_id")


def live_feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in all dropped files as a stream and return the feature table that it leaves."""
    root = work_path(spark, "live_features", uuid.uuid4().hex)
    feature_stream(table_stream(spark, data_dir, "invoice_csv"), root).awaitTermination()
    return current_features(spark, root)
