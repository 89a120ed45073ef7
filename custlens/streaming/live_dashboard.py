"""Keep the six dashboard tables current while CSV files arrive.

Files are read once. For every table, each batch adds rows of figures that only need to be
added up: sums over its own lines, and how many invoices, customers or countries are new to a
month, country, product or customer. What is new is found by a join with the ids that earlier
batches stored for that table, so a customer who comes back in a later file isn't counted
again and distinct counts stay exact.

Every table has one folder per batch, and a batch counts once its commit row is written. A
batch that runs again after a stop replaces its own folders. Every `MERGE_EVERY` batches the
rows of a table are merged into one folder.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.dates import format_ts, month_start
from custlens.plans.aggregates import TOP_PRODUCTS, TOP_PRODUCTS_PER_CUSTOMER
from custlens.plans.cleaning import clean_with_source
from custlens.session import materialize, work_path
from custlens.sources.csv_drops import parse_csv_drops, rejected_files
from custlens.streaming.live_features import last_commit
from custlens.streaming.sources import table_stream, write_batch

MERGE_EVERY = 20
#: The distinct counts of the tables, and what each counts.
COUNTED = {"Orders": "Invoice", "Customers": "CustomerID", "Countries": "Country"}
#: Each table's keys and distinct counts.
TABLES = {
    "kpis": ([], ["Orders", "Customers", "Countries"]),
    "monthly_revenue": (["InvoiceMonth"], ["Orders", "Customers"]),
    "country_revenue": (["Country"], ["Orders", "Customers"]),
    "top_products": (["StockCode", "Description"], ["Customers"]),
    "customer_monthly": (["CustomerID", "InvoiceMonth"], ["Orders"]),
    "customer_products": (["CustomerID", "StockCode", "Description"], []),
}


def _added_up(parts: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """One row per key from rows of figures."""
    sums = [F.sum(c).alias(c) for c in ("Revenue", "Units", "Lines", *counts)]
    return parts.groupBy(*keys).agg(*sums, F.min("First").alias("First"), F.max("Last").alias("Last"))


def _stored(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    return spark.read.parquet(path).where(F.col("batch_id").between(first, end)).drop("batch_id")


def _new_ids(clean: DataFrame, columns: list[str], earlier: DataFrame | None) -> DataFrame:
    """The distinct values of `columns` (the last is the id) that no earlier batch had."""
    ids = clean.select(*columns).where(F.col(columns[-1]).isNotNull()).distinct()
    if earlier is None:
        return ids
    known = earlier.toDF(*(f"known_{c}" for c in columns))
    same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in columns]
    return ids.join(known, reduce(lambda a, b: a & b, same), "left_anti")


def add_files(lines: DataFrame, root: str, batch_id: int) -> None:
    """Take in whole files (file_name, line_no, line) as one batch and bring all tables up to date.

    Files that lack required columns change nothing but the table of rejected files.
    """
    spark = lines.sparkSession
    last = last_commit(spark, root, batch_id)
    write_batch(rejected_files(lines), os.path.join(root, "rejected_files"), batch_id)
    clean = clean_with_source(parse_csv_drops(lines)).withColumn("InvoiceMonth", month_start(F.col("InvoiceDate")))
    clean = materialize(clean)
    if clean.isEmpty():
        return
    since = last.since if last else batch_id
    merge = batch_id - since >= MERGE_EVERY
    for name, (keys, counts) in TABLES.items():
        parts = clean.groupBy(*keys).agg(
            F.sum("TotalAmount").alias("Revenue"), F.sum("Quantity").alias("Units"), F.count(F.lit(1)).alias("Lines"),
            F.min("InvoiceDate").alias("First"), F.max("InvoiceDate").alias("Last"),
            *(F.lit(0).cast("bigint").alias(c) for c in counts),
        )
        for count in counts:
            path = os.path.join(root, "ids", name, count)
            earlier = _stored(spark, path, since, batch_id - 1) if last else None
            columns = [*keys, COUNTED[count]]
            new = materialize(_new_ids(clean, columns, earlier))
            write_batch(new.unionByName(earlier) if merge else new, path, batch_id)
            found = new.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))
            parts = parts.unionByName(found, allowMissingColumns=True)
        path = os.path.join(root, "tables", name)
        if merge:
            parts = parts.unionByName(_stored(spark, path, since, batch_id - 1))
        write_batch(_added_up(parts, keys, counts), path, batch_id)
    commit = spark.range(1).select(F.lit(batch_id if merge else since).cast("bigint").alias("since"))
    write_batch(commit, os.path.join(root, "commits"), batch_id)


def dashboard_stream(lines: DataFrame, root: str, available_now: bool = True):
    """Start the stream that takes in files and keeps the dashboard tables under `root` current."""
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: add_files(batch, root, batch_id))
    writer = writer.option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A dashboard table after the last finished batch, with the columns of the nightly one; None before the first."""
    last = last_commit(spark, root)
    if last is None:
        return None
    keys, counts = TABLES[name]
    table = _added_up(_stored(spark, os.path.join(root, "tables", name), last.since, last.batch_id), keys, counts)
    best = [F.desc("Revenue"), "StockCode", "Description"]
    if name == "kpis":
        return table.select(
            F.col("Revenue").alias("total_revenue"), F.col("Customers").alias("unique_customers"),
            F.col("Lines").alias("total_transactions"), F.col("Orders").alias("total_orders"),
            F.when(F.col("Orders") > 0, F.col("Revenue") / F.col("Orders")).alias("avg_order_value"),
            format_ts(F.col("First")).alias("date_min"), format_ts(F.col("Last")).alias("date_max"),
            F.col("Countries").alias("countries"),
        )
    if name == "top_products":
        return table.orderBy(*best).limit(TOP_PRODUCTS).select(*keys, "Revenue", "Units", "Customers")
    if name == "customer_products":
        rank = F.row_number().over(Window.partitionBy("CustomerID").orderBy(*best))
        return table.withColumn("rank", rank).where(F.col("rank") <= TOP_PRODUCTS_PER_CUSTOMER).select(*keys, "Revenue", "Units")
    return table.select(*keys, "Revenue", *(reversed(counts) if name == "country_revenue" else counts))


def headline_figures(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and customers in total, by month and by country; empty before the first finished batch."""
    if last_commit(spark, root) is None:
        return spark.createDataFrame([], "level string, value string, Revenue double, Orders bigint, Customers bigint")
    total = current_table(spark, root, "kpis").select(
        F.lit("total").alias("level"), F.lit("all").alias("value"), F.col("total_revenue").alias("Revenue"),
        F.col("total_orders").alias("Orders"), F.col("unique_customers").alias("Customers"),
    )
    month = F.date_format("InvoiceMonth", "yyyy-MM")
    levels = [("month", "monthly_revenue", month), ("country", "country_revenue", F.col("Country"))]
    for level, name, value in levels:
        rows = current_table(spark, root, name)
        total = total.unionByName(rows.select(F.lit(level).alias("level"), value.alias("value"), "Revenue", "Orders", "Customers"))
    return total


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in all dropped files as a stream and return the headline figures that it leaves."""
    root = work_path(spark, "live_dashboard", uuid.uuid4().hex)
    dashboard_stream(table_stream(spark, data_dir, "invoice_csv"), root).awaitTermination()
    return headline_figures(spark, root)
