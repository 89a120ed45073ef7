"""The customer page for many customers at once: profile, spending trend and top products.

Everything comes from the stored feature and aggregate tables; only the folders of the
requested customers are read, and no invoice line is touched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.plans.aggregates import build_analytics_store
from custlens.plans.features import build_feature_store
from custlens.session import work_path
from custlens.sources.by_customer import KEY, lookup
from custlens.sources.tables import invoice_lines, read_table

PROFILE = [
    "Country", "Monetary", "Frequency", "Recency", "Tenure", "AverageBasketSize", "AvgInterPurchaseDays", "DistinctProducts", "RecentRevenueShare",
]
PAGE_PRODUCTS = 10


def _gathered(rows: DataFrame, order: list, fields: list[str], name: str) -> DataFrame:
    """One sorted list per customer; the tables hold a bounded number of rows for each."""
    sort_key = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)]).alias("o")
    entries = F.array_sort(F.collect_list(F.struct(sort_key, F.struct(*fields).alias("entry"))))
    return rows.groupBy(KEY).agg(F.transform(entries, lambda e: e["entry"]).alias(name))


def customer_pages(requests: DataFrame, feature_dir: str, analytics_dir: str) -> DataFrame:
    """One row per distinct valid customer_id of the requests.

    `found` says whether the feature table has the customer; if not, the profile is null and
    both lists are empty. Missing tables are named in the error.
    """
    ids = requests.where(F.col("customer_id") >= 0).select(F.col("customer_id").alias(KEY)).distinct()
    profile = lookup(os.path.join(feature_dir, "features"), ids).select(KEY, *PROFILE)
    months = lookup(os.path.join(analytics_dir, "customer_monthly"), ids)
    trend = _gathered(months, [F.col("InvoiceMonth")], ["InvoiceMonth", "Revenue", "Orders"], "trend")
    bought = lookup(os.path.join(analytics_dir, "customer_products"), ids)
    best_first = [-F.col("Revenue"), F.col("StockCode"), F.col("Description")]
    products = _gathered(bought, best_first, ["StockCode", "Description", "Revenue", "Units"], "products")
    found = profile.join(trend, KEY, "left").join(products, KEY, "left").withColumn("found", F.lit(True))
    return ids.join(found, KEY, "left").select(
        F.col(KEY).alias("customer_id"),
        F.coalesce("found", F.lit(False)).alias("found"),
        *PROFILE,
        F.coalesce("trend", F.array()).alias("trend"),
        F.slice(F.coalesce("products", F.array()), 1, PAGE_PRODUCTS).alias("products"),
    )


def customer_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored tables, then serve the pages of all requested customers from them."""
    run = work_path(spark, "customer_pages", uuid.uuid4().hex)
    feature_dir, analytics_dir = os.path.join(run, "feature_store"), os.path.join(run, "analytics")
    build_feature_store(invoice_lines(spark, data_dir), feature_dir)
    build_analytics_store(spark.read.parquet(os.path.join(feature_dir, "clean")), analytics_dir)
    return customer_pages(read_table(spark, data_dir, "score_requests"), feature_dir, analytics_dir)
