"""Exports: the customer workbook bundle and the table fingerprint used as a dataset version."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.plans import aggregates
from custlens.plans.cleaning import clean_transactions
from custlens.plans.features import customer_features
from custlens.sources.tables import invoice_lines, table_path
from custlens.session import path_exists

KPI_ORDER = [
    "total_revenue",
    "unique_customers",
    "total_transactions",
    "total_orders",
    "avg_order_value",
    "date_min",
    "date_max",
    "countries",
]
WORKBOOK_FEATURE_ROWS = 2000


def plain_number_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form ('12345678.9', '3.0')."""
    s = x.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(s.try_cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(s.contains("E"), expanded).otherwise(s)


def kpi_summary(kpi_row: DataFrame) -> DataFrame:
    """The KPI row as (position, Metric, Value) rows in fixed order."""
    def text(name: str) -> Column:
        c = F.col(name)
        if name in ("total_revenue", "avg_order_value"):
            return plain_number_text(c)
        return c.cast("string")

    entries = F.array(
        *[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("Metric"), text(n).alias("Value")) for i, n in enumerate(KPI_ORDER)]
    )
    return kpi_row.select(F.inline(entries)).select(F.col("position").cast("int"), "Metric", "Value")


def export_workbook(clean: DataFrame, out_dir: str, feature_rows: int = WORKBOOK_FEATURE_ROWS) -> DataFrame:
    """Write Summary, Customer Features (first rows by id), Monthly, Country and Top products."""
    summary = kpi_summary(aggregates.kpis(clean))
    tables = {
        "summary": summary,
        "customer_features": customer_features(clean).orderBy("CustomerID").limit(feature_rows),
        "monthly": aggregates.monthly_revenue(clean),
        "country": aggregates.country_revenue(clean).orderBy(F.desc("Revenue"), "Country"),
        "top_products": aggregates.top_products(clean),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return clean.sparkSession.read.parquet(os.path.join(out_dir, "summary"))


def dataset_fingerprint(df: DataFrame) -> DataFrame:
    """row_count and an order-independent fingerprint of the bag of rows.

    Each row is hashed (64-bit xxhash over every column and its null flag, so
    (null, 'a') and ('a', null) differ); the hashes are summed per 32-bit half as
    decimals (no overflow, and a repeated row counts each time, unlike xor),
    together with a second, independent 32-bit hash. Sums are partial
    aggregates, so the fingerprint is one pass with no shuffle of rows.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    h = F.xxhash64(*parts)
    g = F.hash(*parts)
    lo = F.pmod(h, F.lit(4294967296)).cast("decimal(20,0)")
    hi = F.floor(h / F.lit(4294967296)).cast("decimal(20,0)")
    sums = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(lo).alias("a"),
        F.sum(hi).alias("b"),
        F.sum(g.cast("decimal(20,0)")).alias("c"),
    )
    digest = F.sha2(
        F.concat_ws("|", F.col("row_count").cast("string"), F.coalesce(F.col("a").cast("string"), F.lit("0")),
                    F.coalesce(F.col("b").cast("string"), F.lit("0")), F.coalesce(F.col("c").cast("string"), F.lit("0"))),
        256,
    )
    return sums.select("row_count", F.substring(digest, 1, 16).alias("fingerprint"))


def table_fingerprint(spark: SparkSession, data_dir: str, name: str = "invoice_lines") -> DataFrame:
    """Fingerprint of a named table; 'unknown' with 0 rows when it does not exist."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([(0, "unknown")], "row_count bigint, fingerprint string")
    return dataset_fingerprint(spark.read.parquet(path))


# ---------------------------------------------------------------- jobs

def report_bundle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the workbook tables and return its Summary table."""
    import uuid

    from custlens.session import stage_table, work_path

    clean = stage_table(clean_transactions(invoice_lines(spark, data_dir)), "clean")
    return export_workbook(clean, work_path(spark, "workbook", uuid.uuid4().hex))


def dataset_fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_fingerprint(spark, data_dir, "invoice_lines")


def export_csv(df: DataFrame, path: str) -> None:
    """CSV export with a header row (profile, scored customers or audit rows)."""
    df.write.mode("overwrite").option("header", True).csv(path)
