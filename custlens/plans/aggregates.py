"""Dashboard aggregates over clean transactions (the analytics store).

All are hash aggregations with map-side partial aggregation. Top-k boards use
`orderBy().limit()` (TakeOrderedAndProject: each task keeps only k rows) and
per-customer top-k uses `row_number() <= k`, which Spark plans as a
WindowGroupLimit on both sides of the shuffle, so a customer with many
products sends at most k rows per mapper.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.dates import format_ts, month_start
from custlens.plans.cleaning import CLEAN_CTE, clean_transactions
from custlens.plans.features import customer_features
from custlens.sources.by_customer import read_by_customer, read_stored, write_by_customer
from custlens.sources.tables import invoice_lines

TOP_PRODUCTS = 200
TOP_PRODUCTS_PER_CUSTOMER = 15
AGGREGATE_TABLES = [
    "monthly_revenue",
    "country_revenue",
    "top_products",
    "customer_monthly",
    "customer_products",
    "kpis",
]
BY_CUSTOMER = {"customer_monthly", "customer_products"}
DEFAULT_CUSTOMER = 90017


def monthly_revenue(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(month_start(F.col("InvoiceDate")).alias("InvoiceMonth"))
        .agg(
            F.sum("TotalAmount").alias("Revenue"),
            F.count_distinct("Invoice").alias("Orders"),
            F.count_distinct("CustomerID").alias("Customers"),
        )
    )


def country_revenue(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Country").agg(
        F.sum("TotalAmount").alias("Revenue"),
        F.count_distinct("CustomerID").alias("Customers"),
        F.count_distinct("Invoice").alias("Orders"),
    )


def top_products(clean: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    board = clean.groupBy("StockCode", "Description").agg(
        F.sum("TotalAmount").alias("Revenue"),
        F.sum("Quantity").alias("Units"),
        F.count_distinct("CustomerID").alias("Customers"),
    )
    return board.orderBy(F.desc("Revenue"), "StockCode", "Description").limit(n)


def customer_monthly(clean: DataFrame) -> DataFrame:
    return clean.groupBy("CustomerID", month_start(F.col("InvoiceDate")).alias("InvoiceMonth")).agg(
        F.sum("TotalAmount").alias("Revenue"), F.count_distinct("Invoice").alias("Orders")
    )


def _product_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("CustomerID", "StockCode", "Description").agg(
        F.sum("TotalAmount").alias("Revenue"), F.sum("Quantity").alias("Units")
    )


def customer_products(clean: DataFrame, n: int = TOP_PRODUCTS_PER_CUSTOMER) -> DataFrame:
    w = Window.partitionBy("CustomerID").orderBy(F.desc("Revenue"), "StockCode", "Description")
    return (
        _product_totals(clean)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .drop("_rn")
    )


def customer_top_products(clean: DataFrame, customer_id: int = DEFAULT_CUSTOMER, n: int = 10) -> DataFrame:
    """One customer's first n products by revenue (n ≤ 15), with rank."""
    n = max(0, min(int(n), TOP_PRODUCTS_PER_CUSTOMER))
    one = clean.where(F.col("CustomerID") == F.lit(customer_id))
    w = Window.orderBy(F.desc("Revenue"), "StockCode", "Description")
    return (
        _product_totals(one)
        .orderBy(F.desc("Revenue"), "StockCode", "Description")
        .limit(n)
        .select(F.row_number().over(w).cast("int").alias("rank"), "StockCode", "Description", "Revenue", "Units")
    )


def customer_trend(clean: DataFrame, customer_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    one = clean.where(F.col("CustomerID") == F.lit(customer_id))
    return customer_monthly(one).select("InvoiceMonth", "Revenue", "Orders").orderBy("InvoiceMonth")


def kpis(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.sum("TotalAmount").alias("total_revenue"),
        F.count_distinct("CustomerID").alias("unique_customers"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("Invoice").alias("total_orders"),
        F.min("InvoiceDate").alias("_min"),
        F.max("InvoiceDate").alias("_max"),
        F.count_distinct("Country").alias("countries"),
    ).select(
        "total_revenue",
        "unique_customers",
        "total_transactions",
        "total_orders",
        F.when(F.col("total_orders") > 0, F.col("total_revenue") / F.col("total_orders")).alias("avg_order_value"),
        format_ts(F.col("_min")).alias("date_min"),
        format_ts(F.col("_max")).alias("date_max"),
        "countries",
    )


def top_customers(features: DataFrame, n: int = 20) -> DataFrame:
    return features.orderBy(F.desc("Monetary"), "CustomerID").limit(n).select(
        "CustomerID", "Monetary", "Frequency", "Recency", "Country"
    )


def top_countries(country_rev: DataFrame, n: int = 10) -> DataFrame:
    return country_rev.orderBy(F.desc("Revenue"), "Country").limit(n)


def customer_ids(features: DataFrame, limit: int = 100) -> DataFrame:
    """The `limit` smallest ids (1..5000), each row carrying the total customer count."""
    limit = max(1, min(int(limit), 5000))
    total = features.agg(F.count(F.lit(1))).scalar()
    return features.select("CustomerID").orderBy("CustomerID").limit(limit).select(
        "CustomerID", total.alias("total")
    )


def build_analytics_store(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the six aggregate tables under out_dir and return the KPI row.

    The clean lines are staged once as Parquet, so the six aggregates read
    typed, column-pruned data instead of each re-parsing the raw input.
    """
    from custlens.session import stage_table

    clean = stage_table(clean, "clean")
    tables = {
        "monthly_revenue": monthly_revenue(clean),
        "country_revenue": country_revenue(clean),
        "top_products": top_products(clean),
        "customer_monthly": customer_monthly(clean),
        "customer_products": customer_products(clean),
        "kpis": kpis(clean),
    }

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        path = os.path.join(out_dir, name)
        if name in BY_CUSTOMER:
            write_by_customer(df, path)
        else:
            df.write.mode("overwrite").parquet(path)

    # The six writes are independent jobs over the same staged table; submitting them
    # together lets the scheduler fill idle executors while small jobs finish.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables.items()))
    return read_aggregate(clean.sparkSession, out_dir, "kpis")


def read_aggregate(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    path = os.path.join(out_dir, name)
    if name not in AGGREGATE_TABLES:
        raise ValueError(f"Unknown aggregate table '{name}'")
    return read_by_customer(spark, path) if name in BY_CUSTOMER else read_stored(spark, path)


# ---------------------------------------------------------------- oracle SQL

MONTHLY_REVENUE_SQL = f"""WITH {CLEAN_CTE}
SELECT date_trunc('month', InvoiceDate)::TIMESTAMP AS InvoiceMonth, sum(TotalAmount) AS Revenue,
       count(DISTINCT Invoice) AS Orders, count(DISTINCT CustomerID) AS Customers
FROM clean GROUP BY 1"""

COUNTRY_REVENUE_SQL = f"""WITH {CLEAN_CTE}
SELECT Country, sum(TotalAmount) AS Revenue, count(DISTINCT CustomerID) AS Customers,
       count(DISTINCT Invoice) AS Orders
FROM clean GROUP BY 1"""

TOP_PRODUCTS_SQL = f"""WITH {CLEAN_CTE}
SELECT StockCode, Description, sum(TotalAmount) AS Revenue, sum(Quantity) AS Units,
       count(DISTINCT CustomerID) AS Customers
FROM clean GROUP BY 1, 2
ORDER BY Revenue DESC, StockCode COLLATE "C", Description COLLATE "C" LIMIT 200"""

CUSTOMER_MONTHLY_SQL = f"""WITH {CLEAN_CTE}
SELECT CustomerID, date_trunc('month', InvoiceDate)::TIMESTAMP AS InvoiceMonth,
       sum(TotalAmount) AS Revenue, count(DISTINCT Invoice) AS Orders
FROM clean GROUP BY 1, 2"""

CUSTOMER_PRODUCTS_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT CustomerID, StockCode, Description, sum(TotalAmount) AS Revenue, sum(Quantity) AS Units
      FROM clean GROUP BY 1, 2, 3)
SELECT CustomerID, StockCode, Description, Revenue, Units FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID
            ORDER BY Revenue DESC, StockCode COLLATE "C", Description COLLATE "C") AS rn FROM t)
WHERE rn <= 15"""

CUSTOMER_TOP_PRODUCTS_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT StockCode, Description, sum(TotalAmount) AS Revenue, sum(Quantity) AS Units
      FROM clean WHERE CustomerID = 90017 GROUP BY 1, 2)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY Revenue DESC, StockCode COLLATE "C", Description COLLATE "C")::INTEGER AS rank,
         StockCode, Description, Revenue, Units FROM t)
WHERE rank <= 10"""

CUSTOMER_TREND_SQL = f"""WITH {CLEAN_CTE}
SELECT date_trunc('month', InvoiceDate)::TIMESTAMP AS InvoiceMonth, sum(TotalAmount) AS Revenue,
       count(DISTINCT Invoice) AS Orders
FROM clean WHERE CustomerID = 90017 GROUP BY 1"""

KPIS_SQL = f"""WITH {CLEAN_CTE}
SELECT sum(TotalAmount) AS total_revenue, count(DISTINCT CustomerID) AS unique_customers,
       count(*) AS total_transactions, count(DISTINCT Invoice) AS total_orders,
       sum(TotalAmount) / count(DISTINCT Invoice) AS avg_order_value,
       strftime(min(InvoiceDate), '%Y-%m-%d %H:%M:%S') AS date_min,
       strftime(max(InvoiceDate), '%Y-%m-%d %H:%M:%S') AS date_max,
       count(DISTINCT Country) AS countries
FROM clean"""

TOP_COUNTRIES_SQL = COUNTRY_REVENUE_SQL + ' ORDER BY Revenue DESC, Country COLLATE "C" LIMIT 10'


# ---------------------------------------------------------------- jobs

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(invoice_lines(spark, data_dir))


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(_clean(spark, data_dir))


def country_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_revenue(_clean(spark, data_dir))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products(_clean(spark, data_dir))


def customer_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_monthly(_clean(spark, data_dir))


def customer_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_products(_clean(spark, data_dir))


def customer_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_top_products(_clean(spark, data_dir))


def customer_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_trend(_clean(spark, data_dir))


def kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis(_clean(spark, data_dir))


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from custlens.plans.cleaning import staged_clean

    return top_customers(customer_features(staged_clean(spark, data_dir)))


def top_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_countries(country_revenue(_clean(spark, data_dir)))


def customer_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_ids(_clean(spark, data_dir).select("CustomerID").distinct())


def analytics_store_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from custlens.session import work_path
    import uuid

    out_dir = work_path(spark, "analytics_store", uuid.uuid4().hex)
    return build_analytics_store(_clean(spark, data_dir), out_dir)


def _features_sql(select: str) -> str:
    from custlens.plans.features import CUSTOMER_FEATURES_CTE

    return f"WITH {CLEAN_CTE}, feat_src AS (SELECT * FROM clean), {CUSTOMER_FEATURES_CTE} {select}"


TOP_CUSTOMERS_SQL = _features_sql(
    "SELECT CustomerID, Monetary, Frequency, Recency, Country FROM features ORDER BY Monetary DESC, CustomerID LIMIT 20"
)
CUSTOMER_IDS_SQL = _features_sql(
    "SELECT CustomerID, (SELECT count(*) FROM features) AS total FROM features ORDER BY CustomerID LIMIT 100"
)
