"""How long customers stay, and what they bring in after returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.dates import month_start
from custlens.plans.cleaning import CLEAN_CTE, clean_transactions, purchases_and_returns
from custlens.sources.tables import invoice_lines


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Active customers and revenue per month since the first purchase, by month of first purchase.

    Lines are summed per customer and month before customers are looked at, so a
    customer with very many lines adds one row a month.
    """
    monthly = clean.groupBy("CustomerID", month_start(F.col("InvoiceDate")).alias("_month")).agg(F.sum("TotalAmount").alias("Revenue"))
    first = F.min("_month").over(Window.partitionBy("CustomerID"))
    cohorts = monthly.withColumn("CohortMonth", first).groupBy("CohortMonth", "_month").agg(
        F.count(F.lit(1)).alias("ActiveCustomers"), F.sum("Revenue").alias("Revenue")
    )
    offset = (F.year("_month") - F.year("CohortMonth")) * 12 + F.month("_month") - F.month("CohortMonth")
    size = F.max(F.when(F.col("_month") == F.col("CohortMonth"), F.col("ActiveCustomers"))).over(Window.partitionBy("CohortMonth"))
    return cohorts.withColumn("CohortSize", size).select(
        "CohortMonth", offset.cast("int").alias("MonthOffset"), "CohortSize", "ActiveCustomers",
        (100 * F.col("ActiveCustomers") / F.col("CohortSize")).alias("RetentionPct"), "Revenue",
    )


def customer_net_revenue(raw: DataFrame) -> DataFrame:
    """Purchases, returns and their difference per customer. Returns aren't matched to purchases."""
    amount = F.col("TotalAmount")
    sums = purchases_and_returns(raw).groupBy("CustomerID").agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("GrossRevenue"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0.0)).alias("ReturnedRevenue"),
        F.count_distinct(F.when(amount < 0, F.col("Invoice"))).alias("ReturnInvoices"),
    )
    gross, returned = F.col("GrossRevenue"), F.col("ReturnedRevenue")
    return sums.select(
        "CustomerID", gross, returned, (gross - returned).alias("NetRevenue"),
        F.when(gross > 0, returned / gross).alias("ReturnShare"), "ReturnInvoices",
    )


# ---------------------------------------------------------------- oracle SQL

COHORT_RETENTION_SQL = f"""WITH {CLEAN_CTE},
firsts AS (SELECT CustomerID, date_trunc('month', min(InvoiceDate)) AS CohortMonth FROM clean GROUP BY 1),
sizes AS (SELECT CohortMonth, count(*) AS CohortSize FROM firsts GROUP BY 1)
SELECT CohortMonth::TIMESTAMP AS CohortMonth, date_diff('month', CohortMonth, InvoiceDate)::INTEGER AS MonthOffset,
       any_value(CohortSize) AS CohortSize, count(DISTINCT CustomerID) AS ActiveCustomers,
       100.0 * count(DISTINCT CustomerID) / any_value(CohortSize) AS RetentionPct, sum(TotalAmount) AS Revenue
FROM clean JOIN firsts USING (CustomerID) JOIN sizes USING (CohortMonth) GROUP BY 1, 2"""

_MOVED_CTE = CLEAN_CTE.replace("clean AS", "moved AS").replace("trim(quantity) AS DOUBLE) > 0", "trim(quantity) AS DOUBLE) <> 0")

CUSTOMER_NET_REVENUE_SQL = f"""WITH {_MOVED_CTE},
sums AS (
  SELECT CustomerID, coalesce(sum(TotalAmount) FILTER (Quantity > 0), 0) AS GrossRevenue,
         coalesce(-sum(TotalAmount) FILTER (Quantity < 0), 0) AS ReturnedRevenue,
         count(DISTINCT Invoice) FILTER (Quantity < 0) AS ReturnInvoices
  FROM moved GROUP BY 1)
SELECT *, GrossRevenue - ReturnedRevenue AS NetRevenue,
       CASE WHEN GrossRevenue > 0 THEN ReturnedRevenue / GrossRevenue END AS ReturnShare
FROM sums"""


# ---------------------------------------------------------------- jobs

def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(clean_transactions(invoice_lines(spark, data_dir)))


def customer_net_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_net_revenue(invoice_lines(spark, data_dir))
