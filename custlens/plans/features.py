"""Per-customer features (RFM and behavioural) and the leakage-free training sets.

Scale notes
-----------
* One customer may hold a large share of all lines, so raw lines are never
  shuffled by CustomerID alone. Lines are first reduced to the invoice grain
  (key = customer + invoice, partial aggregation before the shuffle), then to
  the (customer, calendar day) grain, again with map-side partial aggregation.
  Only then is a per-customer window run, and each customer has at most one
  row per active day in it.
* The mean gap between consecutive invoices is computed exactly from the day
  grain: two invoices on the same calendar day are less than 24 h apart, so
  their gap in whole days is 0; only the gap from each active day's last
  invoice to the next active day's first invoice can be non-zero.
* The snapshot (latest date + 1 day) and the training cutoff are scalar
  subqueries: Spark runs them once, as a tiny aggregate, and inlines the value,
  so nothing is collected to the driver and the plan stays lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.dates import plus_days, whole_days
from custlens.plans.cleaning import CLEAN_CTE, clean_transactions
from custlens.sources.by_customer import read_by_customer, write_by_customer
from custlens.sources.tables import invoice_lines
from custlens.operators.scalars import attach_row

FEATURE_COLUMNS = [
    "CustomerID",
    "Country",
    "Recency",
    "Frequency",
    "Monetary",
    "AverageBasketSize",
    "PurchaseFrequency",
    "Tenure",
    "AvgInterPurchaseDays",
    "DistinctProducts",
    "AvgItemsPerInvoice",
    "RecentRevenueShare",
    "FirstPurchaseDate",
    "LastPurchaseDate",
]

# Numeric model inputs, in model order.
NUMERIC_FEATURES = [
    "Recency",
    "Frequency",
    "Monetary",
    "AverageBasketSize",
    "PurchaseFrequency",
    "Tenure",
    "AvgInterPurchaseDays",
    "DistinctProducts",
    "AvgItemsPerInvoice",
    "RecentRevenueShare",
]

RECENT_WINDOW_DAYS = 90
DEFAULT_HORIZON_DAYS = 90


def latest_date(clean: DataFrame) -> Column:
    """Scalar subquery: the latest InvoiceDate of the frame."""
    return clean.agg(F.max("InvoiceDate")).scalar()


def default_snapshot(clean: DataFrame) -> Column:
    return plus_days(latest_date(clean), 1)


def country_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("CustomerID", "Country").agg(F.count(F.lit(1)).alias("n"))


def _country_mode(counts: DataFrame) -> DataFrame:
    """Most frequent Country per customer; ties go to the smallest string."""
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("Country").alias("c")))
    return counts.groupBy("CustomerID").agg(best.alias("m")).select("CustomerID", F.col("m.c").alias("Country"))


def purchase_history(lines: DataFrame, products: DataFrame, countries: DataFrame, recent_start: Column | None = None) -> DataFrame:
    """What the features of each customer are made of, whatever the snapshot.

    `lines` may be invoice lines or their sums by customer, invoice and date; `products` has
    the customers' StockCodes and `countries` their line counts. With `recent_start`, the
    revenue since then is added as `recent`.
    """
    recent = {} if recent_start is None else {
        "recent": F.sum(F.when(F.col("InvoiceDate") >= recent_start, F.col("TotalAmount")).otherwise(F.lit(0.0)))
    }
    again = [F.sum(c).alias(c) for c in recent]
    invoices = lines.groupBy("CustomerID", "Invoice").agg(
        F.max("InvoiceDate").alias("inv_date"),
        F.min("InvoiceDate").alias("first_line"),
        F.sum("TotalAmount").alias("amount"),
        F.sum("Quantity").alias("items"),
        *[total.alias(c) for c, total in recent.items()],
    )
    days = invoices.groupBy("CustomerID", F.to_date("inv_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_inv"),
        F.min("inv_date").alias("day_first"),
        F.max("inv_date").alias("day_last"),
        F.min("first_line").alias("first_line"),
        F.sum("amount").alias("amount"),
        F.sum("items").alias("items"),
        *again,
    )
    by_day = Window.partitionBy("CustomerID").orderBy("day")
    gaps = days.withColumn("gap", whole_days(F.lag("day_last").over(by_day), F.col("day_first")))
    base = gaps.groupBy("CustomerID").agg(
        F.sum("n_inv").alias("Frequency"),
        F.sum("amount").alias("Monetary"),
        F.sum("items").alias("items"),
        F.min("first_line").alias("FirstPurchaseDate"),
        F.max("day_last").alias("LastPurchaseDate"),
        F.sum(F.coalesce(F.col("gap"), F.lit(0.0))).alias("gap_sum"),
        *again,
    )
    distinct = products.groupBy("CustomerID").agg(F.count_distinct("StockCode").alias("DistinctProducts"))
    return base.join(distinct, "CustomerID").join(_country_mode(countries), "CustomerID")


def features_at(history: DataFrame, snapshot: Column) -> DataFrame:
    """The 14 feature columns at a snapshot, from `purchase_history` with its `recent` column: a projection."""
    first, last = F.col("FirstPurchaseDate"), F.col("LastPurchaseDate")
    freq = F.col("Frequency")
    tenure = whole_days(first, snapshot)
    return history.select(
        "CustomerID",
        "Country",
        whole_days(last, snapshot).alias("Recency"),
        freq.cast("bigint").alias("Frequency"),
        F.col("Monetary"),
        (F.col("Monetary") / freq).alias("AverageBasketSize"),
        (freq / F.greatest(whole_days(first, last), F.lit(1.0))).alias("PurchaseFrequency"),
        tenure.alias("Tenure"),
        F.when(freq > 1, F.col("gap_sum") / (freq - 1)).otherwise(tenure).alias("AvgInterPurchaseDays"),
        F.col("DistinctProducts").cast("bigint").alias("DistinctProducts"),
        (F.col("items") / freq).alias("AvgItemsPerInvoice"),
        F.when(F.col("Monetary") > 0, F.col("recent") / F.col("Monetary")).otherwise(F.lit(0.0)).alias("RecentRevenueShare"),
        first.alias("FirstPurchaseDate"),
        last.alias("LastPurchaseDate"),
    )


def customer_features(clean: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """The 14-column feature table, one row per customer of `clean`.

    `snapshot` defaults to the frame's latest InvoiceDate + 1 day, so history
    frames get a history snapshot and full frames a full one.
    """
    s = default_snapshot(clean) if snapshot is None else snapshot
    history = purchase_history(clean, clean, country_counts(clean), plus_days(s, -RECENT_WINDOW_DAYS))
    return features_at(history, s)


def rfm_at_snapshot(clean: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Recency (whole days to S), Frequency (distinct invoices), Monetary per customer.

    A single-distinct aggregate: Spark pre-aggregates (customer, invoice) pairs
    map-side, so a hot customer never lands whole in one task.
    """
    s = default_snapshot(clean) if snapshot is None else snapshot
    agg = clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last"),
        F.count_distinct("Invoice").alias("Frequency"),
        F.sum("TotalAmount").alias("Monetary"),
    )
    return agg.select(
        "CustomerID",
        whole_days(F.col("last"), s).alias("Recency"),
        F.col("Frequency").cast("bigint"),
        "Monetary",
    )


def temporal_split(clean: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> tuple[DataFrame, DataFrame, Column, Column]:
    """History (date ≤ cutoff) and future (cutoff < date ≤ max) lines, cutoff = max − h days."""
    max_date = latest_date(clean)
    cutoff = plus_days(max_date, -horizon_days)
    history = clean.where(F.col("InvoiceDate") <= cutoff)
    future = clean.where((F.col("InvoiceDate") > cutoff) & (F.col("InvoiceDate") <= max_date))
    return history, future, max_date, cutoff


def outcomes(clean: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """History features with what each customer did over the next `horizon_days`: FutureRevenue
    (0 when none) and ChurnLabel (0 when the customer buys again, else 1)."""
    history, future, _, _ = temporal_split(clean, horizon_days)
    feats = customer_features(history)
    bought = future.groupBy("CustomerID").agg(F.sum("TotalAmount").alias("FutureRevenue"), F.lit(True).alias("bought"))
    return feats.join(bought, "CustomerID", "left").select(
        *FEATURE_COLUMNS, F.coalesce(F.col("FutureRevenue"), F.lit(0.0)).alias("FutureRevenue"),
        F.when(F.col("bought"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("ChurnLabel"),
    )


def clv_dataset(clean: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """History features plus FutureRevenue over the next `horizon_days` (0 when none)."""
    return outcomes(clean, horizon_days).drop("ChurnLabel")


def churn_labels(clean: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """History features plus ChurnLabel = 0 when the customer buys again in the window, else 1."""
    return outcomes(clean, horizon_days).drop("FutureRevenue")


def temporal_split_counts(clean: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Sizes of the history/future split, in one pass over the lines plus one per-customer pass."""
    max_date = latest_date(clean)
    cutoff = plus_days(max_date, -horizon_days)
    d = F.col("InvoiceDate")
    per_customer = clean.groupBy("CustomerID").agg(
        F.count_if(d <= cutoff).alias("h"),
        F.count_if((d > cutoff) & (d <= max_date)).alias("f"),
    )
    return per_customer.agg(
        F.sum("h").alias("history_rows"),
        F.sum("f").alias("future_rows"),
        F.count_if(F.col("h") > 0).alias("history_customers"),
        F.count_if(F.col("f") > 0).alias("future_customers"),
        F.count_if((F.col("h") > 0) & (F.col("f") == 0)).alias("churned"),
    ).select(
        max_date.alias("max_date"),
        cutoff.alias("cutoff"),
        F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce(F.col("future_rows"), F.lit(0)).cast("bigint").alias("future_rows"),
        F.col("history_customers").cast("bigint"),
        F.col("future_customers").cast("bigint"),
        F.when(F.col("history_customers") > 0, F.col("churned") / F.col("history_customers")).alias("churn_rate"),
    )


def feature_store_meta(clean: DataFrame, features: DataFrame) -> DataFrame:
    """Metadata row written beside the feature table."""
    rows = clean.agg(F.count(F.lit(1)).alias("source_rows"))
    customers = features.agg(F.count(F.lit(1)).alias("customer_count"))
    return attach_row(rows, customers).select(
        "source_rows", "customer_count", F.current_timestamp().alias("built_at")
    )


def build_feature_store(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean the raw lines, write the clean table, the feature table and its metadata row.

    The clean table is written once and read back, so the feature passes and
    the metadata scan read columnar, column-pruned Parquet instead of re-parsing
    raw text; the written table also cuts the lineage.
    """
    spark = raw.sparkSession
    clean_path, features_path, meta_path = (f"{out_dir}/clean", f"{out_dir}/features", f"{out_dir}/meta")
    clean = clean_transactions(raw)
    if clean.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        clean = clean.repartition(spark.sparkContext.defaultParallelism)
    clean.write.mode("overwrite").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    write_by_customer(customer_features(clean), features_path)
    features = read_by_customer(spark, features_path)
    feature_store_meta(clean, features).write.mode("overwrite").parquet(meta_path)
    return features


def read_feature_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The feature table written by `build_feature_store`."""
    return read_by_customer(spark, f"{out_dir}/features")


# ---------------------------------------------------------------- oracle SQL

CUSTOMER_FEATURES_CTE = r"""
feat_inv AS (
  SELECT CustomerID, Invoice, max(InvoiceDate) AS d, sum(TotalAmount) AS amount, sum(Quantity) AS items
  FROM feat_src GROUP BY 1, 2
),
feat_gap AS (
  SELECT CustomerID, avg(g) AS avg_gap FROM (
    SELECT CustomerID,
           floor(datediff('microsecond', lag(d) OVER (PARTITION BY CustomerID ORDER BY d), d) / 86400000000.0) AS g
    FROM feat_inv) WHERE g IS NOT NULL GROUP BY 1
),
feat_ctry AS (
  SELECT CustomerID, Country FROM (
    SELECT CustomerID, Country, row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, Country) AS rn
    FROM feat_src GROUP BY 1, 2) WHERE rn = 1
),
feat_snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS S FROM feat_src),
feat_base AS (
  SELECT CustomerID, min(InvoiceDate) AS first, max(InvoiceDate) AS last, sum(TotalAmount) AS Monetary,
         count(DISTINCT Invoice) AS Frequency, count(DISTINCT StockCode) AS DistinctProducts,
         sum(CASE WHEN InvoiceDate >= (SELECT S FROM feat_snap) - INTERVAL 90 DAY THEN TotalAmount ELSE 0 END) AS recent
  FROM feat_src GROUP BY 1
),
feat_bask AS (SELECT CustomerID, avg(amount) AS basket, avg(items) AS items FROM feat_inv GROUP BY 1),
features AS (
  SELECT b.CustomerID, c.Country,
         floor(datediff('microsecond', b.last, (SELECT S FROM feat_snap)) / 86400000000.0)::DOUBLE AS Recency,
         b.Frequency::BIGINT AS Frequency, b.Monetary,
         k.basket AS AverageBasketSize,
         b.Frequency / greatest(floor(datediff('microsecond', b.first, b.last) / 86400000000.0), 1) AS PurchaseFrequency,
         floor(datediff('microsecond', b.first, (SELECT S FROM feat_snap)) / 86400000000.0)::DOUBLE AS Tenure,
         coalesce(g.avg_gap, floor(datediff('microsecond', b.first, (SELECT S FROM feat_snap)) / 86400000000.0))::DOUBLE AS AvgInterPurchaseDays,
         b.DistinctProducts::BIGINT AS DistinctProducts, k.items AS AvgItemsPerInvoice,
         CASE WHEN b.Monetary > 0 THEN b.recent / b.Monetary ELSE 0 END AS RecentRevenueShare,
         b.first AS FirstPurchaseDate, b.last AS LastPurchaseDate
  FROM feat_base b JOIN feat_bask k USING (CustomerID) JOIN feat_ctry c USING (CustomerID)
  LEFT JOIN feat_gap g USING (CustomerID)
)
"""

CUSTOMER_FEATURES_SQL = f"WITH {CLEAN_CTE}, feat_src AS (SELECT * FROM clean), {CUSTOMER_FEATURES_CTE} SELECT * FROM features"

_SPLIT_CTE = f"""{CLEAN_CTE},
split AS (SELECT max(InvoiceDate) AS M, max(InvoiceDate) - INTERVAL 90 DAY AS C FROM clean),
feat_src AS (SELECT * FROM clean WHERE InvoiceDate <= (SELECT C FROM split)),
future AS (SELECT * FROM clean WHERE InvoiceDate > (SELECT C FROM split) AND InvoiceDate <= (SELECT M FROM split)),
{CUSTOMER_FEATURES_CTE}"""

CLV_DATASET_SQL = f"""WITH {_SPLIT_CTE}
SELECT f.*, coalesce(t.fr, 0.0) AS FutureRevenue
FROM features f LEFT JOIN (SELECT CustomerID, sum(TotalAmount) AS fr FROM future GROUP BY 1) t USING (CustomerID)"""

CHURN_LABELS_SQL = f"""WITH {_SPLIT_CTE}
SELECT f.*, CASE WHEN f.CustomerID IN (SELECT CustomerID FROM future) THEN 0 ELSE 1 END::INTEGER AS ChurnLabel
FROM features f"""

TEMPORAL_SPLIT_COUNTS_SQL = f"""WITH {CLEAN_CTE},
split AS (SELECT max(InvoiceDate) AS M, max(InvoiceDate) - INTERVAL 90 DAY AS C FROM clean),
h AS (SELECT * FROM clean WHERE InvoiceDate <= (SELECT C FROM split)),
f AS (SELECT * FROM clean WHERE InvoiceDate > (SELECT C FROM split) AND InvoiceDate <= (SELECT M FROM split))
SELECT (SELECT M FROM split) AS max_date, (SELECT C FROM split) AS cutoff,
       (SELECT count(*) FROM h) AS history_rows, (SELECT count(*) FROM f) AS future_rows,
       (SELECT count(DISTINCT CustomerID) FROM h) AS history_customers,
       (SELECT count(DISTINCT CustomerID) FROM f) AS future_customers,
       (SELECT avg(CASE WHEN CustomerID IN (SELECT CustomerID FROM f) THEN 0.0 ELSE 1.0 END)
          FROM (SELECT DISTINCT CustomerID FROM h)) AS churn_rate"""

RFM_AT_SNAPSHOT_SQL = f"""WITH {CLEAN_CTE}
SELECT CustomerID,
       floor(datediff('microsecond', max(InvoiceDate),
             (SELECT max(InvoiceDate) + INTERVAL 1 DAY FROM clean)) / 86400000000.0)::DOUBLE AS Recency,
       count(DISTINCT Invoice)::BIGINT AS Frequency, sum(TotalAmount) AS Monetary
FROM clean GROUP BY 1"""

FEATURE_STORE_META_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) AS source_rows, count(DISTINCT CustomerID) AS customer_count FROM clean"""


# ---------------------------------------------------------------- jobs

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    from custlens.plans.cleaning import staged_clean

    return staged_clean(spark, data_dir)


def customer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_features(_clean(spark, data_dir))


def feature_store_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write the clean table, the feature table and its metadata row; return the features."""
    import uuid

    from custlens.session import work_path

    return build_feature_store(invoice_lines(spark, data_dir), work_path(spark, "feature_store", uuid.uuid4().hex))


def rfm_at_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_at_snapshot(_clean(spark, data_dir))


def clv_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv_dataset(_clean(spark, data_dir))


def churn_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_labels(_clean(spark, data_dir))


def temporal_split_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split_counts(_clean(spark, data_dir))


def feature_store_meta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return feature_store_meta(clean, customer_features(clean))
