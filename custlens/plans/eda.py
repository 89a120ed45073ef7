"""Exploration tables: per-customer stats, describe, missing values, histograms, target shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.histogram import equal_width_histogram
from custlens.operators.ranking import exact_quantiles_by
from custlens.plans.cleaning import CLEAN_CTE, clean_transactions
from custlens.plans.features import clv_dataset
from custlens.sources.tables import RAW_COLUMNS, invoice_lines
from custlens.operators.scalars import attach_row

DESCRIBE_COLUMNS = ["Quantity", "Price", "TotalAmount"]


def eda_customer_stats(clean: DataFrame) -> DataFrame:
    return clean.groupBy("CustomerID").agg(
        F.count_distinct("Invoice").alias("invoices"),
        F.avg("TotalAmount").alias("avg_order_value"),
        F.sum("TotalAmount").alias("total_spend"),
    )


def eda_describe(clean: DataFrame, columns: list[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per numeric column.

    The columns are unpivoted into (column, value) rows, so moments and the
    exact distributed quartiles of every column come from one grouped pass.
    """
    long = clean.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value")
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles_by(long, ["column"], "value", [0.25, 0.5, 0.75])
    return moments.join(quarts, "column", "left").select(
        "column", "count", "mean", "std", "min",
        F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"), "max",
    )


def eda_missing(raw: DataFrame) -> DataFrame:
    """Null-or-empty count per raw column, only columns with any, largest first."""
    counts = raw.agg(
        *[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(c) for c in RAW_COLUMNS]
    )
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in RAW_COLUMNS])
        ).alias("m")
    ).select("m.column", "m.missing")
    return stacked.where(F.col("missing") > 0).orderBy(F.desc("missing"), "column")


def eda_spend_histogram(stats: DataFrame) -> DataFrame:
    spend = equal_width_histogram(stats, "total_spend", 50).withColumn("measure", F.lit("total_spend"))
    inv = equal_width_histogram(stats, "invoices", 40).withColumn("measure", F.lit("invoices"))
    return spend.unionByName(inv).select("measure", "bin", "lower", "upper", "customers")


def clv_target_profile(dataset: DataFrame, target: str = "FutureRevenue") -> DataFrame:
    """Zero share, population skewness of y and log(1+y), and the top customer's share of Σy²."""
    y = F.col(target).cast("double")
    ly = F.log1p(y)
    base = dataset.select(y.alias("y"), ly.alias("ly"))
    m = base.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("ly").alias("mly"),
        F.avg(F.when(F.col("y") == 0, 1.0).otherwise(0.0)).alias("zero_share"),
        F.max(F.col("y") * F.col("y")).alias("max_sq"),
        F.sum(F.col("y") * F.col("y")).alias("sum_sq"),
    )
    centred = attach_row(base, m).agg(
        F.first("n").alias("n"),
        F.first("zero_share").alias("zero_share"),
        F.avg(F.pow(F.col("y") - F.col("my"), 2)).alias("m2"),
        F.avg(F.pow(F.col("y") - F.col("my"), 3)).alias("m3"),
        F.avg(F.pow(F.col("ly") - F.col("mly"), 2)).alias("l2"),
        F.avg(F.pow(F.col("ly") - F.col("mly"), 3)).alias("l3"),
        F.first("max_sq").alias("max_sq"),
        F.first("sum_sq").alias("sum_sq"),
    )
    return centred.select(
        F.col("n").cast("bigint"),
        "zero_share",
        F.when(F.col("m2") > 0, F.col("m3") / F.pow(F.col("m2"), 1.5)).alias("skew"),
        F.when(F.col("l2") > 0, F.col("l3") / F.pow(F.col("l2"), 1.5)).alias("log_skew"),
        F.when(F.col("sum_sq") > 0, F.col("max_sq") / F.col("sum_sq")).alias("top_sq_share"),
    )


# ---------------------------------------------------------------- oracle SQL

EDA_CUSTOMER_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT CustomerID, count(DISTINCT Invoice) AS invoices, avg(TotalAmount) AS avg_order_value,
       sum(TotalAmount) AS total_spend FROM clean GROUP BY 1"""

EDA_DESCRIBE_SQL = f"""WITH {CLEAN_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM clean"""
    for c in DESCRIBE_COLUMNS
)

EDA_MISSING_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS missing FROM invoice_lines"""
    for c in RAW_COLUMNS
) + "\n) WHERE missing > 0"

EDA_SPEND_HISTOGRAM_SQL = f"""WITH {CLEAN_CTE},
s AS (SELECT CustomerID, count(DISTINCT Invoice)::DOUBLE AS invoices, sum(TotalAmount) AS total_spend
      FROM clean GROUP BY 1),
m AS (SELECT 'total_spend' AS measure, 50 AS bins, total_spend AS v FROM s
      UNION ALL SELECT 'invoices', 40, invoices FROM s),
r AS (SELECT measure, bins, min(v) AS lo, max(v) AS hi FROM m GROUP BY 1, 2),
b AS (SELECT r.measure, g.bin::INTEGER AS bin, r.lo, r.hi, r.bins FROM r, range(0, 50) g(bin) WHERE g.bin < r.bins),
c AS (SELECT m.measure,
        CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((m.v - r.lo) / ((r.hi - r.lo) / r.bins)), r.bins - 1) END AS bin,
        count(*) AS n
      FROM m JOIN r USING (measure) GROUP BY 1, 2)
SELECT b.measure, b.bin, b.lo + b.bin * (b.hi - b.lo) / b.bins AS lower,
       b.lo + (b.bin + 1) * (b.hi - b.lo) / b.bins AS upper, coalesce(c.n, 0) AS customers
FROM b LEFT JOIN c ON b.measure = c.measure AND b.bin = c.bin"""


def _clv_sql(select: str) -> str:
    from custlens.plans.features import CLV_DATASET_SQL

    return f"WITH clv AS ({CLV_DATASET_SQL}) {select}"


CLV_TARGET_PROFILE_SQL = _clv_sql(
    """SELECT count(*) AS n, avg(CASE WHEN FutureRevenue = 0 THEN 1.0 ELSE 0.0 END) AS zero_share,
       CASE WHEN var_pop(FutureRevenue) > 0 THEN
         avg(power(FutureRevenue - (SELECT avg(FutureRevenue) FROM clv), 3)) / power(var_pop(FutureRevenue), 1.5) END AS skew,
       CASE WHEN var_pop(ln(1 + FutureRevenue)) > 0 THEN
         avg(power(ln(1 + FutureRevenue) - (SELECT avg(ln(1 + FutureRevenue)) FROM clv), 3))
           / power(var_pop(ln(1 + FutureRevenue)), 1.5) END AS log_skew,
       CASE WHEN sum(FutureRevenue * FutureRevenue) > 0 THEN
         max(FutureRevenue * FutureRevenue) / sum(FutureRevenue * FutureRevenue) END AS top_sq_share
FROM clv"""
)


# ---------------------------------------------------------------- jobs

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(invoice_lines(spark, data_dir))


def eda_customer_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda_customer_stats(_clean(spark, data_dir))


def eda_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda_describe(_clean(spark, data_dir))


def eda_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda_missing(invoice_lines(spark, data_dir))


def eda_spend_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda_spend_histogram(eda_customer_stats(_clean(spark, data_dir)))


def clv_target_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from custlens.plans.cleaning import staged_clean

    return clv_target_profile(clv_dataset(staged_clean(spark, data_dir)))
