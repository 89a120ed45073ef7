"""The prediction audit log's batches, pages and summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.operators.ranking import exact_quantiles
from custlens.plans.audit_log import LOG_COLUMNS, AuditLog
from custlens.plans.registry import production_version
from custlens.sources.tables import read_table
from custlens.operators.scalars import attach_row
from custlens.session import work_path


def in_batches(rows: DataFrame, size: int = 5) -> DataFrame:
    """Tag rows of a stored table with a batch id: runs of `size` consecutive rows of one file.

    The id comes from the file and the row's place in it, not from how Spark splits the input,
    so a replay on another cluster finds the same batches.
    """
    place = F.floor(F.col("_metadata.row_index") / F.lit(size))
    return rows.select("*", F.xxhash64("_metadata.file_path", place).alias("_batch"))


def history_read(
    log_df: DataFrame,
    customer_id: int | None = None,
    min_churn_probability: float | None = None,
    limit: int = 100,
) -> DataFrame:
    limit = max(1, min(int(limit), 5000))
    matching = log_df
    if customer_id is not None:
        matching = matching.where(F.col("customer_id") == F.lit(int(customer_id)))
    if min_churn_probability is not None:
        matching = matching.where(F.col("churn_probability") >= F.lit(float(min_churn_probability)))
    n_match = matching.agg(F.count(F.lit(1))).scalar()
    n_total = log_df.agg(F.count(F.lit(1))).scalar()
    order = [F.desc("timestamp"), F.asc("customer_id"), F.asc("latency_ms")]
    page = matching.orderBy(*order).limit(limit)
    return page.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        *LOG_COLUMNS,
        F.round(F.col("churn_probability") * 100, 1).alias("churn_pct"),
        F.round(F.col("predicted_clv"), 0).alias("clv_rounded"),
        n_match.alias("matching"),
        n_total.alias("total_recorded"),
    )


def history_page_stats(
    log_df: DataFrame, customer_id: int | None = None, min_churn_probability: float | None = None, limit: int = 200
) -> DataFrame:
    """Rows in the log, rows on the page of `history_read`, and the mean latency of the rows on it."""
    page = history_read(log_df, customer_id, min_churn_probability, limit)
    shown = page.agg(F.count(F.lit(1)).alias("returned"), F.avg("latency_ms").alias("avg_latency_ms"))
    total = log_df.agg(F.count(F.lit(1))).scalar()
    return shown.select(total.alias("total_recorded"), "returned", "avg_latency_ms")


def history_summary(log_df: DataFrame, registry: DataFrame) -> DataFrame:
    base = log_df.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.round(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
        F.round(F.avg("churn_probability"), 4).alias("avg_churn_probability"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    p95 = exact_quantiles(log_df.select("latency_ms"), "latency_ms", [0.95]).select(
        F.round(F.col("q_0"), 2).alias("p95_latency_ms")
    )
    return attach_row(base, p95).select(
        "total_predictions",
        "avg_latency_ms",
        "p95_latency_ms",
        "avg_churn_probability",
        F.when(F.col("total_predictions") > 0, F.col("unique_customers")).alias("unique_customers"),
        production_version(registry).alias("model_version"),
    )


def history_by_segment(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.round(F.avg("churn_probability"), 4).alias("avg_churn_probability"),
        F.round(F.avg("predicted_clv"), 4).alias("avg_predicted_clv"),
        F.round(F.avg("latency_ms"), 4).alias("avg_latency_ms"),
    )


# ---------------------------------------------------------------- oracle SQL

HISTORY_APPEND_SQL = "SELECT * FROM prediction_log"

HISTORY_READ_SQL = """SELECT row_number() OVER (ORDER BY timestamp DESC, customer_id, latency_ms)::INTEGER AS position, *,
       round(churn_probability * 100, 1) AS churn_pct, round(predicted_clv, 0) AS clv_rounded,
       (SELECT count(*) FROM prediction_log) AS matching, (SELECT count(*) FROM prediction_log) AS total_recorded
FROM prediction_log ORDER BY timestamp DESC, customer_id, latency_ms LIMIT 100"""

HISTORY_PAGE_STATS_SQL = """SELECT (SELECT count(*) FROM prediction_log) AS total_recorded, count(*) AS returned, avg(latency_ms) AS avg_latency_ms
FROM (SELECT latency_ms FROM prediction_log ORDER BY timestamp DESC, customer_id, latency_ms LIMIT 200)"""

HISTORY_SUMMARY_SQL = """WITH best AS (
  SELECT version FROM (
    SELECT version, row_number() OVER (ORDER BY trained_at::TIMESTAMPTZ DESC, version COLLATE "C" DESC) AS rn
    FROM model_registry WHERE status = 'production' AND task = 'churn') WHERE rn = 1)
SELECT count(*) AS total_predictions, round(avg(latency_ms), 2) AS avg_latency_ms,
       round(quantile_cont(latency_ms, 0.95), 2) AS p95_latency_ms,
       round(avg(churn_probability), 4) AS avg_churn_probability,
       CASE WHEN count(*) > 0 THEN count(DISTINCT customer_id) END AS unique_customers,
       coalesce((SELECT version FROM best), 'unregistered') AS model_version
FROM prediction_log"""

HISTORY_BY_SEGMENT_SQL = """SELECT cluster_label, count(*) AS predictions,
       round(avg(churn_probability), 4) AS avg_churn_probability, round(avg(predicted_clv), 4) AS avg_predicted_clv,
       round(avg(latency_ms), 4) AS avg_latency_ms
FROM prediction_log GROUP BY 1"""


# ---------------------------------------------------------------- jobs

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def history_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as successive 5-row batches into a fresh audit table and read it back."""
    audit = AuditLog(spark, work_path(spark, "audit_log", uuid.uuid4().hex))
    audit.append_batches(in_batches(_log(spark, data_dir), 5), "_batch")
    return audit.read()


def history_compaction_job(spark: SparkSession, data_dir: str, appends: int = 3) -> DataFrame:
    """Append the log's 5-row batches in several goes, merge files after each, and read everything back."""
    audit = AuditLog(spark, work_path(spark, "audit_log", uuid.uuid4().hex))
    batches = in_batches(_log(spark, data_dir), 5)
    for i in range(appends):
        audit.append_batches(batches.where(F.pmod("_batch", F.lit(appends)) == i), "_batch")
        audit.merge()
    return audit.read()


def history_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_read(_log(spark, data_dir))


def history_page_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_page_stats(_log(spark, data_dir))


def history_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_summary(_log(spark, data_dir), read_table(spark, data_dir, "model_registry"))


def history_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_by_segment(_log(spark, data_dir))
