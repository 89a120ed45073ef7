"""Rebuild everything that scoring and dashboards read, and publish it as one version.

A refresh writes all tables and models into a new folder. Readers find the newest version
through a small table of publications, which gets one row when everything else is written.
Until then they see the version before, complete; a refresh that fails changes nothing.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.plans import models, serving, training
from custlens.plans.aggregates import AGGREGATE_TABLES, BY_CUSTOMER, build_analytics_store
from custlens.plans.cleaning import preprocessing_summary
from custlens.plans.features import build_feature_store
from custlens.plans.registry import write_registry
from custlens.plans.reports import dataset_fingerprint
from custlens.session import materialize, path_exists, work_path
from custlens.sources.by_customer import MissingTableError, read_by_customer, read_stored
from custlens.sources.csv_drops import parse_csv_drops, rejected_files
from custlens.sources.tables import RAW_COLUMNS, read_table

#: Where each published table lies in its version's folder.
TABLES = {
    "clean_transactions": "feature_store/clean",
    "customer_features": "feature_store/features",
    **{name: f"analytics/{name}" for name in AGGREGATE_TABLES},
    "customer_segments": "models/segments",
    "customer_predictions": "models/scored_customers",
    "model_registry": "registry",
    "preprocessing_summary": "summary",
    "rejected_files": "rejected_files",
    "feature_store_meta": "feature_store/meta",
    "training_report": "models/training_report",
    "feature_importance": "feature_importance",
}
#: The tables in the refresh report, and the column that adds up to the revenue in each.
REPORTED = {
    "clean_transactions": "TotalAmount",
    "customer_features": "Monetary",
    "monthly_revenue": "Revenue",
    "country_revenue": "Revenue",
    "top_products": "Revenue",
    "customer_monthly": "Revenue",
    "customer_products": "Revenue",
    "kpis": "total_revenue",
    "customer_segments": "Monetary",
    "customer_predictions": None,
    "model_registry": None,
}


def refresh(lines: DataFrame, root: str, p: models.ModelParams = models.ModelParams()) -> str:
    """Build all tables from dropped CSV lines (file_name, line_no, line) and publish them; returns their folder.

    Files without the required columns are left out and listed in `rejected_files`.
    """
    spark, folder = lines.sparkSession, os.path.join(root, "versions", uuid.uuid4().hex)
    place = {name: os.path.join(folder, path) for name, path in TABLES.items()}
    rejected_files(lines).write.parquet(place["rejected_files"])
    raw = materialize(parse_csv_drops(lines).select(*RAW_COLUMNS))
    preprocessing_summary(raw).write.parquet(place["preprocessing_summary"])
    build_feature_store(raw, os.path.join(folder, "feature_store"))
    clean = spark.read.parquet(place["clean_transactions"])
    build_analytics_store(clean, os.path.join(folder, "analytics"))

    trained = training.train_all(clean, p)
    training.save_trained(spark, trained, os.path.join(folder, "models"))
    importance = [serving.model_importance(trained, task).withColumn("task", F.lit(task)) for task in ("clv", "churn")]
    importance[0].unionByName(importance[1]).write.partitionBy("task").parquet(place["feature_importance"])
    at = datetime.now(timezone.utc)
    write_registry(training.registry_records(trained, dataset_fingerprint(clean), at), place["model_registry"])

    publication = spark.createDataFrame([(at.isoformat(), folder)], "published_at string, folder string").coalesce(1)
    publication.write.mode("append").parquet(os.path.join(root, "publications"))
    return folder


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete version."""
    path = os.path.join(root, "publications")
    if not path_exists(spark, path):
        raise MissingTableError(f"Nothing is published under {root}; run a refresh first")
    return spark.read.parquet(path).orderBy(F.desc("published_at"), "folder").first()["folder"]


def published_table(spark: SparkSession, root: str, name: str, folder: str | None = None) -> DataFrame:
    """A table of the newest version. Readers of several tables pass one `folder` to all of them."""
    path = os.path.join(folder or current_version(spark, root), TABLES[name])
    return read_by_customer(spark, path) if name in {*BY_CUSTOMER, "customer_features"} else read_stored(spark, path)


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue of each table of the newest version."""
    folder = current_version(spark, root)
    rows = []
    for name, column in REPORTED.items():
        revenue = F.sum(column) if column else F.lit(None).cast("double")
        table = published_table(spark, root, name, folder)
        rows.append(table.agg(F.count(F.lit(1)).alias("row_count"), revenue.alias("revenue")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, rows)


def nightly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from all dropped files, and report on what was published."""
    root = work_path(spark, "published", uuid.uuid4().hex)
    refresh(read_table(spark, data_dir, "invoice_csv"), root)
    return refresh_report(spark, root)
