"""Model registry lookups, deployed-model view and feature-name prettifying.

The registry is a small table that does not grow with the data; every lookup is
a filter or a per-task window over it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.sources.tables import read_table
from custlens.operators.scalars import attach_row
from custlens.session import path_exists

TASKS = ["segmentation", "clv", "churn"]
UNREGISTERED = "unregistered"


def production_records(registry: DataFrame) -> DataFrame:
    """Per task: the production record with the latest trained_at instant, ties by greater version."""
    prod = registry.where(F.col("status") == "production").withColumn(
        "_trained", F.try_to_timestamp(F.col("trained_at"))
    )
    w = Window.partitionBy("task").orderBy(F.desc_nulls_last("_trained"), F.desc("version"))
    best = prod.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    grid = registry.sparkSession.createDataFrame([(t,) for t in TASKS], "task string")
    rounded = F.transform(
        F.col("metrics"), lambda m: F.struct(m["name"].alias("name"), F.round(m["value"], 6).alias("value"))
    )
    return grid.join(best, "task", "left").select(
        "task", "name", "version", "algorithm", F.col("feature_list").alias("features"), rounded.alias("metrics")
    )


def model_registry_lookup(registry: DataFrame) -> DataFrame:
    recs = production_records(registry)
    churn_version = recs.where(F.col("task") == "churn").agg(F.max("version")).scalar()
    return recs.withColumn("production_version", F.coalesce(churn_version, F.lit(UNREGISTERED)))


def production_version(registry: DataFrame) -> Column:
    """Scalar subquery: version of the production churn model, or 'unregistered'."""
    recs = production_records(registry)
    return recs.where(F.col("task") == "churn").agg(
        F.coalesce(F.max("version"), F.lit(UNREGISTERED))
    ).scalar()


def model_info(registry: DataFrame, meta: DataFrame | None) -> DataFrame:
    counts = registry.agg(
        F.count(F.lit(1)).alias("registered_models"),
        F.count_if(F.col("status") == "production").alias("production_models"),
    ).select(production_version(registry).alias("production_version"), "registered_models", "production_models")
    if meta is None:
        return counts.select("*", F.lit(None).cast("bigint").alias("feature_rows"), F.lit(None).cast("bigint").alias("feature_customers"))
    m = meta.select(F.col("source_rows").alias("feature_rows"), F.col("customer_count").alias("feature_customers"))
    return attach_row(counts, m)


def pretty_name(col: Column) -> Column:
    """Readable transformed-feature name: drop 'num__'/'cat__', 'Country_' → 'Country=' and
    'ClusterLabel_' → 'Cluster='. Applying it twice changes nothing further."""
    s = F.replace(F.replace(col, F.lit("num__"), F.lit("")), F.lit("cat__"), F.lit(""))
    s = F.replace(s, F.lit("ClusterLabel_"), F.lit("Cluster="))
    return F.replace(s, F.lit("Country_"), F.lit("Country="))


def pretty_feature_names(lookup: DataFrame) -> DataFrame:
    exploded = lookup.where(F.col("features").isNotNull()).select(
        "task", F.posexplode("features").alias("_pos", "feature")
    )
    return exploded.select(
        "task", (F.col("_pos") + 1).cast("int").alias("position"), "feature", pretty_name(F.col("feature")).alias("pretty")
    )


def write_registry(records: DataFrame, path: str) -> None:
    """Replace the whole registry at once (a registration is one overwrite)."""
    records.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- oracle SQL

_LOOKUP_CTE = """best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY task ORDER BY trained_at::TIMESTAMPTZ DESC NULLS LAST, version COLLATE "C" DESC) AS rn
    FROM model_registry WHERE status = 'production') WHERE rn = 1),
tasks AS (SELECT * FROM (VALUES ('segmentation'), ('clv'), ('churn')) t(task)),
lookup AS (
  SELECT t.task, b.name, b.version, b.algorithm, b.feature_list AS features,
         list_transform(b.metrics, lambda m: {'name': m.name, 'value': round(m.value, 6)}) AS metrics
  FROM tasks t LEFT JOIN best b USING (task))"""

MODEL_REGISTRY_LOOKUP_SQL = f"""WITH {_LOOKUP_CTE}
SELECT *, coalesce((SELECT version FROM lookup WHERE task = 'churn'), 'unregistered') AS production_version FROM lookup"""

PRETTY_FEATURE_NAMES_SQL = f"""WITH {_LOOKUP_CTE}
SELECT task, position::INTEGER AS position, feature,
       replace(replace(replace(replace(feature, 'num__', ''), 'cat__', ''), 'ClusterLabel_', 'Cluster='), 'Country_', 'Country=') AS pretty
FROM (SELECT task, unnest(features) AS feature, generate_subscripts(features, 1) AS position FROM lookup
      WHERE features IS NOT NULL)"""


# ---------------------------------------------------------------- jobs

def model_registry_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_registry_lookup(read_table(spark, data_dir, "model_registry"))


def pretty_feature_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pretty_feature_names(model_registry_lookup_job(spark, data_dir))


def model_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from custlens.plans.cleaning import clean_transactions
    from custlens.plans.features import customer_features, feature_store_meta
    from custlens.sources.tables import invoice_lines

    registry = read_table(spark, data_dir, "model_registry")
    if not path_exists(spark, os.path.join(data_dir, "invoice_lines.parquet")):
        return model_info(registry, None)
    clean = clean_transactions(invoice_lines(spark, data_dir))
    return model_info(registry, feature_store_meta(clean, customer_features(clean)))
