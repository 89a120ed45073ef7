"""Training: segments, CLV and churn models on a temporal split, and batch scoring.

Leakage rules kept here:
* training features stop at the cutoff (history lines only); labels and the
  CLV target come from the 90 days after it;
* the churn model sees the CLV score only as out-of-fold predictions;
* serving and batch scoring use the full-history feature table and the
  full-fit models.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.scalars import attach_row
from custlens.plans import decisions, models, segments
from custlens.plans.features import churn_labels, clv_dataset, customer_features, outcomes, rfm_at_snapshot
from custlens.plans.registry import production_version, write_registry
from custlens.plans.reports import table_fingerprint
from custlens.plans.scores import DEFAULT_SEGMENT, churn_dataset
from custlens.session import materialize, path_exists, work_path
from custlens.sources.tables import read_table, table_path

_LOADERS = {
    "LinearRegressionModel": LinearRegressionModel,
    "RandomForestRegressionModel": RandomForestRegressionModel,
    "GBTRegressionModel": GBTRegressionModel,
    "GBTClassificationModel": GBTClassificationModel,
    "LogisticRegressionModel": LogisticRegressionModel,
    "RandomForestClassificationModel": RandomForestClassificationModel,
}


CLV_METRICS = ["spearman", "top_decile_lift", "rmse", "mae", "r2", "cv_r2_mean", "cv_r2_std"]
CHURN_METRICS = ["accuracy", "precision", "recall", "f1", "brier", "roc_auc", "cv_auc_mean", "cv_auc_std"]


@dataclass
class Trained:
    """Everything batch scoring needs, plus the training reports."""

    segmenter: segments.Segmenter
    clv: models.ClvModel
    churn: models.ChurnModel
    threshold: float | None
    clv_report: DataFrame | None = None
    churn_report: DataFrame | None = None
    scored: DataFrame | None = None
    report: dict = field(default_factory=dict)
    clv_data: DataFrame | None = None
    churn_data: DataFrame | None = None
    out_dir: str | None = None
    segment_table: DataFrame | None = None
    oof: DataFrame | None = None


def fit_value(clv_data: DataFrame, p: models.ModelParams, cross_validate: bool = True) -> dict:
    """The winning CLV model of one training set with its report and its out-of-fold scores."""
    # Choose by holdout Spearman; out-of-fold scores for churn, full fit for serving.
    clv_report, clv_best = models.clv_model_selection(clv_data, p, cross_validate=cross_validate)
    clv, oof = side_by_side(
        [lambda: models.fit_clv(clv_data, clv_best, p), lambda: materialize(models.out_of_fold_clv(clv_data, clv_best, p))], p
    )
    return {"clv": clv, "clv_report": clv_report, "oof": oof}


def side_by_side(steps: list[Callable], p: models.ModelParams) -> list:
    """The results of steps that don't need each other. Fits are chains of short jobs, which leave cores idle."""
    return models.in_parallel(lambda step: step(), steps, p.parallelism)


def fit_value_and_churn(
    clv_data: DataFrame, labels: DataFrame, segment_of: DataFrame, p: models.ModelParams, cross_validate: bool = True,
    value: dict | None = None,
) -> dict:
    """The winning CLV and churn models of one training set, with their reports and the churn training table.

    `segment_of` names the segment of each customer at the cutoff. Without `cross_validate` the
    winners are the same, but the reports lack the cross-validated figures, which cost most of the fits.
    `value` is the result of `fit_value` for the same customers, if it is known already.
    """
    value = value or fit_value(clv_data, p, cross_validate)
    oof = value["oof"]
    # Churn: labels + OOF CLV (missing → median) + history segment (missing → default).
    known = oof.select(models.KEY, "PredictedCLV").join(segment_of.select(models.KEY, "ClusterLabel"), models.KEY, "full")
    churn_data = models.stored_by_key(churn_dataset(labels, known), clv_data.count())
    churn_report, churn_best = models.churn_model_selection(churn_data, p, cross_validate=cross_validate)
    churn = models.fit_churn(churn_data, churn_best, p)
    return value | {"churn": churn, "churn_report": churn_report, "churn_data": churn_data}


def train_all(clean: DataFrame, p: models.ModelParams = models.ModelParams(), horizon_days: int = 90) -> Trained:
    """Segments and models from the clean lines. Reads `clean` several times, so it should be a stored table."""
    # Segments on all lines (for serving) and on history only (for the churn training set).
    rfm_all = materialize(rfm_at_snapshot(clean))
    known = models.stored_by_key(outcomes(clean, horizon_days), rfm_all.count())
    clv_data = known.drop("ChurnLabel")
    rfm_hist = known.select(models.KEY, *segments.RFM)
    value, (seg_all, inertia), (seg_hist, _) = side_by_side([
        lambda: fit_value(clv_data, p),
        lambda: segments.fit_segmenter(rfm_all, seed=p.seed),
        lambda: segments.fit_segmenter(rfm_hist, seed=p.seed),
    ], p)
    fits = fit_value_and_churn(
        clv_data, known.drop("FutureRevenue"), segments.segment_customers(rfm_hist, seg_hist), p, value=value
    )
    churn_data, churn_full = fits["churn_data"], fits["churn"]

    scored = materialize(churn_full.with_scores(churn_data).select(
        models.KEY, "PredictedCLV", "ClusterLabel", F.col("probability").alias("ChurnProbability")
    ))
    from custlens.operators.ranking import exact_quantiles

    threshold = exact_quantiles(scored, "PredictedCLV", [0.75]).first()["q_0"]
    v, pr, seg = decisions.normalised_scores(scored)
    actions = decisions.action_list(v, pr, seg, F.lit(threshold).cast("double"))
    scored = scored.select(
        models.KEY, "PredictedCLV", "ClusterLabel", "ChurnProbability",
        F.array_join(actions, "; ").alias("RecommendedActions"),
    )
    report = {
        "optimal_k": seg_all.k,
        "cluster_labels": {str(k): v for k, v in seg_all.labels.items()},
        "elbow_inertia": {str(r["k"]): r["inertia"] for r in inertia.collect()},
        "clv_best_model": fits["clv"].kind,
        "churn_best_model": churn_full.kind,
        "high_clv_threshold": threshold,
    }
    return Trained(seg_all, fits["clv"], churn_full, threshold, fits["clv_report"], fits["churn_report"], scored, report,
                   clv_data, churn_data, segment_table=segments.segment_customers(rfm_all, seg_all), oof=fits["oof"])


def training_report(t: Trained) -> DataFrame:
    """Long report: (task, model, metric, value, is_best) for every candidate metric, plus
    the chosen k and the label map as segmentation rows."""
    spark = t.clv_report.sparkSession
    clv = t.clv_report.unpivot(["model", "is_best"], CLV_METRICS, "metric", "value")
    churn = t.churn_report.unpivot(["model", "is_best"], CHURN_METRICS, "metric", "value")
    seg_rows = [("segmentation", "kmeans", "optimal_k", float(t.segmenter.k), True, None)] + [
        ("segmentation", "kmeans", f"cluster_{k}", None, True, name) for k, name in sorted(t.segmenter.labels.items())
    ]
    seg = spark.createDataFrame(seg_rows, "task string, model string, metric string, value double, is_best boolean, label string")
    return seg.unionByName(clv.select(F.lit("clv").alias("task"), "model", "metric", "value", "is_best"), allowMissingColumns=True).unionByName(
        churn.select(F.lit("churn").alias("task"), "model", "metric", "value", "is_best"), allowMissingColumns=True
    )


# ---------------------------------------------------------------- persistence


def _save_ml(model, path: str) -> dict:
    model.write().overwrite().save(path)
    return {"class": type(model).__name__, "path": path}


def _load_ml(entry: dict):
    return _LOADERS[entry["class"]].load(entry["path"])


def save_trained(spark: SparkSession, t: Trained, out_dir: str) -> None:
    """Models with their feature lists, the segmenter, threshold, reports and scored table."""
    segments.save_segmenter(spark, t.segmenter, os.path.join(out_dir, "segmenter"))
    clv_models = {name: _save_ml(m, os.path.join(out_dir, f"clv_{name}")) for name, m in t.clv.models.items()}
    churn_model = _save_ml(t.churn.model, os.path.join(out_dir, "churn_model"))
    manifest = {
        "clv": {"kind": t.clv.kind, "design": t.clv.design.to_json(), "models": clv_models,
                "feature_list": t.clv.design.feature_names()},
        "churn": {"kind": t.churn.kind, "design": t.churn.design.to_json(), "model": churn_model,
                  "feature_list": t.churn.design.feature_names()},
        "threshold": t.threshold,
        "report": t.report,
    }
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "manifest")
    )
    tables = {"segments": t.segment_table, "scored_customers": t.scored, "clv_report": t.clv_report, "churn_report": t.churn_report,
              "clv_training_set": t.clv_data, "churn_training_set": t.churn_data, "out_of_fold_clv": t.oof}
    for name, df in tables.items():
        if df is not None:
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    if t.clv_report is not None:
        training_report(t).write.mode("overwrite").parquet(os.path.join(out_dir, "training_report"))
        clv_importance(t).write.mode("overwrite").parquet(os.path.join(out_dir, "clv_feature_importance"))
        churn_importance(t).write.mode("overwrite").parquet(os.path.join(out_dir, "churn_feature_importance"))


def load_trained(spark: SparkSession, out_dir: str) -> Trained:
    m = json.loads(spark.read.parquet(os.path.join(out_dir, "manifest")).first()["manifest"])
    seg = segments.load_segmenter(spark, os.path.join(out_dir, "segmenter"))
    clv = models.ClvModel(m["clv"]["kind"], models.Design.from_json(m["clv"]["design"]),
                          {k: _load_ml(v) for k, v in m["clv"]["models"].items()})
    churn = models.ChurnModel(m["churn"]["kind"], models.Design.from_json(m["churn"]["design"]), _load_ml(m["churn"]["model"]))
    def table(name):
        path = os.path.join(out_dir, name)
        return spark.read.parquet(path) if path_exists(spark, path) else None

    return Trained(seg, clv, churn, m["threshold"], table("clv_report"), table("churn_report"), table("scored_customers"),
                   m["report"], table("clv_training_set"), table("churn_training_set"), out_dir, table("segments"), table("out_of_fold_clv"))


def _importance(names: list[str], model) -> list[tuple[str, float]]:
    if hasattr(model, "featureImportances"):
        vals = model.featureImportances.toArray().tolist()
    else:
        vals = [abs(float(c)) for c in model.coefficients.toArray().tolist()]
    return [(n, float(v)) for n, v in zip(names, vals)]


def clv_importance(t: Trained) -> DataFrame:
    """Per transformed feature: the fitted model's importance (trees: impurity gain share;
    linear: |coefficient| on standardised inputs)."""
    spark = t.clv_report.sparkSession
    from custlens.plans.registry import pretty_name

    reg = t.clv.models["reg"]
    rows = _importance(t.clv.design.feature_names(), reg)
    return spark.createDataFrame(rows, "feature string, importance double").withColumn("Feature", pretty_name(F.col("feature")))


def churn_importance(t: Trained) -> DataFrame:
    spark = t.churn_report.sparkSession
    from custlens.plans.registry import pretty_name

    rows = _importance(t.churn.design.feature_names(), t.churn.model)
    return spark.createDataFrame(rows, "feature string, importance double").withColumn("Feature", pretty_name(F.col("feature")))


def registry_records(t: Trained, dataset: DataFrame, at: datetime) -> DataFrame:
    """One registry row per trained model: version, inputs, metrics and the fingerprint of the data behind it."""
    if t.clv_report is None or t.churn_report is None:
        raise ValueError("models without a training report cannot be registered")

    def winner(report: DataFrame, names: list[str]) -> DataFrame:
        metrics = F.array(*[F.struct(F.lit(n).alias("name"), F.round(n, 6).alias("value")) for n in names])
        return report.where("is_best").select(F.col("model").alias("algorithm"), metrics.alias("metrics"))

    clusters = F.array(F.struct(F.lit("n_clusters").alias("name"), F.lit(float(t.segmenter.k)).alias("value")))
    segmenter = dataset.select(F.lit("KMeans").alias("algorithm"), clusters.alias("metrics"))
    parts = [
        ("clv_regressor", "clv", models.NUMERIC_FEATURES + ["Country"], winner(t.clv_report, CLV_METRICS)),
        ("churn_classifier", "churn", models.CHURN_NUMERIC + ["ClusterLabel"], winner(t.churn_report, CHURN_METRICS)),
        ("rfm_segmenter", "segmentation", segments.RFM, segmenter),
    ]
    at = at.astimezone(timezone.utc)
    rows = [
        attach_row(chosen, dataset.select(F.col("fingerprint").alias("dataset_version"))).select(
            F.lit(name).alias("name"), F.lit(at.strftime("v%Y%m%d.%H%M")).alias("version"), "algorithm", F.lit(task).alias("task"),
            F.lit(at.isoformat(timespec="seconds")).alias("trained_at"), "dataset_version",
            F.array(*map(F.lit, inputs)).alias("feature_list"), "metrics", F.lit("production").alias("status"),
            F.lit("best candidate of its training run").alias("notes"),
        )
        for name, task, inputs, chosen in parts
    ]
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- scoring


def churn_inputs(features: DataFrame, t: Trained) -> DataFrame:
    """Feature rows with the saved segment and the full-fit CLV score, as the churn model expects."""
    label = segments.label_expr(t.segmenter, F.col("Cluster"), DEFAULT_SEGMENT)
    placed = segments.assign_clusters(features, t.segmenter).withColumn("ClusterLabel", label)
    scored = t.clv.with_scores(placed).withColumn("PredictedCLV", F.greatest(F.col("prediction"), F.lit(0.0)))
    return scored.select(*features.columns, "ClusterLabel", "PredictedCLV")


def score_features(features: DataFrame, t: Trained, model_version=None) -> DataFrame:
    """Segment, CLV (≥ 0), churn probability and actions for every feature row, in one pass without a join."""
    out = t.churn.with_scores(churn_inputs(features, t)).withColumnRenamed("probability", "ChurnProbability")
    v, p, s = decisions.normalised_scores(out)
    actions = decisions.action_list(v, p, s, F.lit(t.threshold).cast("double"))
    version = model_version if model_version is not None else F.lit("unregistered")
    return out.select(
        models.KEY, "ClusterLabel", "PredictedCLV", "ChurnProbability",
        F.array_join(actions, "; ").alias("RecommendedActions"), version.alias("model_version"),
    )


# ---------------------------------------------------------------- jobs

_MEMO: dict = {}


def stored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines, parsed once per session and state of the data: training and scoring read the same table."""
    from custlens.plans.cleaning import staged_clean

    key = ("clean", *_state(spark, data_dir))
    if key not in _MEMO:
        _MEMO[key] = staged_clean(spark, data_dir)
    return _MEMO[key]


def _state(spark: SparkSession, data_dir: str) -> tuple:
    return spark.sparkContext.applicationId, id(spark), data_dir, _files_state(spark, table_path(data_dir, "invoice_lines"))


def trained_for(spark: SparkSession, data_dir: str, p: models.ModelParams = models.ModelParams()) -> Trained:
    """Train once per session and state of the data; later calls load the saved artefacts."""
    return load_trained(spark, trained_dir(spark, data_dir, p))


def _files_state(spark: SparkSession, path: str) -> int:
    """Changes when a file of the table is added, removed or written anew. Reads no contents."""
    files = spark.read.format("binaryFile").load(path)
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def trained_dir(spark: SparkSession, data_dir: str, p: models.ModelParams = models.ModelParams()) -> str:
    """The folder with the artefacts of `trained_for`."""
    key = (*_state(spark, data_dir), repr(p))
    if key in _MEMO:
        return _MEMO[key]
    out_dir = work_path(spark, "models", uuid.uuid4().hex)
    t = train_all(stored_clean(spark, data_dir), p)
    save_trained(spark, t, out_dir)
    _MEMO[key] = out_dir
    return out_dir


def train_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(trained_dir(spark, data_dir), "scored_customers"))


def training_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(trained_dir(spark, data_dir), "training_report"))


def score_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained_for(spark, data_dir)
    feats = customer_features(stored_clean(spark, data_dir))
    version = production_version(read_table(spark, data_dir, "model_registry"))
    from custlens.session import write_and_read

    return write_and_read(score_features(feats, t, version), "scored_customers")


def register_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trained models in a new registry, and write scores that carry their version."""
    t = trained_for(spark, data_dir)
    run = work_path(spark, "registry", uuid.uuid4().hex)
    write_registry(registry_records(t, table_fingerprint(spark, data_dir), datetime.now(timezone.utc)), os.path.join(run, "models"))
    registry = spark.read.parquet(os.path.join(run, "models"))
    scored = score_features(customer_features(stored_clean(spark, data_dir)), t, production_version(registry))
    scored.write.parquet(os.path.join(run, "scored_customers"))
    return registry


def segment_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer of the full history placed on the saved k-means centres and named
    by the saved label map; clusters without a name are Regular Customers."""
    t = trained_for(spark, data_dir)
    return segments.segment_customers(rfm_at_snapshot(stored_clean(spark, data_dir)), t.segmenter)


def clv_design_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = materialize(clv_dataset(stored_clean(spark, data_dir)))
    design = models.fit_design(data, models.NUMERIC_FEATURES, "Country")
    models.save_design(spark, design, work_path(spark, "designs", uuid.uuid4().hex))
    return models.design_matrix(data, design)


def background_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.background_sample(clv_dataset(stored_clean(spark, data_dir)), 200).select(
        models.KEY, "Recency", "Frequency", "Monetary", "FutureRevenue"
    )


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = churn_labels(stored_clean(spark, data_dir)).select(models.KEY, "ChurnLabel")
    return models.stratified_split(labels, "ChurnLabel").select(models.KEY, "ChurnLabel", "holdout")


def clv_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = models.clv_model_selection(materialize(clv_dataset(stored_clean(spark, data_dir))))
    return table


def two_stage_clv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.two_stage_scores(clv_dataset(stored_clean(spark, data_dir)))


def oof_clv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The out-of-fold scores that the churn model was trained with."""
    return trained_for(spark, data_dir).oof


def churn_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained_for(spark, data_dir).churn_report
