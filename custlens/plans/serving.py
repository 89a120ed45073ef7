"""Batch serving: request scoring with optional explanations, what-if rescoring,
model explanations and printable customer briefings.

Each job is one plan over a *set* of requests or customers: lookups are joins
against the feature table, models are applied with `transform`, and the
explanation branch only receives the rows that asked for it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.shapley import shapley_values
from custlens.plans import decisions, explain, models
from custlens.plans.aggregates import customer_products

from custlens.plans.features import NUMERIC_FEATURES, customer_features
from custlens.plans.audit_log import AuditLog
from custlens.plans.registry import pretty_name, production_version
from custlens.plans.requests import request_triage, scenario_validation, write_invalid_scenarios, write_rejected
from custlens.plans.scores import DEFAULT_SEGMENT
from custlens.plans.training import Trained, churn_inputs, score_features, stored_clean, trained_for
from custlens.session import materialize, work_path, write_and_read
from custlens.sources.tables import read_table

KEY = models.KEY
BACKGROUND_ROWS = 200
EXPLAINED_ROWS = 600
TOP_DRIVERS = 3


# ---------------------------------------------------------------- explanation scores


def explained_model(t: Trained, task: str):
    """The model whose score is explained: log-revenue for log-target CLV models (of the two-stage
    model the spend stage), revenue for the linear one, and the churn probability."""
    return t.clv.models["reg"] if task == "clv" else t.churn.model


def _names_table(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(names)), "j int, raw string").select("j", pretty_name(F.col("raw")).alias("Feature"))


def explain_rows(
    t: Trained, task: str, explained: DataFrame, background: DataFrame, orderings: int = 2, seed: int = 42, leave_out: bool = False
) -> DataFrame:
    """(CustomerID, Feature, Contribution) for raw feature rows, in the model's transformed space."""
    design = t.clv.design if task == "clv" else t.churn.design
    x = explained.select(KEY, design.array().alias("x"))
    z = background.select(KEY, design.array().alias("z"))
    phi = shapley_values(x, z, explained_model(t, task), orderings, seed, leave_out=leave_out)
    names = _names_table(explained.sparkSession, design.feature_names())
    return phi.join(F.broadcast(names), "j").select(KEY, "Feature", F.col("phi").alias("Contribution"))


def explain_task(
    t: Trained, task: str, explained_rows: int | None = EXPLAINED_ROWS, background_rows: int = BACKGROUND_ROWS, seed: int = 42
) -> DataFrame:
    """Shapley attributions of one model's score ("clv" or "churn") for a fixed-seed
    sample of its training customers (None: all of them) against a fixed-seed background sample."""
    data = t.clv_data if task == "clv" else t.churn_data
    explained = data if explained_rows is None else models.background_sample(data, explained_rows, seed)
    background = models.background_sample(data, background_rows, seed)
    return explain_rows(t, task, explained, background, seed=seed)


def explain_scores(t: Trained, explained_rows: int = EXPLAINED_ROWS, background_rows: int = BACKGROUND_ROWS, seed: int = 42) -> DataFrame:
    """Shapley attributions of the CLV and churn scores, tagged by task."""
    parts = [
        explain_task(t, task, explained_rows, background_rows, seed).select(
            F.lit(task).alias("task"), KEY, "Feature", "Contribution"
        )
        for task in ("clv", "churn")
    ]
    return parts[0].unionByName(parts[1])


def model_importance(t: Trained, task: str, background_rows: int = BACKGROUND_ROWS, seed: int = 42) -> DataFrame:
    """Global importance of one model: mean |Shapley value| per transformed feature over
    all of its training customers, ranked largest first."""
    return explain.ranked_importance(explain_task(t, task, None, background_rows, seed))


# ---------------------------------------------------------------- request scoring


def churn_drivers(features: DataFrame, t: Trained, background_rows: int = BACKGROUND_ROWS) -> DataFrame:
    """(CustomerID, drivers): each customer's top churn drivers as formatted lines, strongest first.

    Work per customer is fixed by the background size and the orderings, so the
    job grows linearly with the customers explained and spreads over the cluster.
    """
    to_explain = churn_inputs(features, t)
    background = models.background_sample(t.churn_data, background_rows)
    contrib = explain_rows(t, "churn", to_explain, background)
    lines = explain.explanation_lines(explain.top_features(contrib, TOP_DRIVERS))
    # At most TOP_DRIVERS lines per customer are gathered.
    return lines.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_l")).select(
        KEY, F.transform("_l", lambda x: x["line"]).alias("drivers")
    )


def score_customers_explained(features: DataFrame, t: Trained, model_version: Column) -> DataFrame:
    """Batch scores of every feature row with its top churn drivers."""
    scored = score_features(features, t, model_version)
    return scored.join(churn_drivers(features, t), KEY, "left").select(
        *scored.columns, F.coalesce(F.col("drivers"), F.array().cast("array<string>")).alias("top_drivers")
    )


def score_requests(
    requests: DataFrame, features: DataFrame, t: Trained, model_version: Column, errors_path: str | None = None,
    explanations: bool = True,
) -> DataFrame:
    """Score every valid request; explanations only for requests that ask for them.

    The result keeps `requested_at` so callers can write audit rows from it.
    """
    triaged = request_triage(requests, features)
    if errors_path:
        write_rejected(triaged, errors_path)
    ok = triaged.where(F.col("status") == "ok")
    wanted = ok.select(F.col("customer_id").alias(KEY)).distinct()
    feats = features.join(wanted, KEY, "left_semi")
    scored = score_features(feats, t, model_version)
    # Explanations: only customers with at least one request asking for them.
    if explanations:
        explain_ids = ok.where(F.col("include_explanations")).select(F.col("customer_id").alias(KEY)).distinct()
        drivers = churn_drivers(features.join(explain_ids, KEY, "left_semi"), t)
    else:
        drivers = scored.select(KEY, F.array().cast("array<string>").alias("drivers")).limit(0)
    v, p, s = decisions.normalised_scores(scored)
    d = decisions.decision(v, p, s)
    per_customer = scored.select(
        KEY, "ClusterLabel", "PredictedCLV", "ChurnProbability", "model_version",
        decisions.action_list(v, p, s, F.lit(t.threshold).cast("double")).alias("actions"),
        d["priority"].alias("priority"), d["action"].alias("recommended_action"),
    ).join(drivers, KEY, "left")
    out = ok.join(per_customer, ok["customer_id"] == per_customer[KEY]).select(
        "request_id", "customer_id",
        F.col("ClusterLabel").alias("cluster_label"),
        F.col("PredictedCLV").alias("predicted_clv"),
        F.col("ChurnProbability").alias("churn_probability"),
        "actions", "priority", "recommended_action",
        F.when(F.col("include_explanations"), F.coalesce(F.col("drivers"), F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>")).alias("top_drivers"),
        "model_version",
        "requested_at",
    )
    return out


def audit_rows(scored_requests: DataFrame, latency_ms: Column | None = None) -> DataFrame:
    """Audit-log projection of scored requests (timestamp = request time)."""
    return scored_requests.select(
        F.col("requested_at").alias("timestamp"),
        "customer_id", "predicted_clv", "churn_probability", "cluster_label", "recommended_action", "model_version",
        (latency_ms if latency_ms is not None else F.lit(0.0)).alias("latency_ms"),
        "request_id",
    )


def explain_requests(requests: DataFrame, features: DataFrame, t: Trained) -> DataFrame:
    """CLV and churn of every valid request that asks for explanations: two rows per request.

    Each has the prediction, a sentence, one line per top driver, and the drivers. Customers
    are explained once, however often they are requested, and against other customers only.
    """
    ok = request_triage(requests, features).where((F.col("status") == "ok") & F.col("include_explanations"))
    wanted = ok.select(F.col("customer_id").alias(KEY)).distinct()
    rows = materialize(churn_inputs(features.join(wanted, KEY, "left_semi"), t))
    predictions = t.churn.with_scores(rows)
    parts = []
    for task, data, value, wording in (
        ("clv", t.clv_data, "PredictedCLV", explain.clv_explanation_text),
        ("churn", t.churn_data, "probability", explain.churn_explanation_text),
    ):
        contributions = explain_rows(t, task, rows, models.background_sample(data, BACKGROUND_ROWS), leave_out=True)
        top = materialize(explain.top_features(contributions, TOP_DRIVERS))
        values = predictions.select(KEY, F.col(value).alias("prediction"))
        sentences = wording(top, values, KEY, "prediction").select(KEY, F.col("explanation").alias("sentence"))
        driver = F.struct("Feature", "Contribution", "AbsContribution", "Direction").alias("driver")
        line = explain.explanation_line(F.col("Feature"), F.col("Direction"), F.col("Contribution")).alias("line")
        drivers = top.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("rank", line, driver))).alias("top"))
        parts.append(values.join(sentences, KEY).join(drivers, KEY).select(
            KEY, F.lit(task).alias("task"), "prediction",
            F.concat(F.array("sentence"), F.transform("top", lambda d: d["line"])).alias("explanations"),
            F.transform("top", lambda d: d["driver"]).alias("top_features"),
        ))
    explained = parts[0].unionByName(parts[1]).withColumnRenamed(KEY, "customer_id")
    return ok.select("request_id", "customer_id").join(explained, "customer_id").select(
        "request_id", "customer_id", "task", "prediction", "explanations", "top_features"
    )


# ---------------------------------------------------------------- what-if rescoring


def _numeric_as_double(df: DataFrame, known: list[str] = NUMERIC_FEATURES) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in known else F.col(c) for c in df.columns])


def apply_overrides(features: DataFrame, scenarios: DataFrame, known: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """One row per scenario: the stored feature row with each named feature replaced
    (numeric features as doubles, so overridden values are kept exactly). Of several
    overrides of one feature, the last counts."""
    latest_first = F.reverse("overrides").alias("_ov")
    j = scenarios.select("scenario_id", F.col("customer_id").alias(KEY), latest_first).join(_numeric_as_double(features, known), KEY)

    def replaced_value(c: str) -> Column:
        named = F.filter("_ov", lambda o: o["feature"] == c)
        return F.when(F.size(named) > 0, F.get(named, F.lit(0))["value"]).otherwise(F.col(c)).alias(c)

    replaced = [replaced_value(c) if c in known else F.col(c) for c in features.columns if c != KEY]
    return j.select("scenario_id", KEY, *replaced)


def scenario_rescore(scenarios: DataFrame, features: DataFrame, t: Trained, errors_path: str | None = None) -> DataFrame:
    """Baseline and simulated scores per valid scenario; nothing is logged. The others go to
    the table at `errors_path` with their message."""
    validated = scenario_validation(scenarios, features)
    if errors_path:
        write_invalid_scenarios(validated, errors_path)
    valid = validated.where(F.col("status") == "ok").select("scenario_id")
    ok = scenarios.join(valid, "scenario_id", "left_semi")
    simulated = apply_overrides(features, ok)
    base = _numeric_as_double(features.join(ok.select(F.col("customer_id").alias(KEY)).distinct(), KEY, "left_semi"))
    # Score the baseline rows and the simulated rows in one pass, keyed by a row id.
    both = materialize(
        base.withColumn("scenario_id", F.lit(None).cast("bigint"))
        .unionByName(simulated)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    scored = score_features(both.withColumnRenamed(KEY, "_cid").withColumnRenamed("_row", KEY), t).withColumnRenamed(KEY, "_row")
    joined = both.select("_row", "scenario_id", F.col(KEY).alias("customer_id")).join(scored, "_row")
    b = joined.where(F.col("scenario_id").isNull()).select(
        "customer_id", F.col("PredictedCLV").alias("baseline_clv"), F.col("ChurnProbability").alias("baseline_churn"),
        F.col("ClusterLabel").alias("baseline_segment"),
    )
    s = joined.where(F.col("scenario_id").isNotNull()).select(
        "scenario_id", "customer_id", F.col("PredictedCLV").alias("simulated_clv"),
        F.col("ChurnProbability").alias("simulated_churn"), F.col("ClusterLabel").alias("simulated_segment"),
    )
    r = s.join(b, "customer_id")
    return r.select(
        "scenario_id", "customer_id", "baseline_clv", "simulated_clv", "baseline_churn", "simulated_churn",
        "baseline_segment", "simulated_segment",
        F.round(F.col("simulated_clv") - F.col("baseline_clv"), 2).alias("clv_delta"),
        F.round(F.col("simulated_churn") - F.col("baseline_churn"), 6).alias("churn_delta"),
        (F.col("simulated_segment") != F.col("baseline_segment")).alias("segment_changed"),
    )


def scenario_comparison(rescored: DataFrame) -> DataFrame:
    """The current and the simulated scores of each scenario as two rows, for charts."""

    def side(name: str, scores: str) -> Column:
        return F.struct(
            F.lit(name).alias("scenario"), F.col(f"{scores}_clv").alias("predicted_clv"),
            (F.col(f"{scores}_churn") * 100).alias("churn_pct"),
        )

    return rescored.select("scenario_id", "customer_id", F.inline(F.array(side("Current", "baseline"), side("Simulated", "simulated"))))


# ---------------------------------------------------------------- briefings


def customer_briefing(
    customers: DataFrame, features: DataFrame, clean: DataFrame, t: Trained, model_version: Column,
    background_rows: int = BACKGROUND_ROWS, products: int = 8,
) -> DataFrame:
    """One nested row per requested customer: headline, profile, churn drivers, top products.

    Scores and drivers come from the same models, so they fit together."""
    ids = customers.select(KEY).distinct()
    feats = features.join(ids, KEY, "left_semi")
    head = score_features(feats, t, model_version).select(KEY, "PredictedCLV", "ChurnProbability", "ClusterLabel", "model_version")
    inputs = churn_inputs(feats, t)
    contrib = explain_rows(t, "churn", inputs, models.background_sample(t.churn_data, background_rows))
    top = explain.top_features(contrib, TOP_DRIVERS)
    drivers = top.groupBy(KEY).agg(
        F.array_sort(F.collect_list(F.struct("rank", "Feature", "Contribution", "Direction"))).alias("drivers")
    )
    prods = customer_products(clean.join(ids, KEY, "left_semi"), products).groupBy(KEY).agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("Revenue")).alias("neg"), "StockCode", "Description", "Revenue", "Units"))), 1, products).alias("_p")
    ).select(KEY, F.transform("_p", lambda p: F.struct(p["StockCode"].alias("StockCode"), p["Description"].alias("Description"), p["Revenue"].alias("Revenue"), p["Units"].alias("Units"))).alias("top_products"))
    band = F.when(F.col("ChurnProbability").isNull(), F.lit("Unknown")).otherwise(explain.risk_band(F.col("ChurnProbability")))
    out = feats.join(head, KEY, "left").join(drivers, KEY, "left").join(prods, KEY, "left")
    return out.select(
        KEY,
        F.struct(
            F.round(F.col("ChurnProbability") * 100, 1).alias("churn_pct"),
            band.alias("risk_band"),
            F.col("PredictedCLV").alias("predicted_clv"),
            F.coalesce(F.col("ClusterLabel"), F.lit(DEFAULT_SEGMENT)).alias("segment"),
            "model_version",
        ).alias("headline"),
        F.struct(
            "Country", "Recency", "Frequency", "Monetary", "AverageBasketSize", "Tenure",
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("RecentRevenueShare"))).alias("RecentRevenueShare"),
            "FirstPurchaseDate", "LastPurchaseDate",
        ).alias("profile"),
        F.coalesce(F.col("drivers"), F.array()).alias("churn_drivers"),
        F.coalesce(F.col("top_products"), F.array()).alias("top_products"),
    )


# ---------------------------------------------------------------- jobs


def explain_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain_scores(trained_for(spark, data_dir))


def clv_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_importance(trained_for(spark, data_dir), "clv")


def churn_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_importance(trained_for(spark, data_dir), "churn")


def score_customers_explained_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full-history customer scored with saved models, with top churn drivers; written."""
    t = trained_for(spark, data_dir)
    feats = materialize(customer_features(stored_clean(spark, data_dir)))
    version = production_version(read_table(spark, data_dir, "model_registry"))
    return write_and_read(score_customers_explained(feats, t, version), "scored_customers_explained")


def score_requests_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained_for(spark, data_dir)
    feats = materialize(customer_features(stored_clean(spark, data_dir)))
    run = work_path(spark, "serving", uuid.uuid4().hex)
    audit = AuditLog(spark, os.path.join(run, "audit_log"))
    version = production_version(read_table(spark, data_dir, "model_registry"))
    out = materialize(
        score_requests(read_table(spark, data_dir, "score_requests"), feats, t, version, os.path.join(run, "rejected"))
    )
    audit.append(audit_rows(out), 0)
    return out.drop("requested_at")


def explain_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = materialize(customer_features(stored_clean(spark, data_dir)))
    return explain_requests(read_table(spark, data_dir, "score_requests"), feats, trained_for(spark, data_dir))


def scenario_rescore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained_for(spark, data_dir)
    feats = materialize(customer_features(stored_clean(spark, data_dir)))
    errors = work_path(spark, "scenarios", uuid.uuid4().hex, "invalid")
    return scenario_rescore(read_table(spark, data_dir, "scenario_requests"), feats, t, errors)


def customer_briefing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trained_for(spark, data_dir)
    clean = stored_clean(spark, data_dir)
    feats = materialize(customer_features(clean))
    version = production_version(read_table(spark, data_dir, "model_registry"))
    return customer_briefing(feats.select(KEY), feats, clean, t, version)


def scenario_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_comparison(scenario_rescore_job(spark, data_dir))
