"""Business rules on model scores: the action list and the single prioritised decision.

Rules are data; each becomes one `when` in a generated expression, so the
whole rule set runs as a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH_CHURN = 0.7

# Action texts, in the order they are listed when several rules fire.
OFFER_DISCOUNT = "Offer Discount"
MARK_VIP = "Mark as VIP"
RETENTION_CAMPAIGN = "Send Retention Campaign"
MAINTAIN = "Maintain Engagement"

# Decision rules, first match wins: (rule name, priority, action).
DECISION_RULES = [
    ("high_priority_retention", "High", "High Priority Retention (Discount + Personal Outreach)"),
    ("offer_discount", "High", "Offer Discount"),
    ("vip_benefits", "Medium", "VIP Customer - Exclusive Benefits"),
    ("retention_campaign", "Medium", "Send Retention Campaign"),
]
DEFAULT_RULE = ("default", "Low", "Normal Engagement")


# Accepted spellings of each input, in order of preference.
CLV_NAMES = ["PredictedCLV", "clv_prediction", "predicted_clv"]
CHURN_NAMES = ["ChurnProbability", "churn_probability"]
LABEL_NAMES = ["ClusterLabel", "cluster_label"]


def _first_present(df: DataFrame, names: list[str], default: Column) -> Column:
    present = [F.col(n) for n in names if n in df.columns]
    return F.coalesce(*present, default) if present else default


def normalised_scores(df: DataFrame) -> tuple[Column, Column, Column]:
    """Scores with the documented defaults: CLV 0.0, churn 0.0, label 'Unknown'.
    Either spelling of each input is accepted (e.g. PredictedCLV or clv_prediction)."""
    v = _first_present(df, CLV_NAMES, F.lit(0.0)).cast("double")
    p = _first_present(df, CHURN_NAMES, F.lit(0.0)).cast("double")
    seg = _first_present(df, LABEL_NAMES, F.lit("Unknown"))
    return F.coalesce(v, F.lit(0.0)), F.coalesce(p, F.lit(0.0)), F.coalesce(seg, F.lit("Unknown"))


def action_list(v: Column, p: Column, seg: Column, threshold: Column) -> Column:
    """Every action whose rule holds, in rule order; none → ['Maintain Engagement']."""
    fired = F.array_compact(
        F.array(
            F.when(p > HIGH_CHURN, F.lit(OFFER_DISCOUNT)),
            F.when(threshold.isNotNull() & (v >= threshold), F.lit(MARK_VIP)),
            F.when(seg == F.lit("At Risk"), F.lit(RETENTION_CAMPAIGN)),
        )
    )
    return F.when(F.size(fired) > 0, fired).otherwise(F.array(F.lit(MAINTAIN)))


def _rule_conditions(v: Column, p: Column, seg: Column) -> list[Column]:
    return [
        (p > HIGH_CHURN) & (v > 5000),
        p > HIGH_CHURN,
        v > 10000,
        seg == F.lit("At Risk"),
    ]


def decision_rule(v: Column, p: Column, seg: Column) -> Column:
    """Name of the first matching rule."""
    expr = None
    for cond, (name, _, _) in zip(_rule_conditions(v, p, seg), DECISION_RULES):
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_RULE[0]))


def decision(v: Column, p: Column, seg: Column) -> Column:
    """struct(priority, action) of the first matching rule."""
    expr = None
    for cond, (_, prio, act) in zip(_rule_conditions(v, p, seg), DECISION_RULES):
        val = F.struct(F.lit(prio).alias("priority"), F.lit(act).alias("action"))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(
        F.struct(F.lit(DEFAULT_RULE[1]).alias("priority"), F.lit(DEFAULT_RULE[2]).alias("action"))
    )


def recommendation_actions(scores: DataFrame, threshold: Column) -> DataFrame:
    v, p, seg = normalised_scores(scores)
    return scores.select(
        "CustomerID", action_list(v, p, seg, threshold).alias("Actions")
    ).withColumn("RecommendedActions", F.array_join("Actions", "; "))


def recommendation_decision(scores: DataFrame) -> DataFrame:
    v, p, seg = normalised_scores(scores)
    d = decision(v, p, seg)
    return scores.select(
        "CustomerID",
        seg.alias("CustomerSegment"),
        d["priority"].alias("PriorityLevel"),
        d["action"].alias("RecommendedAction"),
    )


def rule_hits(scores: DataFrame) -> DataFrame:
    """Customers decided by each rule; every rule has a row (0 when unused)."""
    v, p, seg = normalised_scores(scores)
    counts = scores.select(decision_rule(v, p, seg).alias("rule")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("customers")
    )
    names = [r[0] for r in DECISION_RULES] + [DEFAULT_RULE[0]]
    spark = scores.sparkSession
    grid = spark.createDataFrame([(n,) for n in names], "rule string")
    return grid.join(counts, "rule", "left").select(
        "rule", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")
    )


def action_counts(actions: DataFrame, top: int = 8) -> DataFrame:
    exploded = actions.select(F.explode(F.split(F.col("RecommendedActions"), "; ")).alias("action"))
    return (
        exploded.groupBy("action")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "action")
        .limit(top)
    )
