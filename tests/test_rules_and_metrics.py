import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from custlens.plans import decisions, metrics
from custlens.plans.scores import churn_histogram, latest_scores

SCORES = "CustomerID bigint, PredictedCLV double, ChurnProbability double, ClusterLabel string"


def test_actions(spark):
    df = spark.createDataFrame(
        [(11, 40.0, 0.97, "Loyal Customers"), (12, 777.0, 0.02, "Regular Customers"), (13, 3.0, 0.3, "At Risk"), (14, 5.0, 0.33, "Champions")], SCORES
    )
    out = {r["CustomerID"]: r["Actions"] for r in decisions.recommendation_actions(df, F.lit(600.0)).collect()}
    assert out == {11: ["Offer Discount"], 12: ["Mark as VIP"], 13: ["Send Retention Campaign"], 14: ["Maintain Engagement"]}


def test_decisions_first_match(spark):
    df = spark.createDataFrame(
        [(1, 64000.0, 0.99, "Regular Customers"), (2, 12.0, 0.97, "Champions"), (3, 31000.0, 0.01, "Regular Customers"),
         (4, 30.0, 0.2, "At Risk"), (5, 44.0, 0.15, "Champions"), (6, None, None, None)], SCORES
    )
    out = {r["CustomerID"]: (r["PriorityLevel"], r["RecommendedAction"], r["CustomerSegment"]) for r in decisions.recommendation_decision(df).collect()}
    assert out[1][0] == "High" and "Retention" in out[1][1]
    assert out[2][1] == "Offer Discount" and out[3][1].startswith("VIP")
    assert out[4][1] == "Send Retention Campaign" and out[5] == ("Low", "Normal Engagement", "Champions")
    assert out[6] == ("Low", "Normal Engagement", "Unknown")
    hits = {r["rule"]: r["customers"] for r in decisions.rule_hits(df).collect()}
    assert all(v > 0 for v in hits.values()) and sum(hits.values()) == 6


def test_latest_scores_newest_wins(spark):
    rows = [(1, 10.0, 0.1, "A", "v20240105.0930", "2024-01-05 00:00:00"), (1, None, 0.2, "B", "v20240308.1415", "2024-03-08 00:00:00"),
            (2, 5.0, 0.3, "C", "v1", "2024-01-01 00:00:00"), (2, 6.0, 0.4, "D", "v2", "2024-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "CustomerID bigint, PredictedCLV double, ChurnProbability double, ClusterLabel string, model_version string, scored_at string").withColumn("scored_at", F.to_timestamp("scored_at"))
    out = {r["CustomerID"]: r for r in latest_scores(df).collect()}
    assert out[1]["PredictedCLV"] is None and out[1]["ClusterLabel"] == "B"
    assert out[2]["model_version"] == "v2"


def test_churn_histogram_edges(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, "x"), (2, 0.0, 1.0, "x"), (3, 0.0, None, "x"), (4, 0.0, 0.5, "x")], SCORES)
    h = {r["bin"]: r["customers"] for r in churn_histogram(df).collect()}
    assert len(h) == 30 and h[0] == 1 and h[29] == 1 and h[15] == 1 and sum(h.values()) == 3


def _scored(spark, ys, ss):
    return spark.createDataFrame([(i, float(y), float(s)) for i, (y, s) in enumerate(zip(ys, ss))], "CustomerID bigint, y double, s double")


def test_rmse(spark):
    r = metrics.regression_metrics(_scored(spark, [0, 0], [3, 4]), "y", "s").first()
    assert r["rmse"] == pytest.approx(math.sqrt(12.5)) and r["r2"] is None


def test_spearman(spark):
    y = list(range(50))
    assert metrics.spearman(_scored(spark, y, [2 * v for v in y]), "y", "s").first()["spearman"] == pytest.approx(1.0)
    assert metrics.spearman(_scored(spark, y, [-v for v in y]), "y", "s").first()["spearman"] == pytest.approx(-1.0)
    bigger = y[:-1] + [500000]
    assert metrics.spearman(_scored(spark, bigger, y), "y", "s").first()["spearman"] == pytest.approx(1.0)
    assert metrics.spearman(_scored(spark, [1] * 5, range(5)), "y", "s").first()["spearman"] is None


def test_spearman_ties_match_numpy(spark):
    rng = np.random.default_rng(3)
    y, s = rng.integers(0, 5, 300), rng.integers(0, 7, 300)
    got = metrics.spearman(_scored(spark, y, s), "y", "s").first()["spearman"]

    def avg_rank(a):
        order = np.argsort(a, kind="stable")
        ranks = np.empty(len(a))
        ranks[order] = np.arange(1, len(a) + 1)
        for v in np.unique(a):
            ranks[a == v] = ranks[a == v].mean()
        return ranks

    assert got == pytest.approx(np.corrcoef(avg_rank(y), avg_rank(s))[0, 1], abs=1e-12)


def test_top_decile_lift(spark):
    y = [0] * 90 + [100] * 10
    r = metrics.top_decile_lift(_scored(spark, y, range(100)), "y", "s", "CustomerID").first()
    assert r["lift"] == pytest.approx(10.0) and r["top_n"] == 10
    assert metrics.top_decile_lift(_scored(spark, [0] * 20, range(20)), "y", "s", "CustomerID").first()["lift"] is None
    ties = metrics.top_decile_lift(_scored(spark, list(range(30)), [1.0] * 30), "y", "s", "CustomerID").first()
    assert ties["lift"] == pytest.approx((0 + 1 + 2) / 3 / 14.5)


def test_roc_auc_brute_force(spark):
    rng = np.random.default_rng(5)
    y, p = rng.integers(0, 2, 200), np.round(rng.random(200), 1)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "y int, p double")
    got = metrics.roc_auc(df, "y", "p").first()["roc_auc"]
    pos, neg = p[y == 1], p[y == 0]
    want = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    assert got == pytest.approx(want, abs=1e-12)


def test_classification(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.6), (1, 0.2), (0, 0.1)], "y int, p double")
    r = metrics.classification_metrics(df, "y", "p").first()
    assert (r["accuracy"], r["precision"], r["recall"], r["f1"]) == (0.5, 0.5, 0.5, 0.5)
    none = metrics.classification_metrics(spark.createDataFrame([(0, 0.1)], "y int, p double"), "y", "p").first()
    assert none["precision"] == 0.0 and none["f1"] == 0.0


def test_both_key_spellings(spark):
    df = spark.createDataFrame([(7, 50000.0, 0.93, "Regular Customers")], "CustomerID bigint, clv_prediction double, churn_probability double, cluster_label string")
    r = decisions.recommendation_decision(df).first()
    assert r["PriorityLevel"] == "High" and r["CustomerSegment"] == "Regular Customers"
