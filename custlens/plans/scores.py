"""Jobs over batch model outputs (the scored customer runs).

Several scoring runs are merged into one current row per customer; dashboards,
rules and the churn training table read that current view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.ranking import exact_quantiles
from custlens.plans import decisions
from custlens.plans.cleaning import CLEAN_CTE
from custlens.plans.features import CHURN_LABELS_SQL, CUSTOMER_FEATURES_CTE, churn_labels, customer_features
from custlens.sources.tables import read_table
from custlens.operators.scalars import attach_row

SCORE_COLUMNS = ["CustomerID", "PredictedCLV", "ChurnProbability", "ClusterLabel", "model_version", "scored_at"]
DEFAULT_SEGMENT = "Regular Customers"
HISTOGRAM_BINS = 30


def latest_scores(runs: DataFrame) -> DataFrame:
    """One row per customer: the newest scored_at wins, then the greater model_version.

    max(struct(scored_at, model_version, …)) is an algebraic aggregate with
    map-side partial aggregation, so no customer's runs are ever gathered in
    one place and the result does not depend on row order.
    """
    newest = F.max(
        F.struct("scored_at", "model_version", "PredictedCLV", "ChurnProbability", "ClusterLabel")
    ).alias("s")
    return runs.groupBy("CustomerID").agg(newest).select("CustomerID", *[f"s.{c}" for c in SCORE_COLUMNS[1:]])


def merge_score_runs(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Current scores after adding a new run: re-running or adding older runs changes nothing."""
    return latest_scores(current.select(*SCORE_COLUMNS).unionByName(incoming.select(*SCORE_COLUMNS)))


def write_current_scores(scores: DataFrame, path: str) -> None:
    scores.write.mode("overwrite").parquet(path)


def high_clv_threshold(scores: DataFrame, q: float = 0.75) -> DataFrame:
    """n non-null PredictedCLV values and their exact q-quantile (linear interpolation)."""
    n = scores.agg(F.count("PredictedCLV").alias("n"))
    t = exact_quantiles(scores.select("PredictedCLV"), "PredictedCLV", [q]).select(F.col("q_0").alias("threshold"))
    return attach_row(n, t)


def threshold_value(scores: DataFrame, q: float = 0.75) -> Column:
    return exact_quantiles(scores.select("PredictedCLV"), "PredictedCLV", [q]).scalar()


def segment_mix(scores: DataFrame) -> DataFrame:
    return scores.groupBy(F.coalesce(F.col("ClusterLabel"), F.lit("Unknown")).alias("ClusterLabel")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def revenue_at_risk(scores: DataFrame, features: DataFrame, threshold: float = 0.7) -> DataFrame:
    j = scores.select("CustomerID", "ChurnProbability").join(features.select("CustomerID", "Monetary"), "CustomerID")
    risky = F.col("ChurnProbability") > F.lit(threshold)
    return j.agg(
        F.count(F.lit(1)).alias("scored_customers"),
        F.count_if(risky).alias("at_risk_customers"),
        F.coalesce(F.sum(F.when(risky, F.col("Monetary"))), F.lit(0.0)).alias("revenue_at_risk"),
    )


def high_churn_share(scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    p = F.col("ChurnProbability")
    return scores.agg(
        F.count(p).alias("n"), F.count_if(p > F.lit(threshold)).alias("_hi")
    ).select("n", F.when(F.col("n") > 0, 100.0 * F.col("_hi") / F.col("n")).alias("share_pct"))


def churn_histogram(scores: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in `bins` equal bins on [0, 1]; 1.0 goes to the last bin; all bins present."""
    p = F.col("ChurnProbability").cast("double")
    counts = (
        scores.where(p.isNotNull())
        .select(F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = scores.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def segment_points(features: DataFrame, scores: DataFrame) -> DataFrame:
    return features.select("CustomerID", "Recency", "Frequency", "Monetary").join(
        scores.select("CustomerID", "ClusterLabel"), "CustomerID", "left"
    ).select(
        "CustomerID", "Recency", "Frequency", "Monetary",
        F.coalesce(F.col("ClusterLabel"), F.lit(DEFAULT_SEGMENT)).alias("ClusterLabel"),
    )


def segment_sample(points: DataFrame, n: int = 30) -> DataFrame:
    return points.orderBy("CustomerID").limit(n)


def churn_dataset(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """Churn training table: labels + CLV score (missing → median) + segment (missing → default)."""
    joined = labels.join(scores.select("CustomerID", "PredictedCLV", "ClusterLabel"), "CustomerID", "left")
    median = exact_quantiles(joined.select("PredictedCLV"), "PredictedCLV", [0.5]).scalar()
    cols = [c for c in labels.columns if c != "ChurnLabel"]
    return joined.select(
        *cols,
        F.coalesce(F.col("PredictedCLV"), median).alias("PredictedCLV"),
        F.coalesce(F.col("ClusterLabel"), F.lit(DEFAULT_SEGMENT)).alias("ClusterLabel"),
        "ChurnLabel",
    )


# ---------------------------------------------------------------- oracle SQL

LATEST_SCORES_CTE = """latest AS (
  SELECT CustomerID, PredictedCLV, ChurnProbability, ClusterLabel, model_version, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY scored_at DESC, model_version COLLATE "C" DESC) AS rn
    FROM scored_customers) WHERE rn = 1)"""

LATEST_SCORES_SQL = f"WITH {LATEST_SCORES_CTE} SELECT * FROM latest"

_THRESHOLD = "(SELECT quantile_cont(PredictedCLV, 0.75) FROM latest)"
_NORM = """coalesce(PredictedCLV, 0.0) AS v, coalesce(ChurnProbability, 0.0) AS p,
           coalesce(ClusterLabel, 'Unknown') AS seg"""

RECOMMENDATION_ACTIONS_SQL = f"""WITH {LATEST_SCORES_CTE},
n AS (SELECT CustomerID, {_NORM} FROM latest),
a AS (SELECT CustomerID, list_filter([CASE WHEN p > 0.7 THEN 'Offer Discount' END,
                CASE WHEN v >= {_THRESHOLD} THEN 'Mark as VIP' END,
                CASE WHEN seg = 'At Risk' THEN 'Send Retention Campaign' END], lambda x: x IS NOT NULL) AS l FROM n)
SELECT CustomerID, CASE WHEN len(l) = 0 THEN ['Maintain Engagement'] ELSE l END AS Actions,
       array_to_string(CASE WHEN len(l) = 0 THEN ['Maintain Engagement'] ELSE l END, '; ') AS RecommendedActions
FROM a"""

_DECISION_CASE = """CASE WHEN p > 0.7 AND v > 5000 THEN '{0}' WHEN p > 0.7 THEN '{1}' WHEN v > 10000 THEN '{2}'
                     WHEN seg = 'At Risk' THEN '{3}' ELSE '{4}' END"""

RECOMMENDATION_DECISION_SQL = f"""WITH {LATEST_SCORES_CTE},
n AS (SELECT CustomerID, {_NORM} FROM latest)
SELECT CustomerID, seg AS CustomerSegment,
       {_DECISION_CASE.format('High', 'High', 'Medium', 'Medium', 'Low')} AS PriorityLevel,
       {_DECISION_CASE.format('High Priority Retention (Discount + Personal Outreach)', 'Offer Discount',
                              'VIP Customer - Exclusive Benefits', 'Send Retention Campaign', 'Normal Engagement')} AS RecommendedAction
FROM n"""

RULE_HITS_SQL = f"""WITH {LATEST_SCORES_CTE},
n AS (SELECT CustomerID, {_NORM} FROM latest),
r AS (SELECT {_DECISION_CASE.format('high_priority_retention', 'offer_discount', 'vip_benefits', 'retention_campaign', 'default')} AS rule FROM n),
names AS (SELECT * FROM (VALUES ('high_priority_retention'), ('offer_discount'), ('vip_benefits'),
                                ('retention_campaign'), ('default')) t(rule))
SELECT names.rule, count(r.rule) AS customers FROM names LEFT JOIN r USING (rule) GROUP BY 1"""

ACTION_COUNTS_SQL = f"""WITH a AS ({RECOMMENDATION_ACTIONS_SQL})
SELECT action, count(*) AS count FROM (SELECT unnest(string_split(RecommendedActions, '; ')) AS action FROM a)
GROUP BY 1 ORDER BY count DESC, action COLLATE "C" LIMIT 8"""

SEGMENT_MIX_SQL = f"""WITH {LATEST_SCORES_CTE}
SELECT coalesce(ClusterLabel, 'Unknown') AS ClusterLabel, count(*) AS customers FROM latest GROUP BY 1"""

HIGH_CHURN_SHARE_SQL = f"""WITH {LATEST_SCORES_CTE}
SELECT count(ChurnProbability) AS n,
       CASE WHEN count(ChurnProbability) > 0 THEN
         100.0 * count(*) FILTER (WHERE ChurnProbability > 0.7) / count(ChurnProbability) END AS share_pct
FROM latest"""

CHURN_HISTOGRAM_SQL = f"""WITH {LATEST_SCORES_CTE},
c AS (SELECT least(floor(ChurnProbability * 30), 29)::INTEGER AS bin, count(*) AS n
      FROM latest WHERE ChurnProbability IS NOT NULL GROUP BY 1)
SELECT g.bin::INTEGER AS bin, g.bin / 30.0 AS lower, (g.bin + 1) / 30.0 AS upper, coalesce(c.n, 0) AS customers
FROM range(0, 30) g(bin) LEFT JOIN c ON c.bin = g.bin"""

HIGH_CLV_THRESHOLD_SQL = f"""WITH {LATEST_SCORES_CTE}
SELECT count(PredictedCLV) AS n, quantile_cont(PredictedCLV, 0.75) AS threshold FROM latest"""

_FEATURES_WITH_LATEST = f"WITH {CLEAN_CTE}, feat_src AS (SELECT * FROM clean), {CUSTOMER_FEATURES_CTE}, {LATEST_SCORES_CTE}"

REVENUE_AT_RISK_SQL = f"""{_FEATURES_WITH_LATEST}
SELECT count(*) AS scored_customers, count(*) FILTER (WHERE l.ChurnProbability > 0.7) AS at_risk_customers,
       coalesce(sum(f.Monetary) FILTER (WHERE l.ChurnProbability > 0.7), 0.0) AS revenue_at_risk
FROM latest l JOIN features f USING (CustomerID)"""

SEGMENT_POINTS_SQL = f"""{_FEATURES_WITH_LATEST}
SELECT f.CustomerID, f.Recency, f.Frequency, f.Monetary, coalesce(l.ClusterLabel, 'Regular Customers') AS ClusterLabel
FROM features f LEFT JOIN latest l USING (CustomerID)"""

SEGMENT_SAMPLE_SQL = SEGMENT_POINTS_SQL + " ORDER BY f.CustomerID LIMIT 30"

CHURN_DATASET_SQL = f"""WITH {LATEST_SCORES_CTE}, lab AS ({CHURN_LABELS_SQL}),
j AS (SELECT lab.*, l.PredictedCLV AS pclv, l.ClusterLabel AS lbl FROM lab LEFT JOIN latest l USING (CustomerID))
SELECT CustomerID, Country, Recency, Frequency, Monetary, AverageBasketSize, PurchaseFrequency, Tenure,
       AvgInterPurchaseDays, DistinctProducts, AvgItemsPerInvoice, RecentRevenueShare, FirstPurchaseDate,
       LastPurchaseDate, coalesce(pclv, (SELECT quantile_cont(pclv, 0.5) FROM j)) AS PredictedCLV,
       coalesce(lbl, 'Regular Customers') AS ClusterLabel, ChurnLabel
FROM j"""


# ---------------------------------------------------------------- jobs

def latest_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_scores(read_table(spark, data_dir, "scored_customers"))


def current_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scoring runs and write the current-scores table (returned as written)."""
    from custlens.session import write_and_read

    return write_and_read(latest_scores_job(spark, data_dir), "current_scores")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_scores_job(spark, data_dir)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    from custlens.plans.cleaning import staged_clean

    return customer_features(staged_clean(spark, data_dir))


def recommendation_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _latest(spark, data_dir)
    return decisions.recommendation_actions(s, threshold_value(s))


def recommendation_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.recommendation_decision(_latest(spark, data_dir))


def rule_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.rule_hits(_latest(spark, data_dir))


def action_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.action_counts(recommendation_actions_job(spark, data_dir))


def segment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_mix(_latest(spark, data_dir))


def revenue_at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_at_risk(_latest(spark, data_dir), _features(spark, data_dir))


def high_churn_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_churn_share(_latest(spark, data_dir))


def churn_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_histogram(_latest(spark, data_dir))


def segment_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_points(_features(spark, data_dir), _latest(spark, data_dir))


def segment_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_sample(segment_points_job(spark, data_dir))


def high_clv_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_clv_threshold(_latest(spark, data_dir))


def churn_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from custlens.plans.cleaning import staged_clean

    labels = churn_labels(staged_clean(spark, data_dir))
    return churn_dataset(labels, _latest(spark, data_dir))
