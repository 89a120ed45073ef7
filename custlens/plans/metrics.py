"""Model-quality metrics as distributed aggregates.

Rank-based metrics (Spearman, ROC-AUC, top-decile lift) never sort all rows in
one task: they work on one row per distinct score with exact prefix sums from
the ranking operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators.ranking import average_ranks, prefix_sums
from custlens.session import materialize
from custlens.operators.scalars import attach_row


def regression_metrics(df: DataFrame, y: str, s: str) -> DataFrame:
    """n, RMSE, MAE and R² (null when all y are equal) of scores s against y."""
    e = F.col(s).cast("double") - F.col(y).cast("double")
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(y).cast("double")).alias("_var"),
    )
    return agg.select(
        "n",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"),
    )


def classification_metrics(df: DataFrame, y: str, p: str, threshold: float = 0.5) -> DataFrame:
    """n, accuracy, precision, recall, F1 at `threshold` (zero division → 0) and Brier score."""
    label = F.col(y).cast("int")
    prob = F.col(p).cast("double")
    pred = F.when(prob >= threshold, 1).otherwise(0)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((pred == 1) & (label == 1)).alias("tp"),
        F.count_if((pred == 1) & (label == 0)).alias("fp"),
        F.count_if((pred == 0) & (label == 1)).alias("fn"),
        F.count_if(pred == label).alias("ok"),
        F.avg((prob - label) * (prob - label)).alias("brier"),
    )
    prec = F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    rec = F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    return agg.select(
        "n",
        F.when(F.col("n") > 0, F.col("ok") / F.col("n")).alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        F.when((prec + rec) > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0).alias("f1"),
        "brier",
    )


def roc_auc(df: DataFrame, y: str, p: str, buckets: int | None = None) -> DataFrame:
    """Exact tie-aware ROC-AUC (Mann–Whitney), with class counts; null when a class is absent."""
    per_score = df.where(F.col(p).isNotNull()).groupBy(F.col(p).cast("double").alias("_p")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")
    )
    ranked = prefix_sums(per_score, "_p", ["_neg"], buckets)
    u = ranked.agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))).alias("_u"),
    )
    return u.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_u") / (F.col("positives") * F.col("negatives")),
        ).alias("roc_auc"),
    )


def spearman(df: DataFrame, y: str, s: str, buckets: int | None = None) -> DataFrame:
    """n and the Pearson correlation of average ranks; null when either side is constant.

    Rows are first collapsed to distinct (y, s) pairs with counts; rank tables
    (one row per distinct value) are joined to the pairs, and a weighted
    Pearson correlation is taken from sums. A very common value (e.g. zero
    revenue) is a skewed join key, which adaptive skew-join handling splits.
    """
    base = materialize(
        df.where(F.col(y).isNotNull() & F.col(s).isNotNull()).select(
            F.col(y).cast("double").alias("_y"), F.col(s).cast("double").alias("_s")
        )
    )
    pairs = base.groupBy("_y", "_s").agg(F.count(F.lit(1)).alias("_c"))
    ry = average_ranks(base.select("_y"), "_y", "_ry", buckets)
    rs = average_ranks(base.select("_s"), "_s", "_rs", buckets)
    j = pairs.join(ry, "_y").join(rs, "_s")
    c, a, b = F.col("_c"), F.col("_ry"), F.col("_rs")
    sums = j.agg(
        F.sum(c).alias("n"), F.sum(c * a).alias("sa"), F.sum(c * b).alias("sb"),
        F.sum(c * a * a).alias("saa"), F.sum(c * b * b).alias("sbb"), F.sum(c * a * b).alias("sab"),
    )
    n = F.col("n")
    cov = F.col("sab") / n - (F.col("sa") / n) * (F.col("sb") / n)
    va = F.col("saa") / n - F.pow(F.col("sa") / n, 2)
    vb = F.col("sbb") / n - F.pow(F.col("sb") / n, 2)
    tiny = 1e-12
    return sums.select(
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        F.when((va > tiny * F.pow(n, 2)) & (vb > tiny * F.pow(n, 2)), cov / F.sqrt(va * vb)).alias("spearman"),
    )


def top_decile_lift(df: DataFrame, y: str, s: str, key: str, fraction: float = 0.1, buckets: int | None = None) -> DataFrame:
    """n, top_n and lift = mean(y of the best-scored top_n rows) / mean(y); null when mean y ≤ 0.

    top_n = max(1, floor(fraction·n)); order is score descending, then smaller key.
    Scores are handled one row per distinct value; only the one score group that
    straddles the cut is ordered by key, again with prefix sums.
    """
    rows = materialize(
        df.select(F.col(key).alias("_k"), F.col(y).cast("double").alias("_y"), F.col(s).cast("double").alias("_s"))
    )
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean_y"))
    n = rows.agg(F.count(F.lit(1))).scalar()
    m = F.greatest(F.lit(1), F.floor(n * F.lit(fraction)))
    groups = rows.groupBy("_s").agg(F.count(F.lit(1)).alias("_c"), F.sum("_y").alias("_sy"))
    ranked = prefix_sums(groups.withColumn("_neg_s", -F.col("_s")), "_neg_s", ["_c"], buckets)
    full = ranked.where(F.col("_c_before") + F.col("_c") <= m).agg(F.coalesce(F.sum("_sy"), F.lit(0.0)).alias("full_y"))
    boundary = ranked.where((F.col("_c_before") < m) & (F.col("_c_before") + F.col("_c") > m))
    cut_score = boundary.agg(F.max("_s")).scalar()
    taken = boundary.agg(F.max(m - F.col("_c_before"))).scalar()
    tie_rows = rows.where(F.col("_s") == cut_score).select("_k", "_y", F.lit(1).alias("_one"))
    tie_ranked = prefix_sums(tie_rows, "_k", ["_one"], buckets)
    part = tie_ranked.where(F.col("_one_before") < taken).agg(F.coalesce(F.sum("_y"), F.lit(0.0)).alias("part_y"))
    out = attach_row(attach_row(totals, full), part)
    top_mean = (F.col("full_y") + F.col("part_y")) / m
    return out.select(
        F.col("n").cast("bigint"),
        m.cast("bigint").alias("top_n"),
        F.when(F.col("mean_y") > 0, top_mean / F.col("mean_y")).alias("lift"),
    )


# ---------------------------------------------------------------- grouped forms
# One pass for many models: rows carry a group column (e.g. the candidate model).


def regression_metrics_by(df: DataFrame, group: str, y: str, s: str) -> DataFrame:
    e = F.col(s).cast("double") - F.col(y).cast("double")
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(y).cast("double")).alias("_var"),
    )
    return agg.select(
        group, "n", F.sqrt("_mse").alias("rmse"), "mae",
        F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"),
    )


def _avg_ranks_by(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counts, value, ["_c"], group=[group])
    return ranked.select(group, value, (F.col("_c_before") + (F.col("_c") + 1) / 2.0).alias(out))


def spearman_by(df: DataFrame, group: str, y: str, s: str) -> DataFrame:
    base = df.where(F.col(y).isNotNull() & F.col(s).isNotNull()).select(
        group, F.col(y).cast("double").alias("_y"), F.col(s).cast("double").alias("_s")
    )
    pairs = base.groupBy(group, "_y", "_s").agg(F.count(F.lit(1)).alias("_c"))
    j = pairs.join(_avg_ranks_by(base, group, "_y", "_ry"), [group, "_y"]).join(
        _avg_ranks_by(base, group, "_s", "_rs"), [group, "_s"]
    )
    c, a, b = F.col("_c"), F.col("_ry"), F.col("_rs")
    sums = j.groupBy(group).agg(
        F.sum(c).alias("n"), F.sum(c * a).alias("sa"), F.sum(c * b).alias("sb"),
        F.sum(c * a * a).alias("saa"), F.sum(c * b * b).alias("sbb"), F.sum(c * a * b).alias("sab"),
    )
    n = F.col("n")
    cov = F.col("sab") / n - (F.col("sa") / n) * (F.col("sb") / n)
    va = F.col("saa") / n - F.pow(F.col("sa") / n, 2)
    vb = F.col("sbb") / n - F.pow(F.col("sb") / n, 2)
    return sums.select(
        group, n.cast("bigint").alias("n"),
        F.when((va > 1e-12 * F.pow(n, 2)) & (vb > 1e-12 * F.pow(n, 2)), cov / F.sqrt(va * vb)).alias("spearman"),
    )


def top_decile_lift_by(df: DataFrame, group: str, y: str, s: str, key: str, fraction: float = 0.1) -> DataFrame:
    """Per group: rows ordered by score descending then key, exact positions from prefix sums."""
    rows = df.select(group, F.col(key).alias("_k"), F.col(y).cast("double").alias("_y"), (-F.col(s).cast("double")).alias("_ns"), F.lit(1).alias("_one"))
    pos = prefix_sums(rows, "_ns", ["_one"], group=[group], tiebreak=["_k"])
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("_my"))
    m = F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(fraction)))
    j = pos.join(sizes, group)
    agg = j.groupBy(group).agg(
        F.first("n").alias("n"), F.first(m).alias("top_n"), F.first("_my").alias("_my"),
        F.avg(F.when(F.col("_one_before") < m, F.col("_y"))).alias("_top"),
    )
    return agg.select(group, F.col("n").cast("bigint"), F.col("top_n").cast("bigint"),
                      F.when(F.col("_my") > 0, F.col("_top") / F.col("_my")).alias("lift"))


def classification_metrics_by(df: DataFrame, group: str, y: str, p: str, threshold: float = 0.5) -> DataFrame:
    label = F.col(y).cast("int")
    prob = F.col(p).cast("double")
    pred = F.when(prob >= threshold, 1).otherwise(0)
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((pred == 1) & (label == 1)).alias("tp"),
        F.count_if((pred == 1) & (label == 0)).alias("fp"),
        F.count_if((pred == 0) & (label == 1)).alias("fn"),
        F.count_if(pred == label).alias("ok"),
        F.avg((prob - label) * (prob - label)).alias("brier"),
    )
    prec = F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    rec = F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0)
    return agg.select(
        group, "n", (F.col("ok") / F.col("n")).alias("accuracy"), prec.alias("precision"), rec.alias("recall"),
        F.when((prec + rec) > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0).alias("f1"), "brier",
    )


def roc_auc_by(df: DataFrame, group: str, y: str, p: str) -> DataFrame:
    per_score = df.where(F.col(p).isNotNull()).groupBy(group, F.col(p).cast("double").alias("_p")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")
    )
    ranked = prefix_sums(per_score, "_p", ["_neg"], group=[group])
    u = ranked.groupBy(group).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))).alias("_u"),
    )
    return u.select(
        group, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
    )
