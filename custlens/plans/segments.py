"""RFM segmentation: standardise, k-means with seeded restarts, elbow rule, value-based names.

Points are one row per customer with three doubles. All numbers of clusters and all
restarts share each pass over the points (`operators.kmeans`). Cluster statistics (k ≤ 10 rows)
and the label map are tiny tables that are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from custlens.plans.features import RFM_AT_SNAPSHOT_SQL, rfm_at_snapshot

from custlens.operators.kmeans import fit_all
from custlens.operators.scalars import attach_row

RFM = ["Recency", "Frequency", "Monetary"]
SCALED = [f"{c}Z" for c in RFM]
# Segment names, best to worst, for four or more clusters.
CHAMPIONS, LOYAL, REGULAR, AT_RISK, LOST = (
    "Champions",
    "Loyal Customers",
    "Regular Customers",
    "At Risk",
    "Lost Customers",
)
# With fewer than four clusters, the first k of these names are used.
SHORT_NAMES = [CHAMPIONS, LOYAL, AT_RISK]
DEFAULT_SEED = 42
DEFAULT_STARTS = 20
MIN_K, MAX_K = 2, 10


@dataclass
class Scaler:
    """Fitted standardisation: z = (x − mean) / population std (std 0 → x − mean)."""

    means: dict[str, float]
    stds: dict[str, float]

    def columns(self, cols: list[str] = RFM) -> list[Column]:
        out = []
        for c in cols:
            sd = self.stds[c] if self.stds[c] and self.stds[c] > 0 else 1.0
            out.append(((F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(sd)).alias(f"{c}Z"))
        return out


@dataclass
class Segmenter:
    """Everything scoring needs: scaler, centres and label map."""

    scaler: Scaler
    centers: list[list[float]]
    labels: dict[int, str] = field(default_factory=dict)
    k: int = 0


def fit_scaler(rfm: DataFrame, cols: list[str] = RFM) -> Scaler:
    row = rfm.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    return Scaler({c: float(row[f"m_{c}"] or 0.0) for c in cols}, {c: float(row[f"s_{c}"] or 0.0) for c in cols})


def rfm_scaled(rfm: DataFrame) -> DataFrame:
    """Standardised R, F, M per customer, as pure column arithmetic over one-row statistics."""
    stats = rfm.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in RFM],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in RFM],
    )
    j = attach_row(rfm, stats)

    def z(c: str) -> Column:
        sd = F.col(f"_s_{c}")
        centred = F.col(c).cast("double") - F.col(f"_m_{c}")
        return F.when(sd > 0, centred / sd).otherwise(centred).alias(f"{c}Z")

    return j.select("CustomerID", *[z(c) for c in RFM])


def inertia_of(scaled: DataFrame, centers: list[list[float]]) -> Column:
    """Sum over points of the squared distance to the nearest centre (k ≤ 10 literal centres)."""
    dists = [
        sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(["RecencyZ", "FrequencyZ", "MonetaryZ"], ctr))
        for ctr in centers
    ]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    return F.sum(nearest)


def fit_kmeans(scaled: DataFrame, k: int, seed: int = DEFAULT_SEED, starts: int = DEFAULT_STARTS):
    """Best of `starts` seeded k-means fits by inertia: (centres, inertia)."""
    fits = fit_all(scaled, SCALED, [(k, seed + i) for i in range(starts)])
    return min(fits.values(), key=lambda fit: fit[1])


def elbow_inertia(scaled: DataFrame, min_k: int = MIN_K, max_k: int = MAX_K, seed: int = DEFAULT_SEED, starts: int = DEFAULT_STARTS) -> DataFrame:
    """(k, inertia) for k in min_k..max_k (capped at the number of distinct points);
    inertia, the sum of squared distances to the nearest centre, is the best of `starts` seeded fits."""
    spark = scaled.sparkSession
    distinct = scaled.select("RecencyZ", "FrequencyZ", "MonetaryZ").distinct().count()
    ks = list(range(min_k, min(max_k, distinct) + 1))
    fits = fit_all(scaled, SCALED, [(k, seed + i) for k in ks for i in range(starts)])
    rows = [(k, min(fits[(k, seed + i)][1] for i in range(starts))) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double")


def choose_k(inertia: DataFrame) -> Column:
    """Elbow rule as a scalar subquery: the middle k of the triple whose second difference
    has the largest absolute value; first wins ties; fewer than 3 ks → smallest k.
    The inertia table has one row per k (≤ 9 rows), so its window is tiny."""
    w = Window.orderBy("k")
    d2 = inertia.select(
        "k", (F.lead("inertia").over(w) - 2 * F.col("inertia") + F.lag("inertia").over(w)).alias("d2")
    )
    best = d2.where(F.col("d2").isNotNull()).agg(F.min_by("k", F.struct(-F.abs(F.col("d2")), F.col("k"))).alias("k"))
    smallest = inertia.agg(F.min("k").alias("k"))
    return attach_row(smallest, best.withColumnRenamed("k", "b")).select(F.coalesce("b", "k")).scalar()


def choose_k_local(inertia: dict[int, float]) -> int:
    ks = sorted(inertia)
    if len(ks) < 3:
        return ks[0]
    best_k, best = ks[1], -1.0
    for i in range(1, len(ks) - 1):
        d2 = abs(inertia[ks[i + 1]] - 2 * inertia[ks[i]] + inertia[ks[i - 1]])
        if d2 > best:
            best_k, best = ks[i], d2
    return best_k


def label_clusters(means: DataFrame) -> DataFrame:
    """Name clusters from per-cluster mean R, F, M (one row per cluster, k ≤ 10 rows).

    Score = average rank of −Recency + of Frequency + of Monetary (ties share
    the mean rank); clusters ordered by Score descending, ties by smaller id.
    """
    whole = Window.partitionBy()

    def avg_rank(col: Column) -> Column:
        w = Window.orderBy(col)
        peers = Window.partitionBy(col)
        return F.rank().over(w) + (F.count(F.lit(1)).over(peers) - 1) / 2.0

    scored = means.withColumn(
        "Score", avg_rank(-F.col("Recency")) + avg_rank(F.col("Frequency")) + avg_rank(F.col("Monetary"))
    )
    pos = F.row_number().over(Window.orderBy(F.desc("Score"), "Cluster"))
    ranked = scored.withColumn("_pos", pos).withColumn("_k", F.count(F.lit(1)).over(whole))
    p, k = F.col("_pos"), F.col("_k")
    label = (
        F.when(k < 4, F.element_at(F.array(*[F.lit(n) for n in SHORT_NAMES]), p.cast("int")))
        .when(p == 1, F.lit(CHAMPIONS))
        .when(p == 2, F.lit(LOYAL))
        .when(p == k, F.lit(LOST))
        .when(p == k - 1, F.lit(AT_RISK))
        .otherwise(F.lit(REGULAR))
    )
    return ranked.select(
        F.col("Cluster").cast("int"), "Recency", "Frequency", "Monetary", F.col("Score").cast("double"), label.alias("ClusterLabel")
    )


def cluster_means(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("Cluster").agg(
        F.avg(F.col("Recency").cast("double")).alias("Recency"),
        F.avg(F.col("Frequency").cast("double")).alias("Frequency"),
        F.avg(F.col("Monetary").cast("double")).alias("Monetary"),
    )


def assign_clusters(rfm: DataFrame, seg: Segmenter) -> DataFrame:
    """Nearest saved centre for each customer, as one expression over k literal centres."""
    z = rfm.select("*", *seg.scaler.columns())
    dists = [
        sum((F.col(f"{c}Z") - F.lit(float(v))) ** 2 for c, v in zip(RFM, ctr)) for ctr in seg.centers
    ]
    best = F.lit(0)
    if len(dists) > 1:
        arr = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)])
        best = F.array_min(arr)["i"]
    return z.withColumn("Cluster", best.cast("int")).drop("RecencyZ", "FrequencyZ", "MonetaryZ")


def label_expr(seg: Segmenter, cluster: Column, default: str = REGULAR) -> Column:
    expr = None
    for cid, name in sorted(seg.labels.items()):
        expr = F.when(cluster == cid, F.lit(name)) if expr is None else expr.when(cluster == cid, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def fit_segmenter(
    rfm: DataFrame, min_k: int = MIN_K, max_k: int = MAX_K, seed: int = DEFAULT_SEED, starts: int = DEFAULT_STARTS
) -> tuple[Segmenter, DataFrame]:
    """Scaler → elbow over k → final k-means → cluster names. Returns the segmenter and the inertia table."""
    scaler = fit_scaler(rfm)
    scaled = rfm.select("CustomerID", *scaler.columns()).cache()
    distinct = scaled.select("RecencyZ", "FrequencyZ", "MonetaryZ").distinct().count()
    ks = list(range(min_k, min(max_k, distinct) + 1)) or [1]
    fits = fit_all(scaled, SCALED, [(k, seed + i) for k in ks for i in range(starts)])
    best = {k: min((fits[(k, seed + i)] for i in range(starts)), key=lambda mi: mi[1]) for k in ks}
    inertia = scaled.sparkSession.createDataFrame([(k, best[k][1]) for k in ks], "k int, inertia double")
    k = choose_k_local({k: best[k][1] for k in ks})
    centres = best[k][0]
    seg = Segmenter(scaler, centres.tolist(), {}, k)
    assigned = assign_clusters(rfm, seg)
    names = label_clusters(cluster_means(assigned)).select("Cluster", "ClusterLabel").collect()
    seg.labels = {int(r["Cluster"]): r["ClusterLabel"] for r in names}
    scaled.unpersist()
    return seg, inertia


def segment_customers(rfm: DataFrame, seg: Segmenter) -> DataFrame:
    assigned = assign_clusters(rfm, seg)
    return assigned.select(
        "CustomerID", "Recency", "Frequency", "Monetary", "Cluster",
        label_expr(seg, F.col("Cluster")).alias("ClusterLabel"), F.lit(seg.k).cast("int").alias("k"),
    )


def save_segmenter(spark: SparkSession, seg: Segmenter, path: str) -> None:
    """Scaler, centres and label map as a one-row table for scoring jobs."""
    row = [(seg.k, [seg.scaler.means[c] for c in RFM], [seg.scaler.stds[c] for c in RFM], seg.centers,
            [int(c) for c in sorted(seg.labels)], [seg.labels[c] for c in sorted(seg.labels)])]
    spark.createDataFrame(
        row, "k int, means array<double>, stds array<double>, centers array<array<double>>, clusters array<int>, labels array<string>"
    ).write.mode("overwrite").parquet(path)


def load_segmenter(spark: SparkSession, path: str) -> Segmenter:
    r = spark.read.parquet(path).first()
    scaler = Scaler(dict(zip(RFM, r["means"])), dict(zip(RFM, r["stds"])))
    return Segmenter(scaler, [list(c) for c in r["centers"]], dict(zip(r["clusters"], r["labels"])), r["k"])


def rfm_pca(rfm: DataFrame) -> DataFrame:
    """PC1, PC2 of centred raw R, F, M on the population covariance; each axis signed so
    its largest-magnitude loading is positive.

    The 3×3 covariance matrix is one aggregate; its eigen-decomposition is a
    3×3 problem solved locally, and the projection is column arithmetic.
    """
    pairs = [(a, b) for i, a in enumerate(RFM) for b in RFM[i:]]
    row = rfm.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in RFM],
        *[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c_{a}_{b}") for a, b in pairs],
    ).first()
    cov = np.zeros((3, 3))
    for a, b in pairs:
        i, j = RFM.index(a), RFM.index(b)
        cov[i, j] = cov[j, i] = row[f"c_{a}_{b}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    axes = []
    for idx in order[:2]:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append(v)
    centred = [F.col(c).cast("double") - F.lit(float(row[f"m_{c}"])) for c in RFM]
    pcs = [sum(x * F.lit(float(w)) for x, w in zip(centred, ax)) for ax in axes]
    return rfm.select("CustomerID", pcs[0].alias("PC1"), pcs[1].alias("PC2"))


# ---------------------------------------------------------------- oracle SQL

RFM_SCALED_SQL = f"""WITH r AS ({RFM_AT_SNAPSHOT_SQL}),
s AS (SELECT avg(Recency) mr, stddev_pop(Recency) sr, avg(Frequency) mf, stddev_pop(Frequency) sf,
             avg(Monetary) mm, stddev_pop(Monetary) sm FROM r)
SELECT CustomerID,
       CASE WHEN sr > 0 THEN (Recency - mr) / sr ELSE Recency - mr END AS RecencyZ,
       CASE WHEN sf > 0 THEN (Frequency - mf) / sf ELSE Frequency - mf END AS FrequencyZ,
       CASE WHEN sm > 0 THEN (Monetary - mm) / sm ELSE Monetary - mm END AS MonetaryZ
FROM r, s"""


# ---------------------------------------------------------------- jobs

def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    from custlens.plans.cleaning import staged_clean

    return rfm_at_snapshot(staged_clean(spark, data_dir))


def rfm_scaled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_scaled(_rfm(spark, data_dir))


def elbow_inertia_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return elbow_inertia(rfm_scaled(_rfm(spark, data_dir)).cache())


def rfm_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit segments, save scaler/centres/labels and write the segments table (returned as written)."""
    import uuid

    from custlens.session import materialize, work_path

    rfm = materialize(_rfm(spark, data_dir))
    seg, _ = fit_segmenter(rfm)
    out = work_path(spark, "segments", uuid.uuid4().hex)
    save_segmenter(spark, seg, f"{out}/segmenter")
    segment_customers(rfm, seg).write.mode("overwrite").parquet(f"{out}/segments")
    return spark.read.parquet(f"{out}/segments")


def rfm_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_pca(_rfm(spark, data_dir))
