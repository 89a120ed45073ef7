import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.functions import array_to_vector

from custlens.operators import kmeans
from custlens.plans import segments


def test_elbow_rule(spark):
    assert segments.choose_k_local({2: 1200, 3: 1000, 4: 350, 5: 310, 6: 290}) == 4
    assert segments.choose_k_local({5: 10}) == 5
    df = spark.createDataFrame([(2, 1200.0), (3, 1000.0), (4, 350.0), (5, 310.0), (6, 290.0)], "k int, inertia double")
    assert spark.range(1).select(segments.choose_k(df)).first()[0] == 4


def test_cluster_names(spark):
    four = spark.createDataFrame([(0, 150.0, 4.0, 600.0), (1, 12.0, 20.0, 5100.0), (2, 300.0, 1.5, 80.0), (3, 60.0, 9.0, 1900.0)],
                                 "Cluster int, Recency double, Frequency double, Monetary double")
    names = {r["Cluster"]: r["ClusterLabel"] for r in segments.label_clusters(four).collect()}
    assert names == {1: "Champions", 3: "Loyal Customers", 0: "At Risk", 2: "Lost Customers"}
    three = {r["Cluster"]: r["ClusterLabel"] for r in segments.label_clusters(four.where("Cluster != 2")).collect()}
    assert three == {1: "Champions", 3: "Loyal Customers", 0: "At Risk"}


def test_kmeans_inertia_is_recomputable(spark):
    rng = np.random.default_rng(1)
    pts = [(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(rng.normal(size=(120, 3)))]
    scaled = spark.createDataFrame(pts, "CustomerID bigint, RecencyZ double, FrequencyZ double, MonetaryZ double")
    centers, inertia = segments.fit_kmeans(scaled, 3, starts=2)
    assert scaled.agg(segments.inertia_of(scaled, centers)).first()[0] == pytest.approx(inertia, rel=1e-9)
    table = {r["k"]: r["inertia"] for r in segments.elbow_inertia(scaled, 2, 4, starts=2).collect()}
    assert table[2] >= table[3] >= table[4] >= 0


def test_all_runs_settle_on_the_whole_table_not_on_the_sample(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SAMPLE", 50)
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(c, 0.3, size=(400, 2)) for c in ((0, 0), (5, 0), (0, 7))])
    df = spark.createDataFrame(x.tolist(), "a double, b double")
    fits = kmeans.fit_all(df, ["a", "b"], [(k, s) for k in (1, 2, 3) for s in range(5)])
    for (k, _), (centres, inertia) in fits.items():
        nearest = ((x[:, None] - centres) ** 2).sum(axis=2)
        assert len(centres) == k and inertia == pytest.approx(nearest.min(axis=1).sum())
        assert np.allclose(centres, [x[nearest.argmin(axis=1) == i].mean(axis=0) for i in range(k)])
    best = min((fits[3, s] for s in range(5)), key=lambda fit: fit[1])
    assert np.allclose(sorted(best[0].round(0).tolist()), [[0, 0], [0, 7], [5, 0]])


def test_runs_that_meet_share_their_passes():
    x = np.concatenate([np.random.default_rng(6).normal(c, 0.1, size=(50, 2)) for c in (0, 5)])
    passes = []

    def add_up(centres):
        passes.append(len(centres))
        return kmeans._sums(x, centres)

    starts = {(2, 0): np.array([[0.0, 0.0], [4.0, 4.0]]), (2, 1): np.array([[6.0, 6.0], [1.0, 1.0]]), (1, 0): np.array([[0.0, 0.0]])}
    fits = kmeans._settle(starts, add_up)
    assert list(fits) == list(starts) and passes[:2] == [3, 2]
    assert np.allclose(fits[2, 1][0], [x[:50].mean(axis=0), x[50:].mean(axis=0)]) and fits[2, 1][1] == fits[2, 0][1]


def test_runs_that_settle_slowly_end_too(spark):
    x = np.random.default_rng(5).uniform(size=(20_000, 2))
    df = spark.createDataFrame(x.tolist(), "a double, b double")
    for centres, inertia in kmeans.fit_all(df, ["a", "b"], [(40, s) for s in range(10)]).values():
        own = ((x[:, None] - centres) ** 2).sum(axis=2)
        assert inertia == pytest.approx(own.min(axis=1).sum())
        moved = np.array([x[own.argmin(axis=1) == i].mean(axis=0) for i in range(40)])
        assert ((x[:, None] - moved) ** 2).sum(axis=2).min(axis=1).sum() == pytest.approx(inertia, rel=1e-4)


def test_a_distant_point_outside_an_even_sample_gets_its_centre(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SAMPLE", 50)
    x = np.concatenate([np.random.default_rng(6).normal(size=(20_000, 2)), [[100.0, 100.0]]])
    fits = kmeans.fit_all(spark.createDataFrame(x.tolist(), "a double, b double"), ["a", "b"], [(2, s) for s in range(20)])
    assert min(inertia for _, inertia in fits.values()) < 2 * len(x) * 1.1


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(80, 3)) * [1, 5, 20]
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "CustomerID bigint, Recency double, Frequency double, Monetary double")
    pcs = segments.rfm_pca(df).orderBy("CustomerID").toPandas()
    vals = np.sort(np.linalg.eigvalsh(np.cov((x - x.mean(0)).T, bias=True)))[::-1]
    assert np.var(pcs.PC1) == pytest.approx(vals[0]) and np.var(pcs.PC2) == pytest.approx(vals[1])


def test_segment_customers_nearest_saved_centre(spark):
    scaler = segments.Scaler({"Recency": 100.0, "Frequency": 5.0, "Monetary": 1000.0},
                             {"Recency": 50.0, "Frequency": 0.0, "Monetary": 500.0})
    centers = [[-1.0, 0.0, 1.0], [1.0, 0.0, -1.0], [0.0, 3.0, 0.0]]
    # Cluster 2 has no saved name, so its customers fall back to the default segment.
    seg = segments.Segmenter(scaler, centers, {0: "Champions", 1: "At Risk"}, 3)
    rng = np.random.default_rng(3)
    pts = [(i, float(r), int(f), float(m)) for i, (r, f, m) in
           enumerate(zip(rng.uniform(0, 300, 60), rng.integers(1, 12, 60), rng.uniform(0, 3000, 60)))]
    pts.append((99, 100.0, 5, 1000.0))  # exactly the population mean
    rfm = spark.createDataFrame(pts, "CustomerID bigint, Recency double, Frequency int, Monetary double")
    got = {r["CustomerID"]: (r["Cluster"], r["ClusterLabel"]) for r in segments.segment_customers(rfm, seg).collect()}
    names = {0: "Champions", 1: "At Risk", 2: segments.REGULAR}
    for cid, r, f, m in pts:
        z = np.array([(r - 100.0) / 50.0, (f - 5.0) / 1.0, (m - 1000.0) / 500.0])
        d = [float(((z - np.array(c)) ** 2).sum()) for c in centers]
        best = int(np.argmin(d))
        assert got[cid] == (best, names[best])
