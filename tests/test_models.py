import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from custlens.plans import models
from custlens.plans.features import NUMERIC_FEATURES

FAST = models.ModelParams(rf_trees=15, rf_depth=6, gbt_iters=15, parallelism=5)


def _dataset(spark, n, signal, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(NUMERIC_FEATURES)))
    if signal == "buy":
        y = np.where(x[:, 0] > 0.5, 100 * (x[:, 0] + 1), 0.0)
    elif signal == "linear":
        y = np.maximum(0, 50 + 40 * x[:, 0] + 20 * x[:, 1])
    else:
        y = np.abs(rng.normal(size=n)) * 100
    countries = np.where(rng.random(n) < 0.7, "United Kingdom", "France")
    rows = [(i, str(c), *map(float, r), float(t)) for i, (c, r, t) in enumerate(zip(countries, x, y))]
    schema = "CustomerID bigint, Country string, " + ", ".join(f"{c} double" for c in NUMERIC_FEATURES) + ", FutureRevenue double"
    return spark.createDataFrame(rows, schema)


def test_design_imputes_scales_and_encodes(spark):
    df = spark.createDataFrame(
        [(1, "b", 1.0), (2, "a", 2.0), (3, None, None), (4, "b", 5.0)], "CustomerID bigint, Country string, Recency double"
    )
    d = models.fit_design(df, ["Recency"], "Country")
    assert d.medians == [2.0] and d.levels == ["a", "b"] and d.fill == "b"
    assert d.means[0] == pytest.approx(np.mean([1.0, 2.0, 2.0, 5.0]))
    unseen = spark.createDataFrame([(9, "zz", 2.0)], "CustomerID bigint, Country string, Recency double")
    row = models.design_matrix(unseen, d).first()["features"]
    assert row[1:] == [0.0, 0.0]


def test_stratified_split_is_exact_and_stable(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 401)]
    df = spark.createDataFrame(rows, "CustomerID bigint, ChurnLabel int")
    a = models.stratified_split(df).collect()
    b = models.stratified_split(df.repartition(13)).collect()
    assert {r["CustomerID"] for r in a if r["holdout"]} == {r["CustomerID"] for r in b if r["holdout"]}
    for label in (0, 1):
        n = sum(1 for r in a if r["ChurnLabel"] == label)
        k = sum(1 for r in a if r["ChurnLabel"] == label and r["holdout"])
        assert abs(k - 0.2 * n) < 1


def test_background_sample_stable(spark):
    df = spark.range(500).withColumnRenamed("id", "CustomerID")
    a = {r[0] for r in models.background_sample(df, 50).collect()}
    b = {r[0] for r in models.background_sample(df.repartition(7), 50).collect()}
    assert a == b and len(a) == 50


def test_two_stage(spark):
    df = _dataset(spark, 400, "buy").cache()
    scored = models.two_stage_scores(df, FAST).join(df.select("CustomerID", "FutureRevenue"), "CustomerID").toPandas()
    assert (scored.PredictedCLV >= 0).all()
    buyers, non = scored[scored.FutureRevenue > 0], scored[scored.FutureRevenue == 0]
    assert non.PredictedCLV.mean() < buyers.PredictedCLV.mean() / 5
    assert scored[["PredictedCLV", "FutureRevenue"]].corr(method="spearman").iloc[0, 1] > 0.7


def test_out_of_fold_scores(spark):
    noise = _dataset(spark, 300, "noise", seed=1).cache()
    oof = models.out_of_fold_clv(noise, "random_forest", FAST).join(noise.select("CustomerID", "FutureRevenue"), "CustomerID")
    pdf = oof.toPandas()
    assert len(pdf) == 300 and pdf.CustomerID.is_unique and (pdf.PredictedCLV >= 0).all()
    assert abs(np.corrcoef(pdf.PredictedCLV, pdf.FutureRevenue)[0, 1]) < 0.25
    fit = models.fit_clv(noise, "random_forest", FAST)
    ins = fit.predict(noise).join(noise.select("CustomerID", "FutureRevenue"), "CustomerID").toPandas()
    assert np.corrcoef(ins.prediction, ins.FutureRevenue)[0, 1] > 0.5
    signal = _dataset(spark, 300, "linear", seed=2).cache()
    good = models.out_of_fold_clv(signal, "linear_regression", FAST).join(signal.select("CustomerID", "FutureRevenue"), "CustomerID").toPandas()
    assert np.corrcoef(good.PredictedCLV, good.FutureRevenue)[0, 1] > 0.8


def test_overrides_replace_only_named_features(spark):
    from custlens.plans.serving import apply_overrides

    feats = spark.createDataFrame([(1, "UK", 10.0, 3, 100.0)], "CustomerID bigint, Country string, Recency double, Frequency bigint, Monetary double")
    scen = spark.createDataFrame(
        [(1, 1, []), (2, 1, [("Frequency", 239.5), ("Monetary", 250000.0)])],
        "scenario_id bigint, customer_id bigint, overrides array<struct<feature:string,value:double>>",
    )
    out = {r["scenario_id"]: r for r in apply_overrides(feats, scen, ["Recency", "Frequency", "Monetary"]).collect()}
    assert (out[1]["Recency"], out[1]["Frequency"], out[1]["Monetary"]) == (10.0, 3.0, 100.0)
    assert (out[2]["Recency"], out[2]["Frequency"], out[2]["Monetary"]) == (10.0, 239.5, 250000.0)


def test_candidates_share_the_design_of_a_fold(spark, monkeypatch):
    fitted, fit_design = [], models.fit_design
    monkeypatch.setattr(models, "fit_design", lambda *a: fitted.append(a) or fit_design(*a))
    p = models.ModelParams(rf_trees=3, rf_depth=3, folds=2)
    table, _ = models.clv_model_selection(_dataset(spark, 200, "linear"), p, ["linear_regression", "random_forest"])
    assert len(fitted) == 1 + p.folds
    assert {r["model"] for r in table.where("r2 is not null and cv_r2_mean is not null").collect()} == {"linear_regression", "random_forest"}


def test_medians_of_all_folds_take_one_pass(spark, monkeypatch):
    data = models.folds(_dataset(spark, 120, "linear"), 3).cache()
    alone = {f: models.fit_design(data if f is None else data.where(F.col("Fold") != f), NUMERIC_FEATURES, "Country") for f in (None, 0, 1, 2)}
    passes, quantiles = [], models.exact_quantiles_by
    monkeypatch.setattr(models, "exact_quantiles_by", lambda *a: passes.append(a) or quantiles(*a))
    assert models._designs(data, [None, 0, 1, 2], NUMERIC_FEATURES, "Country", 4) == alone
    assert len(passes) == 1
    assert len({tuple(d.medians) for d in alone.values()}) == 4


def test_stages_of_a_two_stage_model_are_fitted_side_by_side(spark, monkeypatch):
    both = threading.Barrier(2, timeout=60)
    for kind in (models.GBTClassifier, models.GBTRegressor):
        monkeypatch.setattr(kind, "fit", lambda self, rows, fit=kind.fit: both.wait() >= 0 and fit(self, rows))
    small = models.ModelParams(gbt_iters=2, gbt_depth=2)
    assert set(models.fit_clv(_dataset(spark, 100, "buy"), "two_stage", small).models) == {"clf", "reg"}
