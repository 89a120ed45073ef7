"""Scoring and what-if requests on small models trained here."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from custlens.plans import models, registry, segments, serving, training
from tests.conftest import RAW_SCHEMA
from tests.test_models import FAST, _dataset

SCENARIOS = "scenario_id bigint, customer_id bigint, overrides array<struct<feature:string,value:double>>"


@pytest.fixture(scope="module")
def customers(spark):
    return _dataset(spark, 200, "buy").cache()


@pytest.fixture(scope="module")
def trained(customers):
    scaler = segments.Scaler(dict.fromkeys(segments.RFM, 0.0), dict.fromkeys(segments.RFM, 1.0))
    seg = segments.Segmenter(scaler, [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0]], {0: "At Risk"}, 2)
    clv = models.fit_clv(customers, "two_stage", FAST)
    labelled = customers.withColumns({
        "PredictedCLV": F.col("FutureRevenue"), "ChurnLabel": (F.col("FutureRevenue") == 0).cast("int"),
        "ClusterLabel": F.when(F.col("Recency") > 0, "At Risk").otherwise("Regular Customers"),
    })
    return training.Trained(seg, clv, models.fit_churn(labelled, "logistic_regression", FAST), 50.0)


def test_scores_come_from_one_pass_and_equal_those_of_each_model(customers, trained):
    features = customers.drop("FutureRevenue")
    scored = training.score_features(features, trained)
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString()
    got = {r.CustomerID: r for r in scored.collect()}
    clv = {r.CustomerID: max(r.prediction, 0.0) for r in trained.clv.predict(features).collect()}
    assert {i: r.PredictedCLV for i, r in got.items()} == pytest.approx(clv) and len(got) == 200
    for r in features.collect():
        assert got[r.CustomerID].ClusterLabel == ("At Risk" if r.Recency > 0 else "Regular Customers")
    assert all(0 <= r.ChurnProbability <= 1 for r in got.values())


def test_scenarios_are_rescored_or_reported(spark, customers, trained, scratch):
    rows = [(1, 5, []), (2, 5, None), (3, 5, [("Recency", 9.0), ("Recency", -3.0)]), (4, 5, [("Recency", -3.0)]), (5, 5, [("recency", 1.0)]), (6, 999, [])]
    out = serving.scenario_rescore(spark.createDataFrame(rows, SCENARIOS), customers.drop("FutureRevenue"), trained, f"{scratch}/invalid")
    got = {r.scenario_id: r for r in out.collect()}
    assert set(got) == {1, 2, 3, 4}
    assert all((got[i].clv_delta, got[i].churn_delta, got[i].segment_changed) == (0.0, 0.0, False) for i in (1, 2))
    assert got[3].simulated_clv == got[4].simulated_clv and got[3].simulated_segment == "Regular Customers"
    errors = {r.scenario_id: r.message for r in spark.read.parquet(f"{scratch}/invalid").collect()}
    assert set(errors) == {5, 6} and "recency" in errors[5] and "RecentRevenueShare" in errors[5]
    pairs = {(r.scenario_id, r.scenario): r for r in serving.scenario_comparison(out).collect()}
    assert len(pairs) == 8 and pairs[1, "Current"].churn_pct == pairs[1, "Simulated"].churn_pct
    assert pairs[3, "Simulated"].predicted_clv - pairs[3, "Current"].predicted_clv == pytest.approx(got[3].clv_delta, abs=0.006)


def test_registered_models_give_scores_their_version(spark, customers, trained, scratch):
    data = spark.createDataFrame([(7, "abc")], "row_count bigint, fingerprint string")
    at = dt.datetime(2024, 3, 5, 1, 30, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    with pytest.raises(ValueError):
        training.registry_records(trained, data, at)

    def report(names, best):
        return spark.createDataFrame([("a", best == "a", *[0.1234567] * len(names)), ("b", best == "b", *[0.5] * len(names))],
                                     "model string, is_best boolean, " + ", ".join(f"{n} double" for n in names))

    full = training.Trained(trained.segmenter, trained.clv, trained.churn, trained.threshold,
                            report(training.CLV_METRICS, "a"), report(training.CHURN_METRICS, "b"))
    registry.write_registry(training.registry_records(full, data, at), f"{scratch}/registry")
    stored = spark.read.parquet(f"{scratch}/registry")
    rows = {r.task: r for r in stored.collect()}
    assert {r.version for r in rows.values()} == {"v20240304.2330"} and {r.dataset_version for r in rows.values()} == {"abc"}
    assert (rows["clv"].algorithm, rows["churn"].algorithm, rows["segmentation"].algorithm) == ("a", "b", "KMeans")
    assert rows["clv"].metrics[0] == ("spearman", 0.123457) and rows["segmentation"].metrics == [("n_clusters", 2.0)]
    scored = training.score_features(customers.drop("FutureRevenue"), full, registry.production_version(stored))
    assert {r.model_version for r in scored.collect()} == {"v20240304.2330"}


def test_requests_are_explained_once_per_customer_and_in_words(spark, customers, trained):
    features = customers.drop("FutureRevenue").cache()
    churn_data = training.churn_inputs(features, trained)
    full = training.Trained(trained.segmenter, trained.clv, trained.churn, trained.threshold, clv_data=customers, churn_data=churn_data)
    at = dt.datetime(2024, 1, 8)
    # Made-up requests: one sent twice, two for one customer, one without explanations, three invalid.
    rows = [(1, at, 5, True), (1, at, 5, True), (2, at, 5, True), (3, at, 6, False), (4, at, 7, True), (5, at, None, True), (6, at, -1, True), (7, at, 9999, True)]
    requests = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, customer_id bigint, include_explanations boolean")
    got = {(r.request_id, r.task): r for r in serving.explain_requests(requests, features, full).collect()}
    assert set(got) == {(i, task) for i in (1, 2, 4) for task in ("clv", "churn")}
    scores = {r.CustomerID: r for r in training.score_features(features, full).collect()}
    for (request, task), row in got.items():
        score = scores[row.customer_id]
        assert row.prediction == pytest.approx(score.PredictedCLV if task == "clv" else score.ChurnProbability)
        high, middle = (1000, 200) if task == "clv" else (0.7, 0.4)
        level = "High" if row.prediction >= high else "Moderate" if row.prediction >= middle else "Low"
        assert row.explanations[0].startswith(level) or row.explanations[0].startswith("CLV prediction is driven")
        sizes = [f.AbsContribution for f in row.top_features]
        assert len(sizes) == 3 and sizes == sorted(sizes, reverse=True)
        assert all(f.Direction == ("increase" if f.Contribution > 0 else "decrease") for f in row.top_features)
        assert row.explanations[1:] == [f"{f.Feature} ({f.Direction}, SHAP={f.Contribution:.4f})" for f in row.top_features]
    assert all(got[1, task][2:] == got[2, task][2:] for task in ("clv", "churn"))


def test_out_of_fold_scores_are_those_of_the_training(spark, trained, scratch, monkeypatch):
    scores = spark.createDataFrame([(1, 0, 2.5), (2, 3, 0.0)], "CustomerID bigint, Fold int, PredictedCLV double")
    training.save_trained(spark, replace(trained, oof=scores), scratch)
    monkeypatch.setattr(training, "trained_dir", lambda *_: scratch)
    assert sorted(training.oof_clv_job(spark, "nowhere").collect()) == sorted(scores.collect())


def test_lines_are_parsed_once_until_the_table_changes(spark, scratch):
    def add(customer):
        row = ("I1", "S1", "Item", "2", "2024-01-05 10:00:00", "1.5", customer, "France")
        spark.createDataFrame([row], RAW_SCHEMA).write.mode("append").parquet(f"{scratch}/invoice_lines.parquet")

    add("7")
    first = training.stored_clean(spark, scratch)
    assert training.stored_clean(spark, scratch).inputFiles() == first.inputFiles()
    add("8")
    assert sorted(r.CustomerID for r in training.stored_clean(spark, scratch).collect()) == [7, 8]
