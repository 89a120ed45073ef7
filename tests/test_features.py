import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from custlens.functions.dates import whole_days
from custlens.plans import features as FE
from tests.conftest import clean_frame, ts
from tests.oracle import assert_matches


def _shop(spark):
    """Two customers with a history before the last 90 days, and one who came only then."""
    return clean_frame(spark, [
        (21, "S1", "2015-02-03", 60.0), (21, "S2", "2015-03-20", 90.0), (21, "S3", "2015-09-01", 700.0),
        (22, "S4", "2015-05-10", 45.0), (23, "S5", "2015-08-15", 12.5),
    ])


def test_rfm_and_basket(spark):
    f = {r["CustomerID"]: r for r in FE.customer_features(_shop(spark)).collect()}
    assert f[21]["Frequency"] == 3 and f[21]["Monetary"] == pytest.approx(850.0)
    assert f[21]["AverageBasketSize"] == pytest.approx(850 / 3)
    assert f[21]["Recency"] == 1.0 and f[22]["Recency"] == 115.0


def test_features_match_their_definitions_on_an_unsorted_history(spark):
    """Several invoices on one day, invoices of several lines and quiet years, in no order."""
    rng = random.Random(12)
    rows = [
        (rng.choice([40, 41, 42]), f"N{i % 30}", f"{2018 + i % 30 % 4}-{1 + i % 30 % 6:02d}-11 {i % 30 % 24:02d}:30", 5.0 * rng.randrange(1, 9), f"P{rng.randrange(6)}", rng.randrange(1, 4))
        for i in range(90)
    ]
    found = {r.CustomerID: r for r in FE.customer_features(clean_frame(spark, rows)).collect()}
    end = max(ts(r[2] + ":00") for r in rows) + dt.timedelta(days=1)
    for customer, f in found.items():
        own = [r for r in rows if r[0] == customer]
        dates = sorted({r[1]: ts(r[2] + ":00") for r in own}.values())
        gaps = [(b - a).days for a, b in zip(dates, dates[1:])]
        assert (f.Tenure, f.DistinctProducts, f.Frequency) == ((end - dates[0]).days, len({r[4] for r in own}), len(dates))
        assert f.AvgInterPurchaseDays == pytest.approx(sum(gaps) / len(gaps))
        recent = sum(r[3] for r in own if ts(r[2] + ":00") >= end - dt.timedelta(days=90))
        assert f.RecentRevenueShare == pytest.approx(recent / sum(r[3] for r in own))
        assert f.AvgItemsPerInvoice == pytest.approx(sum(r[5] for r in own) / len(dates))
    once = FE.customer_features(clean_frame(spark, rows[:1])).first()
    assert (once.Tenure, once.AvgInterPurchaseDays, once.RecentRevenueShare) == (1, 1, 1.0)


def test_items_share_and_single_day(spark):
    rows = [(1, "J1", "2010-01-01", 10.0, "A", 2), (1, "J1", "2010-01-01", 10.0, "B", 4), (1, "J2", "2010-01-02", 10.0, "A", 6)]
    f = FE.customer_features(clean_frame(spark, rows)).first()
    assert f["AvgItemsPerInvoice"] == 6.0
    share = FE.customer_features(clean_frame(spark, [(1, "a", "2010-01-01", 100.0), (1, "b", "2010-06-15", 300.0)])).first()
    assert share["RecentRevenueShare"] == pytest.approx(0.75)
    single = FE.customer_features(clean_frame(spark, [(1, "a", "2010-01-01 09:00", 5.0), (1, "b", "2010-01-01 17:00", 5.0)])).first()
    assert single["PurchaseFrequency"] == 2.0 and single["Frequency"] == 2
    two_lines = FE.customer_features(clean_frame(spark, [(1, "a", "2010-01-01", 10.0), (1, "a", "2010-01-01", 15.0)])).first()
    assert two_lines["Frequency"] == 1 and two_lines["Monetary"] == 25.0


def test_elapsed_not_calendar_days(spark):
    df = spark.createDataFrame([(ts("2010-01-01 23:00:00"), ts("2010-01-02 01:00:00"))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(whole_days(F.col("a"), F.col("b")).alias("d"), whole_days(F.col("b"), F.col("a")).alias("n")).first()
    assert r["d"] == 0.0 and r["n"] == -1.0


def test_gaps_across_midnight_use_elapsed_days(spark):
    rows = [(1, "a", "2010-01-01 23:00", 1.0), (1, "b", "2010-01-02 01:00", 1.0), (1, "c", "2010-01-04 00:30", 1.0)]
    f = FE.customer_features(clean_frame(spark, rows)).first()
    # gaps: 0 (2 hours) and 1 (47.5 hours)
    assert f["AvgInterPurchaseDays"] == pytest.approx(0.5)


def test_country_mode_ties(spark):
    rows = [(1, "a", "2010-01-01", 1.0, "S", 1, "b"), (1, "b", "2010-01-02", 1.0, "S", 1, "a"), (1, "c", "2010-01-03", 1.0, "S", 1, "c"),
            (2, "d", "2010-01-01", 1.0, "S", 1, "z"), (2, "e", "2010-01-02", 1.0, "S", 1, "z"), (2, "f", "2010-01-03", 1.0, "S", 1, "a")]
    f = {r["CustomerID"]: r["Country"] for r in FE.customer_features(clean_frame(spark, rows)).collect()}
    assert f == {1: "a", 2: "z"}


def test_leakage_and_labels(spark):
    clean = _shop(spark)
    clv = {r["CustomerID"]: r for r in FE.clv_dataset(clean).collect()}
    assert (clv[21]["Monetary"], clv[21]["Frequency"], clv[21]["Recency"], clv[21]["FutureRevenue"]) == (150.0, 2, 52.0, 700.0)
    assert clv[22]["FutureRevenue"] == 0.0 and 23 not in clv
    labels = {r["CustomerID"]: r["ChurnLabel"] for r in FE.churn_labels(clean).collect()}
    assert labels[21] == 0 and labels[22] == 1
    # What happens after the cutoff changes no feature.
    later = F.col("InvoiceDate") > ts("2015-06-03 00:00:00")
    changed = clean.withColumn("TotalAmount", F.when(later, F.col("TotalAmount") * 9).otherwise(F.col("TotalAmount")))
    again = {r["CustomerID"]: r["Monetary"] for r in FE.clv_dataset(changed).collect()}
    assert again == {c: r["Monetary"] for c, r in clv.items()}


def test_cutoff_boundaries(spark):
    # A purchase exactly at the cutoff belongs to history.
    rows = [(1, "a", "2010-01-01", 1.0), (1, "b", "2010-03-01", 1.0), (2, "c", "2010-05-30", 1.0)]
    split = FE.temporal_split_counts(clean_frame(spark, rows)).first()
    assert split["cutoff"] == ts("2010-03-01 00:00:00")
    assert (split["history_rows"], split["future_rows"]) == (2, 1)


def test_partition_count_does_not_change_features(spark, sf001):
    base = sorted(FE.customer_features_job(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            other = sorted(FE.customer_features_job(spark, sf001).collect())
            assert len(other) == len(base)
            for a, b in zip(base, other):
                assert a["CustomerID"] == b["CustomerID"] and a["Frequency"] == b["Frequency"]
                assert a["Monetary"] == pytest.approx(b["Monetary"], rel=1e-9)
                assert a["AvgInterPurchaseDays"] == pytest.approx(b["AvgInterPurchaseDays"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (FE.customer_features_job, FE.CUSTOMER_FEATURES_SQL, ["CustomerID"]),
        (FE.rfm_at_snapshot_job, FE.RFM_AT_SNAPSHOT_SQL, ["CustomerID"]),
        (FE.clv_dataset_job, FE.CLV_DATASET_SQL, ["CustomerID"]),
        (FE.churn_labels_job, FE.CHURN_LABELS_SQL, ["CustomerID"]),
        (FE.temporal_split_counts_job, FE.TEMPORAL_SPLIT_COUNTS_SQL, None),
    ],
)
def test_features_match_oracle(spark, sf001, odd_dir, job, sql, key):
    for d in (sf001, odd_dir):
        assert_matches(job(spark, d), sql, d, key)
