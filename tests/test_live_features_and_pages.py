"""The live feature table against a batch build, and customer pages against their tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from custlens.plans import aggregates, features, pages
from custlens.sources.by_customer import MissingTableError, lookup
from tests.conftest import clean_frame

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"


def _dropped_files():
    """Made-up files: invoices cut over several files, repeated lines, old dates in late files, one file without Price."""
    rng, files = random.Random(4), {}
    for f in range(4):
        rows = [HEADER]
        for _ in range(30):
            customer = rng.choice([1, 1, 2, 3, 4, 5 + f])
            invoice = rng.randrange(25) * 10 + customer
            date = f"2024-{1 + invoice % 9:02d}-{1 + invoice % 27:02d} {invoice % 24:02d}:00:00"
            rows.append(f"{invoice},S{rng.randrange(9)},Item,{rng.randrange(1, 5)},{date},{rng.randrange(1, 9)}.5,{customer}.0,{rng.choice(['Spain', 'Italy'])}")
        files[f"day{f}.csv"] = rows + rows[-2:]
    files["bad.csv"] = [HEADER.replace(",Price", ""), "1,S1,Item,1,2024-12-30 10:00:00,1.0,Spain"]
    return files


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_pages_come_from_stored_tables(spark, scratch):
    clean = clean_frame(spark, [(c, f"{c}-{i}", f"2024-0{1 + i % 3}-05", 10.0 * (i + 1), f"S{i:02d}") for c in (1, 2) for i in range(12)])
    store, analytics = os.path.join(scratch, "store"), os.path.join(scratch, "analytics")
    requests = spark.createDataFrame([(1,), (1,), (7,), (None,), (-3,)], "customer_id bigint")
    with pytest.raises(MissingTableError, match="'features'"):
        pages.customer_pages(requests, store, analytics)
    from custlens.sources.by_customer import write_by_customer

    write_by_customer(features.customer_features(clean), os.path.join(store, "features"))
    with pytest.raises(MissingTableError, match="'customer_monthly'"):
        pages.customer_pages(requests, store, analytics)
    aggregates.build_analytics_store(clean, analytics)
    one, unknown = sorted(pages.customer_pages(requests, store, analytics).collect())
    assert (one.customer_id, one.found, one.Frequency, one.Monetary, one.Country) == (1, True, 12, 780.0, "United Kingdom")
    assert [(t.InvoiceMonth.month, t.Revenue, t.Orders) for t in one.trend] == [(1, 220.0, 4), (2, 260.0, 4), (3, 300.0, 4)]
    assert [p.StockCode for p in one.products] == [f"S{i:02d}" for i in range(11, 1, -1)]
    assert (unknown.customer_id, unknown.found, unknown.Monetary, unknown.trend, unknown.products) == (7, False, None, [], [])


def test_lookup_opens_only_the_folders_of_its_ids(spark, scratch):
    from custlens.sources.by_customer import write_by_customer

    path = os.path.join(scratch, "table")
    write_by_customer(spark.range(1000).select(F.col("id").alias("CustomerID"), F.rand(1).alias("x")), path, parts=50)
    found = lookup(path, spark.range(5, 6).select(F.col("id").alias("CustomerID")))
    assert [r.CustomerID for r in found.collect()] == [5]
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    write_by_customer(spark.range(0).select(F.col("id").alias("CustomerID")), path)
    assert lookup(path, spark.range(5).select(F.col("id").alias("CustomerID"))).count() == 0
