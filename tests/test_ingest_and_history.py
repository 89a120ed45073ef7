import csv
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from custlens.plans.history import history_read, history_summary

REQUIRED = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
LINES = "file_name string, line_no bigint, line string"


def brute_force(rows):
    """Brute-force parse with Python's csv module."""
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    out = {}
    for f, ls in files.items():
        ls.sort()
        header = next(csv.reader([ls[0][1]]))
        if any(r not in header for r in REQUIRED):
            continue
        for n, line in ls[1:]:
            if line.strip() == "":
                continue
            vals = next(csv.reader([line]))
            if len(vals) > len(header):
                continue
            vals = vals + [None] * (len(header) - len(vals))
            vals = [None if v == "" else v for v in vals]
            out[(f, n)] = tuple(vals[header.index(r)] for r in REQUIRED)
    return out


LOG = (
    "timestamp timestamp, customer_id bigint, predicted_clv double, churn_probability double, cluster_label string, "
    "recommended_action string, model_version string, latency_ms double"
)


def _log_rows(spark, n, start=0):
    import datetime as dt

    base = dt.datetime(2024, 1, 8)
    return spark.createDataFrame(
        [(base + dt.timedelta(minutes=i), 100 + i % 3, float(i), (i % 10) / 10, "Champions", "Normal Engagement", "v1", 10.0 + i)
         for i in range(start, start + n)], LOG,
    )


def test_history_read_filters(spark):
    rows = _log_rows(spark, 30)
    page = history_read(rows, customer_id=101, limit=2).collect()
    assert len(page) == 2 and all(r["customer_id"] == 101 for r in page) and page[0]["matching"] == 10
    assert page[0]["total_recorded"] == 30 and page[0]["timestamp"] > page[1]["timestamp"]
    high = history_read(rows, min_churn_probability=0.9).collect()
    assert all(r["churn_probability"] >= 0.9 for r in high) and len(high) == 3


def test_empty_log_summary(spark):
    registry = spark.createDataFrame(
        [], "name string, version string, algorithm string, task string, trained_at string, dataset_version string, "
        "feature_list array<string>, metrics array<struct<name:string,value:double>>, status string, notes string",
    )
    r = history_summary(spark.createDataFrame([], LOG), registry).first()
    assert r["total_predictions"] == 0 and r["avg_latency_ms"] is None and r["p95_latency_ms"] is None
    assert r["model_version"] == "unregistered"


def test_read_invoice_csv_files(spark, scratch):
    from custlens.sources.csv_files import read_invoice_csv
    from custlens.sources.tables import MissingColumnsError

    # Made-up export file with an over-long line, a short line and a quoted comma.
    path = os.path.join(scratch, "drop.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n")
        fh.write('1,A,"RED, LARGE",2,2021-01-04 09:36:00,1.5,12345.0,UK\n')
        fh.write("2,B,TOO,MANY,2,2021-01-04 09:36:00,1.5,12345.0,UK\n")
        fh.write("3,C,SHORT\n")
    rows = {r["invoice"]: r for r in read_invoice_csv(spark, path).collect()}
    assert set(rows) == {"1", "3"} and rows["1"]["description"] == "RED, LARGE" and rows["3"]["price"] is None
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("Invoice,Quantity\n1,2\n")
    with pytest.raises(MissingColumnsError, match="Missing expected columns"):
        read_invoice_csv(spark, bad)
