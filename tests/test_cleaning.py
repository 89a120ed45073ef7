import datetime as dt

import pytest
from pyspark.sql import functions as F

from custlens.functions.parsing import strict_timestamp_ntz
from custlens.plans.cleaning import (
    CLEAN_TRANSACTIONS_SQL,
    PREPROCESSING_SUMMARY_SQL,
    clean_transactions,
    clean_transactions_job,
    clean_with_source,
    preprocessing_summary,
    preprocessing_summary_job,
)
from custlens.sources.tables import MissingColumnsError
from tests.conftest import RAW_SCHEMA
from tests.oracle import assert_matches


#: Values of one field that keep a line, with what they become, and values that drop it.
KEPT = {
    "quantity": {"12": 12.0, " 3 ": 3.0, "1.5": 1.5, "+2": 2.0},
    "price": {"0.125": 0.125, " 9": 9.0, ".5": 0.5},
    "invoice_date": {"2023-02-28 23:59:59": dt.datetime(2023, 2, 28, 23, 59, 59)},
    "customer_id": {"17.0": 17, "17": 17, " 18.0 ": 18},
    "description": {None: "Unknown", "": ""},
    "country": {None: "Unknown"},
}
DROPPED = {
    "quantity": [None, "", "0", "-4", "1O", "two", "N/A"],
    "price": [None, "", "0", "-0.01", "free"],
    "invoice_date": [None, "", "2023-02-29 10:00:00", "28/02/2023 10:00", "2023-02-28", "soon"],
    "customer_id": [None, "", "guest"],
}


def test_each_rule_alone_and_in_pairs(spark):
    plain = dict(invoice="?", stock_code="C9", description="Kettle", quantity="2", invoice_date="2023-01-01 08:00:00", price="4", customer_id="5.0", country="Peru")
    lines, expected = [], {}

    def add(changes, kept=None):
        name = f"L{len(lines)}"
        lines.append(tuple((plain | changes | {"invoice": name}).values()))
        if kept is not None:
            expected[name] = kept

    output = dict(quantity="Quantity", price="Price", invoice_date="InvoiceDate", customer_id="CustomerID", description="Description", country="Country")
    for field, values in KEPT.items():
        for value, typed in values.items():
            add({field: value}, {output[field]: typed})
    for field, values in DROPPED.items():
        for value in values:
            add({field: value})
            other = next(f for f in DROPPED if f != field)
            add({field: value, other: DROPPED[other][-1]})
    found = {r.Invoice: r for r in clean_transactions(spark.createDataFrame(lines, RAW_SCHEMA)).collect()}
    assert set(found) == set(expected)
    for name, typed in expected.items():
        assert {c: found[name][c] for c in typed} == typed
        assert found[name].TotalAmount == found[name].Quantity * found[name].Price


def test_missing_columns_named(spark):
    df = spark.createDataFrame([("1", "2")], "invoice string, quantity string")
    with pytest.raises(MissingColumnsError, match="Missing expected columns.*stock_code"):
        clean_transactions(df)


def test_summary_one_pass(spark):
    rows = [
        ("A1", "1", "x", "2", "2010-03-01 10:00:00", "5.0", "1001.0", "UK"),
        ("A2", "1", "x", "2", "2010-03-01 10:00:00", "5.0", None, "UK"),
    ]
    r = preprocessing_summary(spark.createDataFrame(rows, RAW_SCHEMA)).first()
    assert (r["raw_rows"], r["clean_rows"], r["rows_removed"], r["unique_customers"]) == (2, 1, 1, 1)
    assert r["total_revenue"] == 10.0


def test_clean_matches_oracle(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert assert_matches(clean_transactions_job(spark, d), CLEAN_TRANSACTIONS_SQL, d) > 0
        assert_matches(preprocessing_summary_job(spark, d), PREPROCESSING_SUMMARY_SQL, d)


def test_second_sixty_is_not_a_time(spark):
    rows = [("B1", "1", "x", "1", "2021-01-04 09:36:60", "1.0", "1.0", "UK"), ("B2", "1", "x", "1", "2021-01-04 23:59:59", "1.0", "1.0", "UK")]
    out = [r["Invoice"] for r in clean_transactions(spark.createDataFrame(rows, RAW_SCHEMA)).collect()]
    assert out == ["B2"]


def test_text_is_parsed_once_per_line(spark, capsys):
    row = ("C1", "1", "x", "1", "2021-01-04 09:36:00", "1.0", "1.0", "UK")
    raw = spark.createDataFrame([row], RAW_SCHEMA).withColumn("file_name", F.lit("a.csv")).withColumn("line_no", F.lit(1))
    for clean in (clean_transactions(raw), clean_with_source(raw)):
        clean.explain()
        plan = capsys.readouterr().out
        assert [plan.count(f"RLIKE({field}#") for field in ("quantity", "invoice_date", "price", "customer_id")] == [1, 1, 1, 1]


def test_dates_that_do_not_exist_are_null(spark):
    texts = {
        "2024-02-29 00:00:00": dt.datetime(2024, 2, 29), "2023-12-31 23:59:59": dt.datetime(2023, 12, 31, 23, 59, 59),
        "2023-02-29 00:00:00": None, "2023-04-31 10:00:00": None, "2023-13-01 10:00:00": None, "2023-00-10 10:00:00": None,
        "2023-01-01 24:00:00": None, "2023-01-01 10:60:00": None, "2023-01-01T10:00:00": None, "2023-01-01 10:00:00Z": None,
    }
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_timestamp_ntz(F.col("t")).alias("at")).collect()
    assert {r["t"]: r["at"] for r in found} == texts
