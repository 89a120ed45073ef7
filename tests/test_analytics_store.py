import os

from custlens.plans import aggregates

from tests.conftest import clean_frame


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_store_round_trip(spark, scratch):
    # A repeated line, a customer with one invoice and a two-country customer.
    clean = clean_frame(spark, [
        (1, "A1", "2024-01-03 10:00", 20.0, "S1", 2, "France"),
        (1, "A1", "2024-01-03 10:00", 20.0, "S1", 2, "France"),
        (1, "A2", "2024-02-10", 5.0, "S2", 1, "France"),
        (2, "B1", "2024-02-11", 7.5, "S1", 3, "Spain"),
        (3, "C1", "2024-03-01", 100.0, "S3", 10, "Spain"),
        (3, "C2", "2024-03-02", 1.0, "S1", 1, "Italy"),
    ])
    out = os.path.join(scratch, "store")
    kpis = aggregates.build_analytics_store(clean, out)
    assert sorted(os.listdir(out)) == sorted(aggregates.AGGREGATE_TABLES)
    assert _rows(kpis) == _rows(aggregates.kpis(clean))
    direct = {
        "monthly_revenue": aggregates.monthly_revenue(clean),
        "country_revenue": aggregates.country_revenue(clean),
        "top_products": aggregates.top_products(clean),
        "customer_monthly": aggregates.customer_monthly(clean),
        "customer_products": aggregates.customer_products(clean),
    }
    for name, df in direct.items():
        assert _rows(aggregates.read_aggregate(spark, out, name)) == _rows(df), name
