import datetime as dt
import os
import tempfile

import pytest

from custlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="custlens-tests")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.exists(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="custlens-test-")


RAW_SCHEMA = (
    "invoice string, stock_code string, description string, quantity string, invoice_date string, "
    "price string, customer_id string, country string"
)
CLEAN_SCHEMA = (
    "Invoice string, StockCode string, Description string, Quantity double, InvoiceDate timestamp_ntz, "
    "Price double, CustomerID bigint, Country string, TotalAmount double"
)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def clean_frame(spark, rows):
    """rows: (customer, invoice, 'yyyy-mm-dd[ hh:mm]', amount[, stock, qty, country])."""
    out = []
    for r in rows:
        cust, inv, date, amount = r[:4]
        stock = r[4] if len(r) > 4 else "SKU"
        qty = float(r[5]) if len(r) > 5 else 1.0
        country = r[6] if len(r) > 6 else "United Kingdom"
        d = ts(date if " " in date else date + " 00:00:00")
        out.append((inv, stock, "Item", qty, d, float(amount) / qty, cust, country, float(amount)))
    return spark.createDataFrame(out, CLEAN_SCHEMA)
