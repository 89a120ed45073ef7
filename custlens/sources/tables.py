"""Table access by name: one Parquet dataset per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw export's eight fields, in export order.
RAW_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; the message names them."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> None:
    """Fail naming every missing column (schema check only, no data is read)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"Missing expected columns in {what}: {', '.join(missing)}")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines, all fields as text, checked for the eight required columns."""
    df = read_table(spark, data_dir, "invoice_lines")
    require_columns(df, RAW_COLUMNS, "invoice_lines")
    return df
