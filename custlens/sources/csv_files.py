"""Tolerant reading of raw invoice CSV exports from files.

The header is read first (one line) and checked for the eight required names;
the data is then read PERMISSIVE with every header column as text plus one
trailing `_overflow` column: a line with more fields than the header fills it
and is dropped, a short line is padded with nulls. (DROPMALFORMED would also
drop the short lines.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from custlens.sources.csv_drops import HEADER_TO_FIELD, REQUIRED_HEADER
from custlens.sources.tables import MissingColumnsError

OVERFLOW = "_overflow"


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines (the eight fields as text) from CSV files with a header."""
    header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    missing = [n for n in REQUIRED_HEADER if n not in header]
    if missing:
        raise MissingColumnsError(f"Missing expected columns in {path}: {', '.join(missing)}")
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(header))] + [StructField(OVERFLOW, StringType())])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.where(F.col(OVERFLOW).isNull()).select(
        *[F.col(f"_c{header.index(n)}").alias(HEADER_TO_FIELD[n]) for n in REQUIRED_HEADER]
    )
