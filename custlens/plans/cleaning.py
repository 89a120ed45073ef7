"""Typing and filtering of raw invoice lines into the clean transaction table.

A raw line survives when its date is exactly 'yyyy-MM-dd HH:mm:ss' naming a real
instant, customer id, quantity and price parse as decimal numbers, and quantity
and price are positive. The job is a single narrow projection + filter: no
shuffle, so it scales linearly with the input and runs fully inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.parsing import decimal_or_null, strict_timestamp_ntz, whole_number_or_null
from custlens.sources.tables import RAW_COLUMNS, invoice_lines, require_columns

CLEAN_COLUMNS = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "CustomerID",
    "Country",
    "TotalAmount",
]

# DuckDB statement of the clean table, used as the common table expression of
# every oracle query over clean lines.
CLEAN_CTE = r"""
clean AS (
  SELECT invoice AS Invoice, stock_code AS StockCode,
         coalesce(description, 'Unknown') AS Description,
         TRY_CAST(trim(quantity) AS DOUBLE) AS Quantity,
         try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS InvoiceDate,
         TRY_CAST(trim(price) AS DOUBLE) AS Price,
         CAST(trunc(TRY_CAST(trim(customer_id) AS DOUBLE)) AS BIGINT) AS CustomerID,
         coalesce(country, 'Unknown') AS Country,
         TRY_CAST(trim(quantity) AS DOUBLE) * TRY_CAST(trim(price) AS DOUBLE) AS TotalAmount
  FROM invoice_lines
  WHERE regexp_full_match(coalesce(invoice_date, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(coalesce(quantity, ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
    AND regexp_full_match(coalesce(price, ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
    AND regexp_full_match(coalesce(customer_id, ''), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
    AND TRY_CAST(trim(quantity) AS DOUBLE) > 0
    AND TRY_CAST(trim(price) AS DOUBLE) > 0
)
"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

PREPROCESSING_SUMMARY_SQL = f"""
WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
       count(*) AS clean_rows,
       (SELECT count(*) FROM invoice_lines) - count(*) AS rows_removed,
       count(DISTINCT CustomerID) AS unique_customers,
       min(InvoiceDate) AS date_min, max(InvoiceDate) AS date_max,
       sum(TotalAmount) AS total_revenue
FROM clean
"""


def _parsed(raw: DataFrame) -> DataFrame:
    """Raw lines with their text fields parsed. Parsing costs more than all else here, so it happens
    once: filters on generated columns stay behind the generator instead of parsing the text again."""
    values = F.struct(
        decimal_or_null(F.col("quantity")).alias("_quantity"),
        strict_timestamp_ntz(F.col("invoice_date")).alias("_date"),
        decimal_or_null(F.col("price")).alias("_price"),
        whole_number_or_null(F.col("customer_id")).alias("_customer"),
    )
    return raw.select("*", F.inline(F.array(values)))


def _typed(raw: DataFrame) -> tuple[DataFrame, Column]:
    """Raw lines with typed columns and the survival condition."""
    require_columns(raw, RAW_COLUMNS, "raw invoice lines")
    typed = _parsed(raw).select(
        F.col("invoice").alias("Invoice"),
        F.col("stock_code").alias("StockCode"),
        F.coalesce(F.col("description"), F.lit("Unknown")).alias("Description"),
        F.col("_quantity").alias("Quantity"),
        F.col("_date").alias("InvoiceDate"),
        F.col("_price").alias("Price"),
        F.col("_customer").alias("CustomerID"),
        F.coalesce(F.col("country"), F.lit("Unknown")).alias("Country"),
    )
    keep = (
        F.col("InvoiceDate").isNotNull()
        & F.col("CustomerID").isNotNull()
        & (F.col("Quantity") > 0)
        & (F.col("Price") > 0)
    )
    return typed, keep


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The clean transaction table; repeated lines are all kept."""
    typed, keep = _typed(raw)
    return typed.where(keep).select(
        *CLEAN_COLUMNS[:-1], (F.col("Quantity") * F.col("Price")).alias("TotalAmount")
    )


def purchases_and_returns(raw: DataFrame) -> DataFrame:
    """Clean lines together with returns: lines that pass every other rule but have a negative quantity."""
    typed, _ = _typed(raw)
    moved = F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull() & (F.col("Quantity") != 0) & (F.col("Price") > 0)
    return typed.where(moved).select(*CLEAN_COLUMNS[:-1], (F.col("Quantity") * F.col("Price")).alias("TotalAmount"))


def preprocessing_summary(raw: DataFrame) -> DataFrame:
    """One-row cleaning summary, computed in a single pass over the raw lines.

    Every figure is a conditional aggregate over the same scan, so the raw
    table is read once however large it is.
    """
    typed, keep = _typed(raw)
    amount = F.col("Quantity") * F.col("Price")
    flagged = typed.select("CustomerID", "InvoiceDate", amount.alias("TotalAmount"), keep.alias("keep"))
    return flagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("keep").alias("clean_rows"),
        F.count_distinct(F.when(F.col("keep"), F.col("CustomerID"))).alias("unique_customers"),
        F.min(F.when(F.col("keep"), F.col("InvoiceDate"))).alias("date_min"),
        F.max(F.when(F.col("keep"), F.col("InvoiceDate"))).alias("date_max"),
        F.sum(F.when(F.col("keep"), F.col("TotalAmount"))).alias("total_revenue"),
    ).select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("rows_removed"),
        "unique_customers",
        "date_min",
        "date_max",
        "total_revenue",
    )


def write_clean_table(clean: DataFrame, path: str) -> None:
    clean.write.mode("overwrite").parquet(path)


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and write the clean table (returned as written)."""
    from custlens.session import write_and_read

    return write_and_read(clean_transactions(invoice_lines(spark, data_dir)), "clean_transactions")


def preprocessing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocessing_summary(invoice_lines(spark, data_dir))


def preprocess_invoice_feed(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Dropped CSV lines → tolerant parse → typing and filters → clean rows with file_name, line_no.

    When `out_dir` is given, the clean table, the summary row and the rejected
    files are written there.
    """
    from custlens.sources.csv_drops import parse_csv_drops, rejected_files

    raw = parse_csv_drops(lines)
    clean = clean_with_source(raw)
    if out_dir:
        clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
        preprocessing_summary(raw.select(*RAW_COLUMNS)).write.mode("overwrite").parquet(f"{out_dir}/summary")
        rejected_files(lines).write.mode("overwrite").parquet(f"{out_dir}/rejected_files")
        return clean.sparkSession.read.parquet(f"{out_dir}/clean")
    return clean


def clean_with_source(raw: DataFrame) -> DataFrame:
    """Clean rows that keep their source file_name and line_no."""
    require_columns(raw, RAW_COLUMNS, "raw invoice lines")
    typed = _parsed(raw).select(
        "file_name",
        "line_no",
        F.col("invoice").alias("Invoice"),
        F.col("stock_code").alias("StockCode"),
        F.coalesce(F.col("description"), F.lit("Unknown")).alias("Description"),
        F.col("_quantity").alias("Quantity"),
        F.col("_date").alias("InvoiceDate"),
        F.col("_price").alias("Price"),
        F.col("_customer").alias("CustomerID"),
        F.coalesce(F.col("country"), F.lit("Unknown")).alias("Country"),
    )
    keep = (
        F.col("InvoiceDate").isNotNull()
        & F.col("CustomerID").isNotNull()
        & (F.col("Quantity") > 0)
        & (F.col("Price") > 0)
    )
    return typed.where(keep).select(
        "file_name", "line_no", *CLEAN_COLUMNS[:-1], (F.col("Quantity") * F.col("Price")).alias("TotalAmount")
    )


def preprocess_invoice_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from custlens.sources.tables import read_table

    import uuid

    from custlens.session import work_path

    return preprocess_invoice_feed(read_table(spark, data_dir, "invoice_csv"), work_path(spark, "invoice_feed", uuid.uuid4().hex))


def staged_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table parsed once and staged as Parquet in the shared folder.

    For jobs that scan the clean lines several times (feature branches, the
    snapshot and cutoff subqueries): the raw text is parsed once, and every
    later scan reads typed, column-pruned Parquet.
    """
    from custlens.session import stage_table

    return stage_table(clean_transactions(invoice_lines(spark, data_dir)), "clean")
