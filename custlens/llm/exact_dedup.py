"""Exact deduplication: a two-pass Bloom filter singles out the rows whose key may repeat.

Only those rows are shuffled; all others pass straight through. Everything runs as
built-in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm import bloom
from custlens.session import materialize
from custlens.sources.tables import read_table

SALTS = 64
ADDED = ("keep_id", "group_size", "kept")

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""


def mark_copies(df: DataFrame, key: str, id_col: str = "doc_id") -> DataFrame:
    """Add keep_id, group_size and kept: of rows with an equal `key`, the one with the largest id stays.

    Null keys count as equal to each other. Of rows that share key and id, exactly one is
    kept. A null id ranks below all others. Columns of the input named like the added ones
    are replaced. An empty table stays empty.

    Groups are counted in `SALTS` parts each, and rows find the totals by key and part, so
    a group with a large share of all rows spreads over many tasks.
    """
    df = df.drop(*ADDED)
    k = F.coalesce(F.col(key).cast("string"), F.lit(""))
    repeats = bloom.may_repeat(df, k, df.count())
    alone = df.where(~repeats).select(
        "*", F.col(id_col).alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept")
    )
    # Written once, so that row numbers stay the same when a lost task runs again.
    maybe = materialize(df.where(repeats).withColumn("__row", F.monotonically_increasing_id()))
    maybe = maybe.withColumns({"__key": k, "__part": F.pmod("__row", F.lit(SALTS))})
    parts = maybe.groupBy("__key", "__part").agg(
        F.count(F.lit(1)).alias("__n"), F.max(F.struct(F.col(id_col).alias("id"), F.col("__row").alias("row"))).alias("__top")
    )
    group = Window.partitionBy("__key")  # at most SALTS rows each
    totals = parts.select("__key", "__part", F.sum("__n").over(group).alias("group_size"), F.max("__top").over(group).alias("__keep"))
    marked = maybe.join(totals, ["__key", "__part"]).select(
        *df.columns, F.col("__keep.id").alias("keep_id"), "group_size", (F.col("__row") == F.col("__keep.row")).alias("kept")
    )
    return alone.unionByName(marked)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: which equal text stays, and how many there are. Null texts count as empty."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return mark_copies(digests, "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_copies(df: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The input without the rows whose text equals that of a row with a larger id."""
    digests = df.withColumn("__digest", F.sha2(F.coalesce(text, F.lit("")), 256))
    return mark_copies(digests, "__digest", id_col).where("kept").select(*[c for c in df.columns if c not in ADDED])
