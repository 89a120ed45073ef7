"""Stored customer tables that lookups read in part.

A table is written in folders by a hash of CustomerID. A join with requested ids carries
that hash too, so Spark finds out at run time which folders the ids need and opens no
others (dynamic partition pruning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.session import path_exists

KEY = "CustomerID"
_FOLDERS = ["parts", "part"]


class MissingTableError(FileNotFoundError):
    """Raised when a stored table is read before it was built; names the table."""


def _part(key: Column, parts: Column) -> Column:
    return F.pmod(F.xxhash64(key), parts).cast("int")


def write_by_customer(df: DataFrame, path: str, parts: int | None = None) -> None:
    """Write a table in `parts` folders by customer (default: as many as there are shuffle partitions)."""
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.withColumn("parts", F.lit(parts)).withColumn("part", _part(F.col(KEY), F.lit(parts)))
    placed.repartition(parts, "part").sortWithinPartitions("part", KEY).write.mode("overwrite").partitionBy(*_FOLDERS).parquet(path)
    df.limit(0).write.parquet(f"{path}/parts=0/part=0")  # keeps the columns of a table without rows


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table as it was written; fails with the table's name if it isn't there."""
    if not path_exists(spark, path):
        raise MissingTableError(f"Stored table '{path.rstrip('/').rsplit('/', 1)[-1]}' is missing at {path}; build it first")
    return spark.read.parquet(path)


def read_by_customer(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored table."""
    return read_stored(spark, path).drop(*_FOLDERS)


def lookup(path: str, ids: DataFrame) -> DataFrame:
    """The stored rows of the customers in `ids` (a frame of distinct CustomerIDs)."""
    table = read_stored(ids.sparkSession, path)
    parts = table.select("parts").first()
    if parts is None:
        return table.drop(*_FOLDERS)
    wanted = ids.where(F.col(KEY) >= 0).select(KEY, _part(F.col(KEY), F.lit(parts[0])).alias("part"))
    return table.join(wanted, ["part", KEY]).drop(*_FOLDERS)
