"""Equal-width histograms with every bin present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from custlens.operators.scalars import attach_row


def equal_width_histogram(
    df: DataFrame, value: str, bins: int, lo: float | None = None, hi: float | None = None
) -> DataFrame:
    """Rows (bin, lower, upper, customers) for bins 0..bins-1 over [lo, hi].

    lo/hi default to the column's min/max (a one-row aggregate, broadcast). Bin b
    covers [lo + b·w, lo + (b+1)·w); the top edge falls in the last bin; when
    hi = lo everything is in bin 0. Nulls are left out. The bin list is
    generated from `bins` (a fixed bound) and left-joined to the counts, so
    empty bins appear with 0.
    """
    v = F.col(value).cast("double")
    data = df.where(F.col(value).isNotNull()).select(v.alias("_v"))
    if lo is None or hi is None:
        rng = data.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    else:
        rng = df.sparkSession.range(1).select(F.lit(float(lo)).alias("_lo"), F.lit(float(hi)).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    idx = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1))
    )
    counts = (
        attach_row(data, rng)
        .select(idx.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = (
        df.sparkSession.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .transform(lambda g: attach_row(g, rng))
        .select(
            "bin",
            (F.col("_lo") + F.col("bin") * width).alias("lower"),
            (F.col("_lo") + (F.col("bin") + 1) * width).alias("upper"),
        )
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")
    )
