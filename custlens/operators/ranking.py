"""Exact order statistics without a single-task window.

`prefix_sums` gives every row the total weight of the rows that sort strictly
before it (within its group, when groups are given). Rows are spread over B
buckets per group whose bounds are approximate quantiles of the key (one small
aggregate); each (group, bucket) is ranked by its own window task and shifted
by the total of the buckets before it. The bounds and offsets tables have
groups × B rows: broadcast when ungrouped (at most B rows), otherwise joined as
adaptive execution decides after measuring them. The result is exact: the
approximation only balances the buckets.

Callers aggregate ties first (one row per distinct key) wherever a value can be
very common, so a hot value is one row with a large weight, never a huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.operators.scalars import attach_row

DEFAULT_BUCKETS = 64
_ACCURACY = 10_000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_BUCKETS))
    return max(1, min(int(conf), 1024))


def prefix_sums(
    df: DataFrame,
    key: str,
    weights: list[str],
    buckets: int | None = None,
    group: list[str] | None = None,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add `<w>_before` = Σ w over rows of the same group whose (key, tiebreak) is smaller.

    `key` must be numeric. Rows with equal (key, tiebreak) are ordered arbitrarily.
    """
    group = list(group or [])
    tiebreak = list(tiebreak or [])
    b = _bucket_count(df, buckets)
    probs = [i / b for i in range(1, b)]
    kd = F.col(key).cast("double")
    if probs:
        bounds_agg = F.percentile_approx(kd, probs, _ACCURACY).alias("_bounds")
        bounds = df.groupBy(*group).agg(bounds_agg) if group else df.agg(bounds_agg)
        bucket = F.size(F.filter(F.col("_bounds"), lambda x: x <= kd))
        # Ungrouped, the bounds are one row; grouped, their size grows with the number of
        # groups, so the join strategy is left to adaptive execution (it broadcasts only
        # after measuring the table).
        joined = df.join(bounds, group) if group else attach_row(df, bounds)
        tagged = joined.withColumn("_bucket", bucket).drop("_bounds")
    else:
        tagged = df.withColumn("_bucket", F.lit(0))
    keys = group + ["_bucket"]
    totals = tagged.groupBy(*keys).agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    preceding_buckets = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        *[F.coalesce(F.sum(f"_t_{w}").over(preceding_buckets), F.lit(0)).alias(f"_o_{w}") for w in weights],
    )
    preceding_rows = Window.partitionBy(*keys).orderBy(key, *tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select(
        "*", *[F.coalesce(F.sum(w).over(preceding_rows), F.lit(0)).alias(f"_l_{w}") for w in weights]
    )
    out = local.join(offsets if group else F.broadcast(offsets), keys)
    return out.select(
        *df.columns, *[(F.col(f"_l_{w}") + F.col(f"_o_{w}")).alias(f"{w}_before") for w in weights]
    )


def average_ranks(df: DataFrame, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Distinct values of `value` with their average rank (ties share the mean rank), ascending.

    Returns columns (value, out); nulls are left out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counts, value, ["_c"], buckets)
    return ranked.select(value, (F.col("_c_before") + (F.col("_c") + 1) / 2.0).alias(out))


def exact_quantiles_by(
    df: DataFrame, group: list[str], value: str, qs: list[float], buckets: int | None = None
) -> DataFrame:
    """Per group: q_<i> = quantile qs[i] of the non-null values, linear interpolation at q·(n−1).

    One distributed pass for all groups; each value is one row per distinct
    value with its count.
    """
    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counts, value, ["_c"], buckets, group=group)
    sizes = counts.groupBy(*group).agg(F.sum("_c").alias("_n"))
    j = ranked.join(sizes, group) if group else attach_row(ranked, sizes)
    start, stop, n = F.col("_c_before"), F.col("_c_before") + F.col("_c"), F.col("_n")
    aggs = []
    for i, q in enumerate(qs):
        h = F.lit(float(q)) * (n - 1)
        lo = F.floor(h)
        hi = F.least(lo + 1, n - 1)
        aggs += [
            F.min(F.when((start <= lo) & (lo < stop), F.col(value))).alias(f"_lo{i}"),
            F.min(F.when((start <= hi) & (hi < stop), F.col(value))).alias(f"_hi{i}"),
            F.first(h - lo).alias(f"_fr{i}"),
        ]
    picked = j.groupBy(*group).agg(*aggs) if group else j.agg(*aggs)
    return picked.select(
        *group,
        *[
            (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).cast("double").alias(f"q_{i}")
            for i in range(len(qs))
        ],
    )


def exact_quantiles(df: DataFrame, value: str, qs: list[float], buckets: int | None = None) -> DataFrame:
    """One row with q_<i> for each requested quantile (null columns when there are no values)."""
    return exact_quantiles_by(df.select(value), [], value, qs, buckets)


def exact_quantile(df: DataFrame, value: str, q: float, buckets: int | None = None) -> Column:
    """Scalar subquery with one exact linear-interpolated quantile."""
    return exact_quantiles(df, value, [q], buckets).scalar()


def long_format(df: DataFrame, id_cols: list[str], value_cols: list[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot value columns into (id…, name, value) rows."""
    return df.unpivot(id_cols, value_cols, name, value) if id_cols else df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in value_cols])).alias("_kv")
    ).select(f"_kv.{name}", f"_kv.{value}")
