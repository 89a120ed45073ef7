"""Bloom filters held as one array of 64-bit words, built and probed with SQL functions.

A filter has 16 bits for each expected key, between 2^12 and `MAX_BITS` bits (32 MB), and
two probes a key, so about 1.5 % of the absent keys pass. Above 16 million keys the size
stays and more absent keys pass. Callers treat "may be contained" as "handle exactly", so
a full filter costs work but never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.session import materialize

MAX_BITS = 1 << 28
BITS_PER_KEY = 16


def filter_bits(keys: int) -> int:
    """Size of a filter for so many keys: a power of two."""
    return min(MAX_BITS, max(1 << 12, 1 << (keys * BITS_PER_KEY - 1).bit_length()))


def _slots(key: Column, bits: int) -> list[Column]:
    first = F.xxhash64(key)
    return [F.pmod(first, F.lit(bits)), F.pmod(F.xxhash64(first, F.lit(1)), F.lit(bits))]


def _words(slots: DataFrame, bits: int) -> Column:
    """The filter with the bits in column `slot` set, as a scalar subquery over its written form."""
    spark = slots.sparkSession
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")
    )
    whole = spark.range(bits // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    one = whole.agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w"))
    return materialize(one.select(F.col("w.bits").alias("bits"))).scalar()  # built once, however often it is probed


def _contains(words: Column, key: Column, bits: int) -> Column:
    hits = [
        F.bit_get(F.get(words, F.shiftright(s, 6).cast("int")), s.bitwiseAND(F.lit(63)).cast("int")) == 1
        for s in _slots(key, bits)
    ]
    return hits[0] & hits[1]


def may_contain(keys: DataFrame, column: str, probe: Column, expected: int) -> Column:
    """Whether `probe` may be among the values of keys[column]; never false for one that is."""
    bits = filter_bits(expected)
    slots = keys.select(F.explode(F.array(*_slots(F.col(column), bits))).alias("slot"))
    return _contains(_words(slots, bits), probe, bits)


def may_repeat(rows: DataFrame, key: Column, expected: int) -> Column:
    """Whether the key of a row may occur in another row too; never false for one that does.

    The first pass counts the rows at each slot (small integers, summed before they are
    shuffled); slots hit more than once make up the filter that the second pass probes.
    """
    bits = filter_bits(expected)
    slots = rows.select(F.explode(F.array(*_slots(key, bits))).alias("slot"))
    again = slots.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("slot")
    return _contains(_words(again, bits), key, bits)
