"""Near-duplicate documents: BagMinHash signatures, banding, and exact multiset overlap.

1. Each text becomes a multiset of five-word shingles. Texts with the same multiset are one
   node from here on, so copies cost nothing further.
2. A node's signature of BANDS x ROWS places gives BANDS keys. At a similarity of 0.8, two
   nodes share a key with a probability of 99.99 %.
3. Each bucket of a key compares its nodes with two of them: the most central one (whose
   buckets are the largest: an original among its edited copies) and the smallest. So the
   comparisons grow with the nodes, not with their pairs. The exact overlap decides.
4. Buckets that hold several components after that may hide further links. Their nodes go
   through an exact join: of two multisets alike to 0.8, each has one of the common
   elements among its rarest 20 %, so only nodes that meet there are compared.
5. Linked nodes form a class. The row with the largest id of each class stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.llm import bag_minhash, bloom, words
from custlens.llm.components import components
from custlens.llm.exact_dedup import ADDED, mark_copies
from custlens.session import materialize, write_and_read
from custlens.sources.tables import read_table

SIMILARITY = 0.8
BANDS, ROWS = 24, 5
CROWD = 50  # elements of more nodes are joined by size too
SIZE_STEP = 1.03  # sizes of one class differ by at most 3 %
SLICE_BYTES = 512 << 10  # of text at a time; hashing takes many times as much memory, and workers keep a part of it


def _signed(df: DataFrame, text: str) -> DataFrame:
    """The input with `__bag` (hash of the shingle multiset, null without words) and `__bands`."""
    schema = T.StructType([*df.schema.fields, T.StructField("__bag", T.LongType()), T.StructField("__bands", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text, SLICE_BYTES):
            n = batch.num_rows
            elements, owner, times = words.counted(*words.shingle_hashes(batch.column(text)))
            keys = bag_minhash.band_keys(bag_minhash.signatures(elements, owner, times, n, BANDS * ROWS), BANDS, ROWS)
            size = np.bincount(owner, times, n).astype(np.uint64)
            bag = np.zeros(n, np.uint64)
            np.add.at(bag, owner, words.mix(words.mix(elements) + times.astype(np.uint64)))
            bag = words.mix(bag ^ words.mix(size)).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(bag, mask=size == 0), bands], names=[*batch.schema.names, "__bag", "__bands"]
            )

    return df.mapInArrow(sign, schema)


def _bags(df: DataFrame, text: str) -> DataFrame:
    """(node, shingles): the multiset as a set, in which the n-th occurrence of a shingle is an element of its own."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text, SLICE_BYTES):
            elements, owner, times = words.counted(*words.shingle_hashes(batch.column(text)))
            at = np.repeat(np.arange(len(elements)), times)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            each = words.mix(elements[at] + (nth.astype(np.uint64) << np.uint64(48))).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, times, batch.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("__row"), pa.ListArray.from_arrays(ends, each)], names=["node", "shingles"])

    return df.select("__row", text).mapInArrow(expand, "node bigint, shingles array<bigint>")


def _bags_of(nodes: DataFrame, rows: DataFrame, text: str) -> DataFrame:
    """The bags of the rows that `nodes` names, and of a few more."""
    return materialize(_bags(rows.where(bloom.may_contain(nodes, "node", F.col("__row"), max(1, nodes.count()))), text))


def _alike(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose multisets overlap enough."""
    a, b = bags.toDF("a", "sa"), bags.toDF("b", "sb")
    both = F.size(F.array_intersect("sa", "sb"))
    ratio = both / (F.size("sa") + F.size("sb") - both)
    return materialize(pairs.join(a, "a").join(b, "b").where(ratio >= similarity).select("a", "b"))


def _ordered(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _central_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (key, node, n) of shared buckets, and each of their nodes with the most central and the smallest there."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(members.join(sizes, "key"))
    ranks = shared.groupBy("node").agg(F.sum("n").alias("rank"))
    pivots = shared.join(ranks, "node").groupBy("key").agg(
        F.max(F.struct("rank", "node"))["node"].alias("central"), F.min("node").alias("least")
    )
    pairs = shared.join(pivots, "key").select("node", F.explode(F.array("central", "least")).alias("pivot"))
    return shared, materialize(pairs.where("node != pivot").select(*_ordered("node", "pivot")).distinct())


def _least_common(sizes: Column, similarity: float) -> Column:
    """How many elements two alike multisets share at least, given the sum of their sizes.

    Their first common element leaves so many, itself included, in both.
    """
    return F.ceil(F.lit(similarity / (1 + similarity)) * sizes - 1e-6)


def _by_partner_size(early: DataFrame, similarity: float) -> DataFrame:
    """Add size_class and partner_class: rows meet only if each is of the size that the other looks for.

    An element of many nodes (say, of a page template) is common to all, but mostly comes too
    late in their order to be the first that two alike ones share. How late is too late
    depends on the partner's size, so each row looks for every class of sizes by itself and
    drops those for which it comes too late. Elements of few nodes need no classes.
    """
    size, crowded = F.col("size"), F.col("n") > CROWD

    def size_class(x: Column) -> Column:
        return F.floor(F.log(x) / F.lit(math.log(SIZE_STEP))).cast("int")

    smallest = F.ceil(size * F.lit(similarity) - 1e-6)
    classes = F.sequence(size_class(smallest), size_class(F.floor(size / F.lit(similarity) + 1e-6)))
    rows = early.select("*", F.explode(F.when(crowded, classes).otherwise(F.array(F.lit(0)))).alias("partner_class"))
    partner = F.when(crowded, F.greatest(smallest, F.pow(F.lit(SIZE_STEP), "partner_class") * (1 - 1e-9))).otherwise(smallest)
    return rows.where(size - F.col("at") >= _least_common(size + partner, similarity)).select(
        "node", "component", "size", "at", "element",
        F.when(crowded, size_class(size)).otherwise(0).alias("size_class"), "partner_class",
    )


def _open_pairs(shared: DataFrame, links: DataFrame, rows: DataFrame, text: str, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Pairs between components that meet in a bucket and may still be alike, and the bags of their nodes."""
    named = shared.where("n > 2").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("key").agg(F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 < c1")
    nodes = materialize(named.join(mixed, "key", "left_semi").select("node", "component").distinct())
    bags = _bags_of(nodes, rows, text)
    elements = bags.join(nodes, "node").select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("element"))
    common = elements.groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    rarest = elements.join(common, "element").groupBy("node", "component", "size").agg(F.array_sort(F.collect_list(F.struct("n", "element"))).alias("all"))
    reach = F.col("size") - F.ceil(F.col("size") * F.lit(similarity) - 1e-6).cast("int") + 1
    early = rarest.select("node", "component", "size", F.posexplode(F.slice("all", F.lit(1), reach)).alias("at", "e")).where("e.n > 1")
    early = materialize(_by_partner_size(early.select("node", "component", "size", "at", "e.element", "e.n"), similarity))
    other = early.toDF("node2", "component2", "size2", "at2", "element", "partner_class", "size_class")
    least = _least_common(F.col("size") + F.col("size2"), similarity)
    room = (F.col("size") - F.col("at") >= least) & (F.col("size2") - F.col("at2") >= least)
    pairs = early.join(other, ["element", "size_class", "partner_class"]).where((F.col("component") < F.col("component2")) & room)
    return materialize(pairs.select(*_ordered("node", "node2")).distinct()), bags


def near_classes(df: DataFrame, text: str = "text", id_col: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """Add keep_id, group_size and kept: rows whose texts are linked by a similarity of at least `similarity`.

    A class is a connected component of such links; keep_id, the largest id in it, names it,
    and exactly one row is kept. Texts without any word (null, empty, white space) are alike
    only to themselves: each is a class of its own. Texts of fewer than five words are one
    shingle. Columns of the input named like the added ones are replaced.
    """
    df = df.drop(*ADDED)
    rows = write_and_read(_signed(df.withColumn("__row", F.monotonically_increasing_id()), text), "near_dedup")
    nodes = rows.where("__bag is not null").groupBy("__bag").agg(F.min("__row").alias("node"), F.first("__bands").alias("bands"))
    nodes = materialize(nodes)
    shared, pairs = _central_pairs(nodes.select(F.explode("bands").alias("key"), "node"))
    links = _alike(pairs, _bags_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), rows, text), similarity)
    links = links.unionByName(_alike(*_open_pairs(shared, links, rows, text, similarity), similarity))
    classes = nodes.join(components(links), "node").select("__bag", F.col("component").alias("__class"))
    # Most rows have a text that is linked to no other: only the rest look up their class.
    linked = F.coalesce(bloom.may_contain(classes, "__bag", F.col("__bag"), max(1, classes.count())), F.lit(False))
    found = rows.where(linked).join(classes, "__bag", "left").unionByName(rows.where(~linked), allowMissingColumns=True)
    own = F.concat(F.lit("row "), "__row")
    keyed = found.withColumn("__class", F.coalesce(F.concat(F.lit("class "), "__class"), F.concat(F.lit("bag "), "__bag"), own))
    return mark_copies(keyed, "__class", id_col).select(*df.columns, *ADDED)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its near-duplicate class (named by the largest id), the class size, and whether it stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_classes(docs).select("doc_id", F.col("keep_id").alias("class_id"), "group_size", "kept")


def drop_near_duplicates(df: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The input with one row of each near-duplicate class."""
    return near_classes(df, text, id_col).where("kept").select(*[c for c in df.columns if c not in ADDED])
