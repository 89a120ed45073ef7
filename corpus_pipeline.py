"""From raw documents to packed training windows, in stages that are written one after another.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps; the last
one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import exact_dedup, mixing, near_dedup, packing, quality
from custlens.session import write_and_read
from custlens.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels").where(~quality.held_out("doc_id"))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.where(F.col("score") >= 0.5).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose and repeat documents so that the sources have their target weights."""
    return mixing.standing_mix(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token windows for training: pieces with their ids, sequence and offset."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), "pipeline", name.replace(" ", "_"))
    return docs
