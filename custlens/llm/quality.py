"""Text quality by nearest-neighbour voting in a latent semantic space.

A text becomes a vector of hashed byte trigrams, weighted by how rare each is among all
documents, and of how often a word follows itself. The strongest directions among a bounded sample of labelled texts span the
latent space. The sample's vectors there go to every task, which computes the exact cosines
between them and its documents in blocks; the nearest labelled texts vote, weighted by
their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.llm import words
from custlens.sources.tables import read_table

TRIGRAMS = 4096
ECHOES = 16  # columns that all hold the number of words that follow themselves
FEATURES = TRIGRAMS + ECHOES
DIRECTIONS = 64
MAX_LABELLED = 4096  # texts to learn from, the same choice on every run
NEIGHBOURS = 7
SHARPNESS = 8  # power of the cosine that weighs a vote
SLICE_BYTES = 512 << 10  # of text at a time; each text takes 16 kB of counts


def feature_counts(texts: pa.Array) -> np.ndarray:
    """(texts, FEATURES) counts of hashed byte trigrams and of repeated words."""
    data, offsets = words.byte_view(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    hashes, bounds = words.word_hashes(texts)
    echo = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    owner = np.searchsorted(bounds, echo, "right") - 1
    out[:, TRIGRAMS:] = np.bincount(owner[echo > bounds[owner]], minlength=len(texts))[:, None]
    if len(data) < 3:
        return out
    code = data[:-2].astype(np.uint32) * np.uint32(0x9E3779B1)
    code += data[1:-1].astype(np.uint32) * np.uint32(0x85EBCA6B)
    code += data[2:].astype(np.uint32) * np.uint32(0xC2B2AE35)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    code >>= np.uint32(20)
    for i, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:] - 2)):
        if stop > start:
            out[i, :TRIGRAMS] = np.bincount(code[start:stop], minlength=TRIGRAMS)
    return out


@dataclass(frozen=True)
class QualityModel:
    """rarity: weight of each feature; basis: (FEATURES, DIRECTIONS); vectors, labels: the labelled texts."""

    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, from 0 to 1; that of all of them for texts without features."""
        cosines = _unit(_weighted(counts, self.rarity) @ self.basis) @ self.vectors.T
        near = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** SHARPNESS
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-300), self.labels.mean()).clip(0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, in place."""
    x /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-12)[:, None]
    return x


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The weights of the features, in the place of their counts."""
    np.log1p(counts, out=counts)
    counts *= rarity
    return _unit(counts)


def _latent(x: np.ndarray) -> np.ndarray:
    """The strongest right singular vectors, by subspace iteration."""
    q = np.random.default_rng(7).standard_normal((x.shape[1], DIRECTIONS + 16)).astype(np.float32)
    for _ in range(5):
        q, _ = np.linalg.qr(x.T @ (x @ q))
    _, _, v = np.linalg.svd(x @ q, full_matrices=False)
    return (q @ v.T)[:, :DIRECTIONS]


def fit_latent(counts: np.ndarray, labels: np.ndarray, rarity: np.ndarray) -> QualityModel:
    """A model from the feature counts (overwritten) and 0/1 labels of the labelled texts."""
    x = _weighted(counts, rarity)
    basis = _latent(x)
    return QualityModel(rarity, basis, _unit(x @ basis), labels.astype(np.float64))


def _rarity(texts: DataFrame, text: str) -> np.ndarray:
    """Log of how many documents there are for each that has the feature, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)  # the last place counts the documents
        for batch in words.slices(batches, text, SLICE_BYTES):
            seen[:-1] += (feature_counts(batch.column(text)) > 0).sum(axis=0)
            seen[-1] += batch.num_rows
        yield pa.RecordBatch.from_pydict({"feature": np.arange(len(seen)), "documents": seen})

    sums = texts.select(text).mapInArrow(count, "feature bigint, documents bigint").groupBy("feature").agg(F.sum("documents").alias("n"))
    found = np.zeros(FEATURES + 1)
    for row in sums.collect():  # FEATURES + 1 numbers
        found[row.feature] = row.n
    return (np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1).astype(np.float32)


def fit_quality(df: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text: str = "text") -> QualityModel | None:
    """Learn from at most MAX_LABELLED of the labelled texts, chosen by a hash of their id.

    Null labels are left out. Without any labelled text there is no model.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label).alias("__label")).dropDuplicates([id_col])
    chosen = known.orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text, SLICE_BYTES):
            counts = feature_counts(batch.column(text)).clip(0, 65535).astype("<u2")
            yield pa.RecordBatch.from_pydict(
                {"id": batch.column(id_col), "label": batch.column("__label").cast(pa.int64()), "counts": [x.tobytes() for x in counts]}
            )

    learned = df.select(id_col, text).join(F.broadcast(chosen), id_col)
    rows = learned.mapInArrow(count, "id bigint, label bigint, counts binary").dropDuplicates(["id"]).orderBy("id").toArrow()
    if not rows.num_rows:
        return None
    known, counts = rows.column("label").to_numpy(), np.empty((rows.num_rows, FEATURES), np.float32)
    for row, value in zip(counts, rows.column("counts")):
        row[:] = np.frombuffer(value.as_buffer(), "<u2")
    del rows, value
    pa.default_memory_pool().release_unused()
    return fit_latent(counts, known, _rarity(df, text))


def score_quality(df: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Add score (0 to 1, higher: label 1 likelier). Without a model every score is 0.5.

    Null and empty texts get the share of label 1 among the labelled texts. A column named
    score is replaced.
    """
    df = df.drop("score")
    if model is None:
        return df.withColumn("score", F.lit(0.5))
    shared = df.sparkSession.sparkContext.broadcast(model)  # bounded by MAX_LABELLED, FEATURES and DIRECTIONS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text, SLICE_BYTES):
            scores = shared.value.score(feature_counts(batch.column(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return df.mapInArrow(score, T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType())]))


def held_out(id_col: str) -> Column:
    """A third of the ids, by their checksum: never learned from, so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
