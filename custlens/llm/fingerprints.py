"""Document fingerprints: the smallest hashes of a text's shingles (a bottom-k sketch).

A fingerprint is the base64 form of up to PLACES hashes of 48 bits, ascending. Fingerprints
of parts merge into that of the whole, and two of them estimate how alike their texts are,
how much of one is in the other, and how many distinct shingles there are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.llm import words
from custlens.sources.tables import read_table

PLACES = 256
_NONE = np.uint64((1 << 64) - 1)
_SPAN = 2.0**48


def sketches(texts: pa.Array) -> np.ndarray:
    """(texts, PLACES) smallest distinct shingle hashes, ascending, filled up with the largest integer."""
    hashes, owner, _ = words.counted(*words.shingle_hashes(texts))
    counts = np.bincount(owner, minlength=len(texts))
    rank = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    out = np.full((len(texts), PLACES), _NONE)
    small = rank < PLACES
    out[owner[small], rank[small]] = hashes[small]
    return out


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketches of the union of each pair of texts."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = _NONE
    return np.sort(both, axis=1)[:, :PLACES]


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Among the smallest hashes of each union: how many there are, how many both texts have, and the union's sketch."""
    union = merge(a, b)
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _NONE)
    limit = np.where(union[:, -1] == _NONE, _NONE - np.uint64(1), union[:, -1])[:, None]
    return (union != _NONE).sum(axis=1), (twice & (both[:, 1:] <= limit)).sum(axis=1), union


def resemblance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of each pair; two texts without words are alike."""
    size, shared, _ = _shared(a, b)
    return np.where(size > 0, shared / np.maximum(size, 1), 1.0)


def distinct_shingles(a: np.ndarray) -> np.ndarray:
    """Estimated number of distinct shingles; exact below PLACES."""
    full = a[:, -1] != _NONE
    return np.where(full, (PLACES - 1) * _SPAN / np.maximum(a[:, -1], 1).astype(np.float64), (a != _NONE).sum(axis=1))


def containment(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of a's shingles that b has too; 1 where a has none."""
    size, shared, union = _shared(a, b)
    common = shared / np.maximum(size, 1) * distinct_shingles(union)
    own = distinct_shingles(a)
    return np.where(own > 0, np.minimum(1.0, common / np.maximum(own, 1)), 1.0)


def encode(sketch: np.ndarray) -> list[str]:
    """Each sketch as text."""
    raw = np.ascontiguousarray(sketch.astype(">u8")).view(np.uint8).reshape(len(sketch), PLACES, 8)[:, :, 2:]
    sizes = (sketch != _NONE).sum(axis=1)
    return [base64.b64encode(row[:n].tobytes()).decode() for row, n in zip(raw, sizes)]


def decode(texts: list[str]) -> np.ndarray:
    """Sketches from their text form."""
    out = np.full((len(texts), PLACES), _NONE)
    for row, text in zip(out, texts):
        raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6).astype(np.uint64)
        row[: len(raw)] = (raw << np.arange(40, -1, -8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return out


def fingerprint(df: DataFrame, text: str = "text") -> DataFrame:
    """Add `fingerprint`; texts without words (null, empty, white space) have an empty one."""
    df = df.drop("fingerprint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(encode(sketches(batch.column(text))))], names=[*batch.schema.names, "fingerprint"])

    return df.mapInArrow(add, T.StructType([*df.schema.fields, T.StructField("fingerprint", T.StringType())]))


def with_successors(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """Rows by descending id within ranges of ids, each range closed by a copy of the next range's first row.

    Returns (__range, __copy, id, text), each range sorted in one partition. Range limits are
    ids that occur, so the rows to copy are known from their id. After the last range comes
    the row with the largest id. Null ids come last, rows of one id in the order of their texts.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    found = df.agg(F.percentile_approx(id_col, shares, 100 * parts).alias("limits"), F.max(id_col).alias("top")).first()
    limits = sorted(set(found.limits or []) - {found.top}, reverse=True)
    ident = F.col(id_col)
    at = F.lit(0) if not limits else F.when(ident.isNull(), len(limits)).otherwise(
        F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x >= ident))
    )
    starts = F.lit(False) if not limits else ident.isin(limits)
    own = F.struct(at.cast("int").alias("r"), F.lit(False).alias("c"))
    before = F.when(starts, F.struct((at - 1).cast("int").alias("r"), F.lit(True).alias("c")))
    last = F.when(ident.eqNullSafe(F.lit(found.top)), F.struct(F.lit(len(limits)).alias("r"), F.lit(True).alias("c")))
    placed = df.select(F.explode(F.array_compact(F.array(own, before, last))).alias("p"), ident.alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    placed = placed.select(F.col("p.r").alias("__range"), F.col("p.c").alias("__copy"), "id", "text")
    return placed.repartition("__range").sortWithinPartitions("__range", "__copy", F.desc_nulls_last("id"), "text")


def _compare_with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = None
    for batch in words.slices(batches, "text"):
        table = batch if waiting is None else pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        waiting = table.slice(table.num_rows - 1)
        places, copies = table.column("__range").to_numpy(), table.column("__copy").to_numpy(zero_copy_only=False)
        texts = table.column("text").to_pylist()
        rows = np.flatnonzero(~copies[:-1] & (places[:-1] == places[1:]))
        if not len(rows):
            continue
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in rows]
        own, other = sketches(table.column("text")), sketches(pa.array(edited, pa.string()))
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": table.column("id").take(pa.array(rows)),
                "n_chars": pa.array([len(texts[i]) for i in rows], pa.int64()),
                "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                "fingerprint": encode(own[rows]),
                "edited_fingerprint": encode(other),
                "near_edited": resemblance(own[rows], other),
                "near_next": resemblance(own[rows], own[rows + 1]),
            }
        )


def edited_likeness(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """How alike each text's fingerprint is to that of an edited version and to that of the next document.

    The edit replaces the second half of the text (rounded down) by the beginning of the next
    document, by descending id; the last document is followed by the first.
    """
    return with_successors(df, id_col, text).mapInArrow(
        _compare_with_edits,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with the likeness of each pair."""
    return edited_likeness(read_table(spark, data_dir, "documents"))
