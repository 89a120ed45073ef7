"""Packing token sequences of training windows by minimum bin slack.

Documents are tokenised and cut into full windows and one remainder each. Only the numbers
of remainders of each length (at most `WINDOW` - 1 counts) reach the driver. There, a
subset-sum search over bit sets finds the lengths that fill a window best, longest first,
and walks back to how many of each it takes. That filling is repeated as often as the counts
allow, so there are no more searches than lengths, whatever the size of the corpus. The
remainders then find their window by their length and their number within it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm import words
from custlens.session import write_and_read
from custlens.sources.tables import read_table

WINDOW = 2048
END = 1  # closes each document
LONG_GAP = 60_000
VOCABULARY = "byte_bpe_50k.json"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoder(vocabulary: str):
    """A byte-level BPE encoder from the text of a tokenizers file; its merges have ascending ids.

    It gives the ids that the tokenizers library gives with add_special_tokens=False, in a
    quarter of the time.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _slow_encoder(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


def _token_ids(text: str, encoder, vocabulary: str) -> list[int]:
    """The ids of a text. The fast encoder fails at about a million white spaces in a row; such texts take the slow one."""
    if len(text) >= LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
        return _slow_encoder(vocabulary).encode(text, add_special_tokens=False).ids
    return encoder.encode(text, allowed_special="all")


def token_pieces(df: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text", window: int = WINDOW, keep_ids: bool = True) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens[, ids]): full windows and a remainder of each document.

    vocabulary: the text of a tokenizers file. A null text is an empty one: its only token is END.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)  # once per task: looking it up compares the whole vocabulary
        for batch in words.slices(batches, text):
            starts, lengths, sums, totals, owner, kept = [], [], [], [], [], []
            for i, value in enumerate(batch.column(text).to_pylist()):
                ids = np.array([*_token_ids(value or "", encoder, vocabulary), END], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece))
                    kept.append(piece)
                    totals.append(len(ids))
                    owner.append(i)
            columns = {
                "doc_id": batch.column(id_col).take(pa.array(owner, pa.int64())),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64()),
            }
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), np.concatenate(kept).astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids array<int>" * keep_ids
    return df.select(id_col, text).mapInArrow(cut, schema)


def fill_window(counts: dict[int, int], window: int) -> dict[int, int]:
    """How many of each length fill a window with the least slack; longest lengths come first."""
    reached, steps = 1, []
    inside = (1 << (window + 1)) - 1
    for length in sorted((x for x, n in counts.items() if n), reverse=True):
        steps.append((length, reached))
        left, take = min(counts[length], window // length), 1
        while left:  # 1, 2, 4 ... of them, so that every number up to `left` can be made
            take = min(take, left)
            reached |= (reached << (length * take)) & inside
            left -= take
            take *= 2
        if reached >> window:
            break
    rest, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        number = 0
        while not before >> (rest - number * length) & 1:
            number += 1
        if number:
            chosen[length] = number
            rest -= number * length
    return chosen


def plan_windows(counts: dict[int, int], window: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Places for all remainders: (length, first, last, each, sequence, offset), and the number of sequences.

    The remainders `first` to `last` - 1 of that length go to the sequences from `sequence`
    on, `each` to one, side by side from `offset`.
    """
    counts, used, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while any(counts.values()):
        filling = fill_window(counts, window)
        times = min(counts[length] // number for length, number in filling.items())
        offset = 0
        for length, number in filling.items():
            places.append((length, used[length], used[length] + number * times, number, sequence, offset))
            used[length] += number * times
            counts[length] -= number * times
            offset += number * length
        sequence += times
    return places, sequence


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add sequence_id and offset to pieces with a `length` of at most `window`.

    Each piece has one place; the pieces of a sequence lie side by side from 0. An empty
    table stays empty.
    """
    pieces = write_and_read(pieces.drop("sequence_id", "offset").withColumn("__piece", F.monotonically_increasing_id()), "pieces")
    short = pieces.where(F.col("length") < window)
    counts = {r["length"]: r["count"] for r in short.groupBy("length").count().collect()}  # fewer than `window` rows
    places, sequences = plan_windows(counts, window)
    full = pieces.where(F.col("length") == window).select(
        *pieces.columns, (F.col("__piece") + sequences).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    # Number the pieces of a length: within each written part, then on from the parts before.
    part = F.shiftright("__piece", 33)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = short.groupBy("length", part.alias("part")).count()
    parts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = short.withColumn("part", part).withColumn("nth", F.row_number().over(Window.partitionBy("length", "part").orderBy("__piece")) - 1)
    numbered = numbered.join(parts, ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before"))
    plan = pieces.sparkSession.createDataFrame(
        places, "length bigint, first bigint, last bigint, each bigint, sequence bigint, at bigint"
    ).withColumnRenamed("length", "size")
    here = (F.col("length") == F.col("size")) & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("last"))
    turn = F.col("nth") - F.col("first")
    placed = numbered.join(F.broadcast(plan), here).select(  # its size depends on the window alone
        *pieces.columns, (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"), (F.col("at") + turn % F.col("each") * F.col("length")).alias("offset")
    )
    return full.unionByName(placed).drop("__piece")


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizers file, by default VOCABULARY in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def pack_documents(df: DataFrame, vocabulary: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Training windows of documents: one row per piece with its ids, sequence and offset."""
    return pack(token_pieces(df, vocabulary or read_vocabulary(), keep_ids=keep_ids))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed windows, with a checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)
