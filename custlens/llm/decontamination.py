"""Benchmark decontamination: find training texts that hold passages of test items.

Items and texts are brought to the same words. Every run of ten item words is a window
(shorter items are one window). The hashes of all windows are broadcast; texts are scanned
once, hits are verified byte by byte, and the words inside them, or whole documents, go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import words
from custlens.session import write_and_read
from custlens.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22

#: What stands for each byte: letters A to Z in lower case, other ASCII than letters and digits splits words.
_TABLE = np.arange(256, dtype=np.uint8)
_TABLE[[i for i in range(128) if not re.match("[0-9A-Za-z]", chr(i))]] = 32
_TABLE[ord("A") : ord("Z") + 1] += 32


def _starts(spaced: words.Spaced, size: int) -> np.ndarray:
    """The words from which `size` words of the same text follow, the word itself included."""
    left = np.repeat(spaced.bounds[1:], np.diff(spaced.bounds)) - np.arange(len(spaced.starts))
    return np.flatnonzero(left >= size)


@dataclass
class Windows:
    """Distinct windows of one length, by ascending hash."""

    hashes: np.ndarray
    starts: np.ndarray  # of each window in the words of the items, and its end
    ends: np.ndarray
    first_owner: np.ndarray  # where its items begin in `owners`; one more at the end
    owners: np.ndarray  # numbers of the items that have the window
    seen: np.ndarray  # whether any hash begins with these bits

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are known, and the window of each of those."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        known = self.hashes[place] == hashes[maybe]
        return maybe[known], place[known]


class ItemIndex:
    """The windows of a block of items, by their length in words."""

    def __init__(self, ids: list[str], texts: pa.Array):
        spaced = words.Spaced(texts, _TABLE)
        self.ids, self.data = ids, spaced.data
        sizes = np.minimum(np.diff(spaced.bounds), WINDOW_WORDS)
        owner = np.repeat(np.arange(len(ids)), np.diff(spaced.bounds))
        ranges, self.by_size = words.ByteRanges(spaced.data), {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            begin = _starts(spaced, size)
            begin = begin[sizes[owner[begin]] == size]
            starts, ends = spaced.starts[begin], spaced.ends[begin + size - 1]
            hashes = ranges.hashes(starts, ends)
            order = np.argsort(hashes, kind="stable")
            new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            kept = order[new]
            self.by_size[size] = Windows(hashes[kept], starts[kept], ends[kept], np.append(new, len(order)), owner[begin[order]], seen)

    def scan(self, texts: pa.Array, spaced: words.Spaced) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last word (exclusive) of each occurrence of a window; text and item of each pair with one."""
        ranges, size_n = words.ByteRanges(spaced.data), len(self.ids)
        first, last, pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, windows in self.by_size.items():
            begin = _starts(spaced, size)
            starts, ends = spaced.starts[begin], spaced.ends[begin + size - 1]
            hits, window = windows.find(ranges.hashes(starts, ends))
            real = _equal(spaced.data, starts[hits], ends[hits], self.data, windows.starts[window], windows.ends[window])
            hits, window = begin[hits[real]], window[real]
            first.append(hits)
            last.append(hits + size)
            owner = np.searchsorted(spaced.bounds, hits, "right") - 1
            seen = np.unique(owner * len(windows.hashes) + window)
            owner, window = np.divmod(seen, max(1, len(windows.hashes)))
            items, source = words.expand(windows.first_owner[window], windows.first_owner[window + 1])
            pairs.append(owner[source] * size_n + windows.owners[items])
        text, item = np.divmod(np.unique(np.concatenate(pairs)), max(1, size_n))
        return np.concatenate(first), np.concatenate(last), text, item


def _equal(a: np.ndarray, a_starts: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Whether each range of a has the same bytes as that of b."""
    same = a_ends - a_starts == b_ends - b_starts
    places, source = words.expand(a_starts[same], a_ends[same])
    wrong = a[places] != b[places + (b_starts[same] - a_starts[same])[source]]
    same[np.flatnonzero(same)[source[wrong]]] = False
    return same


def _spans(first: np.ndarray, last: np.ndarray, spaced: words.Spaced) -> tuple[np.ndarray, np.ndarray]:
    """The longest runs of words inside the given ranges; runs end with their text."""
    steps = np.zeros(len(spaced.starts) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last, -1)
    hit = np.cumsum(steps)[:-1] > 0
    begin, end = hit.copy(), hit.copy()
    begin[1:] &= ~hit[:-1]
    end[:-1] &= ~hit[1:]
    edges = spaced.bounds[(spaced.bounds > 0) & (spaced.bounds < len(hit))]
    begin[edges] |= hit[edges]
    end[edges - 1] |= hit[edges - 1]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def _read_spans(spans: pa.Array, spaced: words.Spaced) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges of the batch from the spans of its texts."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(spans), 0), np.int64)
    flat = spans.flatten()
    base = np.repeat(spaced.bounds[:-1], lengths)
    return np.asarray(flat.field("first")) + base, np.asarray(flat.field("last")) + base


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    """One list for each row, from values in the order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), values)


ADDED = {"n_words": "bigint", "hit_spans": "array<struct<first: bigint, last: bigint>>", "item_ids": "array<string>"}


def find_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add n_words, hit_spans (first and last word, exclusive, of each run inside windows) and item_ids (text form, ascending).

    Texts without words, nulls included, have no hits. Items with the same id count as one,
    a null id as an empty one. Columns of the input named like the added ones are replaced.
    Without items nothing is hit.

    The items are taken in blocks of about `BLOCK_BYTES`, so what is broadcast stays bounded;
    the texts are scanned once for each block.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    df = df.drop(*ADDED)
    columns = df.columns
    schema = words.with_fields(df, ADDED)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        index = df.sparkSession.sparkContext.broadcast(ItemIndex(rows["id"].to_pylist(), rows["text"].combine_chunks()))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in words.slices(batches, text):
                texts = batch.column(text)
                spaced = words.Spaced(texts, _TABLE)
                first, last, owner, item = index.value.scan(texts, spaced)
                names = pa.array([index.value.ids[i] for i in item.tolist()], pa.string())
                if "hit_spans" in batch.schema.names:  # found by the blocks before
                    old_first, old_last = _read_spans(batch.column("hit_spans"), spaced)
                    first, last = np.append(first, old_first), np.append(last, old_last)
                    old = batch.column("item_ids")
                    owner = np.append(owner, np.repeat(np.arange(len(old)), np.asarray(pc.list_value_length(old))))
                    names = pa.concat_arrays([names, old.flatten()])
                found = sorted(set(zip(owner.tolist(), names.to_pylist())))
                first, last = _spans(first, last, spaced)
                text_of = np.searchsorted(spaced.bounds, first, "right") - 1
                base = spaced.bounds[text_of]
                spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], names=["first", "last"])
                new = [
                    pa.array(np.diff(spaced.bounds)),
                    _lists(spans, text_of, len(texts)),
                    _lists(pa.array([x for _, x in found], pa.string()), np.array([i for i, _ in found], np.int64), len(texts)),
                ]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *new], names=schema.names)

        df = df.mapInArrow(scan, schema)
        if block + 1 < blocks:
            df = write_and_read(df, "passages")
    return df


def cut_spans(df: DataFrame, text: str = "text", spans: str = "hit_spans") -> DataFrame:
    """The same rows without the words of their spans and what stands between these."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text):
            data, offsets = words.byte_view(batch.column(text))
            spaced = words.Spaced(batch.column(text), _TABLE)
            first, last = _read_spans(batch.column(spans), spaced)
            steps = np.zeros(len(data) + 1, np.int32)
            np.add.at(steps, spaced.origins[first], 1)
            np.add.at(steps, spaced.origins[last - 1] + spaced.lengths[last - 1], -1)
            kept = np.cumsum(steps)[:-1] == 0
            places = np.concatenate([[0], np.cumsum(kept)])[offsets]
            whole = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(data[kept])])
            new = pc.if_else(pc.is_valid(batch.column(text)), whole.cast(pa.string()), None)
            at = batch.schema.names.index(text)
            yield batch.set_column(at, batch.schema.field(at), new)

    return df.mapInArrow(cut, df.schema)


def without_passages(df: DataFrame, benchmark: DataFrame, whole_documents: bool = False, text: str = "text") -> DataFrame:
    """The documents without the benchmark's passages, or only those documents that hold none."""
    found = find_passages(df, benchmark, text)
    kept = found.where(F.size("hit_spans") == 0) if whole_documents else cut_spans(found, text)
    return kept.drop(*ADDED)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark")).drop("text")
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )
