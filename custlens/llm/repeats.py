"""Repeated passages across documents: every string of SPAN bytes that also starts earlier is removed.

Finding the strings that can repeat at all takes anchors: of the GRAM-byte strings within a
string of SPAN bytes, the one with the smallest hash. Equal strings have equal anchors, so
only stretches around anchors that occur more than once are looked at further.

1. Of equal stretches, all but the earliest go as a whole: they are found by their hashes,
   counted before the shuffle, and their bytes never move.
2. The different stretches of one anchor meet in one cell. A cell builds a run-length index:
   their strings in suffix order, the Burrows-Wheeler transform (the byte before each string)
   cut into runs, and the text positions at the ends of the runs. Strings that match over
   their whole length lie side by side there in the order of the text, so each run tells
   which of its strings occur earlier.
3. An anchor with more than CROWD different stretches (the edges of a passage that very many
   documents quote) would fill one task. Its stretches are cut into blocks of BLOCK strings,
   whose equals are found like those of stretches. Only blocks that still share the bytes
   common to all their strings have these compared one by one, by their hashes. So the work
   spreads over the cluster, and equals are counted before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import bloom, words
from custlens.llm.exact_dedup import mark_copies
from custlens.session import materialize, write_and_read
from custlens.sources.tables import read_table

SPAN = 100
GRAM = 32
CELL_BYTES = 1 << 20
PIECE_BYTES = 256 << 10
CROWD = 1000
BLOCK = 10
_U = np.uint64
_PLACE = (1 << 26) - 1


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = words._Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(words._BYTES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, text, start, end, digest) of the stretches whose SPAN-byte strings share an anchor.

    start and end count from the beginning of the text. Texts shorter than SPAN have none.
    """
    n, grams = len(data), SPAN - GRAM + 1
    if n < SPAN:
        return (np.zeros(0, _U), *[np.zeros(0, np.int64)] * 3, np.zeros(0, _U))
    sums, down = _sums(data)
    hashes = words.mix((sums[GRAM:] - sums[:-GRAM]) * down[: n - GRAM + 1])
    least = (hashes & ~_U(_PLACE)) | (np.arange(len(hashes), dtype=_U) & _U(_PLACE))  # the leftmost of equal ones
    width = 1
    while width < grams:
        step = min(width, grams - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.arange(len(least))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = starts + SPAN <= offsets[owner + 1]
    starts, owner, least = starts[inside], owner[inside], least[inside]
    if not len(starts):
        return (np.zeros(0, _U), *[np.zeros(0, np.int64)] * 3, np.zeros(0, _U))
    anchor = starts + ((least.astype(np.int64) - starts) & _PLACE)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    begin, end, text, at = starts[first], starts[last] + SPAN, owner[first], anchor[first]
    digest = words.mix(((sums[end] - sums[begin]) * down[begin]) ^ (end - begin).astype(_U) ^ ((at - begin).astype(_U) << _U(32)))
    return hashes[at], text, begin - offsets[text], end - offsets[text], digest


@dataclass(frozen=True)
class RunIndex:
    """rows: string starts in suffix order, equal strings in the order of the text; runs: where
    a run of equal preceding bytes among equal strings begins; heads: the runs that begin with
    a string that has no earlier equal."""

    rows: np.ndarray
    runs: np.ndarray
    heads: np.ndarray

    def repeated(self) -> np.ndarray:
        """Starts of the strings that also start earlier."""
        again = np.ones(len(self.rows), bool)
        again[self.runs[self.heads]] = False
        return self.rows[again]


def run_index(data: np.ndarray, starts: np.ndarray) -> RunIndex:
    """Index the SPAN-byte strings at these ascending starts. data goes on for SPAN bytes after the last."""
    padded = np.concatenate([data, np.zeros(SPAN, np.uint8)])
    key = np.zeros(len(data), _U)
    for i in range(8):
        key = (key << _U(8)) | padded[i : i + len(data)]
    width = 8
    while True:  # ranks by the first 8, 16, 32 and 64 bytes
        rank = np.unique(key, return_inverse=True)[1].astype(_U)
        if 2 * width > SPAN:
            break
        shifted = np.concatenate([rank[width:], np.zeros(width, _U)])
        key = (rank << _U(32)) | shifted
        width *= 2
    whole = (rank[starts] << _U(32)) | rank[starts + SPAN - width]
    order = np.argsort(whole, kind="stable")
    rows, whole = starts[order], whole[order]
    before = np.where(rows > 0, padded[rows - 1], 0)
    fresh = np.concatenate([[True], whole[1:] != whole[:-1]])
    runs = np.flatnonzero(fresh | np.concatenate([[True], before[1:] != before[:-1]]))
    return RunIndex(rows, runs, fresh[runs])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each batch with its stretches, a piece of a long text at a time.

    Strings that start in one piece reach into the next, so none is missed. A stretch may be
    cut in two there, which leaves every string in exactly one stretch.
    """
    for batch in words.slices(batches, "text", PIECE_BYTES):
        data, offsets = words.byte_view(batch.column("text"))
        if batch.num_rows > 1:
            yield batch, *stretches(data, offsets)
            continue
        for base in range(0, len(data), PIECE_BYTES):
            piece = data[base : base + PIECE_BYTES + SPAN - 1]
            anchor, text, start, end, digest = stretches(piece, np.array([0, len(piece)]))
            yield batch, anchor, text, start + base, end + base, digest


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, anchor, *_ in _found(batches):
        yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64)})


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, anchor, text, start, end, digest in _found(batches):
        yield pa.RecordBatch.from_pydict({
            "anchor": anchor.view(np.int64), "digest": digest.view(np.int64), "id": batch.column("id").take(pa.array(text)),
            "row": batch.column("row").take(pa.array(text)), "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32()),
        })


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """(text, anchor, start, end) of the stretches listed beside each text."""
    owner = np.repeat(np.arange(batch.num_rows), np.asarray(batch.column("listed").value_lengths()))
    listed = batch.column("listed").flatten()
    return owner, *(np.asarray(listed.field(c)).astype(np.int64) for c in ("anchor", "start", "end"))


def _context(batch: pa.RecordBatch, owner: np.ndarray, key: np.ndarray, start: np.ndarray, **more: pa.Array) -> pa.RecordBatch:
    text = pa.array(owner, pa.int64())
    return pa.RecordBatch.from_pydict({
        "key": pa.array(key, pa.int64()), "id": batch.column("id").take(text), "row": batch.column("row").take(text),
        "start": pa.array(start, pa.int32()), **more,
    })


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed stretches with their bytes."""
    for batch in words.slices(batches, "text", PIECE_BYTES):
        data, offsets = words.byte_view(batch.column("text"))
        owner, anchor, start, end = _listed(batch)
        raw, at = data.tobytes(), offsets[owner]
        yield _context(batch, owner, anchor, start, bytes=pa.array([raw[a:b] for a, b in zip(start + at, end + at)], pa.binary()))


def _each(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1, ... of each row, `count` numbers each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed stretches in blocks of strings, with the hash of each string. Blocks that share a string have equal keys."""
    for batch in words.slices(batches, "text", PIECE_BYTES):
        data, offsets = words.byte_view(batch.column("text"))
        sums, down = _sums(data)

        def hashed(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            return words.mix((sums[end] - sums[begin]) * down[begin])

        owner, anchor, start, end = _listed(batch)
        start, stop = start + offsets[owner], end + offsets[owner] - SPAN + 1  # where its strings start
        grams = (stop - 1)[:, None] + np.arange(SPAN - GRAM + 1)
        grams = np.minimum(grams, (start + SPAN - GRAM)[:, None])
        at = grams[np.arange(len(start)), np.argmax(hashed(grams, grams + GRAM) == anchor.view(_U)[:, None], axis=1)]
        low, high = (start - at) // BLOCK, (stop - 1 - at) // BLOCK  # blocks lie alike around the anchor in every stretch
        which = np.repeat(np.arange(len(start)), high - low + 1)
        nth = _each(low, high - low + 1)
        border = at[which] + nth * BLOCK
        first, last = np.maximum(border, start[which]), np.minimum(border + BLOCK, stop[which])
        key = words.mix(hashed(border + BLOCK - 1, border + SPAN) ^ words.mix(anchor[which].view(_U) + nth.astype(_U)))
        digest = words.mix(hashed(first, last + SPAN - 1) ^ ((first - border) * SPAN + last - first).astype(_U))
        strings = _each(first, last - first)
        shift = offsets[owner[which]]
        yield _context(
            batch, owner[which], key.view(np.int64), first - shift, end=pa.array(last + SPAN - 1 - shift, pa.int32()), digest=pa.array(digest.view(np.int64)),
            strings=pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(last - first)]), pa.int32()), pa.array(hashed(strings, strings + SPAN).view(np.int64))),
        )


def _cell(table: pa.Table) -> pa.RecordBatch:
    """Marked bytes (row, first, last) of the different stretches of some anchors; the rows come in the order of the text."""
    start, row = (table.column(c).to_numpy() for c in ("start", "row"))
    raw = pa.concat_arrays(table.column("bytes").chunks)
    size = np.asarray(pc.binary_length(raw), dtype=np.int64)
    data, offsets = np.frombuffer(b"".join(raw.to_pylist()), np.uint8), np.cumsum([0, *size])
    strings = size - SPAN + 1
    begins = np.repeat(offsets[:-1], strings) + np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    found = np.sort(run_index(data, begins).repeated())
    own = np.searchsorted(offsets, found, "right") - 1
    breaks = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (np.diff(own) > 0)])) if len(found) else np.zeros(0, np.int64)
    ends = np.concatenate([breaks[1:], [len(found)]])[: len(breaks)] - 1
    shift = start[own[breaks]] - offsets[own[breaks]]
    return pa.RecordBatch.from_pydict({
        "row": row[own[breaks]],
        "first": pa.array(found[breaks] + shift, pa.int64()),
        "last": pa.array(found[ends] + shift + SPAN, pa.int64()),
    })


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole anchors at a time, about CELL_BYTES together. Rows come sorted by anchor."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= CELL_BYTES:
            table = pa.Table.from_batches(held)
            key = table.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield _cell(table.slice(0, cut))
                held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held) if cut else size
    if held:
        yield _cell(pa.Table.from_batches(held))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the marked bytes out of each text."""
    for batch in words.slices(batches, "text", PIECE_BYTES):
        data, offsets = words.byte_view(batch.column("text"))
        size, marks = np.diff(offsets), batch.column("spans")
        owner = np.repeat(np.arange(batch.num_rows), np.asarray(pc.fill_null(pc.list_value_length(marks), 0)))
        first, last = (np.asarray(marks.flatten().field(c)) + offsets[owner] for c in ("first", "last"))
        whole = np.asarray(batch.column("whole").cast(pa.int8())).astype(bool) & (size >= SPAN)
        depth = np.bincount(np.concatenate([first, offsets[:-1][whole]]), minlength=len(data) + 1).astype(np.int32)
        depth -= np.bincount(np.concatenate([last, offsets[1:][whole]]), minlength=len(data) + 1).astype(np.int32)
        gone = np.cumsum(depth[:-1]) > 0
        raw, out = data.tobytes(), []
        for a, b in zip(offsets[:-1], offsets[1:]):
            edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).tolist()
            around = [0, *edges, int(b - a)]
            kept = b"".join(raw[a + x : a + y] for x, y in zip(around[::2], around[1::2]))
            spans = [{"first": x, "last": y} for x, y in zip(edges[::2], edges[1::2])]
            out.append((int(b - a), int(b - a) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out))
        spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        types = [pa.int64(), pa.int64(), spans, pa.string(), pa.binary()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], names=["id", "n_bytes", "n_removed", "spans", "kept_sha256", "kept_bytes"])


def _later(rows: DataFrame, keys: list[str], *carried: str) -> tuple[DataFrame, DataFrame]:
    """The earliest of the rows with equal keys (with their number `n`), and the marks of all later ones."""
    order = F.struct("id", "row", "start", "end", *carried)
    firsts = write_and_read(rows.groupBy(*keys).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")), "repeats")
    places = firsts.where("n > 1").select(*keys, F.col("first.row").alias("row1"), F.col("first.start").alias("start1"))
    later = rows.join(places, keys).where("row != row1 or start != start1")
    return firsts, later.select("row", F.col("start").cast("bigint").alias("first"), F.col("end").cast("bigint").alias("last"))


def _shared(firsts: DataFrame, key: str) -> DataFrame:
    """The rows whose key has several different ones, with their number."""
    return firsts.join(firsts.groupBy(key).agg(F.count(F.lit(1)).alias("different")).where("different > 1"), key)


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """(id, n_bytes, n_removed, spans, kept_sha256, kept_bytes) of each document without its repeated passages.

    A byte goes if it lies in a string of SPAN bytes that also starts earlier: in a document
    with a smaller id, or earlier in the same one. Null texts are empty ones; null ids come
    first. Of rows with equal ids, the order is fixed but arbitrary. `crowd` only moves work
    between the two ways of comparing strings.
    """
    docs = df.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.withColumns({"digest": F.sha2("text", 256), "order": -F.coalesce("id", F.lit(-(2**62)))})
    # A text that equals an earlier one goes as a whole, so it needn't be searched.
    docs = mark_copies(docs, "digest", "order").withColumn("row", F.xxhash64("id", "digest"))
    unmoved = docs.where("kept").select("id", "row", "text")
    texts = unmoved.repartition("row")  # shuffled once, read twice
    again = materialize(unmoved.select("text").mapInArrow(_anchors, "anchor bigint").groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    places = unmoved.mapInArrow(_places, "anchor bigint, digest bigint, id bigint, row bigint, start int, end int")
    places = write_and_read(places.where(bloom.may_contain(again, "anchor", F.col("anchor"), max(1, again.count()))), "repeats")
    firsts, copies = _later(places, ["anchor", "digest"])
    stretch = F.struct("anchor", "first.start", "first.end")
    seen = _shared(firsts, "anchor")
    few, many = (seen.where(c).groupBy("first.row").agg(F.collect_list(stretch).alias("listed")) for c in (F.col("different") <= crowd, F.col("different") > crowd))
    contexts = texts.join(few, "row").select("id", "row", "text", "listed").mapInArrow(_contexts, "key bigint, id bigint, row bigint, start int, bytes binary")
    cells = contexts.repartition("key").sortWithinPartitions("key", "id", "row", "start")
    blocks = texts.join(many, "row").select("id", "row", "text", "listed").mapInArrow(
        _blocks, "key bigint, id bigint, row bigint, start int, end int, digest bigint, strings array<bigint>"
    )
    parts, later_blocks = _later(write_and_read(blocks, "repeats"), ["key", "digest"], "strings")
    strings = _shared(parts, "key").select("first.*").select("id", "row", "start", F.posexplode("strings").alias("nth", "key"))
    strings = strings.select("key", "id", "row", (F.col("start") + F.col("nth")).alias("start"), (F.col("start") + F.col("nth") + SPAN).alias("end"))
    later_strings = _later(strings, ["key"])[1]
    marks = cells.mapInArrow(_cells, "row bigint, first bigint, last bigint")
    for more in (copies, later_blocks, later_strings):
        marks = marks.unionByName(more)
    spans = marks.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    marked = texts.join(spans, "row", "left").select("id", "text", F.lit(False).alias("whole"), "spans")
    copies = docs.where(~F.col("kept")).select("id", "text", F.lit(True).alias("whole"), F.lit(None).cast(marked.schema["spans"].dataType).alias("spans"))
    return marked.unionByName(copies).mapInArrow(
        _kept, "id bigint, n_bytes bigint, n_removed bigint, spans array<struct<first:bigint,last:bigint>>, kept_sha256 string, kept_bytes binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages that occur earlier in the corpus are gone."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")
