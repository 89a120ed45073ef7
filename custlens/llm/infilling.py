"""Fill-in-the-middle examples: a text is cut twice and its middle moves to the end.

All texts of a batch are rearranged at once. The cuts give each stretch of bytes its
displacement; a running sum over their differences gives every byte its own, and one
scatter builds the outputs. The inverse gather restores the texts from output and form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import words
from custlens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
PLAIN_PERCENT, SPM_PERCENT = 10, 20

_MARK = len(PREFIX)
_LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def _draws(ids: pa.Array, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id, the first ones of the SHA-256 of "seed:id" (null: nothing after the colon)."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids.to_pylist()]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Index plus shift for 0 to size - 1, where shifts[i] holds from starts[i] (ascending) to the next start."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.diff(shifts, prepend=0).astype(np.int32))
    np.cumsum(steps, out=steps)
    steps += np.arange(size + 1, dtype=np.int32)
    return steps[:size]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    parts = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, parts).cast(pa.string())


def rearrange(texts: pa.Array, draws: np.ndarray) -> dict[str, pa.Array]:
    """Units, form, output and code points before and in the middle of each text.

    Units are runs of the letters A to Z in either case, and single other code points.
    """
    data, offsets = words.byte_view(texts)
    size, begin, end = len(data), offsets[:-1], offsets[1:]
    letter, first = _LETTER[data], (data & 0xC0) != 0x80
    characters = np.flatnonzero(first)
    first[1:] &= ~(letter[1:] & letter[:-1])
    first[begin[begin < size]] = True
    units = np.append(np.flatnonzero(first), size)
    bounds = np.searchsorted(units[:-1], offsets)
    n = np.diff(bounds)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    cuts = np.where(cuts == n[:, None], end[:, None], units[bounds[:-1, None] + np.minimum(cuts, n[:, None])])
    marked = np.asarray(pc.fill_null(pc.match_substring_regex(texts.cast(pa.large_string()), "<[PSM]>"), False))
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)
    spm = ~plain & (draws[:, 3] % 100 < SPM_PERCENT)

    places = np.concatenate([[0], np.cumsum(end - begin + np.where(plain, 0, 3 * _MARK))])
    at, before, after = places[:-1], cuts[:, 0] - begin, end - cuts[:, 1]
    prefix = at + _MARK + np.where(spm, after + _MARK, 0)
    suffix = at + _MARK + np.where(spm, 0, before + _MARK)
    middle = at + before + after + 3 * _MARK
    shifts = np.stack([prefix - begin, middle - cuts[:, 0], suffix - cuts[:, 1]], axis=1)
    shifts[plain] = (at - begin)[plain, None]
    out = np.empty(places[-1], np.uint8)
    out[_displacements(np.column_stack([begin, cuts]).ravel(), shifts.ravel(), size)] = data
    for mark, place in ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)):
        out[place[~plain, None] + np.arange(-_MARK, 0)] = np.frombuffer(mark.encode(), np.uint8)
    chars = np.diff(np.searchsorted(characters, np.column_stack([begin, cuts])), axis=1)
    return {
        "n": pa.array(n.astype(np.int64)),
        "form": pa.array(np.where(plain, PLAIN, np.where(spm, SPM, PSM)).astype(object), pa.string()),
        "prefix_chars": pa.array(chars[:, 0].astype(np.int64), mask=plain),
        "middle_chars": pa.array(chars[:, 1].astype(np.int64), mask=plain),
        "output": _strings(out, places),
    }


def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The original texts, from the outputs and their forms alone."""
    data, offsets = words.byte_view(outputs)
    begin, end = offsets[:-1], offsets[1:]
    form = np.asarray(forms.to_pylist(), object)
    plain = form == PLAIN
    marks = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], list(b"PSM")))
    owner = np.searchsorted(offsets, marks, "right") - 1
    marks = marks[~plain[owner] & (marks + _MARK <= end[owner])].reshape(-1, 3)  # no text holds one of its own
    stops = np.column_stack([marks[:, 1:], end[~plain]])
    order = np.where((form[~plain] == SPM)[:, None], [1, 2, 0], [0, 2, 1])
    froms, stops = np.take_along_axis(marks + _MARK, order, 1), np.take_along_axis(stops, order, 1)
    places = np.concatenate([[0], np.cumsum(end - begin - np.where(plain, 0, 3 * _MARK))])
    starts = np.repeat(places[:-1, None], 3, axis=1)
    starts[~plain, 1:] += np.cumsum(stops - froms, axis=1)[:, :2]
    sources = np.repeat(begin[:, None], 3, axis=1)
    sources[~plain] = froms
    return _strings(data[_displacements(starts.ravel(), (sources - starts).ravel(), places[-1])], places)


def fill_in_middle(df: DataFrame, seed: int = 1, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Add n, form, prefix_chars, middle_chars and output to each row.

    The form is `psm` (prefix, suffix, middle), `spm` (suffix first) or `plain` (unchanged).
    Id and seed alone decide on cuts and form, so equal ids are cut alike. Null and empty
    texts, and texts that hold one of the three marks, stay plain. Columns of the input
    named like the added ones are replaced.
    """
    added = {"n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "output": "string"}
    df = df.drop(*added)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text):
            new = rearrange(batch.column(text), _draws(batch.column(id_col), seed))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new.values()], names=[*batch.schema.names, *new])

    return df.mapInArrow(add, words.with_fields(df, added))


def restore_texts(df: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Add `restored`, the text before `fill_in_middle` (empty where it was null)."""
    df = df.drop("restored")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, output):
            new = restore(batch.column(output), batch.column(form))
            yield pa.RecordBatch.from_arrays([*batch.columns, new], names=[*batch.schema.names, "restored"])

    return df.mapInArrow(add, words.with_fields(df, {"restored": "string"}))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = restore_texts(fill_in_middle(docs).drop("text"))
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
