"""Phrases of two to five words that occur together far more often than their parts suggest.

A phrase can only be frequent if the phrases without its first and without its last word
are (the Apriori rule). So the frequent phrases of one length make up a double-array trie,
which is broadcast. At every word of a text, all of them at once, the trie says which
frequent phrase begins there; two neighbouring accepting states are a candidate that is one
word longer. Tasks count the candidates of their texts, and Spark sums the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm import words
from custlens.llm.double_array import DoubleArray
from custlens.session import write_and_read
from custlens.sources.tables import read_table

MIN_COUNT, LONGEST, TOP = 100, 5, 2000
UNKNOWN = "und"
MAX_TRIE_BYTES = 32 << 20
SLICE_BYTES = 8 << 20
MOST_PAIRS = 4 << 20  # in the memory of a task at a time

#: What stands for each byte: A to Z in lower case, a line feed for what ends a piece, a space between words.
_TABLE = np.arange(256, dtype=np.uint8)
_TABLE[ord("A") : ord("Z") + 1] += 32
_TABLE[list(b".,;:!?\n\x0b\x0c\r")] = 10
_TABLE[list(b" \t")] = 32
_STOPS = np.isin(np.arange(256), [10, 32])
_AFTER_LANG = b"\xff"  # in no UTF-8 text


def _plain_words(df: DataFrame, text: str, lang: str) -> DataFrame:
    """lang, n_words and the words of each text: a space after each, a line feed after the last of a piece."""

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            spaced = words.Spaced(batch.column("text"), _TABLE)
            places = np.append(spaced.starts, len(spaced.data))[spaced.bounds]
            body = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(places), pa.py_buffer(spaced.data)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(np.diff(spaced.bounds)), body.cast(pa.string())], names=["lang", "n_words", "words"]
            )

    rows = df.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    return write_and_read(rows.mapInArrow(strip, "lang string, n_words bigint, words string"), "words")


def _word_bounds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of plain words, where each word starts and ends, and the number of its text."""
    data, offsets = words.byte_view(batch.column("words"))
    ends = np.flatnonzero(_STOPS[data])
    starts = np.append(0, ends[:-1] + 1) if len(ends) else ends
    return data, starts, ends, np.repeat(np.arange(batch.num_rows), np.diff(np.searchsorted(starts, offsets)))


def _count_words(body: DataFrame) -> DataFrame:
    """lang, phrase and f of all single words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "words", SLICE_BYTES):
            data, starts, ends, owner = _word_bounds(batch)
            langs = batch.column("lang").dictionary_encode()
            spaced = np.where(data == 10, np.uint8(32), data)
            each = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(spaced)])
            each = each.dictionary_encode()
            keys = np.asarray(each.indices, np.int64) * len(langs.dictionary) + np.asarray(langs.indices)[owner]
            keys, n = np.unique(keys, return_counts=True)
            word, lang = np.divmod(keys, max(1, len(langs.dictionary)))
            phrases = pc.binary_slice(each.dictionary.cast(pa.binary()), 0, -1).cast(pa.string()).take(pa.array(word))
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), phrases, pa.array(n)], names=["lang", "phrase", "n"])

    counts = body.select("lang", "words").mapInArrow(count, "lang string, phrase string, n bigint")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("f"))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _pack(values: np.ndarray) -> bytes:
    """Integers with all their lowest bytes first, then the next ones: small values compress to few bytes each."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.int64)


def _count_candidates(body: DataFrame, trie: DoubleArray, parts: int, min_count: int) -> DataFrame:
    """lang, phrase and f of the frequent phrases that are one word longer than those of the trie.

    A candidate is a pair of accepting states. Each task sums the pairs of its texts and sends
    them, sorted and packed, to `parts` groups, where the sums of all tasks are added up.
    """
    shared = body.sparkSession.sparkContext.broadcast(trie)  # bounded by MAX_TRIE_BYTES

    def send(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = (words.mix(keys.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")  # keys stay sorted within their part
        ends = np.cumsum(np.bincount(part, minlength=parts))
        rows = [(i, _pack(np.diff(keys[x], prepend=0)), _pack(counts[x])) for i, x in enumerate(np.split(order, ends[:-1])) if len(x)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for batch in words.slices(batches, "words", SLICE_BYTES):
            data, starts, ends, owner = _word_bounds(batch)
            langs = batch.column("lang").dictionary_encode()
            roots = np.array([shared.value.walk(x.encode() + _AFTER_LANG) for x in langs.dictionary.to_pylist()])
            state = shared.value.match(data, starts, roots[np.asarray(langs.indices)[owner]], _STOPS).astype(np.int64)
            at = np.flatnonzero((state[:-1] > 0) & (state[1:] > 0) & (data[ends[:-1]] == 32))
            found, n = np.unique(state[at] << 32 | state[at + 1], return_counts=True)
            keys, counts = _summed(np.append(keys, found), np.append(counts, n))
            if len(keys) > MOST_PAIRS:
                yield send(keys, counts)
                keys = counts = keys[:0]
        if len(keys):
            yield send(keys, counts)

    def add(group: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(_unpack(x)) for x in group["keys"].to_pylist()])
        keys, counts = _summed(keys, np.concatenate([_unpack(x) for x in group["counts"].to_pylist()]))
        keys, counts = keys[counts >= min_count], counts[counts >= min_count]
        rows = []
        for left, right in zip(shared.value.spell(keys >> 32), shared.value.spell(keys & 0xFFFFFFFF)):
            lang, phrase = left.split(_AFTER_LANG)
            last = right.split(_AFTER_LANG)[1].split(b" ")[-1]
            rows.append((lang.decode(), (phrase + b" " + last).decode()))
        return pa.table({"lang": pa.array([x for x, _ in rows], pa.string()), "phrase": pa.array([x for _, x in rows], pa.string()), "f": counts})

    packed = body.select("lang", "words").mapInArrow(count, "part bigint, keys binary, counts binary")
    return packed.groupBy("part").applyInArrow(add, "lang string, phrase string, f bigint")


def _count_by_shuffle(body: DataFrame, size: int) -> DataFrame:
    """The same counts without a trie, for when it would be too large to broadcast."""
    pieces = body.select("lang", F.explode(F.split("words", "\n")).alias("piece")).select("lang", F.split("piece", " ").alias("w"))
    starts = F.sequence(F.lit(1), F.size("w") - size + 1)
    phrases = F.transform(starts, lambda i: F.array_join(F.slice("w", i, size), " "))
    return pieces.where(F.size("w") >= size).select("lang", F.explode(phrases).alias("phrase")).groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("f"))


def frequent_phrases(body: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """lang, phrase, size and f of all phrases of up to `longest` words that occur `min_count` times or more."""
    found, shorter = None, None
    parts = 1 + (body.agg(F.sum("n_words")).first()[0] or 0) // MOST_PAIRS
    for size in range(1, longest + 1):
        if shorter is None:
            counts = _count_words(body)
        elif (shorter.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0) > MAX_TRIE_BYTES:
            counts = _count_by_shuffle(body, size)
        else:
            keys = F.concat(F.col("lang").cast("binary"), F.lit(_AFTER_LANG), F.col("phrase").cast("binary"))
            trie = DoubleArray(shorter.select(keys.alias("key")).toArrow()["key"].combine_chunks())
            counts = _count_candidates(body, trie, parts, min_count)
        shorter = write_and_read(counts.where(F.col("f") >= min_count), "phrases").withColumn("size", F.lit(size))
        found = shorter if found is None else found.unionByName(shorter)
    return found


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the parts' counts l and r, n and the score of the cut that speaks least for the phrase."""
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    cuts = phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    cuts = cuts.join(part.withColumnsRenamed({"part": "left", "part_f": "l"}), ["lang", "left"])
    cuts = cuts.join(part.withColumnsRenamed({"part": "right", "part_f": "r"}), ["lang", "right"])
    cuts = cuts.join(F.broadcast(totals), "lang") if totals.count() < 10000 else cuts.join(totals, "lang")
    exact = "cast(1000 * f as decimal(19, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    least = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r", "n")).alias("cut")
    return cuts.groupBy("lang", "phrase", "size", "f").agg(least).select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.n", "cut.score")


def _widest(phrases: DataFrame) -> DataFrame:
    """How often the most frequent longer phrase around each phrase occurs."""
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    )
    return phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("around"))


def find_collocations(df: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, text: str = "text", lang: str = "lang") -> DataFrame:
    """The best-scored phrases of each language: lang, rank, phrase, a, l, r, n, score.

    `a` is how often the phrase occurs, `l` and `r` how often its two parts do, `n` the number
    of words of the language, and the score 1000 * a * n / (l * r), rounded down, at the cut
    where it is lowest. Phrases that never occur outside one longer frequent phrase are left
    out. Null texts have no words; a null language counts as `und`. Tables without words give
    no rows; columns other than text and language are not read.
    """
    body = _plain_words(df, text, lang)
    phrases = frequent_phrases(body, min_count, longest)
    totals = body.groupBy("lang").agg(F.sum("n_words").alias("n"))
    free = _scored(phrases, totals).join(_widest(phrases), ["lang", "phrase"], "left").where("around is null or around < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top phrases of each language in the documents."""
    return find_collocations(read_table(spark, data_dir, "documents"))
