"""Each operator against brute force, an exact round trip or held-out accuracy. All texts are made up."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import corpus_pipeline
from custlens.llm import (
    bag_minhash, exact_dedup, fingerprints, licenses, mixing, near_dedup, packing, quality, repeats, url_filter, warc, words,
)
from custlens.llm.components import components
from tests.oracle import assert_matches

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


def _text(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _docs(spark, rows):
    """Rows with nulls, and a column named like one that operators add."""
    return spark.createDataFrame([(i, t, None, None, None, "own") for i, t in rows], DOCS)


ODD = [(1, None), (2, ""), (3, "  \n"), (4, "one two"), (5, "One  two"), (5, "One  two"), (None, "one two"), (7, "x " * 30000), (8, _text(1))]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_exact_copies(spark, small):
    assert_matches(exact_dedup.exact_copies(spark, small), exact_dedup.EXACT_COPIES_SQL, small, ["doc_id"])
    kept = exact_dedup.drop_exact_copies(_docs(spark, ODD)).select("doc_id", "text").collect()
    assert Counter(r.text or "" for r in kept) == Counter({t or "" for _, t in ODD})
    assert {r.text: r.doc_id for r in kept}["one two"] == 4
    assert exact_dedup.drop_exact_copies(_docs(spark, ODD).limit(0)).count() == 0


def test_url_verdicts(spark, small):
    assert_matches(url_filter.url_verdicts(spark, small), url_filter.URL_VERDICTS_SQL, small, ["page_id"])
    urls = [None, "no scheme", "http://NET/x", "http://a.net", "http://notnet.example/x", "ftp://b.example.net/en/?q=://c.org/fr/", "http://x.org/fr/#a"]
    df = spark.createDataFrame([(u, "mine") for u in urls], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, url_filter.RULES).collect()}
    assert got[None] == got["no scheme"] == ("", "", None, "allow")
    assert got["http://NET/x"] == ("net", "/x", "net/", "block") and got["http://a.net"][2] is None
    assert got["http://notnet.example/x"][2] is None and got[urls[5]][2] == "example.net/en/" and got[urls[6]][2] == "org/fr/"


def test_url_rules_with_dots_in_the_path(spark):
    rules = [url_filter.Rule("block", "example.com", "/v1.0/"), url_filter.Rule("block", "example.org", "/a.b/c.d")]
    urls = {"http://example.com/v1.0/x": "block", "http://example.com/v1/0/x": "allow", "http://example.org/a.b/c.data": "block"}
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    assert {r.url: r.verdict for r in got.collect()} == urls


def _bag(text):
    w = text.lower().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1 if w else 0)))


def _similar(a, b):
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


def test_near_classes_match_brute_force(spark):
    rng, rows = random.Random(5), []
    for family in range(6):
        base = _text(family, 200).split()
        for copy in range(14):
            edited = list(base)
            for _ in range(rng.randrange(9)):
                edited[rng.randrange(len(edited))] = f"new{rng.randrange(10**6)}"
            rows.append((family * 100 + copy, " ".join(edited)))
    bags = {i: _bag(t) for i, t in rows}
    group = {i: i for i in bags}
    for a in bags:
        for b in bags:
            if a < b and _similar(bags[a], bags[b]) >= 0.8 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if v == old else v for k, v in group.items()}
    top = defaultdict(int)
    for i, g in group.items():
        top[g] = max(top[g], i)
    got = near_dedup.near_classes(_docs(spark, rows)).collect()
    assert {r.doc_id: r.keep_id for r in got} == {i: top[g] for i, g in group.items()}
    odd = near_dedup.drop_near_duplicates(_docs(spark, ODD)).collect()
    assert len(odd) == 6  # three without words, one of "one two", the long one, the plain one


@pytest.mark.parametrize("crowd", [2, 50])
def test_the_exact_join_finds_all_alike_texts(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    rng, texts = random.Random(8), []
    for i in range(70):  # made-up pages of one template: bodies of many lengths, some of them nearly the same
        body = [f"b{rng.choice([i, i % 7])}w{j}" for j in range(rng.randrange(4, 45))]
        texts.append(" ".join(_text(1, 100).split() + body))
    bags = [_bag(t) for t in texts]
    alike = {(a, b) for b in range(70) for a in range(b) if _similar(bags[a], bags[b]) >= 0.8}
    rows = spark.createDataFrame(list(enumerate(texts)), "__row bigint, text string")
    bucket = rows.select(F.lit(1).alias("key"), F.col("__row").alias("node"), F.lit(70).alias("n"))
    pairs, nodes = near_dedup._open_pairs(bucket, spark.createDataFrame([], "a bigint, b bigint"), rows, "text", 0.8)
    assert {tuple(r) for r in near_dedup._alike(pairs, nodes, 0.8).collect()} == alike and 50 < len(alike) < 2000


def test_bag_minhash_is_unbiased():
    a, b = "a b c d e " * 40 + _text(2, 60), "a b c d e " * 25 + _text(2, 90)
    hashes, owner = words.shingle_hashes(pa.array([a, b]))
    times = bag_minhash.signatures(*words.counted(hashes, owner), 2, 4000)
    assert (times[0] == times[1]).mean() == pytest.approx(_similar(_bag(a), _bag(b)), abs=0.03)


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(50, 40), (41, 50)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(31)} | {40: 40, 41: 40, 50: 40}


def test_repeats_match_brute_force(spark):
    passage = _text(9, 60)
    rows = [(1, _text(1) + passage), (2, passage[40:] + "é" + _text(2)), (3, _text(3) + passage + passage), (4, _text(1) + passage), (5, "ab" * 200), (6, None), (7, "short"), (8, "short")]
    rows.append((9, _text(20, 60000)[: repeats.PIECE_BYTES - 40] + passage + _text(21)))  # over the border of two pieces
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            gone[p : p + 100] |= data[p : p + 100] in seen
            seen.add(data[p : p + 100])
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    for crowd in (1, 2, 1000):
        assert {r.id: bytes(r.kept_bytes) for r in repeats.remove_repeats(_docs(spark, rows), crowd=crowd).collect()} == expected


def test_archives_round_trip_and_salvage(spark, small):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc.archived_pages(spark, small).collect()}
    assert got == {i: (len(h), base64.b32encode(hashlib.sha1(h).digest()).decode()) for i, h in pages.items()}
    records = [warc.record_bytes(i, f"http://x/{i}", b"made up %d " % i * 50, None, False, "2024-01-01T00:00:00Z") for i in range(40)]
    ends = np.cumsum([0, *map(len, records)])
    data = bytearray(b"".join(records))
    data[ends[7] + 30] ^= 255  # deliberately damaged
    data[ends[20] : ends[20]] = b"stray bytes"
    whole = list(warc.salvage(lambda at, n: bytes(data[at : at + n]), len(data)))
    assert [x[:2] for x in whole if x[2] is None] == [(ends[7], len(records[7])), (ends[20], 11)]
    assert sum(x[2] is not None for x in whole) == 39
    for step in (100, 333, 5000):
        parts = [x for s in range(0, len(data), step) for x in warc.salvage(lambda at, n: bytes(data[at : at + n]), len(data), s, s + step)]
        assert parts == whole


def test_licenses_are_found_in_place(spark):
    notice = licenses.TEMPLATES["Apache-2.0"][0]
    rows = [(1, _text(1) + "\n" + notice.upper() + " " + _text(2)), (2, _text(3)), (3, None), (4, notice), (5, "Licensed under the moon")]
    got = licenses.find_licenses(_docs(spark, rows), licenses.TEMPLATES).collect()
    assert [(r.doc_id, r.license, r.first_word) for r in sorted(got)] == [(1, "Apache-2.0", 120), (4, "Apache-2.0", 0)]


def test_stretched_notices_are_found_at_every_offset(spark):
    grant = next(t for t in licenses.TEMPLATES["MIT"] if t.startswith("Permission")).split()
    grant = " ".join(grant[:14] + _text(0, 10).split() + grant[14:])
    got = licenses.find_licenses(_docs(spark, [(i, _text(1, 30 + i) + " " + grant + " " + _text(2)) for i in range(30)]), licenses.TEMPLATES).collect()
    assert [(r.doc_id, r.license, r.first_word) for r in sorted(got)] == [(i, "MIT", 30 + i) for i in range(30)]


def test_common_licenses_are_told_apart(spark):
    gnu = "it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify " + gnu.format("General Public License", 3),
        "LGPL-2.1-or-later": "This library is free software; you can redistribute it and/or modify " + gnu.format("Lesser General Public License", 2.1),
        "CC-BY-SA-4.0": "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    for name in ("GPL-2.0-only", "GPL-3.0-only", "AGPL-3.0-only", "MPL-2.0", "ISC", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC0-1.0"):
        texts[name] = licenses.TEMPLATES[name][-1]  # the full text, which quotes notices and resembles other licenses
    rows = [(i, _text(i, 50) + " " + t + " " + _text(i + 100)) for i, t in enumerate(texts.values())]
    got = licenses.find_licenses(_docs(spark, rows), licenses.TEMPLATES).collect()
    assert [(r.doc_id, r.license, r.first_word) for r in sorted(got)] == [(i, name, 50) for i, name in enumerate(texts)]


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    docs = _docs(spark, ODD)
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).where("score = 0.5").count() == len(ODD)


def test_fingerprints_estimate(spark):
    a, b = _text(1, 3000), _text(1, 2000) + " " + _text(2, 1000)
    x, y = (fingerprints.sketches(pa.array([t])) for t in (a, b))
    sa, sb = set(_bag(a)), set(_bag(b))
    assert fingerprints.resemblance(x, y)[0] == pytest.approx(len(sa & sb) / len(sa | sb), abs=0.12)
    assert fingerprints.containment(x, y)[0] == pytest.approx(len(sa & sb) / len(sa), abs=0.15)
    assert fingerprints.distinct_shingles(fingerprints.merge(x, y))[0] == pytest.approx(len(sa | sb), rel=0.25)
    assert (fingerprints.decode(fingerprints.encode(x)) == x).all()
    rows = fingerprints.edited_likeness(_docs(spark, [(1, "abcde"), (9, "xyz"), (5, "")])).collect()
    edits = {1: "abcxy", 9: "xy", 5: ""}
    assert {r.doc_id: r.edited_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edits.items()}


def test_budgets_go_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert mixing.leaf_budgets(supply, 100, {}, 1) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.leaf_budgets(supply, 190, {("b",): 0.1}, 1) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 80}
    assert mixing.leaf_budgets(supply, 100, {("a", "y"): 0}, 1) == {("a", "x"): 10, ("a", "y"): 0, ("b", "z"): 90}


def test_mix_ends_nearest_to_the_budget(spark):
    docs = _docs(spark, [(i, _text(i, 100)) for i in range(3)])
    docs = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("a").alias("source"))
    got = {n: mixing.mix_sources(docs, F.lit("web"), {}, budget=n).count() for n in (40, 60, 140, 260, 370)}
    assert got == {40: 0, 60: 1, 140: 1, 260: 3, 370: 4}


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rows = [(i, t) for i, (_, t) in enumerate([*ODD, (0, "a<|endoftext|>b  \n c"), (0, "a" + " " * 2_000_000 + "b"), (0, "\n" * 2_000_000), *[(0, _text(i, 40 * i)) for i in range(30)]])]
    pieces = packing.pack_documents(_docs(spark, rows)).collect()
    for i, text in rows:
        ids = [x for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start) for x in p.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
    filled = defaultdict(list)
    for p in pieces:
        filled[p.sequence_id].append((p.offset, p.length))
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == list(np.cumsum([0, *[n for _, n in places[:-1]]])) and sum(n for _, n in places) <= packing.WINDOW


def test_pipeline(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert set(docs.columns) == set(corpus_pipeline.mixed(spark, docs, small).columns)
    assert corpus_pipeline.run(spark, small).where("length between 1 and 2048").count() > 100


def test_near_dedup_hashes_little_text_at_a_time():
    class Rows:
        schema = T.StructType([T.StructField("text", T.StringType())])

        def mapInArrow(self, function, schema):
            return function

    batch = pa.RecordBatch.from_pydict({"text": [f"{i} {'word ' * 2000}" for i in range(200)]})
    signed = list(near_dedup._signed(Rows(), "text")(iter([batch])))
    assert sum(b.num_rows for b in signed) == 200
    assert max(sum(map(len, b.column("text").to_pylist())) for b in signed) <= 512 << 10
