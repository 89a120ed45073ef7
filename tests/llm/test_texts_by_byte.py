"""Phrase mining, benchmark passages and infilling against brute force. All texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from custlens.llm import collocations, decontamination, infilling
from custlens.llm.double_array import DoubleArray


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _rearranged(i, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "", re.S)
    n, digest = len(units), hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text or ""
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_infilling_matches_brute_force_and_is_restored(spark):
    rng = random.Random(1)
    pieces = ["a", "Bc", "<", "P", ">", "é", "\n", "😀", " ", "S", "word "]
    texts = [None, "", "a<P>b", "<P", ">", "x " * 300000] + ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, form string")
    rows = infilling.restore_texts(infilling.fill_in_middle(df)).collect()
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows} == {i: _rearranged(i, t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.restored for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(df.limit(0)).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _passages(docs, items):
    windows = defaultdict(set)
    for i, text in items:
        w = WORD.findall(_lower(text))
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k : k + size])].add(str(i))
    out = {}
    for i, text in docs:
        w, hit, found = WORD.findall(_lower(text)), set(), set()
        for k in range(len(w)):
            for size in range(1, 11):
                if tuple(w[k : k + size]) in windows and k + size <= len(w):
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k : k + size])]
        out[i] = (len(w), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 100])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    rng = random.Random(2)
    words = ["a", "b", "É", "é", "C", "7"]
    items = [(i, None if i == 3 else rng.choice(" -").join(rng.choices(words, k=rng.choice([0, 3, 4, 10, 11, 14])))) for i in range(12)]
    items += [(5, "z z z z"), (5, "z z z z"), (13, "q, r. s")]
    docs = [(i, rng.choice([" ", ", "]).join(rng.choices(words, k=rng.randrange(60)))) for i in range(200)]
    docs += [(1000 + i, f"q {items[i % 12][1]} -- {items[i * 5 % 15][1]}x Z z Z z") for i in range(60)] + [(2000, None), (2001, ""), (2002, "y " * 300000 + "q r s")]
    df = spark.createDataFrame([(*d, "own") for d in docs], "doc_id bigint, text string, item_ids string")
    rows = decontamination.find_passages(df, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_words, sum(s.last - s["first"] for s in r.hit_spans), r.item_ids) for r in rows} == _passages(docs, items)


def test_passages_or_their_documents_are_removed(spark):
    docs = spark.createDataFrame([(1, "Keep, this. A b-C d!"), (2, None), (3, "a b")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a B c")], "item_id int, text string")
    assert {r.doc_id: r.text for r in decontamination.without_passages(docs, items).collect()} == {1: "Keep, this.  d!", 2: None, 3: "a b"}
    assert {r.doc_id for r in decontamination.without_passages(docs, items, whole_documents=True).collect()} == {2, 3}
    assert decontamination.without_passages(docs, items.limit(0)).count() == 3


def _best_phrases(docs, least, longest, top):
    counts, n, out = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            w = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    for lang, f in counts.items():
        frequent, rows = [x for x in f if len(x) > 1 and f[x] >= least], []
        for x in frequent:
            if not any(len(y) > len(x) and f[y] >= f[x] and x in {y[i : i + len(x)] for i in range(len(y))} for y in frequent):
                score, k = min((1000 * f[x] * n[lang] // (f[x[:k]] * f[x[k:]]), k) for k in range(1, len(x)))
                rows.append((-score, -f[x], " ".join(x).encode(), f[x[:k]], f[x[k:]]))
        out += [(lang, i + 1, p.decode(), -a, le, r, n[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("most", [collocations.MAX_TRIE_BYTES, 0])
def test_collocations_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(collocations, "MAX_TRIE_BYTES", most)
    rng = random.Random(3)
    words, gaps = ["a", "b", "É", "é", "C", "7", "old", "town", "hall", "\x00"], [" ", " ", "  ", "\t", ", ", "\n", " . "]
    docs = [("".join(rng.choice(words) + rng.choice(gaps) if rng.random() > 0.1 else "Old Town Hall " for _ in range(rng.randrange(40))), rng.choice(["en", "de", None, "und"])) for _ in range(400)]
    docs += [(None, "en"), ("", "fr"), ("long" * 100000, "en"), (" ,", None)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, f int")
    assert sorted(tuple(r) for r in collocations.find_collocations(df, 8, 5, 50).collect()) == _best_phrases(docs, 8, 5, 50)
    assert collocations.find_collocations(df.limit(0)).count() == 0


def test_double_array_accepts_its_keys_only():
    rng = np.random.default_rng(1)
    keys = {bytes(rng.integers(0, 255, rng.integers(1, 5), np.uint8)) for _ in range(20000)}
    trie = DoubleArray(pa.array(list(keys)))
    others = {bytes(rng.integers(0, 255, 3, np.uint8)) for _ in range(2000)}
    for key in [*list(keys)[:3000], *others]:
        state = trie.walk(key)
        assert (state > 0 and bool(trie.final[state])) == (key in keys)
