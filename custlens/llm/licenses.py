"""License scan: MinHash over overlapping text windows finds templates, exact containment confirms them.

For a template of n shingles, texts are cut into blocks of n and every two neighbouring
blocks form a window. Inserted words may stretch a passage to 2n shingles. It then lies in
three blocks at most, so one window has half of what it holds of the template, h, or more,
and the two are alike to h / (3 - h). With one row per band, BANDS bands then miss each other
with a probability below 1 in 10,000. Containment is checked one block beyond the window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from custlens.llm import words
from custlens.sources.tables import read_table

CONTAINMENT = 0.8
_HALF = CONTAINMENT / 2
BANDS = math.ceil(math.log(1e-4) / math.log(1 - _HALF / (3 - _HALF)))
_TOP = np.uint64(44)  # the upper 20 bits of a hash tell quickly that most shingles give no MinHash value

_GNU = {
    "GPL": ("program", "General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("library", "Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("program", "Affero General Public License", ("3.0",)),
}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_notices() -> dict[str, list[str]]:
    out = {}
    for short, (work, name, versions) in _GNU.items():
        begin = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        for full in versions:
            version = full.removesuffix(".0")
            out[f"{short}-{full}-or-later"] = [
                f"{begin} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            ]
            out[f"{short}-{full}-only"] = [
                f"{begin} as published by the Free Software Foundation, version {version}.",
                f"{begin} version {version} as published by the Free Software Foundation.",
                f"This work is licensed under the GNU {name}, version {version}.",
                f"licensed under the GNU {name}, version {version}.",
            ]
    return out


def _cc_notices() -> dict[str, list[str]]:
    return {
        f"CC-{short}-{version}": [
            f"Licensed under CC {short} {version}.",
            f"licensed under a Creative Commons {name} {version} {area} License",
            f"licensed under the Creative Commons {name} {version} {area} License",
        ]
        for version, area in (("3.0", "Unported"), ("4.0", "International"))
        for short, name in _CC.items()
    }


#: Notices by SPDX identifier.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "LGPL-2.0-or-later": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
        "has waived all copyright and related or neighboring rights to this work",
        "Released under CC0 1.0 Universal.",
    ],
    **_gnu_notices(),
    **_cc_notices(),
}


def _templates() -> dict[str, list[str]]:
    """The notices, and the full texts from license_texts, which are named by SPDX identifier."""
    out = {name: list(texts) for name, texts in NOTICES.items()}
    for file in (resources.files("custlens.llm") / "license_texts").iterdir():
        out.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return dict(sorted(out.items()))


TEMPLATES = _templates()


def _plain(texts: pa.Array) -> pa.Array:
    """Words without punctuation, one space between them."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\p{L}\p{N}]+", " ")


class _Templates:
    """The shingles of all templates, and which of them give the MinHash values."""

    def __init__(self, templates: dict[str, list[str]]) -> None:
        names = [name for name, texts in templates.items() for _ in texts]
        hashes, owner = words.shingle_hashes(_plain(pa.array([t for texts in templates.values() for t in texts], pa.string())))
        bounds = np.searchsorted(owner, np.arange(len(names) + 1))
        self.names, self.sizes, self.shingles, self.times = [], [], [], []
        self.least: dict[int, list[tuple[int, int]]] = {}  # (template, band) by the shingle of least value
        for name, start, end in zip(names, bounds[:-1], bounds[1:]):
            if start == end:
                continue
            shingles, times = np.unique(hashes[start:end], return_counts=True)
            for band in range(BANDS):
                least = int(shingles[_band_values(shingles, band).argmin()])
                self.least.setdefault(least, []).append((len(self.names), band))
            self.names.append(name)
            self.sizes.append(int(end - start))
            self.shingles.append(shingles)
            self.times.append(dict(zip(shingles.tolist(), times.tolist())))
        self.keys = np.array(sorted(self.least), np.uint64)
        self.marked = np.zeros(1 << 20, bool)
        self.marked[self.keys >> _TOP] = True


def _band_values(hashes: np.ndarray, band: int) -> np.ndarray:
    return words.mix(hashes ^ words.mix(np.array([band], np.uint64)))


def _retrieved(hashes: np.ndarray, bounds: np.ndarray, known: _Templates) -> dict[int, dict[int, set[tuple[int, int]]]]:
    """By text and template the (first shingle, end) of the windows that share a band with the template.

    A window can only have a template's value where it holds the shingle that gives it, so
    no other windows are hashed, however many templates there are.
    """
    found: dict[int, dict[int, set[tuple[int, int]]]] = {}
    places = np.flatnonzero(known.marked[hashes >> _TOP])
    places = places[np.isin(hashes[places], known.keys)]
    texts = np.searchsorted(bounds, places, "right") - 1
    for at, text in zip(places.tolist(), texts.tolist()):
        begin, end = int(bounds[text]), int(bounds[text + 1])
        for i, band in known.least[int(hashes[at])]:
            size, windows = known.sizes[i], found.setdefault(text, {}).setdefault(i, set())
            block = (at - begin) // size
            for start in range(begin + max(block - 1, 0) * size, at + 1, size):
                window = start, min(start + 2 * size, end)
                if window not in windows:
                    values = _band_values(hashes[slice(*window)], band)
                    if values.min() == values[at - start]:
                        windows.add(window)
    return found


def _passages(at: np.ndarray, hashes: list[int], times: dict[int, int], reach: int) -> Iterator[tuple[int, int, int]]:
    """(shingles held, first, end) of the passages that hold most of a template, as indexes of `at`.

    at, hashes: places and values of the template's shingles in a text. Of overlapping
    neighbours only the best is given. None is longer than `reach`.
    """
    held: Counter[int] = Counter()
    left = covered = 0
    ends = []
    for right, shingle in enumerate(hashes):
        held[shingle] += 1
        covered += held[shingle] <= times[shingle]
        while at[right] - at[left] >= reach or held[hashes[left]] > times[hashes[left]]:
            gone = hashes[left]
            covered -= held[gone] <= times[gone]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
            left += 1
        ends.append(((len(held), covered, int(at[left] - at[right])), left))
    for right, (value, left) in enumerate(ends):
        if value[0] < CONTAINMENT * len(times):
            continue
        if right and left < right and ends[right - 1][0] >= value:
            continue
        if right + 1 < len(ends) and ends[right + 1][1] <= right and ends[right + 1][0] > value:
            continue
        yield value[1], left, right + 1


def _widened(windows: set[tuple[int, int]], size: int, begin: int, end: int) -> list[list[int]]:
    """The windows with one more block on each side, within a text from begin to end; overlapping ones are joined."""
    out: list[list[int]] = []
    for first, last in sorted(windows):
        first, last = max(first - size, begin), min(last + size, end)
        if out and first <= out[-1][1]:
            out[-1][1] = max(last, out[-1][1])
        else:
            out.append([first, last])
    return out


def _licenses(hashes: np.ndarray, begin: int, stop: int, windows: dict[int, set[tuple[int, int]]], known: _Templates) -> list[tuple[int, str, float]]:
    """(first word, license, containment) in one text, whose shingles go from begin to stop.

    Licenses quote each other, so every shingle of the text counts for one template only:
    that of which the most stands there.
    """
    hits = set()
    for i, spans in windows.items():
        for start, end in _widened(spans, known.sizes[i], begin, stop):
            at = start + np.flatnonzero(np.isin(hashes[start:end], known.shingles[i]))
            for covered, first, last in _passages(at, hashes[at].tolist(), known.times[i], 2 * known.sizes[i]):
                share = len(np.unique(hashes[at[first:last]])) / len(known.shingles[i])
                hits.add((-covered, -share, int(at[first]), int(at[last - 1]) + 1, i))
    out, taken = [], np.zeros(max((h[3] for h in hits), default=begin) - begin, bool)
    for _, share, start, end, i in sorted(hits):
        own = np.isin(hashes[start:end], known.shingles[i])
        free = own & ~taken[start - begin : end - begin]
        if len(np.unique(hashes[start:end][free])) >= CONTAINMENT * len(known.shingles[i]):
            taken[start - begin : end - begin] |= own
            out.append((start - begin, known.names[i], -share))
    return sorted(out)


def find_licenses(df: DataFrame, templates: dict[str, list[str]], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, license, first_word, containment): each place where a text holds most of a template.

    Words are compared in lower case and without punctuation; first_word counts from 0. Words
    may be inserted, up to the template's own length. Where
    templates overlap in a text, only the one of which the most stands there has a row. Texts
    without a license, null and empty ones have no row. Every task holds the templates, so
    they should be thousands at most.
    """
    known = _Templates(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, text):
            hashes, owner = words.shingle_hashes(_plain(batch.column(text)))
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            found = sorted(_retrieved(hashes, bounds, known).items())
            rows = [(doc, *hit) for doc, windows in found for hit in _licenses(hashes, int(bounds[doc]), int(bounds[doc + 1]), windows, known)]
            docs, at, names, shares = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col).take(pa.array(docs, pa.int64())), pa.array(names, pa.string()), pa.array(at, pa.int64()), pa.array(shares, pa.float64())],
                names=["doc_id", "license", "first_word", "containment"],
            )

    return df.select(id_col, text).mapInArrow(scan, "doc_id bigint, license string, first_word bigint, containment double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with their places."""
    return find_licenses(read_table(spark, data_dir, "documents"), TEMPLATES)
