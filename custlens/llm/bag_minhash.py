"""BagMinHash: minwise signatures of multisets, equal in each place with the weighted Jaccard similarity.

The weights of an element are cut into the levels [0, 1), [1, 2), [2, 4), [4, 8) ... Each
level runs its own Poisson process, with a rate as large as the level is high. A point has
an arrival time, a place in the signature and a height within its level; it counts where
the height is below the element's weight. A place of the signature keeps its earliest
point. Two multisets share the points below the smaller of their weights, hence the
unbiased estimate. Points later than the last place's earliest can't matter, so each text
needs only about m·ln(m) points, whatever its length.
"""

from __future__ import annotations

import numpy as np

from custlens.llm.words import mix

_U = np.uint64


def signatures(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int, places: int) -> np.ndarray:
    """(texts, places) arrival times; infinite for texts without elements. Equal times mean equal points."""
    times = np.full(texts * places, np.inf)
    total = np.bincount(owner, weights, texts)
    horizon = np.divide(places * (np.log(places) + 3), total, out=np.zeros(texts), where=total > 0)
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    height = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    floor = np.where(level > 0, height, 0.0)
    seed, owner, weight = mix(elements[at] ^ mix(level.astype(_U))), owner[at], weights[at]
    while len(seed):
        _points(times, seed, owner, weight, floor, height, horizon, places)
        missing = np.isinf(times.reshape(texts, places)).any(axis=1)[owner]  # a few texts need a later horizon
        seed, owner, weight, floor, height = (x[missing] for x in (seed, owner, weight, floor, height))
        horizon = horizon * 2
    return times.reshape(texts, places)


def _points(times, seed, owner, weight, floor, height, horizon, places) -> None:
    """Lower `times` to the earliest of all points up to the horizon."""
    now, number = np.zeros(len(seed)), 0
    while len(seed):
        number += 1
        draw = mix(seed + _U(number))
        now = now - np.log(((draw >> _U(11)).astype(np.float64) + 0.5) / 2.0**53) / height
        soon = now <= horizon[owner]
        seed, owner, weight, floor, height, now, draw = (x[soon] for x in (seed, owner, weight, floor, height, now, draw))
        draw = mix(draw)
        place = ((draw >> _U(32)) * _U(places)) >> _U(32)
        counts = floor + height * ((draw & _U(0xFFFFFFFF)).astype(np.float64) / 2.0**32) < weight
        np.minimum.at(times, (owner * places + place.astype(np.int64))[counts], now[counts])


def band_keys(times: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of `rows` places: equal where two signatures agree in the whole band."""
    bits = np.ascontiguousarray(times).view(_U).reshape(len(times), bands, rows)
    key = np.broadcast_to(mix(np.arange(bands, dtype=_U)), (len(times), bands)).copy()
    for i in range(rows):
        key = mix(key ^ bits[:, :, i])
    return key.view(np.int64)
