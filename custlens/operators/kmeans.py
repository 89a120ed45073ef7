"""K-means for many numbers of clusters and many starts at once.

Each pass over the points updates the centres of all runs: each task adds up the points nearest
to every centre, and one small row per task and centre comes back. Runs start from
k-means++ centres that have settled on a sample of at most `SAMPLE` points, so few passes
over all points remain. The sample prefers points far from the middle and weighs them less, as a
few distant points can make up most of the inertia. A run leaves the passes when it has settled: its centres stay where
they are, or moving them hardly lowers the inertia any more. In large tables single points
change sides for hundreds of passes after that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 4096
TOLERANCE = 1e-6
GAIN = 1e-5  # the least part of its inertia that a run must gain by a pass to go on
_ROWS = 4096


def _sums(points: np.ndarray, runs: list[np.ndarray], weight: np.ndarray | float = 1.0) -> np.ndarray:
    """For each centre of each run: coordinate sums, number and squared distances of the points nearest to it."""
    centres, out, at = np.concatenate(runs), [], 0
    length = (points**2).sum(axis=1)
    # |c|² - 2pc for every centre c (rows) and point p (columns): the squared distance but for |p|².
    distances = np.column_stack([-2 * centres, (centres**2).sum(axis=1)]) @ np.vstack([points.T, np.ones(len(points))])
    weight = np.broadcast_to(weight, len(points))
    totals = [*(points.T * weight), weight]
    for run in runs:
        nearest, cost = np.zeros(len(points), np.intp), distances[at].copy()
        for i, own in enumerate(distances[at + 1 : at + len(run)], 1):
            np.copyto(nearest, i, where=own < cost)
            np.minimum(cost, own, out=cost)
        out.append(np.stack([np.bincount(nearest, w, len(run)) for w in (*totals, np.maximum(cost + length, 0) * weight)], axis=1))
        at += len(run)
    return np.concatenate(out)


def _moved(centres: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Centres in the middle of their points (those without any stay), and the longest way one of them moved."""
    size = sums[:, -2:-1]
    new = np.where(size > 0, sums[:, :-2] / np.maximum(size, 1), centres)
    return new, float(np.abs(new - centres).max())


def _sample(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """At most `SAMPLE` different points, and how many points each stands for.

    Half of a point's chance is the same for all, half grows with its squared distance from the mean.
    """
    *columns, copies = points.columns
    size, *means = points.agg(F.sum(copies), *[F.sum(F.col(c) * F.col(copies)) / F.sum(copies) for c in columns]).first()
    if not size:
        raise ValueError("there are no points to cluster")
    distance = sum((F.col(c) - F.lit(m)) ** 2 for c, m in zip(columns, means))
    variance = points.agg(F.sum(distance * F.col(copies))).first()[0] / size
    chance = (0.5 + 0.5 * distance / variance) if variance > 0 else F.lit(1.0)
    drawn = points.select(*columns, copies, F.xxhash64(*columns).alias("_hash"), chance.alias("_chance"))
    even = (F.pmod("_hash", F.lit(1 << 52)) + 1) / float(1 << 52)
    rows = drawn.orderBy(-F.log(even) / F.col("_chance") / F.col(copies), *columns).limit(SAMPLE).collect()
    rows.sort(key=lambda r: (r["_hash"], *r[: len(columns)]))
    found = np.array(rows, float)
    weight = found[:, len(columns)]
    return found[:, : len(columns)], weight if len(found) < SAMPLE else np.maximum(weight, size / SAMPLE / found[:, -1])


def _spread_out(points: np.ndarray, weight: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means++: each next centre is a point drawn by its weight and squared distance to the chosen ones."""
    rng = np.random.default_rng(seed)
    chosen = [points[rng.integers(len(points))]]
    distance = ((points - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < k:
        pull = distance * weight
        total = pull.sum()
        chosen.append(points[rng.choice(len(points), p=pull / total) if total > 0 else rng.integers(len(points))])
        distance = np.minimum(distance, ((points - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen)


def _settle(runs: dict[tuple[int, int], np.ndarray], add_up: Callable) -> dict[tuple[int, int], tuple[np.ndarray, float]]:
    """Centres and inertia of each run once it has settled; `add_up` makes one pass for all runs that still move."""
    moving, settled, before, joined = dict(runs), {}, dict.fromkeys(runs, np.inf), {}
    while moving:
        # Runs with the same centres stay together from here on, so the first of them goes on for all.
        first: dict[bytes, tuple[int, int]] = {}
        for run, centres in list(moving.items()):
            leader = first.setdefault((centres[np.lexsort(centres.T)].round(9) + 0.0).tobytes(), run)
            if leader != run:
                joined[run] = leader
                del moving[run]
        ends = np.cumsum([len(c) for c in moving.values()])[:-1]
        for (run, centres), sums in zip(list(moving.items()), np.split(add_up(list(moving.values())), ends)):
            inertia = float(sums[:, -1].sum())
            moved, way = _moved(centres, sums)
            if way <= TOLERANCE or before[run] - inertia <= GAIN * inertia:
                settled[run] = (centres, inertia)
                del moving[run]
            else:
                moving[run], before[run] = moved, inertia
    for run, leader in reversed(joined.items()):
        settled[run] = settled[leader]
    return {run: settled[run] for run in runs}


def fit_all(df: DataFrame, columns: list[str], runs: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[np.ndarray, float]]:
    """Centres and inertia of each run (k, seed) over the numeric columns of `df`."""
    # Equal points are one row with their number. Adaptive execution would leave small tables to one core.
    parallel = df.sparkSession.sparkContext.defaultParallelism
    points = df.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("_copies")).repartition(parallel, *columns).cache()
    names = [f"s{i}" for i in range(len(columns) + 2)]

    def one_pass(centres: list[np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((sum(map(len, centres)), len(names)))
            for batch in batches:
                rows = np.column_stack([np.asarray(c, float) for c in batch.columns])
                for start in range(0, len(rows), _ROWS):
                    part = rows[start : start + _ROWS]
                    total += _sums(part[:, :-1], centres, part[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in total.T], names=names)

        # The tasks' sums are few rows, so adding them up here is quicker than another stage.
        found = points.mapInArrow(add, ", ".join(f"{n} double" for n in names)).toArrow()
        return np.column_stack([c.to_numpy() for c in found.columns]).reshape(-1, sum(map(len, centres)), len(names)).sum(axis=0)

    sample, weight = _sample(points)
    starts = {(k, seed): _spread_out(sample, weight, k, seed) for k, seed in runs}
    near = _settle(starts, lambda centres: _sums(sample, centres, weight))
    fits = _settle({run: centres for run, (centres, _) in near.items()}, one_pass)
    points.unpersist()
    return fits
