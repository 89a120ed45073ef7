"""Double-array tries: sets of byte strings that numpy walks for many positions at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from custlens.llm import words

_ROOT = 1  # state 0 is the dead one


class DoubleArray:
    """States are places in two arrays: byte c leads from state s to t = base[s] + c if check[t] is s."""

    def __init__(self, keys: pa.Array):
        keys = keys.cast(pa.large_binary()).unique()
        keys = keys.take(pc.sort_indices(keys))
        parents, symbols, ends = self._nodes(keys)
        self._place(parents, symbols)
        self.final = np.zeros(len(self.base), bool)
        self.final[self._slots[ends]] = True
        del self._slots

    @staticmethod
    def _nodes(keys: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parent and last byte of each node (node 0: the root), and the node of each sorted key."""
        lengths = np.asarray(pc.binary_length(keys), np.int64)
        data = np.frombuffer(b"".join(keys.to_pylist()), np.uint8)
        offsets = np.cumsum(lengths) - lengths
        node, live, count = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        parents, symbols = [np.zeros(1, np.int64)], [np.zeros(1, np.uint8)]
        for depth in range(int(lengths.max(initial=0))):
            live = live[lengths[live] > depth]
            symbol = data[offsets[live] + depth]
            new = np.diff(node[live] * 256 + symbol, prepend=-1) != 0  # equal prefixes lie side by side
            parents.append(node[live][new])
            symbols.append(symbol[new])
            node[live] = count - 1 + np.cumsum(new)
            count += int(new.sum())
        return np.concatenate(parents), np.concatenate(symbols), node

    def _place(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Find a base for each node such that no two nodes share a place; nodes with most children come first."""
        count, rng = len(parents), np.random.default_rng(1)
        size = 2 * count + 1024
        used, base = np.zeros(size, bool), np.zeros(count, np.int64)
        used[: _ROOT + 1] = True
        children = 1 + np.argsort(parents[1:], kind="stable")
        degree = np.bincount(parents[1:], minlength=count)
        first = np.cumsum(degree) - degree
        pending = np.argsort(-degree, kind="stable")[: np.count_nonzero(degree)]
        while len(pending):
            reach = np.cumsum(degree[pending])
            tried = pending[: max(1, int(np.searchsorted(reach, np.count_nonzero(~used) // 8)))]
            base[tried] = rng.integers(1, size - 256, len(tried))
            place, source = words.expand(first[tried], first[tried] + degree[tried])
            slots = base[tried][source] + symbols[children[place]]
            taken = used[slots]
            order = np.argsort(slots, kind="stable")
            taken[order[1:]] |= slots[order[1:]] == slots[order[:-1]]
            placed = np.ones(len(tried), bool)
            placed[source[taken]] = False
            used[slots[placed[source]]] = True
            pending = np.concatenate([tried[~placed], pending[len(tried) :]])
            if not placed.any():
                used, size = np.append(used, np.zeros(size // 2, bool)), size + size // 2
        self._slots = np.full(count, _ROOT)
        self._slots[1:] = base[parents[1:]] + symbols[1:]
        self.base, self.check = np.zeros(size + 256, np.int32), np.zeros(size + 256, np.int32)
        self.base[self._slots] = base
        self.check[self._slots[1:]] = self._slots[parents[1:]]

    def walk(self, key: bytes) -> int:
        """The state after a string, 0 if no key begins with it."""
        state = _ROOT
        for c in key:
            after = int(self.base[state]) + c
            state = after if self.check[after] == state else 0
        return state

    def spell(self, states: np.ndarray) -> list[bytes]:
        """The string that leads to each state."""
        symbols, state = [], states.astype(np.int64)
        while (state > _ROOT).any():
            before = self.check[state].astype(np.int64)
            symbols.append(np.where(state > _ROOT, state - self.base[before], -1))
            state = np.where(state > _ROOT, before, _ROOT)
        if not symbols:
            return [b""] * len(states)
        rows = np.stack(symbols[::-1], axis=1)
        return [row[row >= 0].astype(np.uint8).tobytes() for row in rows]

    def match(self, data: np.ndarray, starts: np.ndarray, states: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The accepting state of each position, 0 for none: from the given state on, a key ends before a byte marked in `stops`.

        All positions move on by one byte at a time; those that no key fits drop out.
        """
        out = np.zeros(len(starts), np.int32)
        who = np.flatnonzero(states)
        at, state = starts[who], states[who].astype(np.int32)
        while len(who):
            symbol = data[at]
            ended = np.flatnonzero(stops[symbol])
            ended = ended[self.final[state[ended]]]
            out[who[ended]] = state[ended]
            after = self.base[state] + symbol
            on = np.flatnonzero(self.check[after] == state)
            who, at, state = who[on], at[on] + 1, after[on]
        return out
