"""Longest common extensions in a sequence, from a run-length grammar built by recompression.

The sequence is shortened in turns. Block compression replaces each stretch of
one repeated symbol; pair compression splits the symbols into two sides and
replaces each left symbol with the right one after it. Equal stretches are cut
alike but for their ends, so two places are compared by walking up the levels
while they agree, at most one block a level, and back down to where they part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from churnlab.llm.text_arrays import mix


@dataclass
class Level:
    """Symbols of one level, and how the level above groups them: ``parent`` of each, ``first`` symbol of each parent."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool  # whether the level above stands for repeated symbols, or else for pairs

    def reverse(self) -> Level:
        n, m = len(self.symbols), len(self.first) - 1
        return Level(self.symbols[::-1], m - 1 - self.parent[::-1], n - self.first[::-1], self.blocks)


def _names(*columns: np.ndarray) -> np.ndarray:
    """A number for each distinct row of ``columns``."""
    names = columns[0]
    for column in columns[1:]:
        names = np.unique(names * (int(column.max()) + 1) + column, return_inverse=True)[1]
    return names


def _level(symbols: np.ndarray, starts: np.ndarray, blocks: bool) -> Level:
    """The level whose parents begin where ``starts`` is set."""
    return Level(symbols, np.cumsum(starts) - 1, np.append(np.flatnonzero(starts), len(symbols)), blocks)


def recompress(symbols: np.ndarray) -> list[Level]:
    """Grammar levels of ``symbols``, numbers from 0; the last level has no symbol twice."""
    levels, turn = [], 0
    while len(symbols) and len(symbols) > len(np.unique(symbols)):
        starts = np.append(True, symbols[1:] != symbols[:-1])
        if not starts.all():
            levels.append(_level(symbols, starts, True))
            first = levels[-1].first
            symbols = _names(symbols[first[:-1]], np.diff(first))
        # Each turn draws new sides; of both directions the one with more pairs counts, at least a quarter on average.
        left = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
        pairs = max(left[:-1] & ~left[1:], ~left[:-1] & left[1:], key=np.count_nonzero)
        turn += 1
        if pairs.any():
            levels.append(_level(symbols, np.append(True, ~pairs), False))
            first = levels[-1].first
            second = np.where(np.diff(first) == 2, symbols[first[1:] - 1] + 1, 0)
            symbols = _names(symbols[first[:-1]], second)
    last = np.arange(len(symbols))
    return [*levels, Level(symbols, last, np.append(last, len(symbols)), False)]


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Number of equal symbols from each place of ``i`` and of ``j`` (never the same place) to the right.

    The sequence must end with a symbol that occurs nowhere else.
    """
    start, i, j = i, i.copy(), j.copy()
    parted = np.full(len(i), len(levels) - 1)  # level at which the symbols of both places differ
    climbing = np.arange(len(i))
    for height, level in enumerate(levels[:-1]):
        a, b = i[climbing], j[climbing]
        up_a, up_b = level.parent[a], level.parent[b]
        inside = (level.first[up_a] != a) | (level.first[up_b] != b)
        differ = inside & (level.symbols[a] != level.symbols[b])
        rest_a, rest_b = level.first[up_a + 1] - a, level.first[up_b + 1] - b
        step = np.where(inside & ~differ, np.minimum(rest_a, rest_b), 0)
        a, b = a + step, b + step
        stop = differ | (inside & (rest_a != rest_b))
        parted[climbing[stop]] = height
        i[climbing], j[climbing] = np.where(stop, a, level.parent[a]), np.where(stop, b, level.parent[b])
        climbing = climbing[~stop]
    for height in range(len(levels) - 2, -1, -1):
        level, below = levels[height], np.flatnonzero(parted > height)
        a, b = level.first[i[below]], level.first[j[below]]
        rest = np.minimum(level.first[i[below] + 1] - a, level.first[j[below] + 1] - b) if level.blocks else 1
        step = np.where(level.symbols[a] == level.symbols[b], rest, 0)
        i[below], j[below] = a + step, b + step
    return i - start
