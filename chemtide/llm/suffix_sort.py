"""Suffix arrays by induced sorting, in array operations over runs of the queues.

The order of a few suffixes (those where a text turns from falling to rising) gives that of all others:
a suffix goes to the queue of its first symbol when the suffix after it is taken out. One table holds all
queues side by side, by symbol. It is read from one end to the other, and each read takes as many
suffixes as were in place before any of them adds one among them. The few suffixes get their order from
the same method on a shorter text. Tables of more than ``IN_MEMORY`` bytes lie in temporary files, which
the system deletes with the task, so a text may be far larger than memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

IN_MEMORY = 1 << 28
FEWEST = 256


def _table(size: int) -> np.ndarray:
    """``size`` empty places (-1)."""
    if 8 * size <= IN_MEMORY:
        return np.full(size, -1, np.int64)
    table = np.memmap(tempfile.TemporaryFile(), np.int64, "w+", shape=(size,))
    table[:] = -1
    return table


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by ``keys``, and in that order how many equal keys come before each."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    at = np.arange(len(keys))
    return order, at - np.maximum.accumulate(np.where(first, at, 0))


def _induce(table: np.ndarray, text: np.ndarray, wanted: np.ndarray, heads: np.ndarray) -> None:
    """Read ``table`` to its end; each suffix queues the one before it if that is ``wanted``."""
    at, size, reach = 0, len(table), FEWEST
    while at < size:
        stop = min(at + reach, size)
        before = table[at:stop] - 1
        places = np.flatnonzero(before >= 0)
        places = places[wanted[before[places]]]
        symbols = text[before[places]]
        if len(symbols):
            stop = min(stop, int(heads[symbols].min()))
            kept = np.searchsorted(places, stop - at)
            places, symbols = places[:kept], symbols[:kept]
        if len(symbols):
            order, rank = _ranked(symbols)
            ordered = symbols[order]
            table[heads[ordered] + rank] = before[places[order]]
            last = np.concatenate([ordered[1:] != ordered[:-1], [True]])
            heads[ordered[last]] += rank[last] + 1
        reach = max(FEWEST, 2 * (stop - at))
        at = stop


def _sorted_by(text: np.ndarray, rising: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """All suffixes in order, given those at ``turns`` in order."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    table, size = _table(len(text)), len(text)
    order, rank = _ranked(text[turns][::-1])
    table[ends[text[turns][::-1][order]] - 1 - rank] = turns[::-1][order]
    _induce(table, text, ~rising, ends - counts)
    for lo in range(0, size, 1 << 22):
        part = table[lo:lo + (1 << 22)]
        part[rising[part]] = -1
    table[0] = size - 1
    _induce(table[::-1], text, rising, size - ends)
    table[0] = size - 1
    return table


def _names(text: np.ndarray, turns: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Numbers for the stretches between ``turns``, equal for equal stretches, in their order."""
    place = np.searchsorted(turns, ordered)
    length = np.diff(turns, append=turns[-1])[place] + 1
    same = length[1:] == length[:-1]
    left, step = np.flatnonzero(same), 0
    while len(left):
        equal = text[ordered[left] + step] == text[ordered[left + 1] + step]
        same[left[~equal]] = False
        step += 1
        left = left[equal & (length[left] > step)]
    names = np.empty(len(turns), np.int64)
    names[place] = np.concatenate([[0], np.cumsum(~same)])
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in order.

    ``text`` holds numbers from 0 on, without large gaps; its last one is 0 and occurs once.
    """
    steps = np.diff(text.astype(np.int64))
    at = np.where(steps != 0, np.arange(len(steps)), len(steps))
    after = np.minimum.accumulate(at[::-1])[::-1]
    rising = np.append(np.append(steps, 1)[after] > 0, True)
    turns = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if not len(turns):
        return np.arange(len(text))[::-1]
    table = _sorted_by(text, rising, turns)
    is_turn = np.zeros(len(text), bool)
    is_turn[turns] = True
    ordered = np.asarray(table[is_turn[table]])
    names = _names(text, turns, ordered)
    if names.max() + 1 < len(turns):
        ordered = turns[suffix_array(names)]
    return _sorted_by(text, rising, ordered)


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray,
                    most: int) -> np.ndarray:
    """Symbols, up to ``most``, that each suffix shares with the one before it in ``order``.

    Only suffixes at ``starts`` and the ``counts - 1`` positions after each are looked at, the others get
    0. A suffix shares at least one symbol less than the one a position earlier, so that value is carried
    on; all stretches advance together.
    """
    before = np.full(len(text), len(text) - 1)
    before[order[1:]] = order[:-1]
    shared, out = np.zeros(len(starts), np.int64), np.zeros(len(text), np.int64)
    alive, step = np.flatnonzero(counts > 0), 0
    while len(alive):
        here = starts[alive] + step
        there, size = before[here], np.maximum(shared[alive] - 1, 0)
        going = np.flatnonzero(size < most)
        while len(going):
            a, b = here[going] + size[going], there[going] + size[going]
            going = going[(np.maximum(a, b) < len(text)) & (text[np.minimum(a, len(text) - 1)]
                                                            == text[np.minimum(b, len(text) - 1)])]
            size[going] += 1
            going = going[size[going] < most]
        out[here] = shared[alive] = size
        step += 1
        alive = alive[counts[alive] > step]
    return out
