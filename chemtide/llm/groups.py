"""Complete groups of sorted rows inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with the bounds of each group.

    The rows must be sorted by the integer column ``key``. No more than the
    current batch and one unfinished group are held.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            done = [*held, batch.slice(0, last)] if last else held
            yield _bounded(pa.Table.from_batches(done), key)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _bounded(pa.Table.from_batches(held), key)


def _bounded(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


class Unions:
    """Disjoint sets over 0 .. n - 1."""

    def __init__(self, labels: np.ndarray):
        """Equal ``labels`` start in one set."""
        _, first, inverse = np.unique(labels, return_index=True, return_inverse=True)
        self.parent = first[inverse]

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, x: int, y: int) -> bool:
        """True if ``x`` and ``y`` were apart."""
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y

    def roots(self) -> np.ndarray:
        while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
            self.parent = up
        return self.parent
