"""A tree that deals vectors out to groups of similar ones, each of about the same total size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Numbers in a vector.
SIZE = 256
#: Fewer sampled vectors than this are not split further.
_FEWEST = 8


def _split(vectors: np.ndarray) -> tuple[np.ndarray, float] | None:
    """A direction and a value on it that part two clusters; None if the vectors are all alike.

    The cut is the widest gap that leaves a quarter on either side, so clusters stay whole and
    the tree stays low.
    """
    one = vectors[np.argmin(vectors @ vectors[0])]
    two = vectors[np.argmin(vectors @ one)]
    for _ in range(5):
        side = vectors @ (one - two) > 0
        if side.all() or not side.any():
            break
        one, two = vectors[side].mean(axis=0), vectors[~side].mean(axis=0)
    direction = one - two
    along = np.sort(vectors @ direction)
    gaps = np.diff(along)
    quarter = len(gaps) // 4
    best = quarter + int(np.argmax(gaps[quarter:len(gaps) - quarter]))
    if gaps[best] < 1e-5:
        best = int(np.argmax(gaps))
    return (direction, float(along[best] + along[best + 1]) / 2) if gaps[best] >= 1e-5 else None


@dataclass
class Groups:
    """Inner nodes with a direction, a cut and two nodes below; a leaf is ``-1 - i`` for leaf i.

    A leaf whose vectors cannot be told apart, or of which the sample holds too few, is dealt
    out evenly to as many groups as its size asks for.
    """

    directions: np.ndarray
    cuts: np.ndarray
    below: np.ndarray
    first: np.ndarray  # group of each leaf
    parts: np.ndarray

    @property
    def count(self) -> int:
        return int(self.parts.sum())

    @classmethod
    def fit(cls, vectors: np.ndarray, sizes: np.ndarray, target: float) -> Groups:
        directions, cuts, below, parts = [], [], [], []
        open_sets = [(np.arange(len(vectors)), -1, 0)]
        while open_sets:
            rows, above, side = open_sets.pop()
            total = sizes[rows].sum()
            found = _split(vectors[rows]) if total > target and len(rows) >= _FEWEST else None
            if above >= 0:
                below[above][side] = len(cuts) if found else -1 - len(parts)
            if not found:
                parts.append(max(1, int(np.ceil(total / target))) if total > 1.5 * target else 1)
                continue
            right = vectors[rows] @ found[0] > found[1]
            open_sets += [(rows[right], len(cuts), 1), (rows[~right], len(cuts), 0)]
            directions.append(found[0])
            cuts.append(found[1])
            below.append([0, 0])
        parts = np.array(parts)
        return cls(np.array(directions, np.float32).reshape(-1, vectors.shape[1]), np.array(cuts),
                   np.array(below, int).reshape(-1, 2), np.cumsum(parts) - parts, parts)

    def of(self, vectors: np.ndarray, number: int) -> np.ndarray:
        """The group of each vector; ``number`` is that of the first row, by which even shares are dealt."""
        node = np.full(len(vectors), 0 if len(self.cuts) else -1)
        while len(rows := np.flatnonzero(node >= 0)):
            at = node[rows]
            along = np.einsum("ij,ij->i", vectors[rows], self.directions[at])
            node[rows] = self.below[at, (along > self.cuts[at]).astype(int)]
        leaf = -1 - node
        return self.first[leaf] + (number + np.arange(len(vectors))) % self.parts[leaf]
