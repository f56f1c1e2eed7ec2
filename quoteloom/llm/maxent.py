"""A hashed maximum-entropy model of sequences of small numbers ("units").

The next unit's probability is that of its class times that of the unit
within its class. Both are softmax layers over hashed features of the units
before it: the last one, the last two, and the one before the last. A feature's
row in a table holds its weight for every outcome, so that a batch is scored
and its gradient added up with a few numpy calls. Offsets start the model at
the units' own shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np

CLASSES = 32
MEMBERS = 32
UNITS = CLASSES * MEMBERS
CLASS_ROWS, MEMBER_ROWS = 1 << 13, 1 << 15
HISTORY = 2
AT_ONCE = 8192  # units scored together
STEP = 1.0
LIMIT = 20.0  # of a weight


class Model:
    """Weight tables as (rows, outcomes); ``end`` stands before a sequence's first unit."""

    def __init__(self, mass: np.ndarray, end: int):
        mass = np.maximum(mass, 1e-30).reshape(CLASSES, MEMBERS)
        self.end, self.total = end, float(mass.sum())
        self.offsets = [np.log(mass.sum(axis=1) / mass.sum()).astype("f4")[None], np.log(mass / mass.sum(axis=1, keepdims=True)).astype("f4")]
        self.tables = [np.zeros((CLASS_ROWS, CLASSES), "f4"), np.zeros((MEMBER_ROWS, MEMBERS), "f4")]

    def batches(self, sequences: list[np.ndarray]) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray], np.ndarray]]:
        """For stretches of all sequences in a row: where, the units' classes, both layers' feature rows, members."""
        start = np.full(HISTORY, self.end, np.int64)
        units = np.concatenate([part for s in sequences for part in (start, s)]).astype(np.int64)
        sizes = np.array([len(s) for s in sequences])
        at = np.arange(sizes.sum()) + HISTORY * (np.repeat(np.arange(len(sizes)), sizes) + 1)
        for first in range(0, len(at), AT_ONCE):
            here = at[first : first + AT_ONCE]
            last, second = units[here - 1], units[here - 2]
            features = np.stack([last, second + UNITS, (last + 2) * UNITS + second])
            group, member = np.divmod(units[here], MEMBERS)
            rows = [hashed(features, CLASS_ROWS), hashed(features * CLASSES + group, MEMBER_ROWS)]
            yield slice(first, first + len(here)), group, rows, member

    def errors(self, layer: int, rows: np.ndarray, offset: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of the targets, and all outcomes' probabilities."""
        table = self.tables[layer]
        logits = np.take(table, rows[0], axis=0, mode="clip")
        for row in rows[1:]:
            logits += np.take(table, row, axis=0, mode="clip")
        logits += offset
        picked = logits[np.arange(len(target)), target]
        share = np.exp(logits, out=logits)  # weights are limited, so this can't overflow
        total = share @ np.ones(share.shape[1], "f4")
        share *= (1 / total)[:, None]
        return picked - np.log(total), share

    def score(self, sequences: list[np.ndarray]) -> np.ndarray:
        """The natural logarithm of every unit's probability, sequence after sequence."""
        out = np.zeros(sum(map(len, sequences)))
        for where, group, rows, member in self.batches(sequences):
            out[where] = self.errors(0, rows[0], self.offsets[0], group)[0]
            out[where] += self.errors(1, rows[1], self.offsets[1][group], member)[0]
        return out


class Trainer:
    """Follows the gradient over some sequences with a copy of the model, and counts how often each row is used."""

    def __init__(self, model: Model):
        self.given, self.model = model, copy(model)
        self.model.tables = [table.copy() for table in model.tables]
        self.squares = [np.ones(len(table), "f4") for table in model.tables]
        self.used = [np.zeros(len(table), np.int64) for table in model.tables]

    def learn(self, sequences: list[np.ndarray]) -> None:
        for _, group, rows, member in self.model.batches(sequences):
            for layer, (offset, target) in enumerate(((self.model.offsets[0], group), (self.model.offsets[1][group], member))):
                share = self.model.errors(layer, rows[layer], offset, target)[1]
                share[np.arange(len(target)), target] -= 1
                for row in rows[layer]:
                    order = np.argsort(row, kind="stable")
                    ordered = row[order]
                    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                    slope, row = np.add.reduceat(np.take(share, order, axis=0, mode="clip"), first), ordered[first]
                    self.used[layer][row] += np.diff(np.append(first, len(ordered)))
                    squares = self.squares[layer][row] + np.einsum("ij,ij->i", slope, slope)
                    self.squares[layer][row] = squares
                    slope *= (STEP / np.sqrt(squares))[:, None]
                    self.model.tables[layer][row] = np.clip(self.model.tables[layer][row] - slope, -LIMIT, LIMIT)

    def changes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """What each table's weights changed by, and the uses of its rows."""
        return [(new - old, used) for new, old, used in zip(self.model.tables, self.given.tables, self.used)]


def hashed(features: np.ndarray, rows: int) -> np.ndarray:
    """Rows of a table whose size is a power of two."""
    mixed = features.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - rows.bit_length())).astype(np.uint16 if rows <= 1 << 16 else np.int64)
