"""Compact, lossless counters of short sequences of word ids, as counting quotient filters.

The first ids of a sequence are packed into one number, with no more bits than the largest id needs,
and that is permuted within its bits, so that keys are spread evenly and nothing is lost: the key and
the further ids give the sequence back.  The key's top bits are its quotient.  They name the run that
holds the entry, and only the remainder is stored in it, next to the count.  Filters of several
shards merge run by run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from roadmart.llm.words import mix

_U = np.uint64
_FACTORS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


@dataclass(frozen=True)
class Packing:
    """How sequences of ``length`` ids below ``2 ** id_bits`` become keys of ``bits`` bits."""

    length: int
    id_bits: int

    @property
    def packed(self) -> int:
        """How many ids the key holds."""
        return min(self.length, 64 // self.id_bits)

    @property
    def bits(self) -> int:
        return max(32, self.packed * self.id_bits)

    def _permute(self, x: np.ndarray, factors: Iterable[int]) -> np.ndarray:
        """Spread the bits; with the factors' inverses in reverse order, the way back."""
        half, mask = _U((self.bits + 1) // 2), _U((1 << self.bits) - 1)
        for factor in factors:
            x = ((x ^ x >> half) * _U(factor)) & mask
        return x ^ x >> half

    def _salt(self, others: np.ndarray) -> np.ndarray:
        """A number for each row of further ids."""
        out = np.zeros(len(others), _U)
        for column in others.T:
            out = mix(out + column.astype(_U) + _U(1))
        return out & _U((1 << self.bits) - 1)

    def keys(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The key and the further ids of each row of ``ids``."""
        head = np.zeros(len(ids), _U)
        for column in ids[:, :self.packed].T:
            head = head << _U(self.id_bits) | column.astype(_U)
        others = ids[:, self.packed:].astype(np.uint32)
        return self._permute(head ^ self._salt(others), _FACTORS), others

    def sequences(self, key: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The rows of ids that ``keys`` was given."""
        inverse = [pow(factor, -1, 1 << 64) for factor in _FACTORS[::-1]]
        head = self._permute(key, inverse) ^ self._salt(others)
        places = range(self.packed - 1, -1, -1)
        ids = [head >> _U(self.id_bits * k) & _U((1 << self.id_bits) - 1) for k in places]
        return np.column_stack([*ids, others]).astype(np.int64)


def _bytes(numbers: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bytes of each number, as columns."""
    return np.frombuffer(numbers.astype("<u8").tobytes(), np.uint8).reshape(-1, 8)[:, :width]


def _numbers(columns: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(columns), 8), np.uint8)
    whole[:, :columns.shape[1]] = columns
    return whole.view("<u8").ravel()


class Filter:
    """Sequences of one length, sorted by key, with their counts."""

    def __init__(self, key: np.ndarray, others: np.ndarray, count: np.ndarray):
        order = np.argsort(key)
        same_key = key[order][1:] == key[order][:-1]
        differ = (others[order][1:] != others[order][:-1]).any(axis=1)
        if (same_key & differ).any():  # rare: put equal sequences of a shared key next to each other
            order = np.lexsort((*others.T, key))
            same_key = key[order][1:] == key[order][:-1]
            differ = (others[order][1:] != others[order][:-1]).any(axis=1)
        first = np.flatnonzero(np.append(True, ~same_key | differ)[:len(key)])
        self.key, self.others = key[order[first]], others[order[first]]
        self.count = np.add.reduceat(count[order], first) if len(first) else count[:0]

    @staticmethod
    def merged(filters: list[Filter]) -> Filter:
        return Filter(*(np.concatenate([getattr(f, name) for f in filters]) for name in ("key", "others", "count")))

    def runs(self, packing: Packing, bits: int) -> Iterator[tuple[int, bytes]]:
        """Each quotient of ``bits`` bits that occurs, and its run: one plane per byte, so that they compress well."""
        below = packing.bits - bits
        planes = np.concatenate([_bytes(self.key & _U((1 << below) - 1), -(-below // 8)),
                                 *(_bytes(column, -(-packing.id_bits // 8)) for column in self.others.T),
                                 _bytes(self.count, 8)], axis=1)
        quotient = (self.key >> _U(below)).astype(np.int64)
        edges = np.append(np.flatnonzero(np.diff(quotient, prepend=-1)), len(quotient))
        for start, end in zip(edges[:-1], edges[1:]):
            yield int(quotient[start]), planes[start:end].T.tobytes()

    @staticmethod
    def of_run(run: bytes, quotient: int, packing: Packing, bits: int) -> Filter:
        """A run as a filter of its own."""
        below = packing.bits - bits
        rest, width, n_others = -(-below // 8), -(-packing.id_bits // 8), packing.length - packing.packed
        rows = np.frombuffer(run, np.uint8).reshape(rest + width * n_others + 8, -1).T
        others = [_numbers(rows[:, k:k + width]) for k in range(rest, rest + width * n_others, width)]
        return Filter(_numbers(rows[:, :rest]) | _U(quotient << below),
                      np.array(others, np.uint32).reshape(n_others, len(rows)).T, _numbers(rows[:, -8:]).astype(np.int64))
