"""A cuckoo filter that takes and gives back many keys at a time."""

from __future__ import annotations

import io

import numpy as np

from hourglass.llm.words import mixed

SLOTS = 4
LOAD = 0.8
_ROUNDS = 200


class _Table:
    """`cells[b]` holds the 16-bit fingerprints of bucket b, the used slots first; 0 is free."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @staticmethod
    def for_keys(n: int) -> _Table:
        buckets = 1 << max(1, int(np.ceil(n / (SLOTS * LOAD)))).bit_length()
        return _Table(np.zeros((buckets, SLOTS), np.uint16))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = (keys & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return prints, first, self.other(first, prints)

    def other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        jump = mixed(prints.astype(np.uint64)) & np.uint64(len(self.cells) - 1)
        return buckets ^ jump.astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(keys)
        return (self.cells[first] == prints[:, None]).any(1) | (self.cells[second] == prints[:, None]).any(1)

    def put(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Fill free slots; returns which items found none."""
        order = np.argsort(buckets, kind="stable")
        ordered = buckets[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        rank = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        slot = (self.cells[ordered] > 0).sum(1) + rank
        fits = slot < SLOTS
        self.cells[ordered[fits], slot[fits]] = prints[order][fits]
        left = np.ones(len(order), bool)
        left[order[fits]] = False
        return left

    def insert(self, keys: np.ndarray) -> bool:
        """False, and nothing inserted, if the table is too full."""
        before = self.cells.copy()
        prints, first, second = self.places(keys)
        left = self.put(prints, first)
        prints, buckets = prints[left], second[left]
        for step in range(_ROUNDS):
            left = self.put(prints, buckets)
            prints, buckets = prints[left], buckets[left]
            if not len(prints):
                return True
            # One item of each full bucket takes the slot of another, which moves to its other bucket.
            full, chosen = np.unique(buckets, return_index=True)
            slot = step % SLOTS
            evicted = self.cells[full, slot].copy()
            self.cells[full, slot] = prints[chosen]
            prints[chosen], buckets[chosen] = evicted, self.other(full, evicted)
        self.cells = before
        return False

    def delete(self, keys: np.ndarray) -> None:
        for mark, *buckets in zip(*self.places(keys)):
            for bucket in buckets:
                cells = self.cells[bucket]
                found = np.flatnonzero(cells == mark)
                if len(found):
                    last = np.count_nonzero(cells) - 1
                    cells[found[0]], cells[last] = cells[last], 0
                    break


class CuckooFilter:
    """Set of 64-bit key hashes without false negatives; about 1 in 8,000 absent keys seem present.

    Keys are inserted once each and only present keys are deleted. All keys are in one table, so a
    deletion can only meet the key's own fingerprint. A full filter is built anew from its keys.
    """

    def __init__(self, table: _Table | None = None):
        self.table = table or _Table.for_keys(0)

    @staticmethod
    def of(keys: np.ndarray) -> CuckooFilter:
        room = len(keys)
        while not (table := _Table.for_keys(room)).insert(keys):
            room *= 2
        return CuckooFilter(table)

    @staticmethod
    def of_stream(keys: np.ndarray, step: int = 1 << 16) -> tuple[CuckooFilter, np.ndarray]:
        """Filter of keys that may repeat, and which of them seemed present when they came.

        All but the first of equal keys are among these, and a few new keys. Every key has one entry.
        """
        met = np.zeros(len(keys), bool)
        filled, stored = CuckooFilter(_Table.for_keys(len(keys))), [keys[:0]]

        def store(new: np.ndarray) -> CuckooFilter:
            stored.append(new)
            return filled if filled.insert(new) else CuckooFilter.of(np.concatenate(stored))

        for at in range(0, len(keys), step):
            part = keys[at : at + step]
            first = np.zeros(len(part), bool)
            first[np.unique(part, return_index=True)[1]] = True
            seen = filled.contains(part)
            met[at : at + step] = seen | ~first
            filled = store(part[first & ~seen])
        filled = store(np.setdiff1d(keys[met], np.concatenate(stored)))
        return filled, met

    def insert(self, keys: np.ndarray) -> bool:
        """False, and nothing inserted, if the filter is too full."""
        return len(keys) <= self.table.cells.size and self.table.insert(keys)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        return self.table.contains(keys)

    def delete(self, keys: np.ndarray) -> None:
        self.table.delete(keys)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, self.table.cells)
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> CuckooFilter:
        with np.load(io.BytesIO(data)) as tables:
            return CuckooFilter(_Table(tables[tables.files[0]]))
