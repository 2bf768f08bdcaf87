"""Prediction by partial matching over bytes, in NumPy.

A text is a row of symbols: its bytes with A-Z lower-cased, then an end. A gram is a symbol with the
`order` symbols before it, packed into one integer with the latest in the lowest bits, so that
dropping the oldest symbols is a bit mask and the grams of a context lie side by side when sorted.
Counts of grams are the context trie, level by level.
"""

from __future__ import annotations

import numpy as np

BITS, END, ALPHABET = 9, 257, 257
ORDER = 5
_SYMBOLS = np.array([ord(chr(i).lower()) + 1 if i < 128 else i + 1 for i in range(256)], np.int64)


def grams(texts: list[bytes], order: int = ORDER) -> np.ndarray:
    """The grams of all symbols of all texts, in order; before its start a text has empty symbols."""
    rows = []
    for text in texts:
        rows += [np.zeros(order, np.int64), _SYMBOLS[np.frombuffer(text, np.uint8)], [END]]
    symbols = np.concatenate(rows).astype(np.int64, copy=False)
    out = symbols.copy()
    for back in range(1, order + 1):
        out[back:] |= symbols[:-back] << (BITS * back)
    return out[symbols > 0]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts, which may have several columns."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts[order], starts)


def counted(keys: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, none negative, in order; and in two columns how often each is marked and how often it occurs."""
    both = np.sort(keys.astype(np.uint64) << 1 | marked.astype(np.uint64))  # sorting values is far cheaper than sorting places
    distinct = both >> 1
    starts = np.flatnonzero(np.r_[True, distinct[1:] != distinct[:-1]])
    return distinct[starts].astype(np.int64), np.stack(
        [np.add.reduceat((both & 1).astype(np.int64), starts), np.diff(np.r_[starts, len(keys)])], axis=1)


def found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted `table` holds each key, and whether it does."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Lookup:
    """Finds keys in a sorted table as `found` does, most of them at a slot that follows from the key alone."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.shift = np.uint64(63 - len(table).bit_length() - 1)
        self.slots = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.slots[self.slot(table)] = np.arange(len(table))

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def found(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.table):
            return found(self.table, keys)
        at = self.slots[self.slot(keys)]
        known = self.table[at] == keys
        rest = np.flatnonzero(~known)  # absent, or their slot went to another key
        at[rest], known[rest] = found(self.table, keys[rest])
        return at, known


class Level:
    """The trie at one context length: counts of symbols in contexts, and sums over each context."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shorter: Level | None):
        self.keys, self.counts = summed(keys, counts)
        self.contexts, self.total = summed(self.keys >> BITS, self.counts)
        self.distinct = summed(self.keys >> BITS, np.ones(len(self.keys), np.int64))[1]
        #: What the symbols of a context count in the next shorter one, where an escape excludes them.
        self.excluded = np.zeros(len(self.contexts), np.int64)
        if shorter and len(self.keys):
            at = found(shorter.keys, self.keys & shorter.mask)[0]
            self.excluded = summed(self.keys >> BITS, shorter.counts[at])[1]

    mask = 0


def levels(keys: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], order: int = ORDER) -> list[Level]:
    """The trie from the longest contexts to none. `keys` may be the part of the trie below some two-symbol contexts;
    `pairs` counts all pairs of neighbouring symbols, for the contexts of one symbol and none."""
    out: list[Level] = []
    for length in range(order + 1):
        mask = (1 << BITS * (length + 1)) - 1
        source = pairs if length < 2 else (keys, counts)
        out.append(Level(source[0] & mask, source[1], out[-1] if out else None))
        out[-1].mask = mask
    return out[::-1]


def log10_probabilities(trie: list[Level], wanted: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's last symbol after those before it.

    The longest context that was seen speaks first. Each distinct symbol there gives half a count to the escape.
    A symbol new to the context costs that escape and goes to the next shorter one, without the symbols excluded
    so far.
    """
    value = np.zeros(len(wanted))
    open_, less, fewer = np.arange(len(wanted)), np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
    for level in trie:
        keys = wanted[open_] & level.mask
        context, seen = found(level.contexts, keys >> BITS)
        if not seen.any():
            continue
        at, known = found(level.keys, keys)
        distinct = level.distinct[context] - fewer
        weight = np.where(seen, level.total[context] - less, 0)
        share = np.where(known, level.counts[at] - 0.5, distinct / 2)
        value[open_] += np.where(weight > 0, np.log10(np.maximum(share, 0.5) / np.maximum(weight, 1)), 0.0)
        less, fewer = np.where(seen, level.excluded[context], 0), np.where(seen, level.distinct[context], 0)
        open_, less, fewer = open_[~known], less[~known], fewer[~known]
    value[open_] -= np.log10(np.maximum(ALPHABET - fewer, 1))
    return value
