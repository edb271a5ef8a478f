"""A compressed full-text index over word sequences, searched for many queries at once."""

from __future__ import annotations

import numpy as np


class BitRank:
    """A bit vector that counts its ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]).astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletTree:
    """How often a symbol occurs before a place, by one bit vector for each bit of the
    symbols, where every level is ordered by the bits above it."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(np.uint8)
            self.levels.append((shift, BitRank(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        everything = np.arange(n_symbols)
        self.first = self._descend(everything, np.zeros(n_symbols, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(place)
            place = np.where(symbol >> shift & 1, zeros + ones, place - ones)
        return place

    def count_before(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._descend(symbol, place) - self.first[symbol]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffix array, by doubling the length that is sorted by."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        key = rank * (n + 2)
        key[:max(0, n - step)] += rank[step:]
        order = np.argsort(key)
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[1], 1 + np.cumsum(np.diff(key[order]) > 0)])
        if new[order[-1]] == n:
            return order
        rank, step = new, 2 * step


class FmIndex:
    """Sequences of word codes, each owned by an id.

    :meth:`earlier_matches` finds which parts of other sequences also occur in a sequence
    with a smaller owner.
    """

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray):
        sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        self.words, codes = np.unique(np.concatenate(sequences), return_inverse=True)
        # Each sequence ends with a mark of its own, smaller than all words.
        ends = np.cumsum(sizes + 1) - 1
        text = np.empty(len(codes) + len(sizes), np.int64)
        marks = np.zeros(len(text), bool)
        marks[ends] = True
        text[marks], text[~marks] = np.arange(len(sizes)), codes + len(sizes)
        order = suffix_order(text)
        # From here on all marks are the symbol 0 and words count from 1.
        text = np.maximum(text - len(sizes) + 1, 0)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.words) + 1))])
        self.tree = WaveletTree(text[order - 1], len(self.words) + 1)
        # The smallest owner among any 2^k suffixes that follow each other.
        self.owner_mins = [np.repeat(owners, sizes + 1)[order]]
        width = 1
        while 2 * width <= len(order):
            last = self.owner_mins[-1]
            self.owner_mins.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _smallest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), self.owner_mins[0].dtype)
        for k in np.unique(level):
            at, mins = level == k, self.owner_mins[k]
            found[at] = np.minimum(mins[low[at]], mins[high[at] - (1 << int(k))])
        return found

    def earlier_matches(self, queries: list[np.ndarray], owners: np.ndarray,
                        least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, starts and ends of the parts of at least ``least`` words that occur in
        a sequence whose owner is smaller than the query's.

        Each search goes backwards from an end as far as such a sequence reaches. Where
        it stops, every longer part fails too, so the next end can be as far back as
        ``least`` words beyond that place. Long queries are searched in pieces of twice
        ``least`` words, side by side, which overlap so that each run of ``least`` words is
        whole in one of them; a longer part is then returned as several that overlap or touch.
        """
        sizes = np.fromiter(map(len, queries), np.int64, len(queries))
        offsets = np.cumsum(sizes) - sizes
        flat = np.concatenate(queries)
        codes = np.searchsorted(self.words, flat)
        codes[codes == len(self.words)] = 0
        codes = np.where(self.words[codes] == flat, codes + 1, 0)
        n_pieces = np.where(sizes >= least, (sizes - least) // (least + 1) + 1, 0)
        query = np.repeat(np.arange(len(queries)), n_pieces)
        floor = (np.arange(len(query)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * (least + 1)
        end = np.minimum(floor + 2 * least, sizes[query])
        place = end - 1
        low, high = np.zeros(len(query), np.int64), np.full(len(query), self.starts[-1])
        found = []
        while len(query):
            symbol = np.where(place >= floor, codes[offsets[query] + np.maximum(place, 0)], 0)
            both = self.tree.count_before(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            low, high = self.starts[symbol] + both[:len(query)], self.starts[symbol] + both[len(query):]
            longer = (symbol > 0) & (high > low)
            at = np.flatnonzero(longer)
            longer[at] = self._smallest_owner(low[at], high[at]) < owners[query[at]]
            stop = ~longer
            hit = stop & (end - place - 1 >= least)
            found.append((query[hit], place[hit] + 1, end[hit]))
            end = np.where(stop, np.minimum(end - 1, place + least), end)
            low, high = np.where(stop, 0, low), np.where(stop, self.starts[-1], high)
            # A search that reached the first word has seen everything before its end.
            live = ~stop | ((place >= floor) & (end - floor >= least))
            place = np.where(stop, end - 1, place - 1)
            query, floor, end, place, low, high = (x[live] for x in (query, floor, end, place, low, high))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
