"""Byte-level BPE: texts to token ids and back, by a public rank file.

A text is cut into pieces by the split pattern, and each piece is merged on its own:
the adjacent pair with the lowest rank, leftmost on ties, becomes one token until no
pair has a rank. The ranks of a piece's live pairs stand in a segment tree over its
byte positions whose root is always the next merge, so a merge costs a few
logarithmic updates, and a piece of a million letters is no worse per byte than a
word. Pieces recur, so each Python worker remembers those it has encoded, up to a bound.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker forgets its pieces when they take more bytes than this, about.
REMEMBERED_BYTES = 48 << 20
# Bytes that a remembered piece takes beside its letters and ids: two objects and their place in the table.
PIECE_OVERHEAD = 180
# Texts whose ids are held at once at most: they leave the worker before the next texts are cut.
TEXTS_AT_ONCE = 256
# Bytes of pieces merged at once at most, about; each takes some hundred bytes of arrays meanwhile.
MERGED_AT_ONCE = 1 << 17
NO_PAIR = 1 << 62
NO_RANK = 1 << 40
# Longer pieces are merged one by one.
SHORT_BYTES = 64


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece. Every single byte must have a rank."""
    n = len(piece)
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    # The token at a start reaches to end[start]; before[start] is the start of the one before.
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # A leaf holds rank * n + start of the pair whose first token starts there, so the
    # smallest leaf is the lowest rank and, among equal ranks, the leftmost pair.
    width = 1 << (n - 1).bit_length()
    tree = [NO_PAIR] * (2 * width)
    for start in range(n - 1):
        rank = ranks.get(piece[start:start + 2])
        if rank is not None:
            tree[width + start] = rank * n + start
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(start: int, alive: bool = True) -> None:
        value = NO_PAIR
        if alive and end[start] < n:
            rank = ranks.get(piece[start:end[end[start]]])
            if rank is not None:
                value = rank * n + start
        node = width + start
        while node and tree[node] != value:
            tree[node] = value
            value = min(value, tree[node ^ 1])
            node >>= 1

    while tree[1] != NO_PAIR:
        start = tree[1] % n
        gone = end[start]
        end[start] = end[gone]
        if end[start] < n:
            before[end[start]] = start
        update(gone, alive=False)
        update(start)
        if before[start] >= 0:
            update(before[start])
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class PieceMerger:
    """Merges many short pieces at once, one segment tree a piece, in the same order as
    :func:`merge_piece` and with the same outcome, and remembers them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        # All ways to put a token together from two, left id * n_ids + right id, sorted, and the token's rank.
        self.n_ids = max(ranks.values()) + 2
        ways = ((ranks[t[:i]] * self.n_ids + ranks[t[i:]], rank) for t, rank in ranks.items()
                for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        pairs = np.fromiter(chain([(-1, 0)], ways), np.dtype((np.int64, 2)))
        self.pairs, self.pair_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.letters = np.array([ranks[bytes([b])] for b in range(256)])
        self.letter_pairs = self._rank(self.letters[:, None], self.letters).ravel()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.n_ids + right
        at = np.searchsorted(self.pairs, key)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NO_RANK)

    def merge(self, pieces: Sequence[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of 2 to ``width`` bytes; ``width`` is a power of two."""
        n, none = len(pieces), self.n_ids - 1
        size = np.fromiter(map(len, pieces), np.int64, n)[:, None]
        letters = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(n, width)
        # Places 1 to width hold the tokens, by their first byte; 0 and width + 1 stand for
        # the ends. All arrays are flat; a piece's part of them starts at row or root.
        place, columns = np.arange(width + 2), width + 2
        token = np.full((n, columns), none)
        token[:, 1:-1] = np.where(place[:width] < size, self.letters[letters], none)
        after, before = np.tile(place + 1, n), np.tile(place - 1, n)
        tree = np.full((n, 2 * width), NO_PAIR)
        rank = self.letter_pairs[letters[:, :-1].astype(np.int64) * 256 + letters[:, 1:]]
        tree[:, width:-1] = np.where(place[1:width] < size, rank * width + place[:width - 1], NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        token, tree = token.ravel(), tree.ravel()
        row, root = np.arange(n) * columns, np.arange(n) * 2 * width

        while True:
            least = tree[root + 1]
            live = np.flatnonzero(least < NO_RANK * width)
            if not len(live):
                break
            row, root = row[live], root[live]
            rank, start = np.divmod(least[live], width)
            start += 1
            gone = after[row + start]
            following, previous = after[row + gone], before[row + start]
            token[row + start], token[row + gone] = rank, none
            after[row + start], before[row + following] = following, start
            right = self._rank(rank, token[row + following]) * width + start - 1
            left = self._rank(token[row + previous], rank) * width + previous - 1
            # Nothing is before the first token; its own leaf is written again instead.
            left, previous = np.where(previous > 0, left, right), np.where(previous > 0, previous, start)
            for at, leaf in ((gone, NO_PAIR), (start, right), (previous, left)):
                node = at + (width - 1)
                tree[root + node] = leaf
                for _ in range(width.bit_length() - 1):
                    low = np.minimum(tree[root + node], tree[root + (node ^ 1)])
                    node >>= 1
                    tree[root + node] = low
        stay = token != none
        packed = token[stay].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(stay.reshape(n, columns).sum(axis=1))).tolist()
        return [packed[i:j] for i, j in zip([0, *ends[:-1]], ends)]

    def learn(self, pieces: set[str]) -> None:
        """Have the packed 32-bit ids of all ``pieces`` in ``known``."""
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = [p for p in pieces if p not in self.known]
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in new:
            letters = piece.encode()
            if letters in self.ranks or len(letters) > SHORT_BYTES:
                self.known[piece] = np.array(merge_piece(letters, self.ranks), np.int32).tobytes()
            else:
                by_width.setdefault(1 << (len(letters) - 1).bit_length(), []).append((piece, letters))
        for width, group in by_width.items():
            rows = MERGED_AT_ONCE // width
            for i in range(0, len(group), rows):
                found, letters = zip(*group[i:i + rows])
                self.known.update(zip(found, self.merge(letters, width)))
        # A letter takes up to four bytes in memory.
        self.known_bytes += sum(PIECE_OVERHEAD + (len(p) if p.isascii() else 4 * len(p)) + len(self.known[p]) for p in new)

    def encode(self, texts: pa.Array, split: regex.Pattern) -> Iterator[pa.ListArray]:
        """The ids of each text, of whose pieces ``split`` finds one after the other, for some texts at a time."""
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            found = [split.findall(text.as_py() or "") for text in texts[first:first + TEXTS_AT_ONCE]]
            self.learn(set().union(*found))
            packed = [b"".join(map(self.known.__getitem__, text)) for text in found]
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            del found, packed
            yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def join_tokens(lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """The joined bytes of each list's tokens, where ``tokens`` has a token at its id."""
    found = tokens.take(lists.flatten())
    if found.null_count:
        raise ValueError("a token id is not in the vocabulary")
    # The tokens' bytes already lie one after another, so only the texts' ends are set anew.
    ends = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()])
    _, offsets, letters = found.buffers()
    places = np.frombuffer(offsets, np.int32)[found.offset + ends] if len(found) else np.zeros(len(ends), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(places), letters or pa.py_buffer(b"")])


# A Python worker serves many tasks, which share its tables and the pieces it remembers.
@lru_cache(maxsize=1)
def _piece_merger(rank_file: bytes) -> PieceMerger:
    return PieceMerger(read_ranks(rank_file))


@lru_cache(maxsize=1)
def _token_table(rank_file: bytes) -> pa.BinaryArray:
    token = {rank: token for token, rank in read_ranks(rank_file).items()}
    return pa.array([token.get(i) for i in range(max(token) + 1)], pa.binary())


class ByteBpe:
    """Column functions for one vocabulary.

    ``path`` is a .tiktoken rank file that the driver can read, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. Its content (under a megabyte
    for 50,000 tokens) is broadcast.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        with open(path, "rb") as f:
            self._ranks = spark.sparkContext.broadcast(f.read())
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Token ids, ``array<int>``; special tokens in a text are ordinary text. Null
        and empty texts give an empty array."""
        ranks_file, pattern = self._ranks, self._pattern

        def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            split, merger = regex.compile(pattern), _piece_merger(ranks_file.value)
            for texts in arrays:
                yield from merger.encode(texts, split)

        return F.arrow_udf(run, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that token ids stand for, ``binary``. Null gives no bytes; an id that
        the vocabulary lacks raises an error."""
        ranks_file = self._ranks

        def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _token_table(ranks_file.value)
            for lists in arrays:
                yield join_tokens(lists, tokens)

        return F.arrow_udf(run, "binary")(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """``struct<ids: array<int>, bytes: binary>``: the ids, and what they decode to, in one
        Python worker a task."""
        ranks_file, pattern = self._ranks, self._pattern

        def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            split, merger, tokens = regex.compile(pattern), _piece_merger(ranks_file.value), _token_table(ranks_file.value)
            for texts in arrays:
                for ids in merger.encode(texts, split):
                    yield pa.StructArray.from_arrays([ids, join_tokens(ids, tokens)], names=["ids", "bytes"])

        return F.arrow_udf(run, "struct<ids: array<int>, bytes: binary>")(text)
