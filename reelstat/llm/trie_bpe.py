"""Byte-pair encoding and decoding by a tokenizer file, with one walk of a trie for many words.

Where a word's encoding ends with a token, the part before it is encoded as if it stood
alone. So one token for each prefix, the last one of its encoding, gives the encoding of
the whole word. The distinct words of a batch go into a trie, and a depth-first walk hands
the last tokens down its edges: what words share at their start is encoded once. A byte
costs a few look-ups, also in a word of millions of letters.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level tokenizer files split texts into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker forgets its words when their letters and ids take more bytes than this.
REMEMBERED_BYTES = 64 << 20
REMEMBERED_PAIRS = 1 << 18
# Bytes that a remembered word takes beside its letters and ids, about.
WORD_OVERHEAD = 150
# Texts whose words are encoded together.
TEXTS_AT_ONCE = 1024
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer file: itself if it is visible,
    else one of those from code point 256 on, in turn."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Trie:
    """A trie whose edges hold runs of bytes. Its nodes are ``[label, children, word]``."""

    def __init__(self, words: list[str]):
        self.root = [b"", {}, None]
        for word in words:
            self._insert(word, word.encode())

    def _insert(self, word: str, letters: bytes) -> None:
        node, at = self.root, 0
        while at < len(letters):
            child = node[1].get(letters[at])
            if child is None:
                child = node[1][letters[at]] = [letters[at:], {}, None]
            elif not letters.startswith(child[0], at):
                label = child[0]
                same = next((i for i, (a, b) in enumerate(zip(label, letters[at:at + len(label)])) if a != b),
                            len(letters) - at)
                child[0] = label[same:]
                child = node[1][letters[at]] = [label[:same], {label[same]: child}, None]
            at += len(child[0])
            node = child
        node[2] = word


class TrieBpe:
    """Encodes and decodes by the content of a ``tokenizers`` JSON file of byte-level BPE."""

    def __init__(self, tokenizer_file: bytes):
        content = json.loads(tokenizer_file)
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        if (content["model"]["type"] != "BPE" or content["normalizer"]
                or any(token[rule] for token in content["added_tokens"] for rule in ("single_word", "lstrip", "rstrip"))):
            raise ValueError("only byte-level BPE without a normalizer and without rules around added tokens is supported")
        byte_of = byte_letters()
        vocabulary = {token: i for token, i in content["model"]["vocab"].items() if token not in added}
        self.tokens = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items()}
        self.added = {text: np.uint32(i).tobytes() for text, i in added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.split_words = regex.compile(SPLIT_PATTERN)

        self.merge_rank, self.halves = {}, {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.merge_rank[pair] = rank
            self.halves[vocabulary[left + right]] = (*pair, rank)
        self.length = {i: len(token) for i, token in self.tokens.items()}
        # The longest token that ends each start of a token, and the next shorter one that ends each token.
        ids = {token: i for i, token in self.tokens.items()}
        self.longest, self.shorter = {}, {}
        for token, i in ids.items():
            self.shorter[i] = next((ids[token[j:]] for j in range(1, len(token)) if token[j:] in ids), None)
            for end in range(1, len(token) + 1):
                start = token[:end]
                if start not in self.longest:
                    self.longest[start] = next(ids[start[j:]] for j in range(end) if start[j:] in ids)
        self.tokens |= {i: text.encode() for text, i in added.items()}
        self.stay_apart = lru_cache(REMEMBERED_PAIRS)(self._stay_apart)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The tokens that stand at one end of ``token`` while it is merged, the last first,
        each with the rank of the merge that ends it."""
        until = NEVER
        while True:
            yield token, until
            if token not in self.halves:
                return
            until = self.halves[token][2]
            token = self.halves[token][side]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the end of ``left`` with the start of ``right`` before both are
        whole. Of equal merges the leftmost comes first."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.merge_rank.get((a, b), NEVER)
                if rank < a_until and rank <= b_until:
                    return False
        return True

    def _learn(self, words: list[str]) -> None:
        """Put the packed ids of ``words`` in ``known``."""
        longest, shorter, length, stay_apart = self.longest, self.shorter, self.length, self.stay_apart
        letters = b""
        # For each prefix on the way to the current node: the last token of its encoding, and
        # where the longest start of a token that ends it begins.
        last, begins = [-1], [0]
        stack = [(Trie(words).root, 0)]
        while stack:
            (label, children, word), depth = stack.pop()
            del last[depth + 1:], begins[depth + 1:]
            letters = letters[:depth] + label
            begin = begins[-1]
            for end in range(depth + 1, len(letters) + 1):
                token = longest.get(letters[begin:end])
                while token is None:
                    begin += 1
                    token = longest.get(letters[begin:end])
                before = end - length[token]
                while before and not stay_apart(last[before], token):
                    token = shorter[token]
                    before = end - length[token]
                last.append(token)
                begins.append(begin)
            if word is not None:
                ids, end = [], len(letters)
                while end:
                    ids.append(last[end])
                    end -= self.length[last[end]]
                self.known[word] = np.array(ids[::-1], "<u4").tobytes()
                self.known_bytes += len(letters) + 4 * len(ids) + WORD_OVERHEAD
            stack.extend((child, len(letters)) for child in children.values())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers. An added token's text becomes its id."""
        parts = [self.split_added.split(text) if self.split_added else [text] for text in texts]
        # Every second part is an added token.
        words = [[self.split_words.findall(part) if i % 2 == 0 else part for i, part in enumerate(text)] for text in parts]
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = set().union(*(found for text in words for found in text[::2])).difference(self.known)
        self._learn(list(new))
        return [b"".join(b"".join(map(self.known.__getitem__, part)) if i % 2 == 0 else self.added[part]
                         for i, part in enumerate(text)) for text in words]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


# A Python worker serves many tasks, which share its tables and the words it remembers.
@lru_cache(maxsize=1)
def _trie_bpe(tokenizer_file: bytes) -> TrieBpe:
    return TrieBpe(tokenizer_file)


class Tokenizer:
    """Column functions for one tokenizer file.

    ``path`` is a file that the driver can read, by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names. Its content (a few megabytes) is broadcast. Ids are
    packed in a binary column, as 32-bit little-endian integers one after another.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE), "rb") as f:
            self._file = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column | str) -> Column:
        """The packed ids of each text. Null counts as empty and has none. The text of an
        added token, such as an end mark, becomes that token."""
        tokenizer_file = self._file

        def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _trie_bpe(tokenizer_file.value)
            for texts in arrays:
                yield pa.array([ids for part in _parts(texts) for ids in bpe.encode(part)], pa.binary())

        return F.arrow_udf(run, "binary")(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of packed ids, empty for null. An id that the file lacks raises an error."""
        tokenizer_file = self._file

        def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _trie_bpe(tokenizer_file.value)
            for packed in arrays:
                yield pa.array([bpe.decode(i.as_py() or b"") for i in packed], pa.string())

        return F.arrow_udf(run, "string")(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """``struct<ids: binary, text: string>``: the packed ids and the text that they decode
        to, in one pass."""
        tokenizer_file = self._file

        def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _trie_bpe(tokenizer_file.value)
            for texts in arrays:
                ids = [i for part in _parts(texts) for i in bpe.encode(part)]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                                                 names=["ids", "text"])

        return F.arrow_udf(run, "struct<ids: binary, text: string>")(text)


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        yield [text.as_py() or "" for text in texts[first:first + TEXTS_AT_ONCE]]
