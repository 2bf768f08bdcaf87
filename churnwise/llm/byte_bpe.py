"""Byte-level byte-pair encoding and decoding, many words at a time.

A text is split by the tokenizer's pattern, and each word is encoded by itself: it starts as single bytes, and the
pair of neighbours whose bytes together have the lowest rank merges, the leftmost of equals, until no pair has a rank.

Words of similar length lie in the rows of one matrix, padded at the right. In each round every row merges its best
pair and closes the gap, so all rows stay equally wide; rows without a pair left leave the matrix. The ranks of
pairs come from a hash table in two arrays. Words repeat, so a task remembers a bounded number of them.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import evaluated_once, read, sha256, tokenizer_dir

#: Contractions, then letters, digits and other signs, each run with one space before it, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and digits that Unicode gained after version 16. The tokenizer's library takes them for other signs.
LATER_LETTERS = (
    (0x0558, 0x0558), (0x058B, 0x058C), (0x088F, 0x088F), (0x0C5C, 0x0C5C), (0x0CDC, 0x0CDC), (0x208F, 0x208F),
    (0x209D, 0x209F), (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7F1), (0xAB6C, 0xAB6D),
    (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EEE), (0x11B0A, 0x11B0A), (0x11DB0, 0x11DF1),
    (0x1246F, 0x1247F), (0x12550, 0x12686), (0x16EA0, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF),
    (0x18CD6, 0x18CDA), (0x18D09, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DFFF), (0x1E6C0, 0x1E6FF), (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E),
    (0x2CEA2, 0x2CEAD), (0x323B0, 0x3FFFD),
)
#: Characters of words that a task remembers, characters of text and cells of a matrix that it works on at a time.
REMEMBERED, SLICE, CELLS = 32 << 20, 1 << 20, 1 << 20
#: Bytes from which a word merges by a heap: a matrix would take time by the square of its width.
LONG = 2048
NO_RANK = np.iinfo(np.int32).max

_later = "".join(f"{chr(a)}-{chr(b)}" for a, b in LATER_LETTERS)
_words = regex.compile(PATTERN)
_words_with_later = regex.compile(
    "(?V1)" + PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{_later}])")
    .replace(r" ?\p{L}+", rf" ?[\p{{L}}--[{_later}]]+").replace(r" ?\p{N}+", rf" ?[\p{{N}}--[{_later}]]+"))


def split_words(texts: list[str]) -> list[list[str]]:
    """The parts of each text that are encoded separately; together they are the text."""
    signs = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    first, last = np.array(LATER_LETTERS).T
    signs = signs[signs >= first[0]]
    later = (np.searchsorted(first, signs, "right") > np.searchsorted(last, signs, "left")).any()
    return list(map((_words_with_later if later else _words).findall, texts))


def joined(bounds: np.ndarray, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rows of a ragged table, row r being `data[bounds[r]:bounds[r + 1]]`, one after the other."""
    sizes = bounds[rows + 1] - bounds[rows]
    ends = np.cumsum(sizes)
    return data[np.repeat(bounds[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _ragged(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.r_[0, np.cumsum([len(r) for r in rows], dtype=np.int64)], np.frombuffer(b"".join(rows), np.uint8)


class PairRanks:
    """A hash table from two neighbouring ids to the id of their bytes together, open addressing in two arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        pairs = {a * self.size + b: rank for token, rank in ranks.items() for i in range(1, len(token))
                 if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None}
        self.shift = np.uint64(64 - (4 * len(pairs) + 2).bit_length())
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.values = np.full(len(self.keys), NO_RANK, np.int32)
        for key, slot in zip(pairs, self.slots(np.fromiter(pairs, np.int64, len(pairs))).tolist()):
            while self.keys[slot] >= 0:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.values[slot] = key, pairs[key]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, `NO_RANK` for a pair without one and where an id is padding."""
        shape, left, right = left.shape, left.ravel(), right.ravel()
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.size + right)
        slots = self.slots(keys)
        out = np.full(len(keys), NO_RANK, np.int32)
        open_ = np.flatnonzero(keys >= 0)
        while len(open_):
            at = slots[open_]
            found = self.keys[at]
            same = found == keys[open_]
            out[open_[same]] = self.values[at[same]]
            open_ = open_[~same & (found >= 0)]
            slots[open_] = (slots[open_] + 1) % len(self.keys)
        return out.reshape(shape)


class ByteCodec:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pairs = ranks, PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * self.pairs.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = _ragged(tokens)
        self.token_digits = _ragged([b"%d," % i for i in range(self.pairs.size)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.known_chars = 0
        self.bounds, self.data = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def merged_rows(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of words whose lengths lie close together."""
        width = max(map(len, words))
        lengths = np.array([len(w) for w in words])
        cells = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        tokens = np.where(np.arange(width) < lengths[:, None], self.byte_ids[cells], -1)
        done = np.full(tokens.shape, -1, np.int32)
        rows = np.arange(len(words))
        ranks = self.pairs.of(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            if not ranks.shape[1]:
                done[rows, : tokens.shape[1]] = tokens
                break
            at = ranks.argmin(axis=1)  # the first of equal ranks, so the leftmost pair
            best = ranks[np.arange(len(rows)), at]
            if (over := best == NO_RANK).any():
                done[rows[over], : tokens.shape[1]] = tokens[over]
                rows, tokens, ranks, at, best = (x[~over] for x in (rows, tokens, ranks, at, best))
            each, column = np.arange(len(rows)), np.arange(tokens.shape[1] - 1)
            tokens[each, at] = best
            tokens = np.take_along_axis(tokens, column + (column > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] >= at[:, None]), 1)
            if ranks.shape[1]:
                for first in (at - 1, at):
                    has = np.flatnonzero((first >= 0) & (first < ranks.shape[1]))
                    ranks[has, first[has]] = self.pairs.of(tokens[has, first[has]], tokens[has, first[has] + 1])
        return [row[row >= 0] for row in done]

    def merged_long(self, word: bytes) -> np.ndarray:
        """The ids of one long word: the same merges in the same order, found by a heap over a linked list."""
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = [(rank, i, 2) for i in range(len(word) - 1) if (rank := self.ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i] if parts[i] else len(word)
            if j >= len(word) or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has merged with another since
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = after[j]
            if after[j] < len(word):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(word):
                    both = parts[k] + parts[after[k]]
                    if (rank := self.ranks.get(both)) is not None:
                        heapq.heappush(heap, (rank, k, len(both)))
        return np.array([self.ranks[p] for p in parts if p], np.int32)

    def word_ids(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word. One that is a token itself isn't split at all."""
        out: list[np.ndarray | None] = [
            np.array([rank], np.int32) if (rank := self.ranks.get(w)) is not None else None for w in words]
        buckets: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if out[i] is None:
                buckets.setdefault((len(word) - 1).bit_length(), []).append(i)
        for power, members in buckets.items():
            step = max(1, CELLS >> power)
            for part in (members[i : i + step] for i in range(0, len(members), step)):
                short = [i for i in part if len(words[i]) < LONG]
                for i, ids in zip(short, self.merged_rows([words[i] for i in short]) if short else ()):
                    out[i] = ids
                for i in part:
                    if out[i] is None:
                        out[i] = self.merged_long(words[i])
        return out

    def ids(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the place where each text begins and ends."""
        if self.known_chars > REMEMBERED:
            self.forget()
        words, n_known = split_words([t or "" for t in texts]), len(self.known)
        ends = np.r_[0, np.cumsum([len(w) for w in words], dtype=np.int64)]
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, ends[-1])
        if new := list(islice(reversed(self.known), len(self.known) - n_known))[::-1]:
            self.known_chars += sum(map(len, new)) + 64 * len(new)
            ids = self.word_ids([w.encode() for w in new])
            self.bounds = np.r_[self.bounds, self.bounds[-1] + np.cumsum([len(i) for i in ids])]
            self.data = np.concatenate([self.data, *ids])
        word_ends = np.r_[0, np.cumsum(self.bounds[codes + 1] - self.bounds[codes])]
        return joined(self.bounds, self.data, codes), word_ends[ends]

    def decoded(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return joined(*self.token_bytes, ids).tobytes()


@cache
def codec(rank_file: str) -> ByteCodec:
    """One codec for a worker, read from a file with a token in base64 and its rank on each line."""
    with open(rank_file, "rb") as lines:
        return ByteCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def slices(texts: pd.Series) -> Iterator[list[str | None]]:
    """A batch of texts in runs of about `SLICE` characters, whole texts each."""
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text or "")
        if chars >= SLICE:
            yield part
            part, chars = [], 0
    if part:
        yield part


def encode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """`docs` with a column `ids`, the tokens of the whole text; null and empty texts have none.

    An existing column `ids` is replaced. Special tokens are never made, their strings are ordinary text.
    """

    @evaluated_once
    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(rank_file)
        for texts in batches:
            rows: list[np.ndarray] = []
            for part in slices(texts):
                flat, bounds = own.ids(part)
                rows += [flat[a:b] for a, b in zip(bounds, bounds[1:])]
            yield pd.Series(rows, dtype=object)
        own.forget()

    return docs.withColumn("ids", ids(text))


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """`encoded` with a binary column `decoded`: the bytes of `ids`, which may end inside a character; null ids give none."""

    @evaluated_once
    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        own = codec(rank_file)
        return pd.Series([own.decoded(np.asarray(r, np.int64)) if r is not None else b"" for r in rows], dtype=object)

    return encoded.withColumn("decoded", decoded(ids))


def token_digests(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """`docs` with a struct `tokens`: `n_tokens`, and digests of the ids in decimal, joined by commas, and of the
    bytes decoded from them, without sending the ids themselves back from the workers."""

    @evaluated_once
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(rank_file)
        for texts in batches:
            rows = []
            for part in slices(texts):
                flat, bounds = own.ids(part)
                for ids in (flat[a:b] for a, b in zip(bounds, bounds[1:])):
                    digits = joined(*own.token_digits, ids)[:-1]
                    rows.append((len(ids), sha256(digits.tobytes()), sha256(own.decoded(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        own.forget()

    return docs.withColumn("tokens", digests(text))


def document_byte_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: number of byte-level tokens, and digests of the ids and of the bytes decoded from them."""
    rank_file = os.path.join(tokenizer_dir(tokenizers), "byte_bpe_multi_50k.tiktoken")
    return token_digests(read(spark, base, "documents", "doc_id", "text"), rank_file).select("doc_id", "tokens.*")
