"""Byte-level BPE encoding and decoding by joining independently encoded halves.

Encoding is a monoid: the tokens of a string follow from the tokens of its two halves. Only
tokens near the seam can differ, so a join re-encodes a window around it and widens the window
until its edges are stable. Two neighbouring tokens are stable if their joined bytes encode to
just these two tokens. A sequence in which every neighbouring pair is stable is the encoding of
its bytes: byte-pair merging takes the lowest rank first wherever it stands, so within a pair it
runs in the same order alone as inside the whole string, and a merge across a boundary would
show up in the pair as well.
"""

from __future__ import annotations

import base64
import heapq
import math
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.storage import unused_name

#: How text is cut into pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class _Kept(dict):
    """A dictionary that computes missing values and keeps the first ``size`` of them."""

    def __init__(self, compute, size: int):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.size:
            self[key] = value
        return value


class Codec:
    """Encodes text to token ids and back; ids are packed as little-endian 32-bit integers."""

    def __init__(self, rank_file: bytes, leaf_bytes: int = 8, kept: int = 1 << 17):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.leaf_bytes = leaf_bytes
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.gaps = re.compile(r"\s\s")
        self.merged = _Kept(self._merge_short, kept)
        self.stable = _Kept(self._is_stable, kept)
        self.piece_ids = _Kept(self._encode_piece, kept)
        self.after_space = _Kept(lambda word: self._encode_pieces(" " + word), kept)

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Plain byte-pair merging: always the lowest rank, and of equal ranks the leftmost."""
        n, rank = len(data), self.rank
        if n <= 32:
            return self.merged[data]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if middle >= end or middle >= n or after[middle] != end:
                continue
            after[start], before[end] = end, start
            after[middle] = -1
            if end < n and (r := rank.get(data[start:after[end]])) is not None:
                heapq.heappush(heap, (r, start, after[end]))
            left = before[start]
            if left >= 0 and (r := rank.get(data[left:end])) is not None:
                heapq.heappush(heap, (r, left, end))
        ids, start = [], 0
        while start < n:
            ids.append(rank[data[start:after[start]]])
            start = after[start]
        return tuple(ids)

    def _merge_short(self, data: bytes) -> tuple[int, ...]:
        parts = [data[i:i + 1] for i in range(len(data))]
        known, none = self.rank.get, math.inf
        pairs = [known(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = known(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = known(parts[i] + parts[i + 1], none)
        return tuple([self.rank[part] for part in parts])

    def _is_stable(self, pair: tuple[int, int]) -> bool:
        return self.merge(self.token[pair[0]] + self.token[pair[1]]) == pair

    def encode_tree(self, data: bytes) -> tuple[int, ...]:
        """Token ids of one piece: encode both halves, then join them."""
        if len(data) <= self.leaf_bytes:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.encode_tree(data[:middle]), self.encode_tree(data[middle:]))

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Token ids of two encoded neighbours, re-encoding only what the seam disturbs."""
        if not left or not right or self.stable[left[-1], right[0]]:
            return left + right
        i, j, step = len(left) - 1, 1, 1
        while True:
            window = self.merge(b"".join(map(self.token.__getitem__, left[i:] + right[:j])))
            left_holds = i == 0 or self.stable[left[i - 1], window[0]]
            right_holds = j == len(right) or self.stable[window[-1], right[j]]
            if left_holds and right_holds:
                return left[:i] + window + right[j:]
            i = i if left_holds else max(0, i - step)
            j = j if right_holds else min(len(right), j + step)
            step *= 2

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.rank.get(data)
        ids = (whole,) if whole is not None else self.encode_tree(data)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.piece_ids.__getitem__, self.pieces.findall(text)))

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text.

        No piece runs on into a space, so where no two white-space characters meet, each word
        with the space before it can be looked up on its own.
        """
        if self.gaps.search(text):
            return self._encode_pieces(text)
        first, *rest = text.split(" ")
        return self._encode_pieces(first) + b"".join(map(self.after_space.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes | None:
        """The bytes of packed ids, concatenated half by half; null if an id is unknown."""
        count = len(ids) // 4
        if count > 1 << 16:
            halves = self.decode(ids[:count // 2 * 4]), self.decode(ids[count // 2 * 4:])
            return None if None in halves else halves[0] + halves[1]
        try:
            return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        except KeyError:
            return None


def _shared_ranks(df: DataFrame, ranks: str | None):
    with open(ranks or default_ranks(), "rb") as file:  # a vocabulary: about a megabyte
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(df: DataFrame, ranks: str | None = None, text: str = "text",
           ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as packed little-endian 32-bit integers.

    ``ranks`` is the path of a rank file (base64 token and rank on each line). Every match of
    the split pattern is encoded separately and special tokens are plain text. A null text
    counts as empty and has no ids. An existing column named ``ids`` is replaced, all others
    stay. Rows are independent: nothing is shuffled and a lost task is simply run again.
    """
    shared = _shared_ranks(df, ranks)

    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(shared.value)
        for batch in texts:
            yield pd.Series([codec.encode(x) if x else b"" for x in batch], dtype=object)

    return df.withColumn(ids, encoded(F.col(f"`{text}`")))


def encode_and_decode(df: DataFrame, ranks: str | None = None, text: str = "text",
                      ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """As :func:`encode` and then :func:`decode`, with one vocabulary in one worker for both."""
    shared = _shared_ranks(df, ranks)

    @F.pandas_udf("ids binary, bytes binary")
    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(shared.value)
        for batch in texts:
            packed = [codec.encode(x) if x else b"" for x in batch]
            yield pd.DataFrame({"ids": packed, "bytes": [codec.decode(x) for x in packed]}, dtype=object)

    both = unused_name(df, "coded")
    return (df.withColumn(both, coded(F.col(f"`{text}`")))
            .withColumns({ids: F.col(f"{both}.ids"), decoded: F.col(f"{both}.bytes")}).drop(both))


def decode(df: DataFrame, ranks: str | None = None, ids: str = "token_ids",
           decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; cast them to string to read them.

    Null ids and ids outside the vocabulary give null. An existing column named ``decoded`` is
    replaced, all others stay.
    """
    shared = _shared_ranks(df, ranks)

    @F.pandas_udf("binary")
    def bytes_of(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(shared.value)
        for batch in packed:
            yield pd.Series([None if x is None else codec.decode(x) for x in batch], dtype=object)

    return df.withColumn(decoded, bytes_of(F.col(f"`{ids}`")))
