"""Benchmark passages in training texts, found with an FM-index over each shard of documents.

A shard is one batch of documents as Spark hands it to a Python worker. Only stretches of words
that all occur in the benchmark can hold one of its phrases, so a shard's index covers just
these stretches. Phrases are looked up by backward search through wavelet-tree ranks, all at
once, and their places follow from sampled suffix positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Upper case to lower case, and every ASCII character that is no letter or digit to a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
             for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SEPARATOR = 0


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(FOLD).split() if text else []


class WaveletTree:
    """Counts of any symbol before any position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = (symbols >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bit)))
            self.levels.append((shift, ones, len(symbols) - ones[-1]))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(before), before
        for shift, ones, zeros in self.levels:
            up = ((symbol >> shift) & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Full-text index of word sequences, each closed by a separator."""

    def __init__(self, text: np.ndarray, n_symbols: int, sample: int = 16):
        closing = text == SEPARATOR
        order = np.where(closing, np.cumsum(closing) - 1, text.astype(np.int64) + closing.sum())
        width = 1
        while True:  # sort suffixes by 1, 2, 4, ... words; separators all differ
            ahead = np.zeros_like(order)
            ahead[:-width] = order[width:]
            key = order * (order.max() + 1) + ahead
            suffixes = np.argsort(key, kind="stable")
            rises = np.concatenate(([0], np.cumsum(np.diff(key[suffixes]) > 0)))
            order = np.empty_like(order)
            order[suffixes] = rises
            if rises[-1] == len(text) - 1 or width >= len(text):
                break
            width *= 2
        self.last = text[suffixes - 1].astype(np.int64)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.tree = WaveletTree(self.last, max(1, int(n_symbols - 1).bit_length()))
        place = np.arange(len(text))
        opened = np.maximum.accumulate(np.where(np.roll(closing, 1), place, 0))
        kept = (place - opened) % sample == 0
        self.sampled_rows = np.flatnonzero(kept[suffixes])
        self.sampled_places = suffixes[self.sampled_rows]

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.tree.rank(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row intervals of phrases, which are rows of symbols aligned to the right."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (high > low))
            symbol = phrases[live, -back]
            low[live], high[live] = self._back(symbol, low[live]), self._back(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step back through the text to the next sampled position."""
        places, open_rows, steps = np.empty(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(rows):
            at = np.searchsorted(self.sampled_rows, rows)
            at[at == len(self.sampled_rows)] = 0
            known = self.sampled_rows[at] == rows
            places[open_rows[known]] = self.sampled_places[at[known]] + steps
            rows, open_rows = rows[~known], open_rows[~known]
            rows = self._back(self.last[rows], rows)
            steps += 1
        return places


class Phrases:
    """The distinct word windows of some benchmark items and the items that hold each."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        holders: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                holders.setdefault(tuple(words[i:i + window]), set()).add(item)
        self.vocabulary = {w: i for i, w in enumerate(
            dict.fromkeys(w for phrase in holders for w in phrase), start=1)}
        self.symbols = np.zeros((len(holders), window), dtype=np.int64)
        self.lengths = np.array([len(phrase) for phrase in holders], dtype=np.int64)
        for row, phrase in enumerate(holders):
            self.symbols[row, window - len(phrase):] = [self.vocabulary[w] for w in phrase]
        self.items = list(holders.values())

    def find(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase number, document number and first word of every occurrence."""
        text = np.concatenate([x for d in documents for x in (d, [SEPARATOR])]).astype(np.int32)
        runs = np.diff(np.flatnonzero(text == SEPARATOR), prepend=-1) - 1
        places = np.flatnonzero(np.repeat(runs >= self.lengths.min(), runs + 1))
        if not len(places):
            return places, places, places
        index = FMIndex(text[places], len(self.vocabulary) + 1)
        low, high = index.search(self.symbols, self.lengths)
        found = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(found)), found)
        rows = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + low[phrase]
        places = places[index.locate(rows)]
        ends = np.cumsum([len(d) + 1 for d in documents])
        document = np.searchsorted(ends, places, side="right")
        return phrase, document, places - np.concatenate(([0], ends))[document]


def _merged(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans that cover the given ones; spans that touch become one."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _slices(benchmark: DataFrame, item: str, text: str, window: int, slice_chars: int) -> list:
    context, slices, held, size = benchmark.sparkSession.sparkContext, [], [], 0
    rows = benchmark.select(F.col(f"`{item}`").cast("string"), f"`{text}`").dropna()
    for row in rows.toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1])
        if size >= slice_chars:
            slices.append(context.broadcast(Phrases(held, window)))
            held, size = [], 0
    return slices + ([context.broadcast(Phrases(held, window))] if held else [])


def find_passages(df: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  item: str = "item_id", item_text: str = "text", found: str = "passages",
                  slice_chars: int = 1 << 23) -> DataFrame:
    """Add what each whole text shares with benchmark items, as a struct column ``found``.

    Shared means: a window of ``window`` consecutive words of an item stands in the text; an item
    of fewer words is one window. The struct holds ``n_words``, ``n_hit`` (words inside any such
    window), ``items`` (ids as strings, sorted) and ``spans`` (merged windows as character
    offsets, end exclusive). Null texts and items, and those without words, share nothing;
    repeated items count once. An existing column named ``found`` is replaced.

    The benchmark is shipped to the workers in slices of ``slice_chars`` characters that are
    searched one after the other, so its size is no limit. Documents are never shuffled.
    """
    slices = _slices(benchmark, item, item_text, window, slice_chars)

    @F.pandas_udf("n_words long, n_hit long, items array<string>, "
                  "spans array<struct<start:int,end:int>>")
    def passages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            n_words = [0] * len(texts)
            items: dict[int, set[str]] = {}
            spans: dict[int, list[tuple[int, int]]] = {}
            for phrases in (s.value for s in slices):
                symbols = []
                for row, value in enumerate(texts):
                    words = words_of(value)
                    n_words[row] = len(words)
                    symbols.append(np.fromiter(map(phrases.vocabulary.get, words, repeat(0)),
                                               np.int32, len(words)))
                if not phrases.items or not symbols:
                    continue
                phrase, row, start = phrases.find(symbols)
                order = np.argsort(row, kind="stable")
                phrase, row, start = phrase[order], row[order], start[order]
                firsts = np.flatnonzero(np.diff(row, prepend=-1))
                for a, b in zip(firsts, [*firsts[1:], len(row)]):
                    here = int(row[a])
                    items.setdefault(here, set()).update(
                        *(phrases.items[p] for p in np.unique(phrase[a:b])))
                    own = zip(start[a:b].tolist(),
                              (start[a:b] + phrases.lengths[phrase[a:b]]).tolist())
                    spans[here] = _merged([*spans.get(here, []), *own])
            if not slices:
                n_words = [len(words_of(value)) for value in texts]
            out = {"n_words": n_words, "n_hit": [0] * len(texts),
                   "items": [[] for _ in n_words], "spans": [[] for _ in n_words]}
            for row, own in spans.items():
                places = [m.span() for m in WORD.finditer(texts.iloc[row])]
                out["n_hit"][row] = sum(end - start for start, end in own)
                out["items"][row] = sorted(items[row])
                out["spans"][row] = [{"start": places[a][0], "end": places[b - 1][1]}
                                     for a, b in own]
            yield pd.DataFrame(out)

    return df.withColumn(found, passages(F.col(f"`{text}`")))


def cut_passages(df: DataFrame, text: str = "text", found: str = "passages") -> DataFrame:
    """Remove the spans that :func:`find_passages` added from the text; other texts stay as is."""
    value, spans = F.col(f"`{text}`"), F.col(f"`{found}`.spans")
    kept = F.transform(
        F.sequence(F.lit(0), F.size(spans)),
        lambda i: value.substr(
            F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)) + 1,
            F.coalesce(F.get(spans, i)["start"], F.length(value))
            - F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))))
    return df.withColumn(text, F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(value))
