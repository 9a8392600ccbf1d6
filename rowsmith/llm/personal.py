"""Personal data in texts: fixed patterns, and a character tagger that learns from them.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and phone numbers.
A bidirectional LSTM with CRF transitions is trained on texts in which they were found and adds
spans of the same kinds that are written in other ways.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.tagger import Tagger, characters

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end (exclusive), number of the kind

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Runs of digits are matched whole, so one that fails is not tried again from each of its digits.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
#: Every kind holds one of these characters, so the tagger reads only around them.
MARKS = re.compile(r"[0-9@]")
WINDOW, STRIDE = 64, 32


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _holds(kind: int, value: str) -> bool:
    """Whether a text of some kind has the numbers that the kind needs."""
    digits = NOT_DIGIT.sub("", value)
    if kind == 0:
        return 0 < value.find("@") < len(value) - 3
    if kind == 1:
        parts = re.findall(r"[0-9]+", value)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)
    if kind == 2:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans: for each kind, the leftmost ones that do not overlap."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        reach = max(end, at - 256)
        local = LOCAL_PART.search(text, reach, at)
        while local and local.start() == reach > end:  # a longer local part than looked at
            reach = max(end, at - 2 * (at - reach))
            local = LOCAL_PART.search(text, reach, at)
        domain = local and DOMAIN.match(text, at)
        if domain:
            end = domain.end()
            spans.append((local.start(), end, 0))
        at = text.find("@", max(end, at + 1))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if _holds(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _windows(text: str) -> list[int]:
    """Starts of overlapping windows that cover every mark and what stands around it."""
    starts: set[int] = set()
    at = MARKS.search(text)
    while at:
        first = max(0, (at.start() - WINDOW + STRIDE) // STRIDE + 1)
        starts.update(i * STRIDE for i in range(max(0, first - 1), at.start() // STRIDE + 2))
        at = MARKS.search(text, at.start() // STRIDE * STRIDE + STRIDE)
    return sorted(starts)


def _cut(text: str, start: int) -> np.ndarray:
    """Characters of one window, which begins a quarter early and is padded with spaces."""
    begin = start - (WINDOW - STRIDE) // 2
    own = text[max(0, begin):begin + WINDOW]
    return characters(" " * max(0, -begin) + own.ljust(WINDOW - max(0, -begin)))


def added_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Spans that only the tagger finds.

    Every window is decoded by itself. A character in two windows takes its tag from the one in
    whose middle half it lies; the tags are then read as one sequence over the whole text.
    """
    places = [(row, start) for row, text in enumerate(texts) for start in _windows(text)]
    tags: list[dict[int, np.ndarray]] = [{} for _ in texts]
    edge = (WINDOW - STRIDE) // 2
    for first in range(0, len(places), 512):
        part = places[first:first + 512]
        decoded = tagger.decode(np.stack([_cut(texts[row], start) for row, start in part]))
        for (row, start), own in zip(part, decoded):
            if own[edge:edge + STRIDE].any():
                tags[row][start] = own[edge:edge + STRIDE]
    found: list[list[Span]] = []
    for text, old, own in zip(texts, known, tags):
        new, open_span = [], None
        for start in sorted(own):
            for i, tag in enumerate(own[start].tolist(), start):
                if open_span and (tag != open_span[2] + 1 or i != open_span[1]):
                    new.append(open_span)
                    open_span = None
                if tag:
                    open_span = (open_span[0] if open_span else i, i + 1, tag - 1)
        new += [open_span] if open_span else []
        trimmed = []
        for start, end, kind in new:
            value = text[start:end]
            start, end = start + len(value) - len(value.lstrip()), start + len(value.rstrip())
            if _holds(kind, text[start:end]) and all(e <= start or end <= s for s, e, _ in old):
                trimmed.append((start, end, kind))
        found.append(trimmed)
    return found


def _examples(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows with tags. Phone numbers are also shown without their plus sign."""
    spans = pattern_spans(text)
    for plain in (False, True):
        if plain and not any(kind == 3 for *_, kind in spans):
            continue
        tags = np.zeros(len(text) + 2 * WINDOW, dtype=np.int64)
        shown = list(text)
        for start, end, kind in spans:
            tags[start:end] = kind + 1
            if plain and kind == 3:
                shown[start], tags[start] = " ", 0
        for start in _windows(text):
            begin = start - (WINDOW - STRIDE) // 2
            if begin >= 0:
                yield _cut("".join(shown), start), tags[begin:begin + WINDOW]


def train(df: DataFrame, text: str = "text", sample: int = 2000, places: int = 4) -> Tagger | None:
    """Fit a tagger on about ``sample`` different texts with a digit or an @.

    Texts are chosen by their hash, so copies count once, and of each about ``places`` places with
    such a character are shown, chosen by hash from the whole text. Null texts are left out.
    Without any text to learn from there is no tagger.
    """
    value = F.col(f"`{text}`")
    texts = df.where(value.rlike("[0-9@]")).select(value.alias("t"), F.xxhash64(value).alias("h"))
    # Only texts below a bound are looked at further and sent, however many tasks there are.
    known = texts.agg(F.approx_count_distinct("h", 0.02)).first()[0]
    bound = int(min(1, 1.2 * sample / max(1, known)) * (1 << 62))
    near = texts.where(F.col("h").bitwiseAND(F.lit((1 << 62) - 1)) < bound)
    around = F.regexp_extract_all("t", F.lit(r"((?s)[^0-9@]{0,40}[0-9@].{0,80})"), F.lit(1))
    hashed = F.array_sort(F.transform(around, lambda c: F.struct(F.xxhash64(c).alias("h"), c.alias("c"))))
    shown = F.array_join(F.slice(hashed, 1, places)["c"], " ").alias("t")
    rows = near.groupBy("h").agg(F.min("t").alias("t")).select("h", shown).collect()
    pairs = [pair for row in sorted(rows)[:sample] for pair in _examples(row["t"])]
    if not pairs:
        return None
    windows, tags = map(np.stack, zip(*pairs))
    return Tagger(len(KINDS) + 1).learn(windows, tags)


def find_personal(df: DataFrame, tagger: Tagger | None, text: str = "text",
                  found: str = "personal") -> DataFrame:
    """Add the personal data in every whole text, as a struct column ``found``.

    Its arrays ``base`` (found by patterns) and ``spans`` (these and the tagger's) hold kind,
    start and end in characters, end exclusive, in order of start and then of kind. A null text
    counts as empty. An existing column named ``found`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tagger)  # about 100 kilobytes
    span = "array<struct<kind:string,start:int,end:int>>"
    told = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, e, k in spans]

    @F.pandas_udf(f"base {span}, spans {span}")
    def personal(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [x or "" for x in batch]
            base = [pattern_spans(x) for x in texts]
            more = (added_spans(texts, base, shared.value) if shared.value else [[] for _ in texts])
            every = [sorted(a + b, key=lambda s: (s[0], s[2])) for a, b in zip(base, more)]
            yield pd.DataFrame({"base": list(map(told, base)), "spans": list(map(told, every))})

    return df.withColumn(found, personal(F.col(f"`{text}`")))


def mask_personal(df: DataFrame, text: str = "text", found: str = "personal") -> DataFrame:
    """Replace every span found by :func:`find_personal` with its kind, as in ``<email>``.

    Spans that overlap become one, under the kind of the first. Other texts stay as they are.
    """
    value, spans = F.col(f"`{text}`"), F.col(f"`{found}`.spans")
    before = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("end"))

    def mask(done: Column, span: Column) -> Column:
        gap = value.substr(done["end"] + 1, F.greatest(span["start"] - done["end"], F.lit(0)))
        kind = F.when(span["start"] >= done["end"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.when(span["end"] > done["end"], F.struct(
            F.concat(done["parts"], F.array(gap, kind)).alias("parts"), span["end"].alias("end"))).otherwise(done)

    masked = F.aggregate(spans, before, mask, lambda done: F.concat(
        F.array_join(done["parts"], ""), value.substr(done["end"] + 1, F.length(value))))
    return df.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(value))
