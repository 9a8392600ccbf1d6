"""How text filters act together: what each removes in any order, and what others would catch anyway.

Four filters look at one text alone; the fifth drops copies of a text seen before. To find copies,
texts are dealt into ranges that begin with the shortest prefixes that tell sampled texts apart.
Each range is inserted in order into a compressed trie whose terminals hold the least id of a
text. As texts arrive in order, only the path to the last one is open; branches that can't grow any
more are read out and dropped, so a trie never holds more than one path, whatever the range.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filters in the order of their bits: short texts, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NO_ID = (1 << 63) - 1


def failed_alone(text: str | None) -> int:
    """Bits of the filters that a text fails by itself: under 50 words; under 65 % distinct words;
    over 5 % capitals A-Z; any of ``#$%&*|``. Words end at ASCII white space."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    symbols = len(raw.translate(None, b"#$%&*|")) < len(raw)
    failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), symbols)
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def shared_length(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:  # equal up to low, different up to high
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class TextTrie:
    """Compressed trie of texts added in order. A node is the length of its text from the root and,
    at terminals, the least id of that text; only nodes on the path to the last text are kept."""

    def __init__(self):
        self.last = ""
        self.path: list[list] = [[0, None]]

    def add(self, text: str, id) -> list:
        """Insert a text and return the ids of the terminals in branches that this closes."""
        shared = shared_length(self.last, text)
        closed = self.close(shared)
        if self.path[-1][0] < len(text):
            self.path.append([len(text), id])
        elif self.path[-1][1] is None or id < self.path[-1][1]:
            self.path[-1][1] = id
        self.last = text
        return closed

    def close(self, length: int = -1) -> list:
        """Read out and drop all nodes deeper than ``length``, where the trie then branches."""
        closed = []
        while self.path and self.path[-1][0] > length:
            closed.append(self.path.pop()[1])
        if self.path and self.path[-1][0] < length:
            self.path.append([length, None])
        return [id for id in closed if id is not None]


def text_ranges(texts: DataFrame, parts: int, each: int = 20) -> list[str]:
    """At most ``parts - 1`` prefixes that cut the texts ``t`` into ranges of about equal size.

    About ``each`` texts per range are sampled by a hash of their id ``i`` and sorted in one task,
    which returns only the cuts: the shortest prefix that tells a text from the one before it.
    """
    every = max(1, texts.count() // (parts * each))

    def cuts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, seen = "", 0
        for batch in batches:
            found = []
            for text in batch["t"]:
                seen += 1
                if seen > each and text != last:
                    found.append(text[:shared_length(last, text) + 1])
                    seen = 0
                last = text
            yield pd.DataFrame({"cut": found}, dtype=object)

    sample = texts.select("t").where(F.pmod(F.xxhash64("i"), F.lit(every)) == 0)
    return sorted(r["cut"] for r in sample.repartition(1).sortWithinPartitions("t").mapInPandas(cuts, "cut string").collect())


def first_copies(texts: DataFrame, parts: int) -> DataFrame:
    """Of rows ``i`` (id), ``h`` (any hash of the text) and ``t`` (text): ``i`` and ``h`` of each
    different text's least id."""
    bounds = text_ranges(texts, parts)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A copy need not travel if this task has already sent its text with a smaller id.
        sent: dict[bytes, int] = {}
        for batch in batches:
            ranges = []
            for id, text in zip(batch["i"].tolist(), batch["t"]):
                key = xxhash.xxh3_128_digest(text)
                travels = id < sent.get(key, _NO_ID + 1)
                if travels:
                    sent[key] = id
                ranges.append(bisect_right(bounds, text) if travels else -1)
            yield batch.assign(r=np.array(ranges, dtype=np.int32)).query("r >= 0")

    def insert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TextTrie()
        for batch in batches:
            found = []
            for text, id, h in zip(batch["t"], batch["i"].tolist(), batch["h"].tolist()):
                found += trie.add(text, (id, h))
            yield pd.DataFrame(found, columns=["i", "h"])
        yield pd.DataFrame(trie.close(), columns=["i", "h"])

    dealt = texts.select("i", "h", "t").mapInPandas(deal, "i long, h long, t string, r int")
    return (dealt.repartitionById(len(bounds) + 1, "r").sortWithinPartitions("t")
            .mapInPandas(insert, "i long, h long"))


def failed_filters(docs: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source",
                   parts: int | None = None) -> DataFrame:
    """For every row its ``id``, ``part`` and ``failed``, the bits of all filters that it fails.

    A text fails as a copy if a smaller id anywhere has exactly the same text, removed or not.
    Null texts count as empty and a null part as the empty string. A row without an id comes after
    all others, and such rows are no copies of each other. Rows that repeat an id keep a row each.
    Other columns play no part. ``parts`` is the number of text ranges, by default the session's
    number of shuffle partitions.
    """
    @F.pandas_udf("int")
    def alone(texts: pd.Series) -> pd.Series:
        return pd.Series([failed_alone(t) for t in texts], dtype="int32")

    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    place = F.coalesce(F.col(f"`{id}`").cast("long"), F.lit(_NO_ID))
    own = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"),
                      place.alias("i"), F.xxhash64(t).alias("h"), alone(t).alias("alone"))
    # The hash only tells apart rows that share an id.
    first = first_copies(docs.select(place.alias("i"), F.xxhash64(t).alias("h"), t.alias("t")), parts)
    copy = F.when(F.col("first").isNull(), COPY).otherwise(0)
    return own.join(first.withColumn("first", F.lit(True)), ["i", "h"], "left").select(
        "id", "part", F.col("alone").bitwiseOR(copy).alias("failed"))


def interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per part.

    ``failed`` is as :func:`failed_filters` returns it; ``labels`` has ``id``, ``good`` and ``toxic``
    (booleans; null counts as false, and an id is what any of its rows says). One row per
    ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but gone before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` of the removed, and ``shapley``, the filter's removals over all
    orders. Documents are first counted by part, failed filters and labels; orders meet only these
    few rows. No documents give no rows.
    """
    marks = labels.where("id is not null").groupBy("id").agg(
        F.coalesce(F.max("good"), F.lit(False)).alias("good"), F.coalesce(F.max("toxic"), F.lit(False)).alias("toxic"))
    cells = failed.join(marks, "id", "left").groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))

    bits = F.create_map(*[F.lit(x) for i, letter in enumerate(FILTERS) for x in (letter, 1 << i)])
    letters = F.transform(F.sequence(F.lit(1), F.lit(len(FILTERS))),
                          lambda i: F.substring(F.col("filter_order"), i, F.lit(1)))
    before = F.aggregate(F.slice("letters", F.lit(1), F.col("place")), F.lit(0),
                         lambda sum, letter: sum + bits[letter])
    steps = (cells.withColumn("filter_order", F.explode(F.lit(["".join(o) for o in permutations(FILTERS)])))
             .withColumn("letters", letters)
             .select("*", F.posexplode("letters").alias("place", "letter"))
             .withColumns({"own": bits[F.col("letter")], "before": before}))

    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    count = lambda which, n=F.col("n"): F.sum(F.when(which, n).otherwise(0)).cast("long")
    # Of a document's failed filters, each comes first in equally many orders.
    first = F.col("n") * factorial(len(FILTERS)) / F.bit_count("failed")
    return steps.groupBy("part", "filter_order", (F.col("place") + 1).alias("step")).agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"), count(F.col("failed") == F.col("own")).alias("unique_fails"),
        count(fails & ~gone & F.col("good")).alias("good_lost"),
        count(fails & ~gone & F.col("toxic")).alias("toxic_lost"), count(fails, first).alias("shapley"))
