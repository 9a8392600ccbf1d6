"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits.

The bits are cut into five segments that form a ring. If two fingerprints differ in at most two
bits, some segment starts a chain that stays within its share of them at every length: two, one
or no difference in five, four or two segments. So two neighbouring segments are equal, and at
least one of the two after them. Only fingerprints that agree on such a chain are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.storage import Steps
from rowsmith.operators.components import connected_components

# First bit and number of bits of each segment.
SEGMENTS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]


def fingerprint(text: str | None, words: int = 3) -> int:
    """A bit is set if it is set in over half of the hashes of all word shingles, repeats included.

    A shingle is ``words`` consecutive words, ASCII upper case lowered, joined by single spaces; a
    shorter text is one shingle. Without any word the fingerprint is 0.
    """
    own = text.encode().lower().split() if text else []
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum([len(word) + 1 for word in own]) - 1
    size = min(words, len(own))
    starts = np.concatenate(([0], ends[:len(own) - size] + 1)).tolist()
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    spans = list(zip(starts, ends[size - 1:].tolist()))
    for first in range(0, len(spans), 1 << 15):
        some = spans[first:first + (1 << 15)]
        hashes = np.fromiter((hashed(joined[a:b], 42) for a, b in some), dtype="<u8", count=len(some))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(spans), bitorder="little").view("<i8")[0])


def _chains(value: Column) -> Column:
    """The ten keys of a fingerprint: a start, two segments from there, and one of the next two."""
    part = lambda i: F.shiftrightunsigned(value, SEGMENTS[i % 5][0]).bitwiseAND(F.lit((1 << SEGMENTS[i % 5][1]) - 1))
    keys = []
    for start in range(5):
        for third in (2, 3):
            key = F.lit(2 * start + third - 2).cast("long")
            for i in (start, start + 1, start + third):
                key = F.shiftleft(key, 13).bitwiseOR(part(i))
            keys.append(key)
    return F.array(*keys)


def _links(prints: DataFrame, steps: Steps, crowd: int) -> DataFrame:
    """Rows (fp, point): all fingerprints with one point are at most one bit from it, so linked."""
    keyed = steps.store(prints.select("fp", F.explode(_chains(F.col("fp"))).alias("key")), "chains")
    counts = keyed.groupBy("key").count()
    few = keyed.join(counts.where(F.col("count").between(2, crowd)), "key", "left_semi")
    apart = F.col("fp").bitwiseXOR(F.col("other"))
    pairs = (few.join(few.withColumnRenamed("fp", "other"), "key").where(F.col("fp") < F.col("other"))
             .where(F.bit_count(apart) <= 2))
    # With two different bits, flipping the lower one leads from one to a point next to both.
    point = F.when(F.bit_count(apart) == 1, F.col("other")).otherwise(
        F.col("fp").bitwiseXOR(apart.bitwiseAND(F.bitwise_not(apart - 1))))
    linked = pairs.select(F.explode(F.array("fp", "other")).alias("fp"), point.alias("point"))

    # Where many share a chain, pairs would grow with their square. They name all points next to
    # them instead; two of them share one exactly if they are at most two bits apart.
    many = keyed.join(counts.where(F.col("count") > crowd), "key", "left_semi").select("fp").distinct()
    bits = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    around = many.select("fp", F.explode(F.transform(bits, lambda b: F.col("fp").bitwiseXOR(b))).alias("point"))
    shared = around.groupBy("point").count().where("count > 1")
    links = steps.store(linked.union(around.join(shared, "point", "left_semi").select("fp", "point")), "links")
    steps.remove("chains")
    return links


def near_copies(df: DataFrame, words: int = 3, id: str = "doc_id", text: str = "text", crowd: int = 16) -> DataFrame:
    """One row for every row of ``df``: its id, ``fingerprint`` in hexadecimal, and group.

    Fingerprints that differ in at most two bits are linked. ``component_id`` is the smallest id
    that links lead to, its own included. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Rows that repeat an id keep a row each. Other columns play no part.

    Equal fingerprints are one from the start, so groups of copies cost one row from there on.
    Chains shared by more than ``crowd`` fingerprints are handled without pairs; the result does
    not depend on it.
    """
    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    steps = Steps(df.sparkSession)
    rows = steps.store(df.select(F.col(f"`{id}`").alias("i"), printed(F.col(f"`{text}`")).alias("fp")), "fingerprints")
    prints = steps.store(rows.groupBy("fp").agg(F.min("i").alias("least")), "distinct")
    links = _links(prints.select("fp"), steps, crowd)
    groups = connected_components(links.select("fp").distinct(), links, "fp", "point")
    steps.remove("links")
    joined = prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    found = joined.select("fp", "component").join(least, "component").select("fp", "component_id")
    return rows.join(found, "fp").select(
        F.col("i").alias(id), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
