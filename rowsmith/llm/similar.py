"""Texts that share most of their word n-grams, joined through adaptive multi-match prefixes.

A text's n-grams are ordered by length, longest first, and then by their hash: the longer an
n-gram's words, the fewer texts share it by chance, however many texts there are. Two texts that
are similar enough share an n-gram in the first few of each, and at least ``m`` of them once
both prefixes are ``m - 1`` longer. An n-gram of many texts would make many candidates, so a
text lengthens its prefix by the crowded n-grams in it and then needs correspondingly more
matches; at least one of these is then an n-gram of few texts, and only those are joined on. A
text whose prefix would grow too long shows its whole set. Texts that consist almost only of
crowded n-grams, as large groups of near copies do, are compared in tiles instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.storage import Steps
from rowsmith.operators.components import connected_components

SETS = "key binary, n long, grams array<long>"


def gram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a shorter text is one n-gram.

    The first six bits tell how few bytes the words have, so that long n-grams, which few texts
    share by chance, come first. The other bits are a hash.
    """
    own = text.encode().lower().split() if text else []
    if not own:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
    size = min(words, len(own))
    grams = np.full(len(own) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        grams ^= hashes[i:i + len(grams)]
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    ends = np.zeros(len(own) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, own), np.int64, len(own)), out=ends[1:])
    short = 63 - np.minimum(ends[size:] - ends[:-size], 63)
    grams = np.sort(grams >> np.uint64(6) | short.astype(np.uint64) << np.uint64(58))
    return grams[np.concatenate(([True], grams[1:] != grams[:-1]))]


def prefix_length(n, percent: int):
    """How many of ``n`` n-grams must be looked at so that no similar text is missed."""
    return n - (n * percent + 99) // 100 + 1


def extra_length(prefix):
    """How many n-grams a text shows beyond its prefix, if it has them; also for columns."""
    return (prefix - prefix % 2) / 2 + 8


def _gram_sets(df: DataFrame, words: int, percent: int, whole: bool) -> DataFrame:
    """Key (a digest of the whole set), size, and the first or all n-grams of every ``t``."""

    @F.pandas_udf(SETS)
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                grams = gram_set(text, words)
                prefix = prefix_length(len(grams), percent)
                shown = len(grams) if whole else prefix + int(extra_length(prefix))
                key = xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None
                out.append((key, len(grams), grams[:shown].view(np.int64).copy()))
            yield pd.DataFrame(out, columns=["key", "n", "grams"])

    # Otherwise Spark runs it once more below later joins, to leave out null keys over all rows.
    sets = sets.asNondeterministic()
    return df.select("i", sets("t").alias("s")).select("i", "s.*")


def _whole_sets(docs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All n-grams of the given texts, read again from one document of each.

    ``texts`` should be a stored table of ids and keys: Spark then knows how few they are, and
    need not shuffle every document to find theirs.
    """
    own = docs.join(texts.select("i"), "i", "left_semi")
    sets = _gram_sets(own, words, percent, whole=True)
    return sets.join(texts.select("key"), "key", "left_semi").dropDuplicates(["key"])


def _candidates(grams: DataFrame, sizes: DataFrame, needed: Column, percent: int) -> DataFrame:
    """Pairs of texts of similar size that share at least ``needed`` of the given n-grams.

    Each of these n-grams is in few texts, so the list of its texts is short.
    """
    lists = grams.groupBy("gram").agg(F.array_sort(F.collect_list("id")).alias("ids")).where(F.size("ids") > 1)
    pairs = (lists.select("ids", F.posexplode("ids").alias("at", "id_a"))
             .select("id_a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("id_b"))
             .groupBy("id_a", "id_b").count())
    for s in ("_a", "_b"):
        pairs = pairs.join(sizes.select(*[F.col(c).alias(c + s) for c in sizes.columns]), "id" + s)
    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.where(near & (F.col("count") >= needed))


def _linked_in_tile(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect what is similar in one tile: at most one less than it has texts.

    A text that is there twice, once from each side, counts once.
    """
    tile = tile.drop_duplicates("key", ignore_index=True)
    sizes = tile["n"].to_numpy()
    grams, column = np.unique(np.concatenate(tile["grams"].to_list()), return_inverse=True)
    row = np.repeat(np.arange(len(tile)), sizes)
    shared = np.zeros((len(tile), len(tile)), dtype=np.float32)
    for first in range(0, len(grams), 8192):
        own = (column >= first) & (column < first + 8192)
        holds = np.zeros((len(tile), 8192), dtype=np.float32)
        holds[row[own], column[own] - first] = 1
        shared += holds @ holds.T
    union = sizes[:, None] + sizes - shared
    root = list(range(len(tile)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for a, b in np.argwhere(np.triu(100 * shared >= percent * union, 1)).tolist():
        if (ra := find(a)) != (rb := find(b)):
            root[rb] = ra
            links.append((tile["key"].iloc[a], tile["key"].iloc[b]))
    return pd.DataFrame(links, columns=["a", "b"])


def _dense_links(dense: DataFrame, crowded: DataFrame, percent: int, tile: int, steps: Steps) -> DataFrame:
    """Links among texts that are nearly all crowded n-grams.

    Texts are gathered by the crowded n-grams in their prefixes. Each gathering is dealt into
    blocks of about ``tile`` texts, or fewer if these are long: a block has about 1000 n-grams
    for each text that it may hold. First all blocks are compared with one of them, which links
    nearly all of a large group of near copies. What this has linked needs no comparison with
    each other, so only the texts outside a gathering's largest group are then compared with all.
    """
    grams = dense.select("key", "n", F.explode("grams").alias("gram")).join(crowded, "gram")
    prefix = (grams.groupBy("key", "n").agg(F.sort_array(F.collect_list("gram")).alias("g"))
              .select("key", F.explode(F.slice("g", F.lit(1), prefix_length_column(percent)))
                      .alias("gram")))
    gathered = connected_components(dense.select("key"), prefix, "key", "gram")
    blocks = F.ceil(F.greatest(F.count("*"), F.sum("n") / 1000) / tile).cast("int").alias("blocks")
    sizes = gathered.join(dense.select("key", "n"), "key").groupBy("component").agg(blocks)
    dealt = steps.store(dense.join(gathered, "key").join(sizes, "component").withColumn(
        "own", F.pmod(F.hash("key"), F.col("blocks"))), "dealt")

    def compared(x: DataFrame, y: DataFrame) -> DataFrame:
        columns = ["component", "x", "y", "key", "n", "grams"]
        return x.select(columns).union(y.select(columns)).groupBy("component", "x", "y").applyInPandas(
            lambda rows: _linked_in_tile(rows, percent), "a binary, b binary")

    others = F.explode(F.sequence(F.least(F.lit(1), F.col("blocks") - 1), F.col("blocks") - 1)).alias("y")
    links = steps.store(compared(
        dealt.where("own = 0").select("*", F.lit(0).alias("x"), others),
        dealt.where("own > 0").select("*", F.lit(0).alias("x"), F.col("own").alias("y"))), "links-1")
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links

    groups = _groups(large.select("key"), links).withColumnRenamed("component", "group")
    held = large.select("component", "key").join(groups, "key").groupBy("component", "group").count()
    largest = held.groupBy("component").agg(F.max_by("group", F.struct("count", "group")).alias("group"))
    rest = steps.store(large.join(groups.join(largest, "group", "left_anti"), "key"), "rest")
    parts = rest.groupBy("component").agg(blocks.alias("parts"))
    part = F.pmod(F.hash("key"), F.col("parts")).alias("x")
    each = lambda count, name: F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(name)
    return links.union(compared(
        rest.join(parts, "component").select("*", part, each("blocks", "y")),
        large.join(parts, "component").select("*", each("parts", "x"), F.col("own").alias("y"))))


def _groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The connected component of every key in ``nodes``."""
    link = F.sha2(F.concat("a", "b"), 256)
    ends = links.select(F.explode(F.array("a", "b")).alias("key"), link.alias("link"))
    return connected_components(nodes, ends, "key", "link")


def prefix_length_column(percent: int, n: str = "n") -> Column:
    return (F.col(n) - F.floor((F.col(n) * percent + 99) / 100) + 1).cast("int")


def similar_groups(df: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id",
                   text: str = "text", crowd: int = 12, tile: int = 256) -> DataFrame:
    """One row for every row of ``df``: its id, number of distinct n-grams, and group.

    Two texts are linked if the n-grams (``words`` consecutive words, ASCII upper case lowered)
    that they share are at least ``percent`` of those that either has. ``component_id`` is the
    smallest id that links lead to, its own included. A text of fewer words is one n-gram; null,
    empty and blank texts have none and are linked with nothing. Equal texts are compared as
    one. Rows that repeat an id keep a row each. Other columns play no part.

    An n-gram is crowded if more than ``crowd`` different texts show it in their prefixes; the
    result does not depend on it, nor on ``tile``.
    """
    docs = df.select(F.col(f"`{id}`").alias("i"), F.col(f"`{text}`").alias("t"))
    steps = Steps(df.sparkSession)
    rows = steps.store(_gram_sets(docs, words, percent, whole=False), "prefixes")
    # From here on a text goes by a short number, and its n-grams are shuffled with little else.
    texts = steps.store(rows.where("key is not null").groupBy("key").agg(
        F.min("i").alias("i"), F.first("n").alias("n"), F.first("grams").alias("grams"))
        .withColumn("id", F.monotonically_increasing_id()), "texts")
    rows = steps.store(rows.select("i", "n", "key"), "rows")
    steps.remove("prefixes")
    prefix = prefix_length_column(percent)

    # An n-gram that a single text shows links nothing, so most are dropped after one shuffle.
    grams = texts.select("id", F.explode("grams").alias("gram"))
    shown_by = F.count("*").over(Window.partitionBy("gram"))
    hits = steps.store(grams.withColumn("texts", shown_by).where("texts > 1").select(
        "id", "gram", (F.col("texts") > crowd).alias("crowded")), "hits")
    held = hits.where("crowded").groupBy("id").agg(F.count("*").alias("h"))
    # Similar texts share at least ``m`` of what both show, whichever of the possible sizes the other has.
    known = texts.withColumn("least", F.floor((F.col("n") * percent + 99) / 100))
    m = F.least(F.size("grams") - prefix + 1, extra_length(prefix_length_column(percent, "least")) + 1)
    known = steps.store(known.select("id", "i", "key", "n", m.cast("long").alias("m"))
                        .join(held, "id", "left").fillna(0, ["h"]), "known")
    needed = F.greatest("m_a", "m_b") - F.least("h_a", "h_b")
    met = _candidates(hits.where("not crowded"), known.select("id", "key", "n", "m", "h"), needed, percent)
    steps.store(met.where("m_a > h_a or m_b > h_b").select("key_a", "key_b"), "pairs-1")

    # Texts with too many crowded n-grams in their prefix show each other all they have.
    short = steps.store(known.where("m <= h").select("id", "i", "key"), "short")
    whole = steps.store(_whole_sets(docs, short, words, percent).join(short.select("id", "key"), "key")
                        .select("id", "key", "n", "grams"), "whole")
    own = whole.select("id", F.explode("grams").alias("gram"))
    busy = own.groupBy("gram").agg((F.count("*") > crowd).alias("busy"))
    own = steps.store(own.join(busy, "gram"), "own")
    held = own.where("busy").groupBy("id").agg(F.count("*").alias("h"))
    spare = (F.col("n") - F.coalesce("h", F.lit(0)) - prefix + 1).alias("spare")
    sizes = steps.store(whole.select("id", "key", "n").join(held, "id", "left")
                        .select("id", "key", "n", spare), "spare")
    needed = F.greatest(F.lit(1), "spare_a", "spare_b")
    met = _candidates(own.where("not busy"), sizes, needed, percent)
    steps.store(met.select("key_a", "key_b"), "pairs-2")
    pairs = steps.together("key_a binary, key_b binary", ["pairs-1", "pairs-2"])

    ends = pairs.select(F.col("key_a").alias("key")).union(pairs.select("key_b")).distinct()
    paired = steps.store(known.join(ends, "key", "left_semi").select("i", "key"), "paired")
    compared = steps.store(_whole_sets(docs, paired, words, percent), "compared")
    a, b = (compared.select(*[F.col(c).alias(c + s) for c in ("key", "n", "grams")]) for s in ("_a", "_b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    links = (pairs.join(a, "key_a").join(b, "key_b")
             .where(shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * percent)
             .select(F.col("key_a").alias("a"), F.col("key_b").alias("b")))
    dense = steps.store(whole.join(sizes.where("spare < 1").select("id"), "id", "left_semi")
                        .select("key", "n", "grams"), "dense")
    if not dense.isEmpty():
        busy = own.where("busy").select("gram").distinct()
        links = links.union(_dense_links(dense, busy, percent, tile, steps))
    links = steps.store(links, "links")
    steps.remove(*[purpose for purpose in steps.paths if purpose not in ("rows", "links")])

    groups = _groups(links.select(F.explode(F.array("a", "b")).alias("key")).distinct(), links)
    joined = rows.select("i", "n", "key").join(groups, "key", "left").select(
        "i", "n", F.coalesce("component", "key").alias("group"))
    least = joined.where("group is not null").groupBy("group").agg(F.min("i").alias("least"))
    return joined.join(least, "group", "left").select(
        F.col("i").alias(id), F.col("n").alias("n_shingles"),
        F.coalesce("least", "i").alias("component_id"))
