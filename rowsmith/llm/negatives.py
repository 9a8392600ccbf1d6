"""Hard negatives: rows of another label that lie nearly as close to an anchor as its own label does.

Anchors and rows are dealt into blocks, and one task multiplies two blocks. Of these scores only
those travel on that can still matter: first the best rows of the anchor's label, its positives,
then the best rows of other labels in each positive's window. The pairs are shuffled by anchor and
sorted by falling score within it. A single pass over this order opens a window at each positive
and gives it the negatives that follow, so an anchor's pairs are never gathered in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.storage import stored
from rowsmith.operators.relational import top_k_per_group


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-number vectors, exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:  # sums of doubles are then exact, and much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_allowed(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest allowed scores of every row; ties to the first column."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if held.shape[1] > k:
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -held[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _tile_pairs(anchors: pd.DataFrame, rows: pd.DataFrame, select) -> pd.DataFrame:
    """Pairs that ``select`` picks from the scores of two blocks, 256 anchors at a time."""
    out = []
    if len(anchors) and len(rows):
        rows = rows.sort_values("i")
        ids, labels, b = rows["i"].to_numpy(), rows["label"].to_numpy(), np.vstack(rows["v"])
        for first in range(0, len(anchors), 256):
            some = anchors.iloc[first:first + 256]
            scores = inner_products(np.vstack(some["v"]), b)
            same = some["label"].to_numpy()[:, None] == labels
            own = some["i"].to_numpy()
            a, r = select(some, scores, same, same & (own[:, None] != ids))
            out.append(pd.DataFrame({"anchor": own[a], "score": scores[a, r], "i": ids[r]}))
    return pd.concat(out) if out else pd.DataFrame({"anchor": [], "score": [], "i": []})


def _windows(batches: Iterator[pd.DataFrame], k: int, low: int, high: int) -> Iterator[pd.DataFrame]:
    """Give each positive its first ``k`` negatives from pairs sorted by anchor and falling score."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for own, score, negative, i in zip(*[batch[c].tolist() for c in ("anchor", "score", "negative", "i")]):
            if own != anchor:
                anchor, windows = own, []
            if not negative:
                windows.append([i, score, 0])
                continue
            for window in windows:
                positive, best, found = window
                if found < k and low * best <= 100 * score <= high * best:
                    window[2] += 1
                    out.append((own, positive, found + 1, i, best, score))
        yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id",
                                         "positive_score", "negative_score"])


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, id: str = "vec_id", label: str = "label",
                   vector: str = "vector", block: int = 8192) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels in a window.

    ``vector`` holds whole numbers and a score is their inner product. Higher scores come first,
    ties by smaller id. An anchor's positives are its first ``positives`` other rows of the same
    label. Each gets the first ``negatives`` rows of other labels that score at least ``low`` and
    at most ``high`` percent of it; a positive below zero gets none. The result is exact as long
    as scores fit 64 bits: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows without an id, label or vector, or with a null in the vector, take no part. An id that
    occurs repeatedly counts once, with its smallest label and vector. Only vectors of equal
    length are compared. Other columns play no part. Each of the tiles takes about ``block``
    anchors and as many rows, whatever the table's size.
    """
    value = F.col(f"`{vector}`").cast("array<long>")
    usable = (rows.select(F.col(f"`{id}`").cast("long").alias("i"), is_anchor.alias("anchor"),
                          F.struct(F.col(f"`{label}`").cast("string").alias("label"), value.alias("v")).alias("own"))
              .where("i is not null and own.label is not null and size(own.v) > 0 and forall(own.v, x -> x is not null)")
              .groupBy("i").agg(F.max("anchor").alias("anchor"), F.min("own").alias("own"))
              .select("i", "anchor", "own.*", F.size("own.v").alias("size")))
    anchors = usable.where("anchor")
    across, down = (max(1, -(-x.count() // block)) for x in (anchors, usable))
    bucket = lambda n: F.pmod(F.xxhash64("i"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = usable.withColumn("y", bucket(down)).withColumn("x", every(across))

    def pairs(some: DataFrame, select) -> DataFrame:
        left = some.toDF(*some.columns).withColumn("x", bucket(across)).withColumn("y", every(down))
        return left.groupBy("x", "y", "size").cogroup(right.groupBy("x", "y", "size")).applyInPandas(
            lambda a, b: _tile_pairs(a, b, select), "anchor long, score long, i long")

    of_label = pairs(anchors, lambda own, scores, same, others: first_allowed(scores, others, positives))
    near = stored(top_k_per_group(of_label, ["anchor"], [F.desc("score"), F.asc("i")], positives), "positives")

    def in_windows(own: pd.DataFrame, scores, same, others):
        found, scores_of = set(), [b.tolist() for b in own["best"]]
        for place in range(positives):
            # Without this positive, or with one below zero, the window is empty.
            best = [b[place] if place < len(b) else -100 for b in scores_of]
            least, most = (np.array(x)[:, None] for x in ([-(-low * b // 100) for b in best],
                                                          [high * b // 100 for b in best]))
            inside = ~same & (scores >= least) & (scores <= most)
            found.update(zip(*[x.tolist() for x in first_allowed(scores, inside, negatives)]))
        return np.array(sorted(found), dtype=np.int64).reshape(-1, 2).T

    best = near.groupBy("anchor").agg(F.collect_list("score").alias("best"))
    others = pairs(anchors.drop("anchor").join(best.withColumnRenamed("anchor", "i"), "i"), in_windows)
    columns = lambda negative: ["anchor", "score", F.lit(negative).alias("negative"), "i"]
    key = [F.asc("anchor"), F.desc("score"), F.asc("negative"), F.asc("i")]
    return (near.select(*columns(False)).union(others.select(*columns(True)))
            .repartition("anchor").sortWithinPartitions(*key)
            .mapInPandas(lambda batches: _windows(batches, negatives, low, high),
                         "anchor_id long, positive_id long, rank int, negative_id long, "
                         "positive_score long, negative_score long"))
