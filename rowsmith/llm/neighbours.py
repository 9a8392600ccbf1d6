"""Nearest vectors by inner product, through tiles of a block matrix product.

Queries and candidates are dealt into blocks, and one task multiplies two blocks after rounding
their vectors to 8-bit codes. What rounding can change is bounded for every pair, so pairs that
cannot be among the nearest are left out for certain. The rest is computed from the original
vectors in double precision, and the best of all tiles are merged by a heap for each query.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Codes:
    """Vectors as 8-bit codes with a scale each, and how far these are from the originals."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.scale[self.scale == 0] = 1
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.size = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(vectors - rounded, axis=1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, adding from left to right, so equal vectors always give equal results."""
    total = np.zeros(len(a))
    for x, y in zip(a.T, b.T):
        total += x * y
    return total


def nearest_in_tile(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for every query of another."""
    out = []
    if len(queries) and len(rows):
        a, b = (np.vstack(x["v"]).astype(np.float64) for x in (queries, rows))
        left, right = Codes(a), Codes(b)
        # Sums of products of 8-bit codes are whole numbers, exact in either type.
        kind = np.float32 if a.shape[1] * 127 ** 2 < 1 << 24 else np.float64
        codes = right.codes.astype(kind).T
        for first in range(0, len(a), 256):
            part = slice(first, first + 256)
            about = (left.codes[part].astype(kind) @ codes * left.scale[part, None]) * right.scale
            off = (left.size[part, None] * right.error
                   + left.error[part, None] * (right.size + right.error)) * (1 + 1e-9) + 1e-12
            off += 1e-6 * np.abs(about)
            about[queries["i"].to_numpy()[part, None] == rows["i"].to_numpy()] = -np.inf
            least = about - off
            kth = np.partition(least, -k, axis=1)[:, -k] if len(b) > k else np.full(len(about), -np.inf)
            q, r = np.nonzero((about + off >= kth[:, None]) & (about > -np.inf))
            q += first
            score = inner_products(a[q], b[r])
            found = pd.DataFrame({"query_id": queries["i"].to_numpy()[q],
                                  "near": rows["i"].to_numpy()[r], "score": score})
            found = found.sort_values(["query_id", "score", "near"], ascending=[True, False, True])
            out.append(found.groupby("query_id", sort=False).head(k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "near": [], "score": []})


def _merge(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    best = defaultdict(list)
    for batch in batches:
        for query, near, score in zip(batch["query_id"], batch["near"], batch["score"]):
            held = best[query]
            held.append((-score, near))
            if len(held) >= 4 * k:
                held[:] = heapq.nsmallest(k, held)
    rows = [(query, rank, near, -score) for query, held in best.items()
            for rank, (score, near) in enumerate(heapq.nsmallest(k, held), start=1)]
    yield pd.DataFrame(rows, columns=["query_id", "rank", "near", "score"])


def _usable(df: DataFrame, id: str, vector: str) -> DataFrame:
    value = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.select(F.col(f"`{id}`").alias("i"), value.alias("v"))
            .where(F.col("i").isNotNull() & finite & F.exists("v", lambda x: x != 0))
            .groupBy("i").agg(F.min("v").alias("v")).withColumn("size", F.size("v")))


def nearest(queries: DataFrame, rows: DataFrame, k: int = 20, id: str = "vec_id",
            vector: str = "embedding", block: int = 8192) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query: ``query_id``, ``rank`` from
    1, the row's id under the name ``id``, and ``score``.

    Ties go to the smaller id. A query is never its own neighbour. Vectors that are null, zero or
    hold null or non-finite numbers take no part, and only vectors of equal length are compared.
    An id that occurs repeatedly counts once, with its smallest vector. The result is exact.

    Each of the tiles takes about ``block`` queries and as many rows, whatever the tables' size.
    """
    queries, rows = _usable(queries, id, vector), _usable(rows, id, vector)
    across, down = (max(1, -(-x.count() // block)) for x in (queries, rows))
    bucket = lambda n: F.pmod(F.xxhash64("i"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("x", bucket(across)).withColumn("y", every(down))
    right = rows.withColumn("y", bucket(down)).withColumn("x", every(across))
    kind = queries.schema["i"].dataType.simpleString()
    tiles = left.groupBy("x", "y", "size").cogroup(right.groupBy("x", "y", "size")).applyInPandas(
        lambda a, b: nearest_in_tile(a, b, k), f"query_id {kind}, near {kind}, score double")
    merged = tiles.repartition("query_id").mapInPandas(
        lambda batches: _merge(batches, k), f"query_id {kind}, rank int, near {kind}, score double")
    return merged.withColumnRenamed("near", id)
