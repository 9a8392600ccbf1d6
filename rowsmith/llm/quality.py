"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte > 127:
        return 0
    if char.islower():
        return 1
    if char.isupper():
        return 2
    if char.isdigit():
        return 3
    if char == "\n":
        return 4
    if char.isspace():
        return 5
    return 6 if char in ".,;:'\"()-" else 7


BYTE_KINDS = np.array([_kind(b) for b in range(256)])
N_STATISTICS = 13
#: Words in each stretch of a text whose distinct words are counted apart.
STRETCH = 200


def statistics(text: str | None) -> np.ndarray:
    """Logs of a text's size, character mix, word length, and share of repeated words.

    The last one is the mean share of distinct words over all successive stretches of the text,
    each weighted by its words, so that a short last stretch counts for little.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    kinds = np.bincount(BYTE_KINDS, np.bincount(data, minlength=256), minlength=8)
    words = (text or "").split()
    count = len(words)
    repeats = sum(map(operator.eq, words, words[1:]))
    distinct = sum(len(set(words[i:i + STRETCH])) for i in range(0, count, STRETCH))
    shares = (kinds + 0.5) / (len(data) + 50)
    return np.log([count + 1, *shares, (len(data) + 1) / (count + 1),
                   (len(set(words)) + 1) / (count + 1), (repeats + 0.5) / (count + 50),
                   (distinct + 1) / (count + 1)])


def add_statistics(df: DataFrame, text: str = "text", statistic: str = "statistics") -> DataFrame:
    """Add the statistics of every whole text; a null text counts as empty.

    An existing column named ``statistic`` is replaced, all others stay.
    """

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(x) for x in texts], dtype=object)

    return df.withColumn(statistic, of(F.col(f"`{text}`")))


@dataclass
class QuadraticDiscriminant:
    """Class means, Cholesky factors of the class covariances, and log priors."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_priors: list[float]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 from the difference of the classes' log densities."""
        logs = []
        for mean, factor, prior in zip(self.means, self.factors, self.log_priors):
            away = np.linalg.solve(factor, (rows - mean).T)
            logs.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (away ** 2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(df: DataFrame, statistic: str = "statistics", label: str = "label",
        shrinkage: float = 0.05) -> QuadraticDiscriminant:
    """Fit both classes on every row whose ``label`` is 0 or 1; other rows are left out.

    Tasks add up counts, sums and products, so the driver gets one number for each entry of the
    two covariances. Each covariance is shrunk towards the pooled one's diagonal. A class
    without rows gets the other one's shape and a prior of one imagined row.
    """
    size = N_STATISTICS

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            for value in (0, 1):
                own = batch["s"][batch["l"] == value]
                if len(own):
                    rows = np.column_stack((np.ones(len(own)), np.vstack(own)))
                    total[value] += rows.T @ rows
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    rows = df.select(F.col(f"`{statistic}`").alias("s"), F.col(f"`{label}`").cast("int").alias("l"))
    sums = (rows.where("l in (0, 1)").mapInPandas(moments, "at int, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(2 * (size + 1) ** 2)
    for row in sums:
        total[row["at"]] = row["value"]
    total = total.reshape(2, size + 1, size + 1)

    def shape(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(sums[0, 0], 1)
        mean = sums[0, 1:] / n
        return mean, sums[1:, 1:] / n - np.outer(mean, mean)

    pooled_mean, pooled = shape(total.sum(axis=0))
    towards = np.diag(np.diag(pooled) + 1e-3)
    model = QuadraticDiscriminant([], [], [])
    for own in total:
        mean, covariance = shape(own) if own[0, 0] else (pooled_mean, pooled)
        mixed = (1 - shrinkage) * covariance + shrinkage * towards
        model.means.append(mean)
        model.factors.append(np.linalg.cholesky(mixed))
        model.log_priors.append(np.log((own[0, 0] + 1) / (total[:, 0, 0].sum() + 2)))
    return model


def add_score(df: DataFrame, model: QuadraticDiscriminant, statistic: str = "statistics",
              score: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that a text belongs to class 1.

    An existing column named ``score`` is replaced, all others stay.
    """

    @F.pandas_udf("double")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.vstack(rows)) if len(rows) else [], dtype=float)

    return df.withColumn(score, of(F.col(f"`{statistic}`")))
