"""Language of a text: first its family, then the language within the family.

Both steps are decided by linear support vector machines, one for each pair of classes, on the
frequencies of letter sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 2048
#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
FAMILY_OF = {language: family for family, own in FAMILIES.items() for language in own}
#: Anything in ASCII but letters becomes a space.
LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def letter_frequencies(text: str) -> np.ndarray:
    """Unit vector of the hashed frequencies of all letter pairs and triples of a text."""
    data = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b" ", dtype=np.uint8)
    a, b, c = (data[i:len(data) - 2 + i].astype(np.uint32) for i in range(3))
    pairs, triples = a * 256 + b + 1, (a * 256 + b) * 256 + c
    counts = sum(np.bincount((x * np.uint32(2654435761)) >> np.uint32(21), minlength=SIZE)
                 for x in (pairs[a + b != 64], triples[(a != 32) | (b != 32)]))
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and next(filter(str.isalpha, text), None) is not None


class PairwiseMachines:
    """One linear support vector machine for every two classes; the most votes win."""

    def __init__(self, rows: np.ndarray, classes: np.ndarray, penalty: float = 1e-4):
        self.classes = sorted(set(classes.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        weights = []
        for i, j in self.pairs:
            own = (classes == self.classes[i]) | (classes == self.classes[j])
            weights.append(self._fit(rows[own], np.where(classes[own] == self.classes[i], 1.0, -1.0),
                                     penalty))
        self.weights = np.array(weights).reshape(-1, rows.shape[1] + 1).T

    @staticmethod
    def _fit(rows: np.ndarray, sides: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
        """Least squared hinge loss, both sides weighing the same, by accelerated descent."""
        rows = np.column_stack((rows, np.ones(len(rows))))
        share = np.where(sides > 0, 0.5 / (sides > 0).sum(), 0.5 / (sides < 0).sum())
        ahead = weights = np.zeros(rows.shape[1])
        for step in range(steps):
            short = np.maximum(0, 1 - sides * (rows @ ahead))
            slope = penalty * ahead - 2 * (share * sides * short) @ rows
            weights, old = ahead - slope / 4, weights
            ahead = weights + step / (step + 3) * (weights - old)
        return weights

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the winning class and its confidence, 0 to 1."""
        votes = np.zeros((len(rows), len(self.classes)))
        margins = rows @ self.weights[:-1] + self.weights[-1]
        for (i, j), margin in zip(self.pairs, margins.T):
            won = 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))
            votes[:, i] += (margin > 0) + won
            votes[:, j] += (margin <= 0) + 1 - won
        best = votes.argmax(axis=1)
        rivals = max(1, len(self.classes) - 1)
        return best, np.clip(votes.max(axis=1) / (2 * rivals), 0, 1) if self.pairs else np.ones(len(rows))


class LanguageModel:
    """Machines between families and, for each family, between its languages."""

    def __init__(self, rows: np.ndarray, languages: list[str], family_of: Mapping[str, str]):
        names = np.array(languages, dtype=object)
        families = np.array([family_of.get(x, x) for x in languages], dtype=object)
        self.families = PairwiseMachines(rows, families)
        self.within = {f: PairwiseMachines(rows[families == f], names[families == f])
                       for f in self.families.classes}

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(rows)
        languages = np.empty(len(rows), dtype=object)
        for number, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == number)
            if len(own):
                machines = self.within[name]
                best, sure = machines.predict(rows[own])
                languages[own] = [machines.classes[i] for i in best]
                score[own] = score[own] * sure
        return languages, score


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 500,
        family_of: Mapping[str, str] = FAMILY_OF) -> LanguageModel | None:
    """Learn from ``per_language`` distinct labelled texts of each language, or all if it has fewer.

    Those of least hash are taken. Rows without a language or without a letter are left out;
    without any others there is no model.
    """
    rows = (labelled.select(F.col(f"`{text}`").alias("t"), F.col(f"`{language}`").alias("l"))
            .where(F.col("l").isNotNull() & F.col("t").rlike(r"\p{L}"))
            .withColumn("h", F.xxhash64("t")))
    distinct = rows.select("l", "h").distinct()
    counts = {r["l"]: r["count"] for r in distinct.groupBy("l").count().collect()}
    if not counts:
        return None

    def up_to(bounds: dict) -> Column:
        return F.col("h") <= F.create_map(*[F.lit(x) for own in bounds.items() for x in own])[F.col("l")]

    # Hashes are spread evenly; over ten standard deviations more than needed reach the driver.
    enough = per_language + 10 * per_language ** 0.5 + 100
    near = up_to({name: min(1.0, enough / n) * 2.0 ** 64 - 2.0 ** 63 for name, n in counts.items()})
    least = defaultdict(list)
    for row in distinct.where(near).collect():
        least[row["l"]].append(row["h"])
    last = {name: sorted(own)[:per_language][-1] for name, own in least.items()}
    chosen = rows.where(up_to(last)).groupBy("l", "h").agg(F.first("t").alias("t"))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_frequencies(x).tobytes() if has_letter(x) else None
                          for x in texts], dtype=object)

    sample = sorted(chosen.select("l", "h", packed("t").alias("x")).where("x is not null").collect())
    if not sample:
        return None
    return LanguageModel(np.vstack([np.frombuffer(r["x"], np.float32) for r in sample]),
                         [r["l"] for r in sample], family_of)


def add_language(df: DataFrame, model: LanguageModel | None, text: str = "text",
                 found: str = "language") -> DataFrame:
    """Add the language of every whole text and a score of 0 to 1, as a struct ``found``.

    Texts that are null or have no letter are ``und`` with score 0, as are all without a model.
    An existing column named ``found`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # some kilobytes for each machine

    @F.pandas_udf("lang string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            names, scores = np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
            known = [i for i, x in enumerate(texts) if model is not None and has_letter(x)]
            for start in range(0, len(known), 1000):
                part = known[start:start + 1000]
                names[part], scores[part] = model.predict(
                    np.vstack([letter_frequencies(texts.iloc[i]) for i in part]))
            yield pd.DataFrame({"lang": names, "score": scores})

    return df.withColumn(found, language(F.col(f"`{text}`")))
