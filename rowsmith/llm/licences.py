"""Licences in texts, found through a positional index of their rarest words.

Every template is a notice of some words. A file's words that are rarest over the whole corpus
vote for the templates that hold them, each for the place where the notice would begin; where
enough votes for one beginning meet, the template's key phrases are verified word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.decontaminate import words_of

#: Short phrases that name a licence: label and words.
NAMES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Notices: label, text, and the key phrases that must stand in it word for word.
NOTICES = [
    ("gpl-3", "licensed under the GNU General Public License, version 3",
     ["gnu general public license", "version 3"]),
    ("gpl-2", "licensed under the GNU General Public License, version 2",
     ["gnu general public license", "version 2"]),
    # The files' standard header puts the publisher between the licence and its version.
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software "
     "Foundation, either version 3 of the License",
     ["gnu general public license", "as published by the free software foundation", "version 3"]),
    ("gpl-2", "under the terms of the GNU General Public License as published by the Free Software "
     "Foundation; either version 2 of the License",
     ["gnu general public license", "as published by the free software foundation", "version 2"]),
    ("lgpl", "licensed under the GNU Lesser General Public License",
     ["gnu lesser general public license"]),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license", "2 0"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy",
     ["permission is hereby granted free of charge"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification",
     ["redistribution and use in source and binary forms"]),
]


class TemplateIndex:
    """Postings of template words by position, with the key phrases that each must hold."""

    def __init__(self, names=(), notices=()):
        split = lambda text: tuple(words_of(text))
        self.templates = [(label, split(text), [split(text)], True) for label, text in names]
        self.templates += [(label, split(text), [split(p) for p in phrases], False)
                           for label, text, phrases in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _, _) in enumerate(self.templates):
            for at, word in enumerate(words):
                self.postings[word].append((number, at))

    def choose(self, frequency: dict[bytes, int], per_template: int) -> dict:
        """Postings of each template's ``per_template`` rarest words only."""
        rare: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, phrases, _) in enumerate(self.templates):
            key_words = {w for phrase in phrases for w in phrase}
            ranked = sorted(key_words, key=lambda w: (frequency.get(w, 0), w))[:per_template]
            for at, word in enumerate(words):
                if word in ranked:
                    rare[word].append((number, at))
        return dict(rare)

    def scan(self, words: list[bytes], rare: dict) -> list[tuple[str, int, int, bool, float]]:
        """Label, first word, words, whether it is a name, and share of words that agree."""
        votes: Counter[tuple[int, int]] = Counter()
        for at, word in enumerate(words):
            if word in rare:
                votes.update((number, at - offset) for number, offset in rare[word])
        need = Counter(number for places in rare.values() for number, _ in places)
        found = []
        for (number, start), count in votes.items():
            label, template, phrases, name = self.templates[number]
            if count < need[number] * (1 if name else 0.5) or start < 0 and name:
                continue
            own = words[max(0, start):start + len(template) + 1]
            if all(any(tuple(own[i:i + len(p)]) == p for i in range(len(own) - len(p) + 1))
                   for p in phrases):
                if name and tuple(words[start:start + len(template)]) != template:
                    continue
                agree = sum(a == b for a, b in zip(words[max(0, start):], template[-min(0, start):]))
                found.append((label, max(0, start), len(template), name, agree / len(template)))
        return found


def scan_licences(df: DataFrame, names: list = NAMES, notices: list = NOTICES,
                  text: str = "text", found: str = "licences",
                  rare_words: int = 2) -> DataFrame:
    """Add the licences that each whole text names, as a struct column ``found``.

    It holds ``n_words``, ``places`` (label, first word and number of words of every phrase of
    ``names``, in text order), ``labels`` (distinct labels of names and notices, sorted) and
    ``score`` (the largest share of a template's words that stand in their places, 0 without any).
    Null, empty and wordless texts have no licences. An existing column ``found`` is replaced.

    A first pass counts in how many texts every template word stands; it returns one row for each
    of these words. The second pass looks up each template's ``rare_words`` rarest ones.
    """
    index = TemplateIndex(names, notices)
    vocabulary = frozenset(index.postings)

    @F.pandas_udf("array<string>")
    def own_words(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode() for w in vocabulary.intersection(words_of(x))]
                          for x in texts], dtype=object)

    counted = (df.select(F.explode(own_words(F.col(f"`{text}`"))).alias("word"))
               .groupBy("word").count().collect())
    rare = index.choose({row["word"].encode(): row["count"] for row in counted}, rare_words)

    @F.pandas_udf("n_words long, places array<struct<label:string,start:long,words:long>>, "
                  "labels array<string>, score double")
    def licences(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for words in map(words_of, texts):
                hits = sorted(index.scan(words, rare), key=lambda hit: hit[1])
                out.append((len(words),
                            [{"label": h[0], "start": h[1], "words": h[2]} for h in hits if h[3]],
                            sorted({h[0] for h in hits}), max([h[4] for h in hits], default=0.0)))
            yield pd.DataFrame(out, columns=["n_words", "places", "labels", "score"])

    return df.withColumn(found, licences(F.col(f"`{text}`")))
