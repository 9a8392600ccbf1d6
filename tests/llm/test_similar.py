"""Groups of similar texts against a comparison of all pairs; all texts are made up."""

import random

import pytest
from pyspark.sql import GroupedData

from rowsmith.llm.similar import gram_set, similar_groups


def plain(docs, words, percent):
    sets = []
    for _, text in docs:
        own = (text or "").lower().split()
        k = min(words, len(own))
        sets.append({tuple(own[i:i + k]) for i in range(len(own) - k + 1)} if own else set())
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(docs[i][0] for i in range(len(docs)) if group[i] == g) for g in set(group)}
    return sorted((doc[0], len(s), least[g]) for doc, s, g in zip(docs, sets, group))


def made_up(seed):
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdef") for _ in range(r.randint(1, 4)))
    passage = [word() for _ in range(40)]
    texts = [None, "", "  \n", "one", "ONE", "two words", "Two  words", "a " * 3000]
    for _ in range(12):
        own = [word() for _ in range(r.choice([5, 30, 60, 120]))]
        own = own + passage if r.random() < 0.6 else own
        for _ in range(r.choice([1, 2, 5, 25])):
            copy = list(own)
            for _ in range(r.choice([0, 0, 1, 2, 4])):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words, percent, crowd", [(3, 90, 4), (5, 80, 50), (3, 80, 2)])
def test_groups_match_all_pairs(rows, words, percent, crowd):
    docs = made_up(crowd)
    table = rows([(*d, "x") for d in docs], "doc_id long, text string, key string")
    found = similar_groups(table, words, percent, crowd=crowd, tile=16)
    assert sorted(map(tuple, found.collect())) == plain(docs, words, percent)


def test_no_documents(rows):
    assert similar_groups(rows([], "doc_id long, text string")).count() == 0


def test_long_ngrams_come_first():
    common, rare = "it is of the in an to as by", "remarkable unmistakable circumstances"
    for text in (f"{common} {rare} {common}", f"{rare} {common}"):
        assert gram_set(text, 3)[0] == gram_set(rare, 3)[0]
    grams = gram_set(f"{common} {rare} {common}", 3)
    assert len(grams) == 7 + 5 and len(set(gram_set(common, 3)) & set(grams[-7:])) == 7


def test_large_groups_of_near_copies_are_not_compared_pair_by_pair(rows, monkeypatch):
    r = random.Random(5)
    base = [str(r.random()) for _ in range(200)]
    texts = [" ".join(base[:i] + ["changed", str(i)] + base[i + 1:]) for i in range(0, 200)]
    compared, apply = [], GroupedData.applyInPandas
    monkeypatch.setattr(GroupedData, "applyInPandas",
                        lambda self, *how: compared.append(self._df.count()) or apply(self, *how))
    found = similar_groups(rows(list(enumerate(texts)), "doc_id long, text string"), tile=8)
    assert {g.component_id for g in found.collect()} == {0}
    assert 200 <= sum(compared) < 3 * 200
