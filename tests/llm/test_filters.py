"""Filter interactions against applying every order to made-up documents."""

import random
from collections import Counter
from itertools import permutations

import pytest

from rowsmith.llm.filters import FILTERS, TextTrie, failed_filters, interactions, shared_length


def fails(text, id, docs):
    words = text.split()
    return "".join(letter for letter, failed in zip(FILTERS, (
        len(words) < 50, len(set(words)) < 0.65 * len(words),
        sum("A" <= c <= "Z" for c in text) > 0.05 * len(text), any(c in "#$%&*|" for c in text),
        any((other or "") == text and i < id for i, other, *_ in docs))) if failed)


def made_up(seed):
    r = random.Random(seed)
    opening = "the same long opening of very many texts " * 30
    texts = [None, "", " ", "one", "É" * 30 + "AB", "x" * 5000]
    for _ in range(60):
        text = " ".join(r.choice(["lorem", "Ipsum", "dolor", "SIT", "a", "b", "#"][:r.randint(1, 7)]) + str(
            r.randrange(r.choice([3, 500]))) for _ in range(r.choice([3, 49, 50, 80])))
        texts += [opening * r.randint(0, 1) + text] * r.choice([1, 1, 2, 9])
    r.shuffle(texts)
    return [(i * 37 % 1009, t, r.choice(["web", "books", None])) for i, t in enumerate(texts)]


def test_failed_filters_match_plain_rules(rows):
    docs = made_up(1)
    table = rows([(*d, 7) for d in docs], "doc_id long, text string, source string, failed int")
    for parts in (1, 13):
        found = failed_filters(table.repartition(3), parts=parts).collect()
        assert len(found) == len(docs)
        got = {r["id"]: (r["part"], "".join(f for i, f in enumerate(FILTERS) if r["failed"] >> i & 1)) for r in found}
        assert got == {i: (part or "", fails(t or "", i, docs)) for i, t, part in docs}


def test_interactions_match_every_order(rows):
    docs = made_up(2)
    labels = {i: (i % 3 == 0, i % 5 == 0) for i, *_ in docs if i % 2}
    table = rows(docs, "doc_id long, text string, source string")
    marks = rows([(i, *m) for i, m in labels.items()] + [(None, True, True), (4, None, None)],
                 "id long, good boolean, toxic boolean")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in
             interactions(failed_filters(table, parts=4), marks).collect()}
    assert len(found) == 3 * 120 * 5
    failed = {i: (part or "", fails(t or "", i, docs)) for i, t, part in docs}
    want, removed_by = {}, Counter()
    for order in permutations(FILTERS):
        for part in ("web", "books", ""):
            left = {i: f for i, (p, f) in failed.items() if p == part}
            every = dict(left)
            for step, letter in enumerate(order, start=1):
                lost = [i for i, f in left.items() if letter in f]
                gone = sum(letter in f for i, f in every.items() if i not in left)
                left = {i: f for i, f in left.items() if letter not in f}
                removed_by[part, letter] += len(lost)
                want[part, "".join(order), step] = (
                    len(left), len(lost), gone, sum(f == letter for f in every.values()),
                    sum(labels.get(i, (0, 0))[0] for i in lost), sum(labels.get(i, (0, 0))[1] for i in lost))
    assert found == {key: (*counts, removed_by[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}


def test_trie_keeps_only_the_path_to_the_last_text():
    texts = sorted(["", "a", "ab", "ab", "abc", "abd", "b", "ba" * 50] + [f"ab{i:05}" for i in range(500)])
    trie, ids = TextTrie(), []
    for id, text in enumerate(texts):
        ids += trie.add(text, -id)
        assert len(trie.path) < 10
    least = {text: -id for id, text in enumerate(texts)}
    assert sorted(ids + trie.close()) == sorted(least.values())


@pytest.mark.parametrize("a, b, shared", [("", "", 0), ("", "x", 0), ("ab", "ac", 1), ("abc", "abc", 3), ("ab", "abc", 2)])
def test_shared_length(a, b, shared):
    assert shared_length(a, b) == shared


def test_repeated_and_missing_ids(rows):
    table = rows([(1, "same", "a"), (1, "same", "a"), (2, "same", "a"), (2, "other", "a"), (None, "same", "a"),
                  (None, "new", "a"), (None, "new", "a")], "doc_id long, text string, source string")
    copies = [(r["id"], bool(r["failed"] & 16)) for r in failed_filters(table).collect()]
    assert Counter(copies) == Counter([(1, False), (1, False), (2, True), (2, False), (None, True),
                                       (None, False), (None, False)])


def test_no_documents(rows):
    failed = failed_filters(rows([], "doc_id long, text string, source string"))
    assert interactions(failed, rows([], "id long, good boolean, toxic boolean")).count() == 0
