"""Fingerprints and their groups against plain code over all pairs; all texts are made up."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from rowsmith.llm import simhash
from rowsmith.llm.simhash import fingerprint, near_copies


def plain(text):
    words = (text or "").encode().lower().split()
    k = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(len(words) - k + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows):
    group = {fp: fp for _, fp in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {fp: new if g == old else g for fp, g in group.items()}
    least = {g: min(i for i, fp in rows if group[fp] == g) for g in group.values()}
    return sorted((i, f"{fp:016x}", least[group[fp]]) for i, fp in rows)


def test_groups_of_texts(rows):
    r = random.Random(1)
    texts = [None, "", " \n", "One", "one", "two  words", "TWO words", "É é", "a b " * 40000]
    for _ in range(15):
        own = [f"w{r.randrange(900)}" for _ in range(r.choice([4, 60, 900]))]
        for _ in range(r.choice([1, 4, 12])):
            copy = list(own)
            for _ in range(r.choice([0, 1, 2])):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    table = rows([(*d, "x") for d in docs], "doc_id long, text string, fp string")
    assert sorted(map(tuple, near_copies(table).collect())) == groups([(i, plain(t)) for i, t in docs])


@pytest.mark.parametrize("crowd", [1, 3, 1000])
def test_groups_of_crowded_fingerprints(rows, monkeypatch, crowd):
    # Made-up fingerprints stand in the text column, so that they lie as close as the test needs.
    r = random.Random(2)
    prints = [0, 1 << 63, (1 << 63) | 1, (1 << 64) - 1]
    for _ in range(12):
        centre = r.getrandbits(64)
        for _ in range(r.choice([1, 3, 30])):
            value = centre
            for _ in range(r.randint(0, 5)):
                value ^= 1 << r.randrange(64)
            prints.append(value)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    table = rows([(signed(v),) for v in dict.fromkeys(prints)], "fp long")
    steps = simhash.Steps(table.sparkSession)
    links = simhash._links(table, steps, crowd)
    found = simhash.connected_components(table, links, "fp", "point")
    got = {}
    for fp, component in found.collect():
        got.setdefault(component, set()).add(fp & ((1 << 64) - 1))
    want = {}
    for i, fp, least in groups(list(enumerate(dict.fromkeys(prints)))):
        want.setdefault(least, set()).add(int(fp, 16))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_hash_is_the_one_of_spark(spark):
    text = "One two, three"
    hashed = spark.range(1).select(F.xxhash64(F.lit(text.lower()))).first()[0]
    assert fingerprint(text) == hashed & ((1 << 64) - 1) or fingerprint(text) == hashed


def test_no_documents(rows):
    assert near_copies(rows([], "doc_id long, text string")).count() == 0
