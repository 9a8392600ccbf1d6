"""Hard negatives against plain code over all pairs; all vectors are made up."""

import random

import pytest
from pyspark.sql import functions as F

from rowsmith.llm.negatives import hard_negatives


def plain(rows, is_anchor, positives=5, negatives=3):
    out = []
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in rows
                        if j != i and len(w) == len(v))
        for best, p, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(-s, j) for s, j, other in scored if other != label and 50 * -best <= 100 * -s <= 95 * -best]
            out += [(i, p, rank, j, -best, s) for rank, (s, j) in enumerate(near[:negatives], start=1)]
    return sorted(out)


@pytest.mark.parametrize("size, largest, block", [(3, 2, 16), (8, 40, 50), (4, 1 << 29, 8192)])
def test_negatives_match_all_pairs(rows, size, largest, block):
    r = random.Random(size)
    vectors = [[r.randint(-largest // 3, largest) for _ in range(size)] for _ in range(150)]
    vectors += [vectors[3]] * 40 + [[0] * size] * 3 + [[1] * (size + 1)] * 4
    data = [(i * 7 % 997, r.choice([0, 0, 0, 1, 2]), v) for i, v in enumerate(vectors)]
    odd = [(5000, None, vectors[0]), (5001, 1, None), (5002, 1, [None] * size), (None, 1, vectors[0]), (5003, 1, [])]
    table = rows([(*d, "x") for d in data + data[:9] + odd], "vec_id long, label int, vector array<long>, score string")
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == plain(data, lambda i: i % 5 == 0)


def test_no_vectors(rows):
    empty = rows([], "vec_id long, label int, vector array<long>")
    assert hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0
