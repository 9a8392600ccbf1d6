"""Nearest vectors against all pairs."""

import math

import numpy as np

from rowsmith.llm.neighbours import nearest


def test_all_pairs(rows):
    r = np.random.default_rng(8)
    data = [(i, [float(x) for x in r.choice([-1.0, 0.25, 0.5, 3.0], 5)], 0.0) for i in range(300)]
    odd = [(900, None), (901, [0.0] * 5), (902, [math.nan] * 5), (903, [1.0, None, 1.0, 1.0, 1.0]),
           (904, [math.inf] * 5), (905, [1.0, 1.0]), (5, [3.0] * 5), (906, [])]
    table = rows([*data, *[(*x, 0.0) for x in odd]],
                 "vec_id long, embedding array<double>, score double")
    first = {i: v for i, v, _ in data}
    first[5] = min(first[5], [3.0] * 5)
    for block in (40, 8192):
        found = nearest(table.where("vec_id % 20 = 5"), table, k=7, block=block).collect()
        for query in (i for i in first if i % 20 == 5):
            plain = sorted((-sum(a * b for a, b in zip(first[query], v)), i)
                           for i, v in first.items() if i != query)[:7]
            own = sorted((x.rank, x.vec_id, x.score) for x in found if x.query_id == query)
            assert own == [(n, i, -s) for n, (s, i) in enumerate(plain, start=1)]
        assert {x.query_id for x in found} == {i for i in first if i % 20 == 5}
    assert nearest(table.limit(0), table).count() == 0
    assert nearest(table.where("vec_id = 905"), table).count() == 0
