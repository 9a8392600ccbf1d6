"""Personal data patterns against plain ones, and what the tagger adds. All data are made up."""

import random
import re

import numpy as np

from rowsmith.llm import personal
from rowsmith.llm.tagger import Tagger


def plain(text):
    found = [(m.start(), m.end(), 0) for m in
             re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and personal.passes_luhn(digits):
            found.append((*m.span(), 2))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_match_plain_ones():
    r = random.Random(4)
    parts = ["a", "b.c", "@", "@", ".", "-", "+", "1", "25", "300", " ", "(", ")", "é", "_x",
             "4111 1111 1111 1111", "10.0.0.1", "+1 (803) 555-5351", "me@mail.example.com"]
    for _ in range(20_000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 14)))
        assert personal.pattern_spans(text) == plain(text), text
    long = "a" * 5000 + "@b.example " + "9" * 200_000 + " 1.2.3." + "0" * 9000 + "4"
    assert [s[2] for s in personal.pattern_spans(long)] == [0, 1]


def test_slopes_match_finite_differences():
    r = np.random.default_rng(1)
    tagger = Tagger(3, hidden=4)
    windows, tags = r.integers(0, 130, (3, 6)), r.integers(0, 3, (3, 6))

    def loss():
        scores, step = tagger.scores(windows), tagger.weights["step"]
        total = 0.0
        for own, gold in zip(scores, tags):
            paths = own[0]
            for t in range(1, 6):
                paths = np.log(np.exp(paths[:, None] + step).sum(axis=0)) + own[t]
            total += np.log(np.exp(paths).sum()) - own[range(6), gold].sum()
            total -= step[gold[:-1], gold[1:]].sum()
        return total / 3

    slopes = tagger._slopes(windows, tags)
    for name, weights in tagger.weights.items():
        where = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[where] += 1e-5
        up = loss()
        weights[where] -= 2e-5
        assert abs((up - loss()) / 2e-5 - slopes[name][where]) < 1e-5, name
        weights[where] += 1e-5


def test_spans_are_found_and_masked_in_a_table(rows):
    texts = [f"word number {i} call +1 (803) 555-{1000 + i} or write to me{i}@mail.example.com now"
             for i in range(60)]
    odd = [None, "", "nothing here", "call (803) 555-5351 today", "x" * 50_000]
    docs = rows([*enumerate(texts + odd)], "doc_id long, text string")
    tagger = personal.train(docs)
    found = personal.find_personal(docs, tagger)
    masked = {r.doc_id: r.text for r in personal.mask_personal(found).collect()}
    assert masked[3] == "word number 3 call <phone> or write to <email> now"
    assert [masked[60], masked[61], masked[62], masked[64]] == [None, "", "nothing here", "x" * 50_000]
    for row in found.collect():
        base = [(s.start, s.end, personal.KINDS.index(s.kind)) for s in row.personal.base]
        assert base == plain(row.text or "")
        assert set(row.personal.base) <= set(row.personal.spans)
    assert personal.train(docs.limit(0)) is None
    assert personal.find_personal(docs.limit(0), None).count() == 0


def test_training_sees_more_than_copies(rows, monkeypatch):
    shown = []
    monkeypatch.setattr(personal.Tagger, "learn", lambda self, windows, tags: shown.append(windows) or self)
    copies = ["the same call to +1 (803) 555-5351 every time"] * 3000
    others = [f"text {i:04} of mail{i}@mail.example.com" for i in range(500)]
    docs = rows([*enumerate(copies + others)], "doc_id long, text string")
    personal.train(docs, sample=300)
    assert len({tuple(w) for w in shown[0].tolist()}) > 250
    # The last place of a long text counts as much as the first.
    late = [f"{'1 ' * 300}{'word ' * 30}{i}@mail.example.com" for i in range(40)]
    personal.train(rows([*enumerate(late)], "doc_id long, text string"))
    assert any(ord("@") in w for w in shown[1].tolist())
