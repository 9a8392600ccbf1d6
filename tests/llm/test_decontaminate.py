"""Benchmark passages against a plain scan; all texts are made up."""

import random

from rowsmith.llm.decontaminate import cut_passages, find_passages, words_of


def plain(texts, items, window):
    phrases = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            phrases.setdefault(tuple(words[i:i + window]), set()).add(str(item))
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for phrase, holders in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i:i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found |= holders
        yield len(words), len(hit), sorted(found)


def test_random_texts_match_a_plain_scan(rows):
    r = random.Random(5)
    make = lambda n: "".join(r.choice(["a ", "b ", "C, ", "é-", "z9\n"]) for _ in range(n))
    items = [(i, make(r.choice([0, 2, 4, 7]))) for i in range(12)] + [(3, "a b a b"), (99, None)]
    texts = [make(r.randint(0, 60)) for _ in range(80)] + [None, "", "...", "a " * 3000]
    docs = rows(list(enumerate(texts)), "doc_id long, text string")
    for chars in (10, 1 << 20):  # several slices, one slice
        found = find_passages(docs, rows(items, "item_id long, text string"), window=4,
                              slice_chars=chars).orderBy("doc_id").collect()
        assert [(x.passages.n_words, x.passages.n_hit, x.passages["items"]) for x in found] == list(
            plain(texts, [i for i in items if i[1]], 4))


def test_passages_are_cut_from_the_text_and_other_columns_stay(rows):
    docs = rows([(1, "Keep this. One two three four! And this.", 7), (2, "clean", 8), (3, None, 9)],
                "doc_id long, text string, items int")
    found = find_passages(docs, rows([(1, "one TWO three"), (2, "two three four")],
                                     "item_id long, text string"), window=3)
    assert [tuple(x) for x in cut_passages(found).select("text", "items").collect()] == [
        ("Keep this. ! And this.", 7), ("clean", 8), (None, 9)]


def test_without_a_benchmark_or_documents_nothing_is_found(rows):
    docs = rows([(1, "one two")], "doc_id long, text string")
    nothing = rows([], "item_id long, text string")
    assert find_passages(docs, nothing).first().passages.n_words == 2
    assert find_passages(docs.limit(0), nothing).count() == 0
