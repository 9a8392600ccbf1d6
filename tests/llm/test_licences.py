"""Licence names against a plain scan; all texts are made up."""

import random

from rowsmith.llm.decontaminate import words_of
from rowsmith.llm.licences import NAMES, scan_licences


def plain(text):
    words = words_of(text)
    return sorted((i, label) for label, phrase in NAMES
                  for i in range(len(words)) if words[i:i + len(phrase.split())] == words_of(phrase))


def test_names_match_a_plain_scan(rows):
    r = random.Random(3)
    parts = ["under", "the", "MIT", "License,", "mit license", "Apache License", "version", "2",
             "cc", "by", "NC 4.0", "BY-NC", "é", "under the mit license"]
    texts = [" ".join(r.choice(parts) for _ in range(r.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "!!", "cc by nc " * 500]
    docs = rows(list(enumerate(texts)), "doc_id long, text string")
    for row in scan_licences(docs).collect():
        own = row.licences
        assert own.n_words == len(words_of(row.text))
        assert sorted((p.start, p.label) for p in own.places) == plain(row.text)
        assert {p.label for p in own.places} <= set(own.labels)
        assert 0 <= own.score <= 1 and (own.score > 0) == bool(own["labels"])


def test_notices_are_found_and_near_misses_are_not(rows):
    texts = ["This work is licensed under the GNU General Public License, version 3.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of it",
             "the general public asked for a license, version 3 of the gnu", "plain text"]
    found = scan_licences(rows([(t,) for t in texts], "text string")).collect()
    assert [row.licences["labels"] for row in found] == [["gpl-3"], ["mit"], [], []]
    assert scan_licences(rows([], "text string")).count() == 0


def test_standard_gpl_headers_name_their_version(rows):
    header = ("# {} is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU {} License as published by\n"
              "# the Free Software Foundation, {} of the License, or\n"
              "# (at your option) any later version.")
    wordings = [(("This program", "General Public", "either version 3"), ["gpl-3"]),
                (("This program", "General Public", "either version 2"), ["gpl-2"]),
                (("Tool version 2", "General Public", "version 3"), ["gpl-3"]),
                (("This program", "Affero General Public", "either version 3"), [])]
    texts = [(header.format(*parts), want) for parts, want in wordings]
    texts += [(f"licensed under the GNU General Public License, version {n}", [f"gpl-{n}"])
              for n in (2, 3)]
    for docs in (texts, *([text] for text in texts)):
        for row in scan_licences(rows(docs, "text string, want array<string>")).collect():
            assert row.licences["labels"] == row.want, row.text
