"""Parsing, rules and learned templates of urls; all hosts are made up."""

import math
import random
from collections import Counter, defaultdict

import pytest

from rowsmith.llm.urls import judge_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]


def judged(table, **options):
    return {r.url: tuple(r.judged) for r in judge_urls(table, RULES, **options).collect()}


def test_parts_and_longest_rule(rows):
    urls = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "x://b.net/en/": ("b.net", "/en/", "net/", "block"),
        "http://b.net": ("b.net", "", None, "allow"),
        "http://b.net?u=c://d/": ("b.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "HTTP://example.com/de/\n1": ("example.com", "/de/\n1", "example.com/de/", "block"),
        "no host": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "http://É.NET/": ("É.net", "/", "net/", "block"),
    }
    table = rows([(u, 1) for u in urls], "url string, host int")
    assert judged(table) == urls
    assert judge_urls(table.limit(0), RULES).count() == 0


def test_templates_learn_from_labels(rows):
    data = [(f"http://shop.example.org/{part}/{i}", int(part == "win") if i < 60 else None)
            for part in ("win", "news") for i in range(100)]
    found = judged(rows(data, "url string, label int"), label="label")
    assert found["http://shop.example.org/win/99"][3] == "block"
    assert found["http://shop.example.org/news/99"][3] == "allow"


def test_one_section_does_not_condemn_the_others(rows):
    # 41 sections, each under 5 % of the host's urls; a rule blocks one of them.
    data = [(f"http://big.example.com/{part}/{i}",) for part in ["de"] + [f"s{k}" for k in range(40)] for i in range(50)]
    found = judged(rows([(u, 1, 2) for u, in data], "url string, bad int, _bad int"))
    assert {u for u, j in found.items() if j[3] == "block"} == {u for u, in data if "/de/" in u}


def test_other_hosts_are_heard_where_reasons_differ(rows):
    parts = {"a.net": ["de", "es"], "b.example.com": ["de"], "c.example.org": ["de", "es", "it"]}
    table = rows([(f"http://{host}/{part}/{i}", 1) for host, own in parts.items() for part in own for i in range(60)],
                 "url string, n int")
    blocked = {tuple(u.split("/")[2:4]) for u, j in judged(table).items() if j[3] == "block"}
    assert blocked == {("a.net", "de"), ("a.net", "es"), ("b.example.com", "de"), ("c.example.org", "de")}


def plain_verdicts(urls, depth=4, share=0.05, purity=0.8, smoothing=5.0, evidence=20):
    """The template tree over (host, segments, label) in plain Python, each url with its own label."""
    template = {url: () for url in urls}
    for level in range(depth):
        counts = defaultdict(Counter)
        for url, old in template.items():
            counts[url[0], old][url[1][level] if level < len(url[1]) else None] += 1
        for url, old in list(template.items()):
            below = counts[url[0], old]
            if level < len(url[1]):
                part = url[1][level]
                template[url] = old + (part if below[part] >= max(3, share * below.total()) else "*",)

    def judge(group):
        known = [(url, label, reason) for url, (label, reason) in group if label is not None]
        wild = [i for i, part in enumerate(template[group[0][0]]) if part == "*"]
        narrow = any(len({url[1][i] for url, *_ in known}) == 1 for i in wild)
        return sum(k[1] for k in known), len(known), narrow, len({k[2] for k in known}) > 1

    branches, everywhere = defaultdict(list), defaultdict(list)
    for url, label in urls.items():
        branches[url[0], template[url]].append((url, label))
        everywhere[template[url]].append((url, label))
    judged = {key: judge(group) for key, group in branches.items()}
    prior = (sum(j[0] for j in judged.values()) + 1) / (sum(j[1] for j in judged.values()) + 2)
    is_bad = lambda b, n: n > 0 and (b + smoothing * prior) / (n + smoothing) >= purity
    hosts, merged = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    own = {key: j for key, j in judged.items() if j[1] and not j[2]}
    for (host, _), (b, n, *_) in own.items():
        hosts[host][0] += b
        hosts[host][1] += n
    branch = {}
    for (host, name), (b, n, *_) in own.items():
        p = (hosts[host][0] + 1) / (hosts[host][1] + 2)
        alike = n >= evidence and abs(b / n - p) <= 2 * math.sqrt(p * (1 - p) / n)
        branch[host, name] = host, () if alike else name
        merged[branch[host, name]][0] += b
        merged[branch[host, name]][1] += n
    shared = {name for name, group in everywhere.items() if any(p != "*" for p in name)
              for b, n, narrow, agreed in [judge(group)] if is_bad(b, n) and agreed and not narrow}
    return {url for url in urls for key in [(url[0], template[url])]
            if (key in branch and is_bad(*merged[branch[key]])) or (judged[key][1] == 0 and key[1] in shared)}


@pytest.mark.parametrize("seed", [1, 2])
def test_templates_match_plain_code(rows, seed):
    r = random.Random(seed)
    urls = {}
    for h in range(12):
        host, odds = f"h{h}.example.org", {part: r.choice([0, 0.5, 1, 1, None]) for part in "abcdef"}
        for i in range(r.choice([5, 60, 300])):
            part = r.choice("abcdef"[:r.randint(1, 6)])
            odd = odds[part]
            label = None if odd is None or r.random() < 0.3 else int(r.random() < odd)
            urls[host, tuple([part, *[f"x{r.randrange(99)}" for _ in range(r.randint(0, 2))], str(i)])] = (
                label, host if label is not None else None)
    table = rows([("http://" + "/".join([host, *path]), label) for (host, path), (label, _) in urls.items()],
                 "url string, label int")
    found = judge_urls(table, [], label="label").where("judged.verdict = 'block'").select("url").collect()
    want = {"http://" + "/".join([host, *path]) for host, path in plain_verdicts(urls)}
    assert {row.url for row in found} == want and want
