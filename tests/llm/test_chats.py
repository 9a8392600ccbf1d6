"""Chat repair against a search over all ways; all chats are made up."""

import random

from rowsmith.llm.chats import FOLLOWS, STEPS, _known, repair_chats


def least_cost(roles):
    ways = {0: 0.0}
    for role in roles:
        new = {}
        for state, cost in ways.items():
            for (a, b), (own, *_) in STEPS[_known(role)].items():
                if a == state:
                    new[b] = min(new.get(b, 1e9), cost + own)
        ways = new
    return min(ways.values())


def test_long_and_short_chats_are_legal_and_cheapest(rows):
    r = random.Random(6)
    names = ["user", "assistant", "system", "Tool", None, "User ", "assistant"]
    chats = {i: [r.choice(names) for _ in range(r.choice([1, 2, 5, 40]))] for i in range(60)}
    data = [(c, t, role, f"text {t}", 1) for c, own in chats.items() for t, role in enumerate(own)]
    done = repair_chats(rows(data, "conv_id long, turn long, role string, text string, chat int"),
                        block=7).toPandas()
    assert len(done) == len(data)
    price = {"keep": 0, "merge": 1, "relabel": 0, "insert": 2}
    for chat, own in done.sort_values(["block", "place"]).groupby("conv_id"):
        whole = "".join(own["rendered"])
        states = [["system", "user", "assistant"].index(x.split("|>")[0]) + 1
                  for x in whole.split("<|")[1:] if not x.startswith("end")]
        assert all(b in FOLLOWS[a] for a, b in zip([0, *states], states))
        assert whole.count("<|end|>") == len(states)
        renamed = [3 if _known(a) else 1 for a, b in zip(chats[chat], own["role"]) if _known(a) != b]
        cost = sum(price[a] for a in own["action"]) + sum(renamed)
        assert cost == least_cost(chats[chat])


def test_odd_rows(rows):
    schema = "conv_id long, turn long, role string, text string"
    data = [(1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "hi"), (1, None, None, "x"),
            (None, 1, "assistant", "yes")]
    done = repair_chats(rows(data, schema)).orderBy("conv_id", "block", "place").collect()
    assert ["".join(r.rendered for r in done if r.conv_id == c) for c in (None, 1)] == [
        "<|user|>\nhi<|end|>\n<|assistant|>\nyes<|end|>\n",
        "<|user|>\n<|end|>\n<|assistant|>\nx<|end|>\n"]
    assert repair_chats(rows([], schema)).count() == 0
