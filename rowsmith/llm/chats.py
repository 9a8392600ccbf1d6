"""Chats with illegal role sequences, repaired at the least cost and rendered turn by turn.

A legal chat is an optional system turn, then user and assistant turns in alternation. Dynamic
programming over these few states chooses which turns to merge with the one before, to give
another role, or to precede with an empty turn. The cost of any stretch of turns is a small table
from state to state, and tables of neighbouring stretches combine, so a long chat is repaired in
blocks whose first and last states are settled between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: States are the role of the last turn, from 1; a chat starts in state 0.
START = 0
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 1.0
END = "<|end|>\n"


def _steps(role: str | None) -> dict[tuple[int, int], tuple[float, str, int]]:
    """Cost, action and inserted state (or 0) of the cheapest way between two states."""
    steps = {}
    for state in FOLLOWS:
        for to in (1, 2, 3):
            own = 0.0 if role == ROLES[to - 1] else RELABEL if role in ROLES else NAME
            ways = [(own, "relabel" if own else "keep", 0)] if to in FOLLOWS[state] else []
            ways += [(own + INSERT, "insert", between) for between in FOLLOWS[state]
                     if to in FOLLOWS[between]]
            ways += [(own + MERGE, "merge", 0)] if state == to else []
            if ways:
                steps[state, to] = min(ways)
    return steps


STEPS = {role: _steps(role) for role in (*ROLES, None)}
TABLES = {role: np.array([[steps.get((a, b), (np.inf,))[0] for b in range(4)] for a in range(4)])
          for role, steps in STEPS.items()}


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least costs over two stretches from those of each."""
    return (a[:, :, None] + b[None]).min(axis=1)


def best_states(tables: list[np.ndarray], enter: int, leave: int | None) -> list[int]:
    """The states after each table on the cheapest way; ``leave`` fixes the last one."""
    costs, came = np.full(4, np.inf), []
    costs[enter] = 0
    for table in tables:
        ways = costs[:, None] + table
        came.append(ways.argmin(axis=0))
        costs = ways.min(axis=0)
    states = [int(costs.argmin()) if leave is None else leave]
    for back in reversed(came[1:]):
        states.append(int(back[states[-1]]))
    return states[::-1]


def _known(role: str | None) -> str | None:
    role = role.strip().lower() if role else None
    return role if role in ROLES else None


def render(roles: list, texts: list, enter: int = START, leave: int | None = None) -> list[tuple]:
    """Role, action and text with markers of every turn; joined, the texts are the whole chat.

    Blocks but the last one give the state in which they ``leave`` the chat open.
    """
    known, state, out = list(map(_known, roles)), enter, []
    opened = lambda to: f"<|{ROLES[to - 1]}|>\n"
    for role, text, to in zip(known, texts, best_states([TABLES[r] for r in known], enter, leave)):
        _, action, between = STEPS[role][state, to]
        if action == "merge":
            shown = "\n" + (text or "")
        else:
            shown = END * (state != START) + (opened(between) + END) * bool(between)
            shown += opened(to) + (text or "")
        out.append([ROLES[to - 1], action, shown])
        state = to
    if leave is None and out:
        out[-1][2] += END
    return list(map(tuple, out))


def _fragments(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, list]]:
    """Rows of each chat and block, which stand together."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    yield from groupby(rows, key=lambda row: (row.chat, row.block))


def repair_chats(df: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", block: int = 1000) -> DataFrame:
    """One row for every distinct turn: chat, ``turn``, ``block``, ``place``, ``role``,
    ``action`` (keep, merge, relabel or insert: an empty turn goes first) and ``rendered``.

    A chat's ``rendered`` texts joined in order of ``block`` and ``place`` are the repaired chat.
    Turns are in order of their number, then of role and text; those without a number come last.
    A role that is null or unknown is named by what fits; a null text is empty. Rows equal in
    all four columns are one turn, and rows without a chat id form one chat. Other columns are
    left out.

    A block holds the turns of ``block`` successive numbers, so no task needs a whole long chat.
    """
    kinds = {c: df.schema[c].dataType.simpleString() for c in (chat, turn)}
    number = F.col(f"`{turn}`").cast("long")
    rows = (df.select(F.col(f"`{chat}`").cast("string").alias("chat"),
                      F.coalesce(F.floor(number / block), F.lit((1 << 63) - 1)).alias("block"),
                      number.alias("number"), F.col(f"`{turn}`").cast("string").alias("turn"),
                      F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text")).distinct())
    long = rows.groupBy("chat").agg(F.count_distinct("block").alias("n")).where("n > 1")
    order = ["chat", "block", "number", "role", "text"]

    def costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for (name, part), turns in _fragments(batches):
            table = None
            for row in turns:
                own = TABLES[_known(row.role)]
                table = own if table is None else combine(table, own)
            out.append((name, part, table.ravel()))
        yield pd.DataFrame(out, columns=["chat", "block", "table"])

    def settle(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        states = best_states([np.reshape(t, (4, 4)) for t in blocks["table"]], START, None)
        leave = [*states[:-1], -1]
        return blocks[["chat", "block"]].assign(enter=[START, *states[:-1]], leave=leave)

    in_long = rows.join(long.select(F.col("chat").alias("c")), F.col("chat").eqNullSafe(F.col("c")),
                        "left_semi")
    ends = (in_long.repartition("chat", "block").sortWithinPartitions(*order)
            .mapInPandas(costs, "chat string, block long, table array<double>")
            .groupBy("chat").applyInPandas(settle, "chat string, block long, enter int, leave int")
            .select(F.col("chat").alias("c"), F.col("block").alias("b"), "enter", "leave"))

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        columns = ["chat", "turn", "block", "place", "role", "action", "rendered"]
        for (name, part), turns in _fragments(batches):
            turns = list(turns)
            leave = None if turns[0].leave < 0 else int(turns[0].leave)
            shown = render([t.role for t in turns], [t.text for t in turns], int(turns[0].enter), leave)
            out += [(name, t.turn, part, i, *own) for i, (t, own) in enumerate(zip(turns, shown))]
            if len(out) > 5000:
                yield pd.DataFrame(out, columns=columns)
                out = []
        yield pd.DataFrame(out, columns=columns)

    placed = (rows.join(ends, F.col("chat").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")), "left")
              .drop("c", "b").fillna({"enter": START, "leave": -1}))
    done = placed.repartition("chat", "block").sortWithinPartitions(*order).mapInPandas(
        repaired, "chat string, turn string, block long, place int, role string, action string, "
                  "rendered string")
    return done.select(F.col("chat").cast(kinds[chat]).alias(chat),
                       F.col("turn").cast(kinds[turn]).alias(turn),
                       "block", "place", "role", "action", "rendered")
