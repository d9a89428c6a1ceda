"""Faults in chat conversations, and the cheapest edits that repair them.

A conversation is well formed if its roles are an optional system turn followed by one or
more exchanges of user and assistant, or if it is empty. Turns may be kept, given another
role, deleted, or inserted without text, at the costs in :data:`COSTS`. The cheapest edits are
a shortest path over a lattice of turns and roles, found by the auction algorithm of
Bertsekas, "An Auction Algorithm for Shortest Paths" (SIAM J. Optimization 1991): a path is
extended along arcs whose cost is the difference of their ends' prices, and contracted where
there is none, after raising the price of its last node. The final prices mark the arcs of
all cheapest paths; of these, the one whose edits come first in the alphabet is taken.

Spark finds the faults and puts the repaired turns together; Python sees one character a turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COSTS = {"keep": 0, "rerole": 1, "delete": 2, "insert": 5, "truncated turn left in": 5}

#: What the turns so far end in: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The exchange turn that can follow each state.
_NEXT = [USER, USER, ASSISTANT, USER]
_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Turns between nodes with final prices, which keeps the work in proportion to the turns.
BLOCK = 32

#: One character a turn: the first letter of its role or "-", in upper case or "_" if truncated; "x" must go.
_DELETE, _OTHER, _OTHER_TRUNCATED = "x", "-", "_"


def _arcs(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits at ``turn`` ("" at the end) as (initial, cost, turns taken, state after), by initial."""
    arcs = [("I", COSTS["insert"], 0, _NEXT[state])]
    if turn:
        arcs.append(("D", COSTS["delete"], 1, state))
    if turn and turn != _DELETE:
        extra = COSTS["truncated turn left in"] if turn.isupper() or turn == _OTHER_TRUNCATED else 0
        arcs.append(("R", COSTS["rerole"] + extra, 1, _NEXT[state]))
        if (state, turn.lower()) in _AFTER:
            arcs.append(("K", COSTS["keep"] + extra, 1, _AFTER[state, turn.lower()]))
    return sorted(arcs)


_ARCS = {turn: [_arcs(turn, state) for state in range(4)] for turn in ["", *"xsuaSUA-_"]}


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost and initials of the cheapest edits of a coded conversation, and what they leave.

    What is left is given by two lists: the number of each turn, from 1, or 0 for an inserted
    one, and its new role, or None where the turn keeps its own.
    """
    end = 4 * len(turns)
    arcs = [[(letter, cost, 4 * (at + taken) + after) for letter, cost, taken, after in _ARCS[turn][state]]
            for at, turn in enumerate([*turns, ""]) for state in range(4)]
    prices, final = [0] * (end + 4), [False] * (end + 4)
    final[end + NOTHING] = final[end + ASSISTANT] = True
    known = end + 4
    for first in [end, *range(end - 4 * BLOCK, 0, -4 * BLOCK), 0]:
        if known <= end:  # no cheaper than the cheapest node behind it
            prices[first:known] = [min(prices[known:known + 4])] * (known - first)
        for origin in range(first, first + 4):
            path = [origin]
            while not final[path[-1]]:
                node = path[-1]
                price, head = min((cost + prices[head], head) for _, cost, head in arcs[node])
                if prices[node] < price:
                    prices[node] = price
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(head)
            final[origin] = True
        known = first

    path, letters, dead = [0], [], set()
    while path[-1] not in (end + NOTHING, end + ASSISTANT):
        node = path[-1]
        for letter, cost, head in arcs[node]:
            if prices[node] == cost + prices[head] and head not in dead:
                path.append(head)
                letters.append(letter)
                break
        else:
            dead.add(path.pop())
            letters.pop()
    left = [(0 if letter == "I" else node // 4 + 1, None if letter == "K" else _ROLE[head % 4])
            for letter, node, head in zip(letters, path, path[1:], strict=False) if letter != "D"]
    return prices[0], "".join(letters), [turn for turn, _ in left], [role for _, role in left]


def _edits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for coded in batches:
        yield pd.DataFrame([cheapest_edits(turns) for turns in coded], columns=["cost", "audit", "turns", "roles"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``).

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and ``truncated`` count the
    turns without a visible character, those whose role and text came before, and those that
    don't end in ``.``, ``!`` or ``?``; a turn counts for the first of these only. ``illegal``
    counts neighbours whose roles can't follow each other. ``cost`` and ``audit`` are those of
    the cheapest edits (K keep, R new role, D delete, I insert), ``repaired`` the turns after them.

    Turns are taken by number, null first, equal numbers by role and text. A null role or text
    counts as one space; rows without a conversation id form one conversation. Other columns
    are ignored. The turns of a conversation are gathered in one row, as its repaired form is.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    order = ["turn", "role", "text"]
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    last = F.right(F.regexp_replace("text", r"[ \x09-\x0D]+\z", ""), F.lit(1))
    initial = F.left("role", F.lit(1))
    fault = (F.when(last == "", "blank").when(repeated, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated").otherwise(""))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(_OTHER)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), _DELETE)
            .when(F.col("fault") == "truncated", F.translate(F.upper(letter), _OTHER, _OTHER_TRUNCATED)).otherwise(letter))
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy(*order))
    marked = (rows.withColumn("fault", fault).withColumn("pair", F.concat(before, initial))
              .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))))
    count = lambda condition: F.count_if(condition).cast("long")
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", code.alias("code"), "role", "text"))).alias("all"))
    edits = F.pandas_udf(_edits, "cost long, audit string, turns array<int>, roles array<string>")
    edited = found.withColumn("edits", edits(F.array_join("all.code", "")))

    def turn(number, at):
        source = F.get("all", number - 1)
        return F.struct(F.coalesce(F.get("edits.roles", at), source["role"]).alias("role"),
                        F.coalesce(source["text"], F.lit("")).alias("text"))

    return edited.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit",
                         F.transform("edits.turns", turn).alias("repaired"))
