"""Conversation repair against a search over all edits in order of cost and spelling."""

import heapq
import random
import re

from tiffin.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, all string, place int"


def cheapest(turns):
    """``(cost, initials, turns left)`` of ``(role, text, fault)`` rows."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, state, left = heapq.heappop(waiting)
        if at == len(turns) and state in ("", "a"):
            return cost, letters, list(left)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        role = "assistant" if state == "u" else "user"
        heapq.heappush(waiting, (cost + 5, letters + "I", at, role[0], (*left, (role, ""))))
        if at < len(turns):
            own, text, fault = turns[at]
            heapq.heappush(waiting, (cost + 2, letters + "D", at + 1, state, left))
            if fault not in ("blank", "duplicate"):
                more = cost + 5 * (fault == "truncated")
                heapq.heappush(waiting, (more + 1, letters + "R", at + 1, role[0], (*left, (role, text))))
                if own[:1] == role[0] or own[:1] == "s" and not state:
                    heapq.heappush(waiting, (more, letters + "K", at + 1, own[:1], (*left, (own, text))))


def expected(rows):
    turns, seen, previous, illegal = [], set(), None, 0
    for _, role, text in sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r)):
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        turns.append((role, text, "blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else ""))
        seen.add((role, text))
        illegal += previous is not None and previous + role[:1] not in ("su", "ua", "au")
        previous = role[:1]
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [fault for *_, fault in turns]
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *cheapest(turns)


def test_repair_matches_a_search_over_edits(table):
    chance = random.Random(11)
    # Made-up chats with wrong roles, repeated, empty and cut-off turns, and gaps.
    chats = {k: [(chance.choice([None, *range(9)]) if k % 5 == 0 else turn * chance.choice([1, 1, 2]),
                  chance.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                  chance.choice(["Yes.", "No!", "Why?\n", "and then", "", " \t", None, "Fine. ", f"Turn {turn}."]))
                 for turn in range(chance.choice([1, 2, 5, 8, 40, 90]))] for k in range(150)}
    chats[None] = [(1, "user", "Hello."), (1, "user", "Hello."), (2, "assistant", "Hi.")]
    rows = [(k, *turn, "x", 1) for k, turns in chats.items() for turn in turns]
    found = {r.conv_id: (*r[1:8], [tuple(x) for x in r.repaired]) for r in repair_conversations(table(SCHEMA, rows)).collect()}
    assert found == {k: expected(turns) for k, turns in chats.items()}


def test_repair_of_no_rows_and_of_a_very_long_chat(table):
    assert repair_conversations(table(SCHEMA, [])).collect() == []
    cost, letters, turns, _ = cheapest_edits("s" + "uaUua" * 20_000)
    assert len(letters) == 100_001 and cost == 40_000 and len(turns) == 80_001
