"""Cheapest edits of conversations against a search through all edits. All chats are made up here."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from tidewater.llm import conversations as chats

WITH_TOOLS = [*chats.GRAMMAR, (2, "t", 4), (4, "a", 3), (4, "t", 2)]


def search(initials: str, faults: list[int], grammar: list) -> tuple[int, str]:
    """Cost and audit of the cheapest edits, the least audit first."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(initials) and state in chats.FINAL:
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        if at < len(initials):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
        for before, role, after in grammar:
            if before == state:
                if role in chats.ROLES:
                    heapq.heappush(heap, (cost + 2, audit + "I", at, after))
                if at < len(initials) and faults[at] in (chats.OK, chats.TRUNCATED):
                    more = int(faults[at] == chats.TRUNCATED)
                    if role == initials[at]:
                        heapq.heappush(heap, (cost + more, audit + "K", at + 1, after))
                    if role in chats.ROLES:
                        heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, after))


@pytest.mark.parametrize("tools", [False, True])
def test_edits_are_cheapest_and_least(monkeypatch, tools):
    grammar = WITH_TOOLS if tools else chats.GRAMMAR
    if tools:  # two roles may follow a user's, so equal letters lead to different states
        monkeypatch.setitem(chats.ROLES, "t", "tool")
    draw = random.Random(6)
    rows = [(draw.choices("suatx", k=n), draw.choices([0, 0, 0, 1, 2, 3], k=n)) for n in [*range(12)] * 15]
    arcs = chats._arcs(grammar)
    sizes = np.array([len(initials) for initials, _ in rows])
    initials = np.array([ord(i) for r, _ in rows for i in r])
    edits = chats.cheapest_edits(sizes, initials, np.array([f for _, r in rows for f in r]), arcs)
    for n, (roles, faults) in enumerate(rows):
        audit = "".join(arcs[a].letter for a in edits.arc[edits.owner == n])
        assert (edits.costs[n], audit) == search("".join(roles), faults, grammar)


def test_repaired_conversations(spark):
    rows = [
        (1, 5, "assistant", "Fine."),
        (1, None, "system", "Be kind."),
        (1, 2, "user", "How are you?"),
        (2, 1, "user", "Hello."),
        (2, 1, "user", "Hello."),
        (2, 2, "assistant", "Well, I"),
        (3, 1, None, None),
        (3, 2, "", " \n"),
        (4, 1, "user", "One."),
        (4, 2, "user", "Two."),
    ]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, messages string")
    everyone = spark.range(1, 6).withColumnRenamed("id", "conv_id")
    found = {r["conv_id"]: r for r in chats.repair_conversations(table, everyone.union(everyone)).collect()}
    figures = {n: tuple(r)[1:8] for n, r in found.items()}
    assert figures == {
        1: (2, 0, 0, 0, 0, 0, "KKK"),
        2: (0, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 1, 2, "KR"),
        5: (0, 0, 0, 0, 0, 0, ""),
    }
    assert [tuple(m) for m in found[4]["messages"]] == [("user", "One."), ("assistant", "Two.")]
    sums = {r["conv_id"]: r["repaired_sha256"] for r in chats.repair_summary(table, everyone).collect()}
    assert sums[4] == hashlib.sha256(b"user:One.\nassistant:Two.").hexdigest()
    assert sums[3] == sums[5] == hashlib.sha256(b"").hexdigest()
    assert chats.repair_conversations(table.limit(0)).count() == 0


def test_no_conversations():
    nothing = np.array([], np.int64)
    edits = chats.cheapest_edits(nothing, nothing, nothing, chats._arcs(chats.GRAMMAR))
    assert not any(map(len, edits))
