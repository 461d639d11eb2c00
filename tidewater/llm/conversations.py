"""Repairing the structure of chat conversations with as few edits as possible.

A well-formed conversation is an optional system message, then user and assistant in turn, the
assistant last. Messages may be kept, given another role, or deleted, and empty ones inserted. The
cheapest edits are found from the end backwards, for every message and every state of the grammar.

Often several ways cost the same. Each is an audit, a string of edit letters, and the least string
is taken. To find it, the states on cheapest ways are ranked by their least audits of 1, 2, 4, 8, ...
letters, each length made of two halves that are already ranked. Following doubled pointers along
the least ranks then gives all edits, for all conversations of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
COST_OF_TRUNCATED = 1

#: Roles that messages may be given, by initial.
ROLES = {"u": "user", "a": "assistant"}
#: The grammar (s?(ua)+)? as state, initial of the next role, state after it. Any state in ``FINAL`` may end it.
GRAMMAR = [(0, "s", 1), (0, "u", 2), (1, "u", 2), (2, "a", 3), (3, "u", 2)]
FINAL = (0, 3)

_UNREACHED = 1 << 40


class Arc(NamedTuple):
    letter: str
    state: int
    after: int
    role: str | None  # initial of the role that the message has then


def faults(messages: list[tuple[str, str]]) -> list[int]:
    """The first fault of each message: blank, seen earlier, or without a sentence end."""
    seen: set[tuple[str, str]] = set()
    found = []
    for message in messages:
        text = message[1].rstrip(" \t\n\x0b\x0c\r")
        if not text:
            found.append(BLANK)
        elif message in seen:
            found.append(DUPLICATE)
        else:
            found.append(OK if text[-1] in ".!?" else TRUNCATED)
        seen.add(message)
    return found


def _arcs(grammar: list[tuple[int, str, int]]) -> list[Arc]:
    states = sorted({state for before, _, after in grammar for state in (before, after)})
    arcs = [Arc(DELETE, state, state, None) for state in states]
    for before, role, after in grammar:
        arcs.append(Arc(KEEP, before, after, role))
        if role in ROLES:
            arcs += [Arc(REROLE, before, after, role), Arc(INSERT, before, after, role)]
    return sorted(arcs)


def _arc_costs(arc: Arc, initials: np.ndarray, fault: np.ndarray) -> np.ndarray:
    """What an edit costs at each message; out of reach where it isn't allowed."""
    costs = np.full(len(initials), COST[arc.letter], np.int64)
    if arc.letter in (KEEP, REROLE):
        costs += COST_OF_TRUNCATED * (fault == TRUNCATED)
        costs[(fault == BLANK) | (fault == DUPLICATE)] = _UNREACHED
    if arc.letter == KEEP:
        costs[initials != ord(arc.role)] = _UNREACHED
    return costs


class Edits(NamedTuple):
    costs: np.ndarray  # of each conversation
    owner: np.ndarray  # conversation of each edit, in order
    arc: np.ndarray  # number of its arc
    message: np.ndarray  # number of its message in the batch


def cheapest_edits(
    sizes: np.ndarray, initials: np.ndarray, fault: np.ndarray, arcs: list[Arc], final: tuple[int, ...] = FINAL
) -> Edits:
    """The cheapest edits of each conversation, and of equally cheap ones those with the least letters.

    ``sizes`` holds the number of messages of each conversation; initials and faults of all messages
    follow one another.
    """
    n_states = max(arc.after for arc in arcs) + 1
    # A layer lies before each message and one after the last: layer k + c is before message k of conversation c.
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    message = np.arange(len(initials) + len(sizes)) - np.repeat(np.arange(len(sizes)), sizes + 1)
    is_end = np.zeros(len(message), bool)
    is_end[ends] = True

    prices = {arc: np.full(len(message), COST[INSERT] if arc.letter == INSERT else _UNREACHED, np.int64) for arc in arcs}
    for arc in arcs:
        if arc.letter != INSERT:
            prices[arc][~is_end] = _arc_costs(arc, initials, fault)

    cost = np.full((len(message), n_states), _UNREACHED, np.int64)
    cost[np.ix_(ends, final)] = 0
    longest_first = np.argsort(-sizes, kind="stable")
    lengths = -sizes[longest_first]
    for back in range(int(sizes.max(initial=0)) + 1):
        here = ends[longest_first[: np.searchsorted(lengths, -back, side="right")]] - back
        if back:
            for arc in arcs:
                if arc.letter != INSERT:
                    cost[here, arc.state] = np.minimum(cost[here, arc.state], prices[arc][here] + cost[here + 1, arc.after])
        for _ in range(n_states):
            for arc in arcs:
                if arc.letter == INSERT:
                    cost[here, arc.state] = np.minimum(cost[here, arc.state], COST[INSERT] + cost[here, arc.after])

    # Nodes are pairs of layer and state; an arc is open where it lies on a cheapest way.
    layer = np.arange(len(message))
    step = {arc: np.where(is_end | (arc.letter == INSERT), layer, layer + 1) for arc in arcs}
    is_open = {arc: prices[arc] + cost[step[arc], arc.after] == cost[:, arc.state] for arc in arcs}
    letters = {letter: n + 1 for n, letter in enumerate(sorted(COST))}
    rank = np.zeros((len(message), n_states), np.int64)  # 0: the way ends here
    for arc in reversed(arcs):
        rank[is_open[arc], arc.state] = letters[arc.letter]
    # Where the least audits of so many letters lead: one layer, and one or more of its states.
    to_layer = np.repeat(layer[:, None], n_states, axis=1)
    to_state = np.zeros((len(message), n_states, n_states), bool)
    to_state[:, range(n_states), range(n_states)] = rank == 0
    for arc in arcs:
        least = is_open[arc] & (rank[:, arc.state] == letters[arc.letter])
        to_layer[least, arc.state] = step[arc][least]
        to_state[least, arc.state, arc.after] = True
    ended = rank == 0
    while not np.all(ended[to_layer] | ~to_state):
        following = np.where(to_state, rank[to_layer], _UNREACHED)
        least = following.min(axis=2)
        best = to_state & (following == least[:, :, None])
        _, ranked = np.unique(rank * (rank.max(initial=0) + 1) + least, return_inverse=True)
        rank = ranked.reshape(rank.shape)
        to_state = np.any(best[:, :, :, None] & to_state[to_layer], axis=2)
        to_layer = to_layer[to_layer, best.argmax(axis=2)]

    # The arc to take at each node, and the node behind it.
    chosen = np.full(rank.shape, -1)
    lowest = np.full(rank.shape, np.iinfo(np.int64).max)
    pointer = np.arange(rank.size).reshape(rank.shape)
    for number, arc in enumerate(arcs):
        behind = letters[arc.letter] * (rank.max(initial=0) + 1) + rank[step[arc], arc.after]
        better = is_open[arc] & (behind < lowest[:, arc.state])
        lowest[better, arc.state] = behind[better]
        chosen[better, arc.state] = number
        pointer[better, arc.state] = (step[arc] * n_states + arc.after)[better]
    chosen, pointer = chosen.ravel(), pointer.ravel()
    nodes, owner, length = starts * n_states, np.arange(len(sizes)), 1
    place = np.zeros(len(sizes), np.int64)
    nodes, owner, place = (values[chosen[starts * n_states] >= 0] for values in (nodes, owner, place))
    while True:
        further = pointer[nodes]
        more = chosen[further] >= 0
        if not more.any():
            break
        nodes = np.concatenate([nodes, further[more]])
        owner, place = np.concatenate([owner, owner[more]]), np.concatenate([place, place[more] + length])
        pointer, length = pointer[pointer], length * 2
    order = np.lexsort((place, owner))
    return Edits(cost[starts, 0], owner[order], chosen[nodes[order]], message[nodes[order] // n_states])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arcs = _arcs(GRAMMAR)
    message_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        conversations = [[(m["role"] or "", m["text"] or "") for m in rows] for rows in batch.column(1).to_pylist()]
        fault = [faults(rows) for rows in conversations]
        messages = [message for rows in conversations for message in rows]
        sizes = np.array([len(rows) for rows in conversations], np.int64)
        initials = np.array([ord(role[0]) if role else 0 for role, _ in messages], np.int64)
        edits = cheapest_edits(sizes, initials, np.array([f for found in fault for f in found], np.int64), arcs)
        audits: list[list[str]] = [[] for _ in conversations]
        repaired: list[list[dict]] = [[] for _ in conversations]
        for owner, number, at in zip(edits.owner.tolist(), edits.arc.tolist(), edits.message.tolist(), strict=True):
            letter, _, _, role = arcs[number]
            audits[owner].append(letter)
            if letter == INSERT:
                repaired[owner].append({"role": ROLES[role], "text": ""})
            elif letter != DELETE:
                old_role, text = messages[at]
                repaired[owner].append({"role": old_role if letter == KEEP else ROLES[role], "text": text})
        pairs = [[a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:], strict=False)] for rows in conversations]
        columns = [
            batch.column(0),
            *(pa.array([found.count(kind) for found in fault], pa.int64()) for kind in (BLANK, DUPLICATE, TRUNCATED)),
            pa.array([sum(pair not in ("su", "ua", "au") for pair in of_one) for of_one in pairs], pa.int64()),
            pa.array(edits.costs, pa.int64()),
            pa.array(["".join(audit) for audit in audits], pa.string()),
            pa.array(repaired, pa.list_(message_type)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages"])


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return one row per conversation: its faults, the cheapest edits and the repaired ``messages``.

    ``rows`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Messages
    are taken by turn, null turns first, those of one turn by role and text. Null roles and texts
    are empty. Each message counts with its first fault: blank, role and text seen earlier in the
    conversation, or no sentence end. ``gaps`` counts the turn numbers missing between the first and
    the last. ``audit`` has a letter per edit: D delete, I insert, K keep, R give another role.
    Conversations that only ``conversations`` names have no messages and need no edits.

    A conversation is one value of the result, so its messages meet in one task.
    """
    messages = rows.select("conv_id", F.struct("turn", "role", "text").alias("message"))
    if conversations is not None:
        message_type = messages.schema["message"].dataType
        messages = messages.unionByName(conversations.select("conv_id", F.lit(None).cast(message_type).alias("message")).distinct())
    turns = F.array_distinct(F.array_compact(F.col("messages.turn")))
    missing = F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns)
    grouped = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    with_gaps = grouped.select(F.struct("conv_id", F.coalesce(missing, F.lit(0)).cast("long").alias("gaps")).alias("conv_id"), "messages")
    id_type = with_gaps.schema["conv_id"].dataType.simpleString()
    repaired = with_gaps.mapInArrow(
        _repair,
        f"conv_id {id_type}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "messages array<struct<role: string, text: string>>",
    )
    return repaired.select("conv_id.*", *repaired.columns[1:])


def repair_summary(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and edits of each conversation, with a checksum of the repaired one (``role:text`` lines)."""
    lines = F.transform("messages", lambda message: F.concat(message["role"], F.lit(":"), message["text"]))
    repaired = repair_conversations(rows, conversations)
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("messages")
