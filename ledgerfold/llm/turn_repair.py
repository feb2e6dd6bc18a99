"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns can be kept, given another role, deleted or
inserted. The cheapest way is found from the end to the start: equal neighbouring
turns form a run, and a run of any length passes through the binary powers of its
min-plus transition matrix, which all conversations share. The edits are then
read off from the start, halving each run with the same powers; of equally cheap
ways the one whose edits come first in the alphabet wins.

A turn's first fault counts: blank (no text but white space), duplicate (role and
text stood before) or truncated (no full stop, exclamation or question mark at the
end). Blank and duplicate turns must go. Null roles and texts count as empty ones.
Turns are taken in the order of ``turn``, nulls first, then role and text. Rows
without a conv_id and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.conversations import whole_conversations
from ledgerfold.llm.text import BLANKS

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The turn that an inserted or changed one becomes after each state, as a state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: States in which a conversation may end.
SOUND_ENDS = {START, ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}
NEVER = float("inf")

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]
#: A role's first letter and the turn's fault.
Symbol = tuple[str, str]


def kept_state(state: int, initial: str) -> int | None:
    """The state after keeping a turn with this initial, or None if it can't follow."""
    if initial == "s" and state == START:
        return SYSTEM
    follows = NEXT[state]
    return follows if ROLES[follows].startswith(initial or "-") else None


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in STATES) for j in STATES) for i in STATES)


def _before(a: Matrix, costs: Vector) -> Vector:
    """The least remaining costs before a transition, given those after it."""
    return tuple(min(a[i][k] + costs[k] for k in STATES) for i in STATES)


def _insertions() -> Matrix:
    """Costs of getting from state to state by insertions alone."""
    rows = []
    for start in STATES:
        costs, state = [NEVER] * 4, start
        for n in range(4):
            costs[state] = min(costs[state], INSERT * n)
            state = NEXT[state]
        rows.append(tuple(costs))
    return tuple(rows)


INSERTIONS = _insertions()
AT_END = tuple(min(INSERTIONS[i][k] for k in SOUND_ENDS) for i in STATES)


@cache
def power(symbol: Symbol, k: int) -> Matrix:
    """Least costs of passing 2**k turns of one symbol, from state to state."""
    if k:
        half = power(symbol, k - 1)
        return _times(half, half)
    initial, fault = symbol
    edits = [[NEVER] * 4 for _ in STATES]
    for i in STATES:
        edits[i][i] = DELETE
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED * (fault == "truncated")
            edits[i][NEXT[i]] = min(edits[i][NEXT[i]], REROLE + extra)
            kept = kept_state(i, initial)
            if kept is not None:
                edits[i][kept] = min(edits[i][kept], extra)
    return _times(INSERTIONS, tuple(map(tuple, edits)))


def before_run(symbol: Symbol, n: int, costs: Vector) -> Vector:
    """The least remaining costs before a run of ``n`` turns, given those after it."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            costs = _before(power(symbol, k), costs)
    return costs


def _unroll(symbol: Symbol, n: int, after: Vector, state: int, audit: list[str]) -> int:
    """Appends the edits of a run that starts in ``state`` to ``audit`` and returns the state behind it."""
    if n > 1:
        half = n // 2
        state = _unroll(symbol, n - half, before_run(symbol, half, after), state, audit)
        return _unroll(symbol, half, after, state, audit)
    initial, fault = symbol
    before, extra = before_run(symbol, 1, after), TRUNCATED * (fault == "truncated")
    while True:
        if before[state] == DELETE + after[state]:
            audit.append("D")
            return state
        if before[state] == INSERT + before[NEXT[state]]:
            audit.append("I")
            state = NEXT[state]
            continue
        kept = kept_state(state, initial)
        if kept is not None and before[state] == extra + after[kept]:
            audit.append("K")
            return kept
        audit.append("R")
        return NEXT[state]


def cheapest_edits(symbols: list[Symbol]) -> tuple[int, str]:
    """The least cost of a sound conversation and its edits: one letter each of Keep, Rerole, Delete and Insert."""
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    remaining = [AT_END]
    for symbol, n in reversed(runs):
        remaining.append(before_run(symbol, n, remaining[-1]))
    cost, state, audit = remaining.pop(), START, []
    for symbol, n in runs:
        state = _unroll(symbol, n, remaining.pop(), state, audit)
    while state not in SOUND_ENDS:
        audit.append("I")
        state = NEXT[state]
    return int(cost[START]), "".join(audit)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text), or an empty string."""
    seen: set[tuple[str, str]] = set()
    found = []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation that the edits make of ``turns``."""
    state, rows, out = START, iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = kept_state(state, role[:1]) if edit == "K" else NEXT[state]
        out.append((role if edit == "K" else ROLES[state], text))
    return out


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``turns`` has conv_id, turn, role and text; conversations of ``ids`` without
    any row come out empty. Columns: conv_id, gaps (turn numbers missing between
    the first and the last), blank, duplicate, truncated, illegal (neighbouring
    roles that can't follow each other), cost, audit and ``repaired``, an array of
    role and text.
    """
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv_id, gaps, roles, texts in zip(frame["conv_id"], frame["gaps"], frame["roles"], frame["texts"]):
                rows = list(zip(roles, texts))
                found, initials = faults(rows), [role[:1] for role in roles]
                cost, audit = cheapest_edits(list(zip(initials, found)))
                illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
                repaired = [{"role": role, "text": text} for role, text in edited(rows, audit)]
                out.append((conv_id, gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, repaired))
            yield pd.DataFrame(out, columns=names)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    names = ["conv_id", *counts, "audit", "repaired"]
    schema = f"conv_id {id_type}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired array<struct<role: string, text: string>>"
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbers = F.array_distinct(F.filter(F.col("turns")["turn"], lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    return (whole_conversations(turns, row, ids)
            .select("conv_id", gaps.alias("gaps"), F.col("turns")["role"].alias("roles"), F.col("turns")["text"].alias("texts"))
            .mapInPandas(batches, schema))
