"""The prefix tree and the repair of conversations against brute force. All chat turns are made up for the test."""

from __future__ import annotations

import heapq
import random

import pytest

from ledgerfold.llm.prefix_trie import conversation_paths, endings, prefix_nodes
from ledgerfold.llm.turn_repair import DELETE, INSERT, REROLE, TRUNCATED, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def table(spark, conversations):
    rows = [(c, i, role, text, "mine") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return spark.createDataFrame(rows, SCHEMA), ids


def brute_nodes(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def subtree(p):
        return [p] + [n for q in children[p] for n in subtree(q)]

    for p, who in members.items():
        below = subtree(p)
        yield (min(who), len(p), min(members[p[:-1]]) if p else None, len(who), len(children[p]), sum(not children[q] for q in below),
               sum((len(members[q]) - 1) * len((q[-1][1] or "").split()) for q in below if q))


@pytest.mark.parametrize("group_turns", [200_000, 12, 1])
def test_prefix_nodes_match_brute_force(spark, group_turns):
    r = random.Random(4)
    texts = ["yes please", "no", "", "a b c", "Ünï 😀"]
    conversations = {c: [(r.choice(("user", "assistant")), texts[min(int(r.expovariate(1)), 4)]) for _ in range(r.choice((0, 1, 2, 3, 6)))]
                     for c in range(60)}
    conversations |= {c: [("user", "hello there")] * 9 for c in range(60, 70)}
    paths = conversation_paths(*table(spark, conversations))
    got = prefix_nodes(paths, group_turns).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, brute_nodes(conversations)))
    ended = {tuple(r.ended) for r in endings(paths).collect()}
    assert ended == {tuple(c for c in conversations if conversations[c] == turns) for turns in conversations.values()}


def test_prefix_nodes_of_odd_rows(spark):
    rows = [(1, None, None, None, ""), (1, None, None, None, ""), (1, 3, "user", "x " * 50_000, ""), (None, 1, "user", "lost", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = prefix_nodes(conversation_paths(turns)).orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in got] == [(d, 1, 1, 0) for d in range(4)]
    assert prefix_nodes(conversation_paths(turns.where("false"))).count() == 0


def brute_edits(symbols):
    """The cheapest, then first, audit by a search over all edits."""
    queue = [(0, "", 0, "")]
    seen = set()
    while queue:
        cost, audit, i, roles = heapq.heappop(queue)
        tail = roles[-1:]  # what may follow depends on the last role alone
        if i == len(symbols) and tail in ("", "a"):
            return cost, audit
        if (i, tail) in seen:
            continue
        seen.add((i, tail))
        follows = "a" if tail == "u" else "u"
        queue_up = [(INSERT, "I", i, follows)]
        if i < len(symbols):
            initial, fault = symbols[i]
            queue_up.append((DELETE, "D", i + 1, ""))
            if fault in ("", "truncated"):
                extra = TRUNCATED * (fault == "truncated")
                queue_up.append((REROLE + extra, "R", i + 1, follows))
                if initial == follows or (initial == "s" and not tail):
                    queue_up.append((extra, "K", i + 1, initial))
        for more, edit, at, role in queue_up:
            heapq.heappush(queue, (cost + more, audit + edit, at, (roles + role)[-1:]))


def test_cheapest_edits_match_brute_force():
    r = random.Random(7)
    kinds = [(i, f) for i in ("s", "u", "a", "", "x") for f in ("", "", "truncated", "blank", "duplicate")]
    for _ in range(3000):
        symbols = []
        for _ in range(r.randrange(5)):
            symbols += [r.choice(kinds)] * r.choice((1, 1, 1, 2, 3, 5))
        assert cheapest_edits(symbols) == brute_edits(symbols), symbols


def test_a_long_conversation_is_repaired():
    cost, audit = cheapest_edits([("u", "")] * 100_001)
    assert cost == 2 * 50_000 + 2 and len(audit) == 100_002


def test_repaired_conversations(spark):
    conversations = {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")],
        2: [("user", "Hi!"), ("user", "Hi!"), ("assistant", " \n")],
        3: [("user", "One."), ("user", "Two."), ("assistant", "cut o")],
        4: [],
        5: [(None, None), ("tool", "Sunny.")]}
    turns, ids = table(spark, conversations)
    got = {r.conv_id: r for r in repair_conversations(turns.union(turns.where("conv_id = 1 AND turn = 2")), ids).collect()}
    assert (got[1].audit, got[1].duplicate, got[1].cost, len(got[1].repaired)) == ("KKKD", 1, 3, 3)
    assert (got[2].audit, got[2].duplicate, got[2].blank, got[2].illegal) == ("KDDI", 1, 1, 1)
    assert (got[3].truncated, got[3].cost, got[3].audit) == (1, 3, "KIKK")
    assert (got[4].audit, got[4].cost, got[4].repaired, got[4].gaps) == ("", 0, [], 0)
    assert (got[5].blank, got[5].illegal, got[5].audit) == (1, 1, "DD")
    assert repair_conversations(turns.where("false")).count() == 0
    gaps = spark.createDataFrame([(1, t, "user", "a.", "") for t in (None, 2, 2, 7)], SCHEMA)
    assert repair_conversations(gaps).first().gaps == 4
