"""The trie of conversations equals one built in plain Python. All conversations are made up."""

import hashlib
import random

import numpy as np
import pytest

from vellum.llm.message_queue import MESSAGE, MessageQueue
from vellum.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, more=()):
    turns = {i: [] for i in [*more, *(row[0] for row in rows)] if i is not None}
    for i, turn, role, text, _ in rows:
        if i is not None:
            turns[i].append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for i, found in turns.items():
        path = tuple(t[2:] for t in sorted(found))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((i, len(path) == d))
    children = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    return sorted(
        (
            min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else -1, len(members[node]), len(children[node]), *totals(node),
            hashlib.sha256(",".join(str(i) for i, last in sorted(members[node]) if last).encode()).hexdigest(),
        )
        for node in members
    )


def built(spark, rows, more=None, **options):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = None if more is None else spark.createDataFrame([(i,) for i in more], "conv_id long")
    return sorted(tuple(-1 if v is None else v for v in row) for row in prefix_trie(turns, ids, **options).collect())


@pytest.mark.parametrize("shard", [1000, 3])
def test_nodes_equal_a_plain_trie(spark, shard):
    rng = random.Random(5)
    rows = []
    for i in range(160):
        for turn in range(rng.randrange(1, 7)):
            rows.append((i, turn, "user" if turn % 2 == 0 else None, rng.choice(["a", "bé𝒳", None]), "x"))
    rows += [(200 + i, turn, "user", "same words", None) for i in range(40) for turn in range(4)]  # many copies
    rows += [(300 + i, turn, "user", f"long {turn}", None) for i in range(2) for turn in range(30 + i)]
    rows += [(400, None, "b", "x", None), (400, None, "a", "y", None), (400, 1, "a", "y", None), (400, 1, "a", "y", None), (None, 1, "a", "y", None)]
    assert built(spark, rows, [500, 501, 3, None], shard=shard) == plain_trie(rows, [500, 501, 3])


def test_turns_beyond_one_block(spark):
    rows = [(i, turn, "user", str(turn % 7), None) for i in (4, 9) for turn in range(1100 - i)]
    found = built(spark, rows, shard=1)
    assert len(found) == 1097 and found[0] == (4, 0, -1, 2, 1, 1, 1091, hashlib.sha256(b"").hexdigest())


def test_no_conversations_have_no_nodes(spark):
    assert built(spark, []) == []


def test_queue_returns_sums_in_order_with_most_messages_on_disk():
    rng = np.random.default_rng(2)
    queue, expected = MessageQueue(limit=50, block=7), {}
    for _ in range(40):
        messages = np.zeros(30, MESSAGE)
        messages["key"] = [b"%024d" % k for k in rng.integers(0, 500, 30)]
        messages["values"] = rng.integers(0, 9, (30, 4))
        queue.push(messages)
        for key, values in messages:
            expected[key] = expected.get(key, 0) + values
    assert queue.runs
    parts = [queue.pop(b"%024d" % k) for k in (100, 101, 350)] + [queue.pop()]
    found = np.concatenate(parts)
    assert [m["key"] for m in found] == sorted(expected)
    assert all((m["values"] == expected[m["key"]]).all() for m in found)
