"""The prefix tree against a plain dictionary of all beginnings, on made-up conversations."""

import hashlib
import random

import pytest

from alphaloom.llm import turn_trie


def plain_tree(conversations):
    """All nodes of {conv_id: [(role, text), ...]} as tuples."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(node)))
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = min(members[node[:-1]]) if node else None
        out.add((min(ids), len(node), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("most", [turn_trie.CONTAINER, 40, 3])
def test_all_nodes(spark, most):
    rng = random.Random(most)
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no it is", ""])) for _ in range(rng.randrange(0, 6))] for i in range(150)}
    shared = [("user", f"long one {i}") for i in range(20)]
    conversations |= {i: shared[: rng.randrange(15, 21)] + [("user", rng.choice("ab"))] for i in range(200, 230)} | {i: shared for i in (300, 9, 301)}
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)] + [(c, None, None, None) for c in conversations]
    found = turn_trie.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), most).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_tree(conversations)


def test_no_conversations(spark):
    assert turn_trie.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
