"""The trie of conversation openings against a plain walk over all prefixes."""

import hashlib
from collections import defaultdict

import pytest

from ferrule.llm.prefix_trie import conversation_nodes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_nodes(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        path = tuple(conversations[conv])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        rows.append((
            convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]),
            sum(not children[p] for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest(),
        ))
    return sorted(rows)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: shared openings, exact copies, a repeated turn, texts with accents, one chat of 40 turns."""
    opening = [("user", "Grüße"), ("assistant", "hello"), ("user", "")]
    chats = {k: opening[: k % 4] + [("user", f"t{k % 3}")] * (k % 5) for k in range(30)}
    return chats | {70: [("user", f"long {i}") for i in range(40)], 71: [("user", f"long {i}") for i in range(21)], 72: opening * 6, -3: opening * 6}


def test_nodes_match_a_plain_walk(spark, conversations):
    rows = [(c, i, role, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "x")], SCHEMA).repartition(5)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    assert sorted(tuple(r) for r in conversation_nodes(turns, members).collect()) == plain_nodes(conversations)


def test_null_turns_come_first_and_equal_ones_keep_one_order(spark):
    rows = [(1, 5, "user", "b", ""), (1, None, "user", "a", ""), (2, 0, "user", "a", ""), (2, 1, "user", "b", "")]
    ties = [(3, 1, "user", "p", ""), (3, 1, "user", "q", ""), (4, 1, "user", "q", ""), (4, 1, "user", "p", "")]
    nodes = conversation_nodes(spark.createDataFrame(rows + ties, SCHEMA))
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in nodes.collect()) == [(1, 0, 4), (1, 1, 2), (1, 2, 2), (3, 1, 2), (3, 2, 2)]


def test_no_conversations_no_nodes(spark):
    assert conversation_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
