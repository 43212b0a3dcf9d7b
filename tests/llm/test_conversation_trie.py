"""The trie against a dictionary of all prefixes."""

import random
from collections import Counter
from hashlib import sha256

from stockflow.llm import conversation_trie

COLUMNS = "conv_id long, turn int, role string, text string, a long, depth string"


def expected(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1] if node else "")
    ends = {node: ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)) for node, ids in members.items()}
    return Counter((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
                    saved[node], sha256(ends[node].encode()).hexdigest()) for node, ids in members.items())


def test_every_prefix_is_a_node(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_PIECE", 4)  # several pieces at the node where most conversations end
    # Turns made up for this test.
    rng = random.Random(3)
    long = [("user", f"long {i}") for i in range(75)]
    turns = {0: [("user", "Hello"), ("assistant", "")], 7: long, 9: long[:33] + [("user", "é😀")], 11: long[:64], 12: [("", "Hello")]}
    turns |= {20 + i: turns[0] for i in range(30)}
    turns |= {100 + i: [(rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(rng.randint(1, 9))] for i in range(40)}
    rows = [(c, None if i == 0 else i, role or None, text or None, 1, "x") for c, seq in turns.items() for i, (role, text) in enumerate(seq)]
    rng.shuffle(rows)
    numbered = conversation_trie.number_turns(spark.createDataFrame(rows, COLUMNS).drop("depth"))
    silent = spark.createDataFrame([(500,), (7,), (None,)], "conv_id long")
    got = conversation_trie.prefix_trie(numbered, silent).collect()
    assert Counter(map(tuple, got)) == expected({**turns, 500: []})


def test_turns_that_tie_or_repeat(spark):
    # Turns made up for this test.
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, None, None), (None, 0, "user", "lost")]
    numbered = conversation_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = conversation_trie.prefix_trie(numbered, numbered).collect()
    assert Counter(map(tuple, got)) == expected({1: [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]})


def test_no_conversations(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert conversation_trie.prefix_trie(none, none).count() == 0
