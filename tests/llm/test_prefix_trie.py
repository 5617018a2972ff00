"""The trie of conversation beginnings against one built turn by turn.  All turns are made up."""

import hashlib
import random

import pytest

from cartwheel.llm import prefix_trie


def brute_force(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaf = lambda m: not any(len(x) == len(m) + 1 and x[:-1] == m for x in members)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(m) == len(node) + 1 for m in below), sum(map(leaf, below)),
                     sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                     hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, rows, more_ids=()):
    turns = prefix_trie.turn_keys(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string"))
    ids = spark.createDataFrame([(c,) for c in {*more_ids, *(r[0] for r in rows)}], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_trie(turns, ids).collect()), key=str)


@pytest.mark.parametrize("block", [1, 2, 7, 4096])
def test_trie_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_ROWS", block)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 5)
    rng = random.Random(block)
    talk = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé", "", "long " * 9])) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))]
            for c in range(90)}
    talk |= {c: [("user", "hello")] * 4 for c in range(500, 540)}  # one conversation many times
    rows = [(c, i, role, text, "x") for c, turns in talk.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert trie(spark, rows, talk) == brute_force(talk)


def test_odd_turns(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "b", "x"), (1, 0, "user", "a", "x"), (None, 0, "user", "lost", "x"),
            (2, 5, "", "", "x"), (2, 7, "user", "a", "x"), (2, 7, "user", "a", "x")]
    talk = {1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a"), ("user", "a")]}
    assert trie(spark, [r for r in rows if r[0]], talk) == brute_force(talk)
    assert trie(spark, rows, [1]) == brute_force(talk)
    assert trie(spark, [], []) == [] and trie(spark, [], [7]) == brute_force({7: []})
