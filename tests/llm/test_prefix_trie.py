"""The conversation trie against a plain one."""

import hashlib
import random

import numpy as np

from ledgerspark.llm import prefix_trie


def plain_trie(conversations):
    """Rows of the trie of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: (r[1], r[0]))


def found(spark, conversations, rng):
    rows = [(c, i * 1000 if i else None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie.build_trie(turns, ids).collect()), key=lambda r: (r[1], r[0]))


def test_trie_matches_a_plain_one(spark, monkeypatch):
    rng = random.Random(61)
    # The turns are made up for the test.
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["hi", "", "schön"]))
    conversations = {i: [turn() for _ in range(rng.randint(0, 5))] for i in range(120)}
    conversations |= {i: [("user", "same"), ("bot", "answer")] for i in range(1000, 2200)}
    conversations |= {3000: [("user", "same")] + [("bot", f"t{i}") for i in range(30)], 3001: []}
    monkeypatch.setattr(prefix_trie, "TURN_BLOCK", 2000)
    want = plain_trie(conversations)
    for steps in (1 << 19, 60):  # one shard, and many that share spines
        monkeypatch.setattr(prefix_trie, "SHARD_STEPS", steps)
        assert found(spark, conversations, rng) == want
    assert found(spark, {5: []}, rng) == plain_trie({5: []})
    assert found(spark, {}, rng) == []


def test_repeated_turns_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "a"), (2, 0, "user", "a")]
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.n_convs, r.saved_bytes) for r in trie.collect()) == [(0, 2, 1), (1, 2, 1), (2, 1, 0)]


def test_parentheses_close_where_a_stack_says():
    rng = random.Random(63)
    for size in (1, 2, 40, 3000):
        bits, depth = [], 0
        while len(bits) + depth < 2 * size:
            step = 1 if depth < 2 else rng.random() < rng.choice([0.3, 0.7])
            bits.append(int(step))
            depth += 1 if step else -1
        bits += [0] * depth
        stack, close = [], {}
        for i, b in enumerate(bits):
            if b:
                stack.append(i)
            else:
                close[stack.pop()] = i
        opens = np.array(sorted(close))
        assert prefix_trie.Parentheses(np.array(bits)).find_close(opens).tolist() == [close[i] for i in opens]
