import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubline.llm import prefix_trie as trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    rows, parents = set(), {node[:-1] for node in members if node}
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if n not in parents]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in inside if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, digest))
    return rows


def made_up_conversations(seed=3, n=160) -> dict[int, list[tuple[str, str]]]:
    """Invented turns with common beginnings, many copies of one conversation, a very long one, and some without turns."""
    random = np.random.default_rng(seed)
    speak = lambda: (["user", "assistant", ""][random.integers(3)], ["hi", "é", "", "more words"][random.integers(4)])
    out = {k: [speak() for _ in range(random.integers(0, 6))] for k in range(n)}
    out |= {1000 + k: [("user", "again"), ("assistant", "and again")] for k in range(90)}
    out[5000] = [("user", "on and on")] * 300
    out[5001] = out[5000][:200] + [("user", "stop")]
    return out


@pytest.mark.parametrize(("piece", "ids"), [(1 << 18, 1 << 20), (3, 9), (40, 100)])
def test_trie_matches_brute_force(spark, monkeypatch, piece, ids):
    monkeypatch.setattr(trie, "PIECE_NODES", piece)
    monkeypatch.setattr(trie, "IDS_BYTES", ids)
    conversations = made_up_conversations()
    rows = [(c, k, *turn, 1) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = trie.prefix_trie(turns, named).collect()
    assert len(out) == len(set(out)) and {tuple(r) for r in out} == brute_force(conversations)


def test_missing_values(spark):
    # Made-up turns: no number comes first, no role or text is empty, no conversation is left out.
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 1, "", ""), (None, 1, "user", "x")]
    out = trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {tuple(r) for r in out.collect()} == brute_force({1: [("", ""), ("user", "b")], 2: [("", "")]})
    assert trie.prefix_trie(out.select("conv_id", F.lit(1).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")).limit(0)).count() == 0


def test_every_node_closes_where_its_subtree_ends():
    random = np.random.default_rng(1)
    for n in (1, 2, 70, 5000):
        depths = [0]
        while len(depths) < n:
            depths.append(int(random.integers(max(1, depths[-1] - 3), depths[-1] + 2)))
        tree = trie.BalancedParentheses(np.array(depths))
        stack, expected = [], {}
        for at, opens in enumerate(tree.open):
            if opens:
                stack.append(at)
            else:
                expected[stack.pop()] = at
        assert tree.find_close(tree.opens).tolist() == [expected[at] for at in tree.opens]
