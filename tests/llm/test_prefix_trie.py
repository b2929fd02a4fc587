"""The prefix trie against a plain one, on small made-up conversations."""

import hashlib
import random

import pytest

from relevo.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"  # the last two clash with inner names


def plain(conversations):
    """Per beginning: smallest member, its parent's, members, children, leaves and saved bytes of the subtree, hash of the ends."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        leaves = sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        out.append((len(node), min(ids), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves, saved,
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, conversations, ids=None):
    rows = [(c, i * 2 if i else None, r, t, "z", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids)
    return sorted(map(tuple, trie.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                                         "ends_sha256").collect()), key=str)


@pytest.mark.parametrize("longest,choices", [(6, 2), (40, 1), (27, 3)])
def test_matches_a_plain_trie(spark, longest, choices):
    rng = random.Random(longest)
    conversations = {}
    for c in range(40):
        kept = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.7 else []
        kept = kept[:rng.randrange(len(kept) + 1)]
        conversations[c * 5000] = kept + [(rng.choice(["user", ""]), "é" * rng.randrange(choices)) for _ in range(rng.randrange(1, longest))]
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7, None]], "conv_id long")
    assert found(spark, conversations, ids) == plain(conversations | {7: []})


def test_nulls_ties_and_no_rows(spark):
    rows = [(1, None, None, None, "z", 1), (2, 0, "", "", "z", 1), (2, 0, "", "", "z", 1), (None, 0, "user", "lost", "z", 1)]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in trie.collect()) == [(0, 1, 2), (1, 1, 2), (2, 2, 1)]
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
