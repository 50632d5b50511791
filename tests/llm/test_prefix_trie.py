"""The trie equals one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from tessera.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def _expected(conversations: dict[int, list[tuple[str, str]]]):
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children = {}
    for key in members:
        if key:
            children.setdefault(key[:-1], []).append(key)
    sums = {}
    for key in sorted(members, key=len, reverse=True):
        below = [sums[c] for c in children.get(key, [])]
        own = (len(members[key]) - 1) * len(key[-1][1].split()) if key else 0
        sums[key] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return sorted(
        (min(ids), len(key), min(members[key[:-1]]) if key else None, len(ids), len(children.get(key, [])), *sums[key],
         hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(key)).encode()).hexdigest())
        for key, ids in members.items()
    )


def _trie(spark, conversations, more=(), partitions=4):
    rows = [(i, k, role or None, text or None, 1, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, *more], SCHEMA).repartition(partitions)
    return sorted(map(tuple, prefix_trie(turns, spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")).collect()))


def test_trie_equals_one_built_by_turn(spark):
    rng = random.Random(2)
    # Made-up turns: few different ones, so that many conversations begin alike.
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no thanks", " three  short\twords "]))
    conversations = {i: [turn() for _ in range(rng.randint(0, 6))] for i in range(300)}
    conversations |= {i: conversations[7] for i in range(300, 400)}
    assert _trie(spark, conversations, [(None, 1, "user", "no conversation", 1, "x")]) == _expected(conversations)


def test_long_conversation_spreads_over_slices(spark):
    rng = random.Random(3)
    long = [("user", f"turn {rng.randint(0, 9)}") for _ in range(700)]
    conversations = {1: long, 2: long[:500], 3: [*long[:650], ("user", "other")], 4: [("user", "alone")], 5: []}
    assert _trie(spark, conversations) == _expected(conversations)


@pytest.mark.parametrize("conversations", [{}, {3: []}, {3: [("user", "hi")]}])
def test_few_conversations(spark, conversations):
    assert _trie(spark, conversations) == _expected(conversations)
