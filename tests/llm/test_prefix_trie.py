import hashlib
import random

import pytest

from zonal.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, parent string, digest int"


def expected(conversations):
    """{(conv_id, depth): the other columns} from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    result = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        result[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(map(leaf, below)),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return result


def trie(spark, conversations, block_turns):
    rows = [(c, t, *turn, "kept", 1) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, block_turns).collect()
    assert len({(r.conv_id, r.depth) for r in found}) == len(found)
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in found}


# The turns are made up for the tests.
@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_equals_all_prefixes(spark, block_turns):
    choose = random.Random(7)
    conversations = {i: [(choose.choice(["user", "assistant"]), choose.choice(["é", "no", ""])) for _ in range(i % 7)] for i in range(60)}
    conversations |= {100 + i: [("user", "hello")] * i for i in (1, 4, 4, 8, 9, 30)}
    conversations |= {200 + i: [("user", "the same from start to end")] * 8 for i in range(9)}
    assert trie(spark, conversations, block_turns) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 5, "user", "b"), (2, 5, "user", "b"), (None, 0, "user", "x")]
    found = prefix_trie(spark.createDataFrame([(*r, "kept", 1) for r in rows], SCHEMA)).collect()
    assert {(r.conv_id, r.depth): r.n_convs for r in found} == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert trie(spark, {5: [], 3: []}, 4) == expected({5: [], 3: []})
