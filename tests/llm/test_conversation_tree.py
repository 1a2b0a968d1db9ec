"""The prefix tree against one built from the rebuilt conversations themselves."""

import hashlib
import random
import zlib
from collections import defaultdict

from murmuration.llm import conversation_tree
from murmuration.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    whole = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        whole[c] = tuple(own.get(c - c % 5, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[x] for x in children[node])
    ends = {n: ",".join(map(str, sorted(c for c in m if len(whole[c]) == len(n)))) for n, m in members.items()}
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    )


def made_up_turns(rng):
    """Conversations made up for the test: few different turns, so that many have the same start."""
    rows = []
    for c in rng.sample(range(20_000), 300):
        length = rng.choice([1, 2, 3, 5, 9, 12, 40])
        rows += [(c, t, rng.choice(["user", "user", None]), rng.choice(["yes", "yes", "yes", "né", None])) for t in range(length)]
    for c in range(0, 100, 5):
        rows += [(c + k, t, "user", f"question {t}" if t < 11 else f"{k % 2}") for k in range(5) for t in range(14)]
    return rows


def found_tree(turns):
    return sorted(tuple(r) for r in prefix_tree(turns).select(COLUMNS).na.fill(-1).collect())


def test_tree_equals_that_of_rebuilt_conversations(spark):
    rows = made_up_turns(random.Random(6))
    rows += [(7, None, "system", "first of all"), (None, 1, "user", "nobody's"), (8, 3, "user", "twice"), (8, 3, "user", "twice"), (30_001, 0, "user", "alone")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "'x' as member", "2 as total").repartition(6)
    assert found_tree(turns) == plain_tree(rows)
    assert prefix_tree(turns.limit(0)).count() == 0


def test_a_long_conversation_lies_in_many_tasks(spark):
    rows = [(c, t, "user", "x" * (t % 7)) for c, n in ((5, 3000), (6, 2500), (7, 40)) for t in range(n)]
    assert found_tree(spark.createDataFrame(rows, SCHEMA)) == plain_tree(rows)


def test_unlike_turns_with_equal_fingerprints_are_told_apart(spark, monkeypatch):
    """With factors of -1 at first, turns two places apart can be swapped without a trace."""
    factors, attempts = conversation_tree.factors, set()

    def weak_at_first(attempt):
        attempts.add(attempt)
        return factors(attempt) if attempt else [p - 1 for p in conversation_tree.PRIMES]

    monkeypatch.setattr(conversation_tree, "factors", weak_at_first)
    rows = [(c, t, "user", text) for c, texts in ((5, "abab"), (10, "baba"), (15, "cdab"), (20, "abcd"), (25, "cbad"), (30, "adcb")) for t, text in enumerate(texts * 3)]
    assert found_tree(spark.createDataFrame(rows, SCHEMA)) == plain_tree(rows)
    assert attempts == {0, 1}
