"""The prefix trie against a dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from tabloom.llm import conversation_trie
from tabloom.llm.conversation_trie import prefix_trie, turn_paths


def plain_trie(turns):
    """All nodes as (conv_id, depth, parent, members, children, leaves, saved, hash of ends)."""
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, said in talks.items():
        path = tuple(t[2:] for t in sorted(said))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv, len(path) == depth))
    out = []
    for path, of in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c, last in sorted(of) if last)
        parent = min(members[path[:-1]])[0] if path else None
        out.append((min(of)[0], len(path), parent, len(of), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def turns():
    """Made-up chats that branch often, with missing values, copies and a long one."""
    r = random.Random(3)
    rows = []
    for conv in range(120):
        for turn in range(r.choice([1, 2, 3, 3, 9])):
            rows.append((conv, turn if turn else None, r.choice(["user", None]), r.choice(["hi", "ho 😀", "", None, "yes"])))
    rows += [(c, t, "user", "same") for c in range(200, 260) for t in range(4)]
    rows += [(c, t, "user", f"step {t % 7}") for c in (300, 301) for t in range(150 + c % 2)]
    return rows + [(None, 1, "user", "nobody's"), (-5, 1, "user", "hi")]


@pytest.mark.parametrize("columns, ranged", [(64, 200_000), (2, 40)])
def test_trie_equals_all_prefixes(spark, turns, monkeypatch, columns, ranged):
    monkeypatch.setattr(conversation_trie, "BLOCK", columns)
    monkeypatch.setattr(conversation_trie, "RANGE_TURNS", ranged)
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, turns int")
    got = prefix_trie(turn_paths(table)).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(turns)


def test_no_conversations_and_no_turns(spark):
    paths = turn_paths(spark.createDataFrame([(1, 1, "a", "b")], "conv_id long, turn long, role string, text string"))
    assert prefix_trie(paths.limit(0)).count() == 0
    empty = paths.selectExpr("conv_id", "slice(turns, 1, 0) as turns")
    assert tuple(prefix_trie(empty).first())[:7] == (1, 0, None, 1, 0, 1, 0)
