"""The Jaccard join against comparing all pairs, and connected components."""

import random
import re

import pytest

from tabloom.llm.components import connected_components
from tabloom.llm.jaccard_join import jaccard_groups


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n, percent, block", [(3, 90, 4_000_000), (5, 80, 100)])
def test_groups_equal_all_pairs(corpus, n, percent, block):
    rows = corpus.collect()
    sets = [shingles(r.text, n) for r in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= percent * len(a | b)] for i, a in enumerate(sets)]
    want = []
    for i, r in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        ids = [rows[k].doc_id for k in seen if rows[k].doc_id is not None]
        want.append((r.doc_id, len(sets[i]), min(ids) if ids else None, len(links[i])))
    got = [tuple(r)[:4] for r in jaccard_groups(corpus, n, percent, group_ngrams=block).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_rows(nothing):
    assert jaccard_groups(nothing).count() == 0


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 200)]
    random.Random(0).shuffle(edges)
    got = dict(connected_components(spark.createDataFrame(edges, "x long, y long")).collect())
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}}
