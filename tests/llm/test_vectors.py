"""Vector search and vector codes against plain numpy on all pairs."""

import math
import random

import numpy as np
import pytest

from tabloom.llm import top_k_search
from tabloom.llm.top_k_search import top_k
from tabloom.llm.vector_codes import decode_vector, encode_vectors, learn_codebooks, nearest_entries
from tabloom.llm.vectors import whole_vectors

SCHEMA = "id long, v array<float>, values string"


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up vectors with repeats, missing parts and short ones, and a clashing column."""
    r = random.Random(5)
    plain = [[r.gauss(0, 0.1) for _ in range(10)] for _ in range(300)]
    odd = [None, [None] * 10, [math.nan] + [0.1] * 9, [math.inf] * 10, [], [0.3] * 4, *plain[:20], *[[0.0] * 10] * 30]
    data = [(i, v, "x") for i, v in enumerate(plain + odd)] + [(None, plain[0], None), (7, plain[7], "x"), (8, [9.0] * 10, None)]
    return spark.createDataFrame(data, SCHEMA).repartition(4)


def whole(rows, scale):
    """The vectors that take part, in plain Python."""
    out = {}
    for r in rows.collect():
        if r.id is not None and r.v is not None and all(x is not None and math.isfinite(x) for x in r.v):
            v = [math.floor(x * scale) for x in r.v]
            out[r.id] = min(out.get(r.id, v), v)
    return {k: np.array(v + [0] * (10 - len(v))) for k, v in out.items()}


@pytest.mark.parametrize("block", [16_384, 50])
def test_top_k_equals_all_pairs(rows, monkeypatch, block):
    monkeypatch.setattr(top_k_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(top_k_search, "BLOCK_QUERIES", block)
    vectors = whole_vectors(rows, "id", "v", 64)
    want = []
    for q, a in (known := whole(rows, 64)).items():
        if q % 20 == 0:
            best = sorted((-int(a @ b), i) for i, b in known.items() if i != q)[:7]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k(vectors, vectors.where("key % 20 = 0"), 7).collect())) == sorted(want)


def test_fewer_rows_than_k_and_none(rows):
    few = whole_vectors(rows.where("id < 3"), "id", "v", 64)
    assert top_k(few, few, 20).count() == 6
    assert top_k(few.limit(0), few, 20).count() == top_k(few, few.limit(0), 20).count() == 0


def test_nearest_entries_equal_a_full_search():
    r = np.random.default_rng(2)
    for spread in (3, 100, 10**6):
        parts, books = r.integers(-spread, spread, (200, 4, 3)), r.integers(-spread, spread, (4, 16, 3))
        books[:, 5] = books[:, 11]
        distance = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        entry, error = nearest_entries(parts, books)
        assert (entry == distance.argmin(axis=2)).all() and (error == distance.min(axis=2)).all()


def test_codes_equal_plain_rounds(rows):
    vectors = whole_vectors(rows, "id", "v", 256)
    known = dict(sorted(whole(rows, 256).items()))
    parts = np.array([np.append(v, [0, 0]) for v in known.values()]).reshape(-1, 4, 3)
    books = parts[:8].transpose(1, 0, 2).copy()
    for _ in range(2):
        near = ((parts[:, :, None] - books) ** 2).sum(axis=3).argmin(axis=2)
        for p in range(4):
            for e in set(near[:, p]):
                books[p, e] = parts[near[:, p] == e, p].sum(axis=0) // (near[:, p] == e).sum()
    got = learn_codebooks(vectors, parts=4, entries=8, rounds=2)
    assert (got == books).all()
    distance = ((parts[:, :, None] - books) ** 2).sum(axis=3)
    want = {k: (c.tolist(), int(e)) for k, c, e in zip(known, distance.argmin(axis=2), distance.min(axis=2).sum(axis=1))}
    coded = {r.key: (r.code, r.error) for r in encode_vectors(vectors, got).collect()}
    assert coded == want
    for k, (code, error) in coded.items():
        assert ((decode_vector(code, got)[:10] - known[k]) ** 2).sum() <= error


def test_no_vectors(rows):
    none = whole_vectors(rows, "id", "v", 256).where("key < 0")
    assert encode_vectors(none, learn_codebooks(none)).count() == 0
