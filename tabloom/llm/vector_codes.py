"""Vectors as short codes: each part of a vector becomes the number of its nearest entry in
the codebook of that part.

Nearest entries are found by equal-average search: the entries of a codebook are sorted by the
sum of their components, and the search goes outward from the part's own sum. The squared
gap between two sums, divided by the number of components, is never more than the squared
distance, so it ends once that exceeds the best distance found.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``parts`` (rows, places, components) and ``books`` (places, entries, components), in whole numbers:
    the nearest entry of each part, the lower one of equally near ones, and its squared distance."""
    rows, places, size = parts.shape
    entries = books.shape[1]
    sums = books.sum(axis=2)
    order = np.argsort(sums, axis=1, kind="stable")
    sums = np.take_along_axis(sums, order, axis=1)
    flat = parts.reshape(-1, size)
    place = np.tile(np.arange(places), rows)
    own = flat.sum(axis=1)
    right = np.concatenate([np.searchsorted(sums[p], own[p::places]) for p in range(places)]).reshape(places, rows).T.reshape(-1)
    left = right - 1
    best, entry = np.full(len(flat), np.iinfo(np.int64).max), np.full(len(flat), entries)
    todo = np.arange(len(flat))
    far = np.iinfo(np.int64).max
    while len(todo):
        p, a, b = place[todo], left[todo], right[todo]
        gap_a = np.where(a >= 0, own[todo] - sums[p, np.maximum(a, 0)], far)
        gap_b = np.where(b < entries, sums[p, np.minimum(b, entries - 1)] - own[todo], far)
        gap = np.minimum(gap_a, gap_b)
        # The gap is held against the best distance by division, which cannot overflow.
        near = (gap < far) & (gap.astype(np.float64) ** 2 <= best[todo].astype(np.float64) * size * (1 + 1e-12))
        todo, p, a, b, down = todo[near], p[near], a[near], b[near], (gap_a <= gap_b)[near]
        tried = order[p, np.where(down, a, b)]
        distance = ((flat[todo] - books[p, tried]) ** 2).sum(axis=1)
        better = (distance < best[todo]) | ((distance == best[todo]) & (tried < entry[todo]))
        best[todo[better]], entry[todo[better]] = distance[better], tried[better]
        left[todo[down]] -= 1
        right[todo[~down]] += 1
    return entry.reshape(rows, places), best.reshape(rows, places)


def _parts(values: pa.Array, books: np.ndarray) -> np.ndarray:
    """Vectors cut into the parts that ``books`` are for, filled up with zeros."""
    places, _, size = books.shape
    length = values.value_lengths().to_numpy()
    out = np.zeros((len(values), places * size), np.int64)
    out[np.arange(places * size) < length[:, None]] = values.flatten().to_numpy()
    return out.reshape(len(values), places, size)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (parts, entries, components) of ``vectors`` (key, values).

    They begin as the vectors with the smallest keys, or all if there are fewer. In each round
    every part of every vector joins its nearest entry, and each entry moves to the mean of
    its parts, rounded down; an entry without parts stays. Tasks hand on sums alone."""
    first = [r["values"] for r in vectors.orderBy("key").limit(entries).collect()]
    length = vectors.agg(F.max(F.size("values"))).first()[0] or 0
    size = max(1, -(-length // parts))
    books = np.zeros((len(first), parts * size), np.int64)
    for i, v in enumerate(first):
        books[i, : len(v)] = v
    books = books.reshape(len(first), parts, size).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        for r in vectors.mapInArrow(_sums_by_entry(books), "at int, n long, sums array<long>").groupBy("at").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")
        ).collect():
            books[divmod(r["at"], len(first))] = np.array(r["sums"]) // r["n"]
    return books


def _sums_by_entry(books: np.ndarray):
    books = books.copy()
    places, entries, size = books.shape

    def add_up(batches):
        n, sums = np.zeros(places * entries, np.int64), np.zeros((places * entries, size), np.int64)
        for b in batches:
            parts = _parts(b["values"], books)
            at = (nearest_entries(parts, books)[0] + np.arange(places) * entries).reshape(-1)
            n += np.bincount(at, minlength=len(n))
            np.add.at(sums, at, parts.reshape(-1, size))
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"at": at.astype(np.int32), "n": n[at], "sums": pa.array(list(sums[at]), pa.list_(pa.int64()))})

    return add_up


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``code``, the number of the nearest entry for each part, and ``error``, the
    sum of the squared distances, to ``vectors`` (key, values and others); ``values`` goes."""
    others = [c for c in vectors.columns if c != "values"]
    schema = vectors.select(*others).schema.add("code", T.ArrayType(T.IntegerType())).add("error", "long")

    def encode(batches):
        for b in batches:
            entry, distance = nearest_entries(_parts(b["values"], books), books)
            code = pa.array(list(entry.astype(np.int32)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*[b[c] for c in others], code, pa.array(distance.sum(axis=1))], names=[*others, "code", "error"])

    return vectors.select(*others, "values").mapInArrow(encode, schema)


def decode_vector(code, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return books[np.arange(len(books)), np.asarray(code)].reshape(-1)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
