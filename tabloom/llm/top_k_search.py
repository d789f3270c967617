"""Exact search for the largest inner products, on a bit-sliced index.

The index holds vectors in blocks. Each attribute of a block is a few bitmaps over its rows,
one for each binary digit. The scores of a whole block come from adding bitmaps, 64 rows in
each machine word, and the best rows are picked from the most significant digit down; rows
that stay equal to the last digit are told apart by their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import cut_lineage

#: Rows in a block of the index and queries in a block, about. A task meets one of each.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 1_024


def _matrix(values: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length from an array column; shorter ones end in zeros."""
    rows = values.combine_chunks()
    size = rows.value_lengths().to_numpy()
    inside = np.arange(size.max(initial=0)) < size[:, None]
    out = np.zeros(inside.shape, np.int64)
    out[inside] = rows.flatten().to_numpy()
    return out


def bit_slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest value of each column, how many digits the rest above it takes, and the
    bitmaps of all digits, column by column from the lowest."""
    low = values.min(axis=0, initial=np.iinfo(np.int64).max)
    above = values - low
    digits = np.array([int(m).bit_length() for m in above.max(axis=0, initial=0)], np.int64)
    bits = [(above[:, j] >> b) & 1 for j, n in enumerate(digits) for b in range(n)]
    padded = np.zeros((len(bits), -(-len(values) // 64) * 64), np.uint8)
    padded[:, : len(values)] = np.array(bits, np.uint8).reshape(len(bits), len(values))
    return low, digits, np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _added(bitmaps: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """The digits of the sum of bitmaps, each standing for ``2 ** place``, from the lowest.
    Three bitmaps of a place become one and a carry, all of a place side by side."""
    digits, carried = [], bitmaps[:0]
    while len(digits) <= places.max(initial=-1) or len(carried):
        now, carries = np.concatenate([bitmaps[places == len(digits)], carried]), [bitmaps[:0]]
        while len(now) > 1:
            n = max(len(now) // 3, 1)
            a, b, c = now[:n], now[n : 2 * n], now[2 * n : 3 * n]
            half = a ^ b
            carries.append(a & b | half & c if len(c) else a & b)
            now = np.concatenate([half ^ c if len(c) else half, now[3 * n :]])
        digits.append(now[0] if len(now) else np.zeros(bitmaps.shape[1], np.uint64))
        carried = np.concatenate(carries)
    return digits


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def largest(digits: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows (a bitmap) with the largest numbers; of equal ones the first."""
    sure, n = np.zeros_like(rows), 0
    for digit in reversed(digits):
        ones = rows & digit
        more = int(np.bitwise_count(ones).sum())
        if n + more <= k:
            sure, n, rows = sure | ones, n + more, rows & ~digit
        else:
            rows = ones
    return np.concatenate([_places(sure), _places(rows)[: k - n]])


def build_index(vectors: DataFrame) -> DataFrame:
    """Bit-sliced blocks of ``vectors`` (key, values), one row for each block."""
    blocks = vectors.count() // BLOCK_ROWS + 1

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        low, digits, bitmaps = bit_slices(_matrix(rows["values"]))
        return pa.table({"block": rows["block"][:1], "keys": [rows["key"].to_pylist()], "low": [low], "digits": [digits], "bitmaps": [bitmaps.tobytes()]})

    dealt = vectors.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), "key", "values")
    return dealt.groupBy("block").applyInArrow(build, "block long, keys array<long>, low array<long>, digits array<long>, bitmaps binary")


def _search_block(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(index) and len(queries):
        keys, low, digits = (np.array(index[c][0].as_py(), np.int64) for c in ("keys", "low", "digits"))
        bitmaps = np.frombuffer(index["bitmaps"][0].as_py(), np.uint64).reshape(int(digits.sum()), -(-len(keys) // 64))
        column = np.repeat(np.arange(len(digits)), digits)
        digit = np.arange(len(column)) - np.repeat(np.cumsum(digits) - digits, digits)
        asked = _matrix(queries["values"])[:, : len(low)]
        asked = np.pad(asked, ((0, 0), (0, len(low) - asked.shape[1])))
        for query, weights in zip(queries["key"].to_pylist(), asked):
            # A negative weight adds what a value lacks of its largest.
            size = np.abs(weights)
            offset = int(weights @ low) - int(size @ np.where(weights < 0, (1 << digits) - 1, 0))
            uses = [(np.flatnonzero(size[column] >> b & 1), b) for b in range(int(size.max(initial=0)).bit_length())]
            used = np.concatenate([u for u, _ in uses] or [column[:0]])
            places = np.concatenate([digit[u] + b for u, b in uses] or [column[:0]])
            flip = np.where(weights[column[used]] < 0, ~np.uint64(0), np.uint64(0))
            total = _added(bitmaps[used] ^ flip[:, None], places)
            others = np.zeros(bitmaps.shape[1] * 64, np.uint8)
            others[: len(keys)] = keys != query
            best = largest(total, np.packbits(others, bitorder="little").view(np.uint64), k)
            score = np.full(len(best), offset)
            for b, d in enumerate(total):
                score += (d[best >> 6] >> (best & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << b
            found["query_id"].append(np.full(len(best), query))
            found["vec_id"].append(keys[best])
            found["score"].append(score)
    return pa.table({c: np.concatenate([np.zeros(0, np.int64), *v]) for c, v in found.items()})


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products, or all if fewer.

    Both tables have a unique ``key`` and ``values``, an array of whole numbers, neither
    missing (``vectors.whole_vectors`` makes them so); shorter vectors count as filled up with
    zeros, and scores have to fit into 64 bits. Returns query_id, rank (from 1), vec_id and score;
    equal scores are ranked by vec_id, and a query never finds the vector under its own key.

    Every block of queries meets every block of the index in a task of its own, and hands on
    ``k`` rows for each query."""
    spark = vectors.sparkSession
    index = cut_lineage(build_index(vectors), spark, "bit-slices")
    parts = queries.count() // BLOCK_QUERIES + 1
    blocks = [r["block"] for r in index.select("block").collect()]
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = queries.select("key", "values", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part"))
    asked = asked.withColumn("block", F.explode(F.lit(blocks).cast("array<long>")))
    pairs = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
    best = pairs.applyInArrow(lambda i, q: _search_block(i, q, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
