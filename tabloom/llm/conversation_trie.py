"""A prefix trie of conversations: what many conversations have in common at their start.

Each distinct sequence of turns is a path from the root. Conversations with equal turns are
counted first, so that a path stands in one row however often it occurs. Rows are dealt into
ranges of paths; each range is put into padded matrices of turn ids and sorted, and marks of
change along its columns show where nodes start. Everything told of a node is a sum (or the
smallest or the last value) over the rows below it, so a node that crosses from one range
into the next only has its parts added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import cut_lineage
from tabloom.llm import textcodes as tc

#: Turns in one range, about; a range is held by one task.
RANGE_TURNS = 200_000
#: Columns of a turn-id matrix; longer conversations take several, one after the other.
BLOCK = 64
#: Up to so many nodes that cross ranges are broadcast; beyond, Spark shuffles.
MAX_BROADCAST = 200_000
#: Lower than the id of any turn.
_PAD = np.iinfo(np.int64).min
NOTHING = hashlib.sha256().hexdigest()
_NODE = "depth int, key long, up long, crosses boolean, up_crosses boolean, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_paths(turns: DataFrame) -> DataFrame:
    """conv_id and its turns in order, as an array of (id, size): a hash of role and text, and
    the code points of the text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.greatest(F.xxhash64(role, text), F.lit(int(_PAD) + 1)).alias("id"), F.length(text).alias("size"))
    paths = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return paths.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))).alias("turns"))


def _hashes_of_members(members: DataFrame) -> DataFrame:
    """For each ``key``: members, the smallest conv_id and the SHA-256 of all conv_ids, joined
    by commas in ascending order.

    The members of a key are dealt to many tasks by conv_id and joined to long texts there.
    The hash itself has to read these one after the other, but holds only one at a time."""

    def join(batches):
        for b in batches:
            ids, keys = b["conv_id"].to_numpy(), b["key"].to_numpy(zero_copy_only=False)
            at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(ids) else np.zeros(0, int)
            parts = np.split(ids, at[1:]) if len(at) else []
            yield pa.RecordBatch.from_pydict({"key": keys[at], "low": ids[at], "n": np.array([len(p) for p in parts], np.int64), "text": pa.array([",".join(map(str, p.tolist())) for p in parts], pa.string())})

    def digest(batches):
        now = None
        for b in batches:
            done = []
            for key, low, n, text in zip(*(b[c].to_pylist() for c in ("key", "low", "n", "text"))):
                if now and now[0] == key:
                    now[2] += n
                    now[3].update(b"," + text.encode())
                else:
                    done.append(now)
                    now = [key, low, n, hashlib.sha256(text.encode())]
            yield from _digests(done)
        yield from _digests([now])

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = members.repartitionByRange(parts, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    texts = dealt.mapInArrow(join, "key string, low long, n long, text string")
    return texts.repartition("key").sortWithinPartitions("key", "low").mapInArrow(digest, "key string, low long, n long, ends string")


def _digests(groups: list):
    groups = [g for g in groups if g]
    if groups:
        key, low, n, sha = zip(*groups)
        yield pa.RecordBatch.from_pydict({"key": key, "low": low, "n": n, "ends": [s.hexdigest() for s in sha]})


def _in_order(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the sequences ``ids[start : start + length]``, all different; a shorter one comes before its
    continuations. Returns the order, and how many first turns each has in common with the one before it."""
    order, shared = np.arange(len(start)), np.zeros(len(start), np.int64)
    group = np.zeros(len(start), np.int64)  # the first place held by sequences that agree so far
    for first in range(0, int(length.max(initial=0)), BLOCK):
        live = np.flatnonzero(length[order] > first)
        left = length[order[live]] - first
        width = min(BLOCK, int(left.max()))
        columns = np.arange(width)
        inside = columns < left[:, None]
        matrix = np.full(inside.shape, _PAD)
        matrix[inside] = ids[(start[order[live]][:, None] + first + columns)[inside]]
        by = np.lexsort([left > width, *matrix.T[::-1], group[live]])
        order[live], matrix, now = order[live[by]], matrix[by], group[live[by]]
        changed = np.ones((len(live), width), bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= now[1:] != now[:-1]
        changed = np.logical_or.accumulate(changed, axis=1)
        shared[live] += (~changed & (matrix != _PAD)).sum(axis=1)
        group[live] = np.maximum.accumulate(np.where(changed[:, -1], live, 0))
    return order, shared


def trie_nodes(paths: pa.Table) -> pa.Table:
    """All nodes above the distinct paths of one range. ``before`` and ``after`` say how many
    turns its ends share with the neighbouring ranges (-1: there is none)."""
    turns = paths["turns"].combine_chunks()
    length = turns.value_lengths().to_numpy().astype(np.int64)
    flat = turns.flatten()
    ids, size = flat.field("id").to_numpy(), flat.field("size").to_numpy()
    start = np.cumsum(length) - length
    order, shared = _in_order(ids, start, length)
    before, after = paths["before"][0].as_py(), paths["after"][0].as_py()
    start, length = start[order], length[order]
    n, low, ends = (paths[c].to_numpy()[order] for c in ("n", "low", "ends"))
    shared[0] = max(before, 0)
    leaf = np.append(shared[1:], after) < length
    until = np.append(0, np.cumsum(size, dtype=np.int64))
    total = until[start + length] - until[start]
    key, top, crossing = np.zeros(len(n), np.uint64), np.full(len(n), -1), np.zeros(len(n), bool)
    found = []
    for depth in range(int(length.max()) + 1):
        rows = np.flatnonzero(length >= depth)
        at = np.flatnonzero(np.append(True, shared[rows[1:]] < depth))
        count, head = np.diff(np.append(at, len(rows))), rows[at]
        up, parent, up_crosses = key[head], top[head], crossing[head]
        if depth:
            key[rows] = tc.mix(key[rows] * tc._M1 + ids[start[rows] + depth - 1].astype(np.uint64))
        top[rows] = np.repeat(smallest := np.minimum.reduceat(low[rows], at), count)
        crosses = np.zeros(len(at), bool)
        crosses[0] |= before >= depth
        crosses[-1] |= after >= depth
        crossing[rows] = np.repeat(crosses, count)
        # Tokens of all conversations from this depth on, without one copy of each node's own:
        # a row brings in the nodes that the row before it does not share.
        above = max(depth - 1, 0)
        fresh = until[start[rows] + np.maximum(above, shared[rows])]
        saved = n[rows] * (until[start[rows] + length[rows]] - until[start[rows] + above]) - (until[start[rows] + length[rows]] - fresh)
        found.append({
            "depth": np.full(len(at), depth, np.int32), "key": key[head].astype(np.int64), "up": up.astype(np.int64),
            "crosses": crosses, "up_crosses": up_crosses, "conv_id": smallest, "parent_conv_id": parent,
            "n_convs": np.add.reduceat(n[rows], at), "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), at),
            "n_children": np.add.reduceat(((length[rows] > depth) & (shared[rows] <= depth)).astype(np.int64), at),
            "saved_tokens": np.add.reduceat(saved, at), "ends_sha256": np.where(length[head] == depth, ends[head], None),
        })
    names = [c.split()[0] for c in _NODE.split(", ")]
    return pa.table({c: pa.array(np.concatenate([f[c] for f in found]), pa.string() if c == "ends_sha256" else None) for c in names})


def _shared_turns(a: str, b: str) -> Column:
    """How many first turns two paths share, -1 if there is no second one."""
    alike = F.zip_with(a, b, lambda x, y: F.coalesce(x["id"] == y["id"], F.lit(False)))
    until = F.array_position(F.concat(alike, F.array(F.lit(False))), False) - 1
    return F.when(F.col(b).isNull(), -1).otherwise(until).cast("int")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie of all conversations of ``paths``.

    ``paths`` has a row for each conversation: a unique conv_id and ``turns``, an array of
    (id, size), which may be empty; ``turn_paths`` makes both from a table of turns, where
    turns of equal number are put in an order of their own, a missing role or text is an empty
    one and rows without a conv_id are left out. Returns a row for each node, which is a
    distinct sequence of first turns; the root has none. conv_id (the smallest member) and
    depth name it; parent_conv_id is NULL at the root. n_convs counts members, n_children and
    n_leaves nodes; saved_tokens is what the nodes from here down save if shared text is
    kept once; ends_sha256 is the hash of the members that end here, comma-joined in
    ascending order. An empty table has no nodes.

    One conversation is one path and held whole; any number of conversations may be alike."""
    spark = paths.sparkSession
    key = F.concat(F.hex(F.xxhash64("turns")), F.lit("-"), F.hex(F.hash("turns")))
    paths = cut_lineage(paths.select("conv_id", "turns", key.alias("key")), spark, "paths")
    groups = _hashes_of_members(paths.select("key", "conv_id"))
    distinct = groups.join(paths.select(F.col("conv_id").alias("low"), "turns"), "low").select("turns", "low", "n", "ends")
    distinct = cut_lineage(distinct, spark, "distinct-paths")
    n_turns = distinct.agg(F.coalesce(F.sum(F.size("turns") + 1), F.lit(0))).first()[0]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // RANGE_TURNS + 1)
    ranged = cut_lineage(distinct.repartitionByRange(ranges, "turns").withColumn("range", F.spark_partition_id()), spark, "path-ranges")

    # One row for each range tells where it begins and ends.
    ends = ranged.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    by_range = Window.orderBy("range")
    ends = ends.withColumns({"previous": F.lag("last").over(by_range), "next": F.lead("first").over(by_range)})
    ends = ends.select("range", _shared_turns("first", "previous").alias("before"), _shared_turns("last", "next").alias("after"))
    nodes = ranged.join(F.broadcast(ends), "range").groupBy("range").applyInArrow(trie_nodes, _NODE)
    nodes = cut_lineage(nodes, spark, "nodes")

    # At most one path of nodes crosses each border between ranges.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    crossing = nodes.where("crosses").groupBy("depth", "key").agg(F.min("up").alias("up"), F.lit(True).alias("up_crosses"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    crossing = cut_lineage(crossing, spark, "crossing-nodes")
    parents = crossing.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("up_key"), F.col("conv_id").alias("up_conv_id"))
    if crossing.count() <= MAX_BROADCAST:
        parents = F.broadcast(parents)
    whole = nodes.where("not crosses").drop("crosses").unionByName(crossing).withColumn("up_key", F.when(F.col("up_crosses"), F.col("up")))
    parent = F.when(F.col("depth") > 0, F.coalesce("up_conv_id", "parent_conv_id"))
    return whole.join(parents, ["depth", "up_key"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
