"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Two documents link when the intersection of their n-gram sets holds at least a given
percentage of the union. Every link is found; none is guessed from signatures.

1. *Order.* N-grams are ordered by how many documents hold them, rarest first, as told
   by a table of counts of fixed size (n-grams that share a counter only make the order
   less sharp, never the result wrong).
2. *Candidates.* Two documents that link share ``k`` of the ``n - t + k`` rarest n-grams of
   either, where ``n`` is the size of its set and ``t`` the required overlap. Pairs are
   counted for n-grams with few holders, and need ``k`` of them; the many holders of another
   rare n-gram are only chained by size. The connected components hold every link.
3. *Search.* Within a component, each document is a T-occurrence query against an
   inverted index: its short lists are merged by counting, its long ones are only probed
   for the documents still in the race, and documents reaching the required overlap link.

Equal sets are one node throughout, so groups of copies never become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import cut_lineage
from tabloom.llm import textcodes as tc
from tabloom.llm.components import connected_components

#: Counters of the table that orders n-grams: 8 MB wherever it goes.
COUNTERS = 1 << 21
_BLOCK = 1 << 14
#: N-grams with so many holders at most give pairs, others a chain.
FEW = 32
FILTER_KEYS = 1 << 19


def ngram_sets(texts, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, in lower-cased words (A-Z). A text
    of fewer words gives its whole word sequence as one; one without words, nothing."""
    for a, b in tc.slices(texts, 500_000):
        codes, starts = tc.code_points(texts[a:b])
        codes = tc.lower_ascii(codes)
        begin, end = tc.word_spans(tc.not_space(codes), starts)
        words = tc.span_hashes(codes, begin, end)
        doc = np.searchsorted(starts, begin, side="right") - 1
        grams, of = tc.ngram_hashes(words, doc, n)
        bounds = np.searchsorted(of, np.arange(b - a + 1))
        first = np.searchsorted(doc, np.arange(b - a + 1))
        for i in range(b - a):
            k = first[i + 1] - first[i]
            if k >= n:
                yield np.unique(grams[bounds[i] : bounds[i + 1]])
            elif k:
                h = words[first[i] : first[i] + 1]
                for w in words[first[i] + 1 : first[i + 1]]:
                    h = tc.mix(h * tc._M1 + w)
                yield tc.mix(h + np.uint64(k))
            else:
                yield np.zeros(0, np.uint64)


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(43)).astype(np.int64)


def ngram_counters(docs: DataFrame, n: int) -> np.ndarray:
    """How many texts hold n-grams of each counter, over the whole table. Each task sends
    its counters in blocks, which are added up as they stream in."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for pdf in batches:
            texts = pdf["text"].tolist()
            for a, b in tc.slices(texts, 500_000):
                total += np.bincount(_counter(np.concatenate(list(ngram_sets(texts[a:b], n)))), minlength=COUNTERS)
        used = [i for i in range(0, COUNTERS, _BLOCK) if total[i : i + _BLOCK].any()]
        yield pd.DataFrame({"block": used, "counts": [total[i : i + _BLOCK].astype(np.int32).tobytes() for i in used]})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for pdf in batches:
            for i, c in zip(pdf["block"], pdf["counts"]):
                total[i] = total.get(i, 0) + np.frombuffer(c, np.int32).astype(np.int64)
        yield pd.DataFrame({"block": list(total), "counts": [np.minimum(c, 2**31 - 1).astype(np.int32).tobytes() for c in total.values()]})

    schema = "block int, counts binary"
    parts = docs.select("text").mapInPandas(count, schema).repartition(COUNTERS // _BLOCK, "block").mapInPandas(add, schema)
    out = np.zeros(COUNTERS, np.int32)
    for r in parts.collect():  # at most COUNTERS numbers, however large the table
        out[r["block"] : r["block"] + _BLOCK] = np.frombuffer(r["counts"], np.int32)
    return out


def _shared(n):
    """How many of their rarest n-grams two sets share if they link and the smaller has ``n``."""
    return 1 + n // 50


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, rare): per document the size of its set, a
    hash of the set (NULL if empty) and the rarest n-grams, of which a linked one shares
    at least one."""
    counters = docs.sparkSession.sparkContext.broadcast(ngram_counters(docs, n))

    def sign(batches):
        order = counters.value
        for pdf in batches:
            size, key, rare = [], [], []
            for grams in ngram_sets(pdf.pop("text").tolist(), n):
                m = len(grams)
                size.append(m)
                key.append(int(tc.mix(np.bitwise_xor.reduce(tc.mix(grams), keepdims=True) + np.uint64(m)).view(np.int64)[0]) if m else None)
                few = min(m, m - -(-m * percent // 100) + _shared(m)) if m else 0
                by = np.argsort(order[_counter(grams)], kind="stable")[:few]
                rare.append(grams[by].view(np.int64))
            pdf["n_shingles"], pdf["set_key"], pdf["rare"] = size, pd.array(key, "Int64"), rare
            yield pdf

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInPandas(sign, "doc_id long, text_key long, n_shingles long, set_key long, rare array<long>")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between sets whose connected components hold every link. Rows are dealt
    by range, so the holders of one n-gram may span several tasks; then they are chained, and
    so are the rows at the tasks' ends."""
    rows = sets.select(F.explode("rare").alias("gram"), F.col("n_shingles").alias("n"), "set_key")
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    rows = rows.repartitionByRange(int(parts), "gram", "n", "set_key").sortWithinPartitions("gram", "n", "set_key")

    def edges(gram, n, key, chained):
        """Pairs of holders of each n-gram; only of neighbours where ``chained``."""
        for lag in range(1, min(FEW, len(gram))):
            at = np.flatnonzero((gram[lag:] == gram[:-lag]) & (n[:-lag] * 100 >= n[lag:] * percent))
            at = at[~chained[at]] if lag > 1 else at
            if not len(at):
                break
            need = np.where(chained[at], 1, _shared(n[at]))
            low, high = np.minimum(key[at], key[at + lag]), np.maximum(key[at], key[at + lag])
            yield pd.DataFrame({"a": low, "b": high, "need": need, "gram": None, "n": None})

    def pair(batches):
        first, held, many = None, None, True  # a task's first n-gram may have holders elsewhere
        for pdf in batches:
            if not len(pdf):
                continue
            first = pdf.iloc[:1] if first is None else first
            pdf = pdf if held is None else pd.concat([held, pdf])
            gram, n, key = (pdf[c].to_numpy() for c in ("gram", "n", "set_key"))
            run = np.append(0, np.flatnonzero(gram[1:] != gram[:-1]) + 1)
            size = np.diff(np.append(run, len(gram)))
            chained = size > FEW
            chained[0] |= many
            chained = np.repeat(chained, size)
            # The last n-gram waits for more holders, but never with more than FEW of them.
            wait = run[-1]
            many = bool(chained[-1])
            end = len(gram) if many else wait
            yield from edges(gram[:end], n[:end], key[:end], chained[:end])
            held = pdf.iloc[-1:] if many else pdf.iloc[wait:]
        if first is not None:
            gram, n, key = (held[c].to_numpy() for c in ("gram", "n", "set_key"))
            yield from edges(gram, n, key, np.ones(len(gram), bool))
            ends = pd.concat([first, held.iloc[-1:]])
            yield pd.DataFrame({"a": ends["set_key"], "b": None, "need": None, "gram": ends["gram"], "n": ends["n"]})

    made = cut_lineage(rows.mapInPandas(pair, "a long, b long, need long, gram long, n long"), sets.sparkSession, "pairs")
    near = made.where("b is not null and a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.min("need").alias("need"))
    # Two rows for each task: its first and its last.
    w = Window.partitionBy("gram").orderBy("n", "a")
    ends = made.where("b is null").select("a", F.lead("a").over(w).alias("b"), "n", F.lead("n").over(w).alias("m"))
    return near.where("shared >= need").select("a", "b").union(ends.where(f"n * 100 >= m * {percent}").select("a", "b"))


def occurrence_links(sets: list[np.ndarray], percent: int, probes: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the earlier sets that it links with. Sets must be in order of size.
    With ``probes``, only sets from that place on ask, and only those before it answer."""
    size = np.array([len(s) for s in sets], np.int64)
    index = sets[:probes] if probes else sets
    grams = np.concatenate(index)
    holder = np.repeat(np.arange(len(index)), size[: len(index)])
    by = np.argsort(grams, kind="stable")
    holder = holder[by]
    keys, lists = np.unique(grams[by], return_index=True)
    lists = np.append(lists, len(grams))
    for q in range(probes or 1, len(sets)):
        need = -(-size[q] * percent // 100)
        low = int(np.searchsorted(size[: len(index)], need))
        high = probes or q
        if low >= high:
            continue
        at = np.searchsorted(keys, sets[q])
        if probes:  # the index may lack some of its n-grams
            at = at[keys[np.minimum(at, len(keys) - 1)] == sets[q]]
        length = lists[at + 1] - lists[at]
        at = at[length > (0 if probes else 1)]
        if len(at) < need:
            continue
        at = at[np.argsort(lists[at + 1] - lists[at], kind="stable")]
        # Of the lists, `need - 1` at most can be left to probing: who is on none of the
        # others can't reach `need`.
        long = int(need - 1)
        short = at[: len(at) - long]
        count = np.zeros(high, np.int64)
        for i in short:
            on = holder[lists[i] : lists[i + 1]]
            count[on[on < high]] += 1
        race = np.flatnonzero(count[low:]) + low
        for k, i in enumerate(at[len(at) - long :]):
            if not len(race):
                break
            on = holder[lists[i] : lists[i + 1]]
            if len(race) * 16 < len(on):
                place = np.minimum(np.searchsorted(on, race), len(on) - 1)
                count[race] += on[place] == race
            else:
                count[on[on < high]] += 1
            if k % 16 == 15:
                race = race[count[race] + long - 1 - k >= need]
        shared = count[race]
        yield q, race[shared * 100 >= (size[q] + size[race] - shared) * percent]


def _search(n: int, percent: int):
    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        """Links between the sets of one group: for each set the smallest one that it is
        joined with here, and how many documents it links with."""
        pdf = pdf.drop_duplicates(["side", "set_key"]).sort_values(["side", "n_shingles", "set_key"], ignore_index=True)
        sets = list(ngram_sets(pdf["text"].tolist(), n))
        key, copies = pdf["set_key"].to_numpy(), pdf["copies"].to_numpy()
        other = int((pdf["side"] == 0).sum()) if pdf["side"].nunique() > 1 else 0
        if pdf["only_across"].iloc[0] and not other:
            return pd.DataFrame({"a": [], "b": [], "links": []})
        root, links = list(range(len(sets))), np.zeros(len(sets), np.int64)

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for q, found in occurrence_links(sets, percent, other):
            links[q] += copies[found].sum()
            links[found] += copies[q]
            for i in {find(int(x)) for x in found}:
                root[i] = find(q)
        ends = np.array([find(i) for i in range(len(sets))])
        on = links > 0
        return pd.DataFrame({"a": key[on], "b": key[ends[on]], "links": links[on]})

    return search


def jaccard_groups(docs: DataFrame, n: int = 5, percent: int = 80, group_ngrams: int = 4_000_000) -> DataFrame:
    """Group documents whose word n-gram sets are similar.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one
    row for each row of ``docs``: doc_id, n_shingles (distinct n-grams), component_id (the
    smallest doc_id reachable by links, itself included), n_links (documents it links
    with), set_key (equal for equal sets, NULL for none) and text_key (a hash of the text).

    Words are lower-cased in A-Z and end at white space. A text of fewer than ``n`` words
    has its whole word sequence as one n-gram. NULL, empty and blank texts have no n-gram
    and link with nothing. Rows that repeat a doc_id are documents of their own; a NULL
    doc_id never names a component unless all of its documents have none. Components whose
    sets together hold more than ``group_ngrams`` n-grams are searched in pairs of blocks,
    so no task ever holds more than two blocks."""
    spark = docs.sparkSession
    signed = cut_lineage(_signatures(docs, n, percent), spark, "signatures")
    sets = signed.where("set_key is not null")
    near = connected_components(_candidates(sets.select("set_key", "n_shingles", "rare").distinct(), percent))

    # One document stands for each set; blocks cut a component by size of set.
    one = sets.groupBy("set_key", "n_shingles").agg(F.min(F.struct("text_key", "doc_id")).alias("one"), F.count(F.lit(1)).alias("copies"))
    one = one.join(near, one["set_key"] == near["node"]).select("component", "set_key", "n_shingles", "one.*", "copies")
    before = F.sum("n_shingles").over(Window.partitionBy("component").orderBy("n_shingles", "set_key"))
    one = cut_lineage(one.withColumn("block", F.floor((before - 1) / group_ngrams)), spark, "sets")
    blocks = one.groupBy("component", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    x, y = blocks.alias("x"), blocks.alias("y")
    pairs = x.join(y, (F.col("x.component") == F.col("y.component")) & (F.col("x.block") <= F.col("y.block")) & (F.col("x.high") * 100 >= F.col("y.low") * percent))
    pairs = pairs.select("x.component", F.col("x.block").alias("i"), F.col("y.block").alias("j"))
    sides = pairs.select("component", "i", "j", F.explode(F.expr("if(i = j, array(struct(i as block, 0 as side)), array(struct(i as block, 0 as side), struct(j as block, 1 as side)))")).alias("s"))
    sides = sides.select("component", "i", "j", "s.*", (F.col("i") != F.col("j")).alias("only_across"))
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    # Most texts have no candidate. Most of these stay behind by the last bits of their hash,
    # of which there are FILTER_KEYS at most, before the rest is shuffled.
    some = one.select((F.col("text_key") % FILTER_KEYS).alias("bits")).distinct()
    texts = texts.join(F.broadcast(some), F.col("key") % FILTER_KEYS == F.col("bits"), "left_semi")
    asked = one.join(sides, ["component", "block"])
    held = texts.join(asked, (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("doc_id")))
    held = held.select("component", "i", "j", "side", "only_across", "set_key", "n_shingles", "copies", "text")
    found = held.groupBy("component", "i", "j").applyInPandas(_search(n, percent), "a long, b long, links long")
    found = cut_lineage(found, spark, "links")

    links = found.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.select("a", "b")).withColumnRenamed("node", "set_key")
    each = sets.groupBy("set_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("lowest"))
    each = each.join(joined, "set_key", "left").join(links, "set_key", "left")
    whole = Window.partitionBy(F.coalesce("component", "set_key"))
    each = each.select("set_key", F.min("lowest").over(whole).alias("low"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = signed.select("doc_id", "n_shingles", "set_key", "text_key").join(each, "set_key", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("low", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "set_key", "text_key")
