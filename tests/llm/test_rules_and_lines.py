"""Native operators against plain Python on small rows."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np

from tabloom.llm.decontamination import find_benchmark_items
from tabloom.llm.line_dedup import LineRuns, drop_repeated_lines
from tabloom.llm.quality_rules import quality_rules
from tabloom.llm.sharding import hilbert_index, hilbert_shards


def test_base_counts(corpus):
    def counts(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        lines = [x for x in t.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        again = {k for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again)

    got = [tuple(r)[:6] for r in quality_rules(corpus).collect()]
    assert sorted(got, key=str) == sorted([(r.doc_id, *counts(r.text or "")) for r in corpus.collect()], key=str)


def test_junk_goes_and_prose_stays(spark):
    # Made-up prose, the same with signs at each word, and one word over and over.
    r = random.Random(4)
    some = "the of and to in that it was for on as with wind sun road coat north warm strong traveller".split()
    texts = {i: ". ".join(" ".join(r.choices(some, k=9)).capitalize() for _ in range(12)) + "." for i in range(30)}
    texts |= {100: " ".join(f"{w}$$$ ###" for w in texts[3].split()), 101: "was " * 60, 102: "too short"}
    rows = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules(rows).where("kept").collect()}
    assert not kept & {100, 101, 102} and len(kept) >= 25


def test_lines(spark):
    a, b = "This line stands in several texts.", "Another line that two texts hold."
    texts = [f"{a}\nx\n{b}", f"x\n  {a.upper()}\t\n{a}", a, f"{a}\n{a}\nend", b, "x\nx", "", None, "x"]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(None, a, 9)], "doc_id long, text string, n_lines long")
    keys = defaultdict(set)
    for i, t, _ in map(tuple, rows.collect()):
        for line in (t or "").split("\n"):
            keys[line.strip().lower()].add(-1 if i is None else i)
    want = set()
    for i, t, _ in map(tuple, rows.collect()):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(x.strip()) < 20 or len(k := keys[x.strip().lower()]) < 3 or max(k) == i]
        want.add((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert set(map(tuple, drop_repeated_lines(rows, batches=5, fanout=2).collect())) == want


def test_each_line_stands_in_one_run(spark):
    pick = random.Random(2)
    batches = [{(pick.randint(0, 99), pick.randint(0, 60)) for _ in range(40)} for _ in range(7)]
    runs = LineRuns(spark, fanout=3)
    for i, batch in enumerate(batches):
        runs.add(spark.createDataFrame([(1000 * i + d, line) for d, line in batch], "doc_id long, line long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    held = [r.line for run in runs.runs() for r in run.collect()]
    assert len(held) == len(set(held))
    want = defaultdict(list)
    for i, batch in enumerate(batches):
        for d, line in batch:
            want[line].append(1000 * i + d)
    assert {r.line: (r.docs, r.last) for r in runs.lines().collect()} == {k: (len(v), max(v)) for k, v in want.items()}


def test_no_documents_no_lines(nothing):
    assert drop_repeated_lines(nothing).count() == 0


def test_benchmark_items(spark):
    item = "The farmer said that Anna has 12 apples and Bob has 30 km to go before Anna eats 12 pies."
    other = item.replace("Anna", "Carl").replace("12", "7").replace("30 km", "9 miles")
    texts = [f"Well. {item} So.", other, other.replace("Carl eats", "Emma eats"), item.upper(), "The farmer said that Anna has gone.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(2, item), (1, item), (3, None), (4, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.kind) for r in find_benchmark_items(docs, bench).collect()}
    assert {(0, 1, "copy"), (1, 1, "new values")} <= got and {d for d, _, _ in got} <= {0, 1, 3}
    assert find_benchmark_items(docs.limit(0), bench).count() == find_benchmark_items(docs, bench.limit(0)).count() == 0


def test_hilbert_neighbours_touch():
    for n, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=n)))
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_gapless(corpus, nothing):
    for shards in (1, 8, 100):
        out = hilbert_shards(corpus, ["n_words", "lang"], ["doc_id"], shards).toPandas()
        size = out.groupby("shard").slot.agg(["size", "min", "max"])
        assert len(out) == corpus.count() and size["size"].max() - (size["size"].min() if len(size) == shards else 0) <= 1
        assert (size["min"] == 0).all() and (size["max"] == size["size"] - 1).all()
    assert hilbert_shards(nothing, ["n_words"], ["doc_id"]).count() == 0


def leaks(spark, *cases):
    """For each text and item, how many words of the item stand there and how, or None."""
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, item) for i, (_, item) in enumerate(cases)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.kind) for r in find_benchmark_items(docs, bench).where("doc_id = item_id").collect()}
    return [found.get(i) for i in range(len(cases))]


WORDS = ["".join(p) for p in itertools.product("bdfg", "aeiou", "lmn")]


def test_benchmark_items_with_words_put_in(spark):
    long = ["so", *WORDS[:13], "xx", *WORDS[13:26], "yy", *WORDS[26:38]]
    # The parts behind the first are shorter than a window.
    short = [*WORDS[:11], "xx", *WORDS[11:17], "yy", *WORDS[17:23]]
    assert leaks(spark, (" ".join(long), " ".join(WORDS[:38])), (" ".join(short), " ".join(WORDS[:23]))) == [(38, "copy"), (23, "copy")]


def test_short_benchmark_items_and_any_position(spark):
    sizes = [(before, n) for n in (1, 3, 7, 8) for before in range(4)]
    cases = [(" ".join(WORDS[20 : 20 + before] + WORDS[k : k + n]), " ".join(WORDS[k : k + n])) for k, (before, n) in enumerate(sizes)]
    assert leaks(spark, *cases, ("There were 6 of them", "5"), ("?", "?")) == [*((n, "copy") for _, n in sizes), None, None]


def test_benchmark_items_with_values_replaced_unevenly(spark):
    once = "The farmer said that Anna has 3 apples and 5 pears to sell before Anna goes home to eat and sleep."
    few = "so Anna has 3 m and Bob has 5 m and Carl has 7 m"
    cases = (once.replace("before Anna", "before Emma"), once), ("so Dora has 4 km and Emil has 4 km and Fred has 9 km", few)
    assert leaks(spark, *cases) == [(21, "new values"), (15, "new values")]


def test_benchmark_items_with_names_that_open_sentences(spark):
    item = "Tom has 3 apples. Mary has 5 pears. Sam eats 2 plums."
    other = "Anna has 4 apples. Ben has 6 pears. Carl eats 9 plums."
    assert leaks(spark, (other, item), (item.upper(), item + " Why?")) == [(12, "new values"), (12, "copy")]
