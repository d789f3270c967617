"""Finding benchmark items in documents, also with other numbers, names and units.

Texts are turned into templates: a number, a name and a unit of measure each become a
placeholder. Template windows of the documents are hash-joined with those of the benchmark.
Where windows meet, the words behind the placeholders are compared: a copied
question puts the same new value wherever the old one stood, a chance likeness doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.core import cut_lineage
from tabloom.llm.words import window_hashes

UNITS = "mm cm m km g kg mg t l ml s ms min h hours minutes seconds days weeks years meters metres miles feet inches liters litres grams pounds dollars euros cents percent degrees".split()
NUMBER, NAME, UNIT = "#0", "#name", "#unit"
#: Words in a window; their hashes are made by joining two, four and then eight words.
WINDOW = 8
#: So many words beside a known start, parts of an item too short for a window are looked for.
REACH = 4
#: If so large a share of the words found are the same, the values may differ in any way.
ENOUGH = 0.75
#: Up to so many windows the benchmark is broadcast (16 bytes each); beyond, Spark shuffles.
MAX_BROADCAST = 1_000_000
#: Stands before a word with a capital that begins no sentence. Not a letter of any text.
_MARK = ""

#: Stands before any other word with a capital; sorts behind the first mark.
_OPENER = "\ue001"


def tokens(text: Column) -> Column:
    """Letters and digits in runs; capitalised words carry a mark, another one
    inside a sentence than at the start of one."""
    marked = F.regexp_replace(text, r"([\p{L}\p{N},;]\s)(?=\p{Lu}\p{Ll})", f"$1{_MARK}")
    marked = F.regexp_replace(marked, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{_MARK}])", _OPENER)
    return F.array_remove(F.split(marked, rf"[^\p{{L}}\p{{N}}{_MARK}{_OPENER}]+"), "")


def template(token: Column) -> Column:
    """The placeholder or the word in small letters; a word that opens a sentence is no name."""
    digit = (token >= "0") & (token < ":")
    return F.when(digit, NUMBER).when(token >= _OPENER, F.lower(F.substring(token, 2, 2**31 - 1))).when(token >= _MARK, NAME).when(token.isin(UNITS), UNIT).otherwise(F.lower(token))


def _windows(df: DataFrame, keys: list[str], short: list[Column]) -> DataFrame:
    """keys, place and the hash of every template window of each text: those of ``WINDOW``
    words, and those of each ``short`` width. A word that opens a sentence may be a name or
    not, so each text has a template for either."""
    df = df.select(*keys, tokens(F.col("text")).alias("tokens"))
    df = df.select(*keys, "tokens", F.transform("tokens", lambda t: F.xxhash64(template(t))).alias("runs"))
    named = F.zip_with("tokens", "runs", lambda t, h: F.when(t >= _OPENER, F.xxhash64(F.lit(NAME))).otherwise(h))
    df = df.select(*keys, "runs", named.alias("named"))
    df = df.select(*keys, F.explode_outer(F.array_distinct(F.array("runs", "named"))).alias("runs"))
    df = df.select(*keys, "runs", window_hashes("runs", 1).alias("twos"))
    df = df.select(*keys, "runs", window_hashes("twos", 2).alias("fours"))
    df = df.select(*keys, "runs", window_hashes("fours", 4).alias("eights"))
    full = F.transform("eights", lambda h, i: F.struct(i.alias("place"), h.alias("window")))

    def windows(width: Column) -> Column:
        n = F.greatest(F.size("runs") - width + 1, F.lit(0))
        places = F.slice(F.sequence(F.lit(0), n), 1, n)
        return F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice("runs", i + 1, width)).alias("window")))

    # The plain generator would filter empty arrays first, by computing all steps once more.
    return df.select(*keys, F.explode_outer(F.concat(full, *map(windows, short))).alias("w")).select(*keys, "w.place", "w.window")


def _coded(tokens: str, name: str) -> list[Column]:
    """Hashes of the words without case, and of their templates, in which every capitalised
    word is a name."""
    words = F.transform(tokens, lambda t: F.xxhash64(F.lower(F.translate(t, _MARK + _OPENER, ""))))
    forms = F.transform(tokens, lambda t: F.xxhash64(F.when(t >= _OPENER, NAME).otherwise(template(t))))
    return [words.alias(f"{name}_words"), forms.alias(f"{name}_forms")]


def _with_places(found: DataFrame) -> DataFrame:
    """Add ``places``: for each word of the item, where it stands in the passage, or NULL.

    The start under which most words agree counts with all of them. Other starts, and those
    up to ``REACH`` words beside one, add words that agree three in a row."""

    def same(start: Column, i: Column) -> Column:
        at = start + i
        alike = (F.get("item_words", i) == F.get("doc_words", at)) | (F.get("item_forms", i) == F.get("doc_forms", at))
        return F.coalesce(alike, F.lit(False))

    def in_a_row(start: Column, i: Column) -> Column:
        before, after = same(start, i - 1), same(start, i + 1)
        return same(start, i) & ((before & (after | same(start, i - 2))) | (after & same(start, i + 2)))

    def under(start: Column) -> Column:
        return F.transform("item_words", lambda _, i: F.when(same(start, i), start + i))

    best = F.array_max(F.transform("starts", lambda s: F.struct(F.size(F.array_compact(under(s))).alias("n"), s.alias("start"))))
    beside = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s - REACH, s + REACH))))
    found = found.withColumn("best", best["start"])
    places = F.aggregate(beside, under(F.col("best")), lambda places, s: F.transform(places, lambda p, i: F.coalesce(p, F.when(in_a_row(s, i), s + i))))
    return found.withColumn("places", places)


def _replaced_alike(slots: Column) -> Column:
    """Whether most occurrences of each old value ``a`` have the same new value ``b``."""
    none = F.lit(None).cast("long")
    start = F.struct(none.alias("a"), none.alias("b"), F.lit(1).alias("n"), F.lit(0).alias("run"), F.lit(1).alias("most"), F.lit(True).alias("alike"))

    def add(s: Column, p: Column) -> Column:
        again = s["a"].eqNullSafe(p["a"])
        run = F.when(again & s["b"].eqNullSafe(p["b"]), s["run"] + 1).otherwise(1)
        return F.struct(
            p["a"].alias("a"), p["b"].alias("b"), F.when(again, s["n"] + 1).otherwise(1).alias("n"), run.alias("run"),
            F.when(again, F.greatest(s["most"], run)).otherwise(1).alias("most"), (s["alike"] & (again | (s["most"] * 2 > s["n"]))).alias("alike"),
        )

    return F.aggregate(F.sort_array(slots), start, add, lambda s: s["alike"] & (s["most"] * 2 > s["n"]))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Benchmark items that documents hold, word for word or with other values.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. Returns a row for each document and item: doc_id, item_id,
    n_words (words of the item that stand there, also with others put between), share (of all its words), changed
    (values that differ), kind (``copy`` or ``new values``) and text_key (a hash of the text).

    Words are runs of letters and digits, without case. An item counts if ``min_share`` of
    its words stand there, eight of them (or all of a shorter item) in a row, and if three quarters of
    the words found are the same or most occurrences of each value were replaced alike. Of a shorter item one word at least must be the same. NULL texts and those
    without a word match nothing. Of items
    with equal texts the smallest item_id is reported. Rows that repeat both doc_id and text
    are one document; a NULL doc_id is returned as such."""
    spark = docs.sparkSession
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.withColumn("item", F.xxhash64("text")).withColumn("size", F.size(tokens(F.col("text"))))
    items = cut_lineage(items, spark, "items")
    # An item shorter than a window is looked up whole.
    whole = _windows(items.where(F.col("size").between(1, WINDOW - 1)), ["item", "size"], [F.col("size")])
    asked = _windows(items.where(F.col("size") >= WINDOW), ["item", "size"], []).union(whole).where("window is not null").distinct()
    asked = cut_lineage(asked.withColumnRenamed("place", "item_place"), spark, "item-windows")
    if asked.count() <= MAX_BROADCAST:
        asked = F.broadcast(asked)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    short = [r["size"] for r in items.where(F.col("size").between(1, WINDOW - 1)).select("size").distinct().collect()]
    met = _windows(texts, ["doc_id", "text_key"], [F.lit(w) for w in sorted(short)]).join(asked, "window")
    # Windows that keep their distance agree on where the item starts. Words put in or left out
    # move the rest of it, so starts less than an item apart are looked at as one passage.
    met = met.select("doc_id", "text_key", "item", "size", (F.col("place") - F.col("item_place")).alias("start")).distinct()
    by_start = Window.partitionBy("doc_id", "text_key", "item").orderBy("start")
    met = met.withColumn("opens", (F.col("start") - F.lag("start").over(by_start) >= F.col("size")).cast("int"))
    met = met.withColumn("passage", F.sum(F.coalesce("opens", F.lit(0))).over(by_start))
    met = met.groupBy("doc_id", "text_key", "item", "passage").agg(F.collect_list("start").alias("starts"), F.greatest(F.min("start") - REACH, F.lit(0)).alias("low"), F.max("start").alias("high"))
    met = cut_lineage(met, spark, "meetings")

    near = met.join(items.select("item", "item_id", tokens(F.col("text")).alias("item_tokens")), "item").alias("n")
    found = near.join(texts.alias("t"), (F.col("n.text_key") == F.col("t.text_key")) & F.col("n.doc_id").eqNullSafe(F.col("t.doc_id")))
    found = found.select("n.doc_id", "n.text_key", "item_id", "starts", "low", "high", "item_tokens", tokens(F.col("t.text")).alias("tokens"))
    # The passage alone, with places counted from its first word.
    length = F.greatest(F.col("high") + REACH + F.size("item_tokens") - F.col("low"), F.lit(0))
    found = found.select(
        "doc_id", "text_key", "item_id", "item_tokens", F.slice("tokens", F.col("low") + 1, length).alias("tokens"),
        F.transform("starts", lambda s: s - F.col("low")).alias("starts"),
    )
    found = found.select("doc_id", "text_key", "item_id", "starts", *_coded("item_tokens", "item"), *_coded("tokens", "doc"))
    found = _with_places(found)
    pairs = F.transform("places", lambda p, i: F.when(p.isNotNull(), F.struct(F.get("item_words", i).alias("a"), F.get("doc_words", p).alias("b"), (F.get("item_forms", i) != F.get("item_words", i)).alias("slot"))))
    found = found.select("doc_id", "text_key", "item_id", F.size("item_words").alias("size"), F.size(F.array_distinct(F.array_compact("places"))).cast("long").alias("n_words"), F.array_compact(pairs).alias("same"))
    slots = F.array_distinct(F.filter("same", lambda p: p["slot"]))
    equal = F.size(F.filter("same", lambda p: p["a"] == p["b"]))
    found = found.select("doc_id", "text_key", "item_id", "size", "n_words", (F.col("n_words") / F.col("size")).alias("share"), slots.alias("slots"), equal.alias("n_equal"), "same")
    changed = F.size(F.filter("slots", lambda p: p["a"] != p["b"])).cast("long")
    # Spark would move the filters below into the join, and copy all steps since into each.
    found = cut_lineage(found, spark, "passages")
    # Any number would do for an item that is but a number.
    found = found.where((F.col("size") >= WINDOW) | (F.col("n_equal") > 0))
    found = found.where(F.col("share") >= min_share).where((F.col("n_equal") >= ENOUGH * F.size("same")) | _replaced_alike(F.filter("same", lambda p: p["slot"])))
    found = found.groupBy("doc_id", "text_key", "item_id").agg(F.max(F.struct("n_words", (-changed).alias("same_values"), "share")).alias("m"))
    changed = -F.col("m.same_values")
    return found.select("doc_id", "item_id", "m.n_words", "m.share", changed.alias("changed"), F.when(changed == 0, "copy").otherwise("new values").alias("kind"), "text_key")
