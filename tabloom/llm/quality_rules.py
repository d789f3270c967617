"""Quality rules for texts: counts that give junk away, and how far the text's mix of
characters and common words lies from that of its language.

Everything is DataFrame expressions on one row at a time; only the language references,
a few numbers for each language, are aggregated and joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.core import cut_lineage
from tabloom.llm.words import WHITE, window_hashes

SYMBOLS = "#*$%&|<>"
#: Common words of each language whose share in a text is compared.
COMMON_WORDS = {
    "en": "the of and to in is that it for was on are as with be at by this have from or".split(),
    "de": "der die und den von das mit sich des auf für ist im dem nicht ein eine als auch zu".split(),
    "fr": "le et les des un une du est que pour qui dans par sur pas au avec ce il sont".split(),
    "es": "el los se las por con una su para lo del como más pero sus ya este muy son hay".split(),
}
CHARACTERS = ["white", "upper", "symbols", "signs", "letters"]
WINDOW = 8


def _among(words: str, some: list[str]) -> Column:
    return F.filter(words, lambda w: w.isin(some))


def _repeated(runs: str) -> Column:
    """Where the runs that occur more than once in a sorted array of (hash, place) begin."""
    same = F.filter(runs, lambda x, i: (F.get(runs, i - 1)["h"] == x["h"]) | (F.get(runs, i + 1)["h"] == x["h"]))
    return F.sort_array(F.transform(same, lambda x: x["i"]))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and what the rules count in each whole text."""
    text = F.coalesce("text", F.lit(""))
    parts = F.split(F.translate(text, WHITE[1:], " " * (len(WHITE) - 1)), " ")
    lines = F.split(text, "\n")
    df = docs.select(
        "doc_id", "lang", parts.alias("parts"), F.length(text).alias("n_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("upper"),
        F.length(F.regexp_replace(text, r"\p{L}+", "")).alias("no_letters"),
        F.filter(lines, lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("lines"),
    )
    df = df.select(
        "*", (F.size("parts") - 1).alias("white"), F.array_remove("parts", "").alias("words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    ).drop("parts", "lines")
    common = [w for ws in COMMON_WORDS.values() for w in ws]
    df = df.select(
        "*", F.size("words").cast("long").alias("n_words"), _among("words", common).alias("common"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("runs"),
    ).drop("words")
    df = df.select("*", *[F.size(_among("common", ws)).alias(f"common_{k}") for k, ws in COMMON_WORDS.items()]).drop("common")
    for run in (1, 2, 4):
        df = df.withColumn("runs", window_hashes("runs", run))
    placed = F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(placed)))
    df = df.withColumn("runs", _repeated("runs"))
    steps = F.zip_with("runs", F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return df.select(
        "doc_id", "lang", "n_words", (F.col("n_chars") - F.col("white")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        F.coalesce(F.aggregate(steps, F.lit(0), lambda s, x: s + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        "white", "upper", F.col("n_symbols").alias("symbols"), (F.col("no_letters") - F.col("white") - F.col("n_symbols")).alias("signs"),
        (F.col("n_chars") - F.col("no_letters") - F.col("upper")).alias("letters"),
        *[f"common_{k}" for k in COMMON_WORDS], (F.col("n_words") - reduce(Column.__add__, [F.col(f"common_{k}") for k in COMMON_WORDS])).alias("common_no"),
    )


def _shares(bins: list[str]) -> Column:
    total = F.greatest(reduce(Column.__add__, [F.col(b) for b in bins]), F.lit(1))
    return F.array(*[F.col(b) / total for b in bins])


def jensen_shannon(p: Column, q: Column) -> Column:
    """The distance, 0 to 1, of two arrays of shares; NULL if either is."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def quality_rules(docs: DataFrame, min_words: int = 50, max_characters: float = 0.22, max_words: float = 0.24) -> DataFrame:
    """Judge every text by the base counts and by its distance from its language.

    ``docs`` needs doc_id, text and lang; other columns are ignored. Returns one row for
    each row: doc_id, n_words, word_chars (code points in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words inside runs of eight that occur twice or more), base_failed (fewer
    than 20 words, or more than 30 % of them repeated), character_distance, word_distance
    and kept.

    The references are the mean shares over all texts of a language with ``min_words``
    words or more. Only such texts are held against them: those that differ by more than
    ``max_characters`` or ``max_words`` aren't kept. Shorter ones have no distance and are
    kept if they pass the base rules, as are those of a language without a reference. A
    NULL language is one of its own, and a NULL text counts as empty."""
    words = [f"common_{k}" for k in COMMON_WORDS] + ["common_no"]
    counts = cut_lineage(text_counts(docs), docs.sparkSession, "text-counts")
    long_ = F.col("n_words") >= min_words
    counts = counts.select("*", F.when(long_, _shares(CHARACTERS)).alias("characters"), F.when(long_, _shares(words)).alias("word_mix"))

    def mean(c: str, bins: list[str]) -> Column:
        return F.array(*[F.avg(F.get(c, F.lit(i))) for i in range(len(bins))]).alias(f"usual_{c}")

    usual = counts.where(long_).groupBy(F.coalesce("lang", F.lit("")).alias("of")).agg(mean("characters", CHARACTERS), mean("word_mix", words))
    df = counts.join(usual, F.coalesce("lang", F.lit("")) == F.col("of"), "left")
    df = df.select(
        "*", ((F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)).alias("base_failed"),
        jensen_shannon(F.col("characters"), F.col("usual_characters")).alias("character_distance"),
        jensen_shannon(F.col("word_mix"), F.col("usual_word_mix")).alias("word_distance"),
    )
    far = (F.coalesce("character_distance", F.lit(0.0)) > max_characters) | (F.coalesce("word_distance", F.lit(0.0)) > max_words)
    return df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "character_distance", "word_distance", (~F.col("base_failed") & ~far).alias("kept"),
    )
