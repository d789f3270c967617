"""From raw documents to training data, in five stages.

``run(spark, data_dir)`` takes the ``documents`` table of a folder through them. Each
stage works on all that the one before it kept, and is written to the checkpoint folder
before the next one begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, qcol, read_table
from tabloom.llm.decontamination import find_benchmark_items
from tabloom.llm.jaccard_join import jaccard_groups
from tabloom.llm.language_id import identify_language
from tabloom.llm.line_dedup import drop_repeated_lines
from tabloom.llm.piece_encoding import encode_pieces


#: Above every doc_id; documents without one are numbered from here on, by their text.
_UNNUMBERED = 2**62


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for those in ``gone`` (doc_id, text_key: a hash of the text)."""
    marks = gone.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")).distinct()
    return docs.join(marks, docs["doc_id"].eqNullSafe(F.col("_gone_id")) & (F.xxhash64(docs["text"]) == F.col("_gone_key")), "left_anti")


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text, learned from the texts that have one.

    NULL and empty texts and those without a letter go. Repeated rows stay, all with the same
    language; other columns pass as they are."""
    numbered = {f"_{i}": c for i, c in enumerate(docs.columns)}
    named = identify_language(docs, docs, keep=[qcol(c).alias(n) for n, c in numbered.items()]).where("lang_pred <> 'und'")
    return named.select(*[F.col("lang_pred" if c == "lang" else n).alias(c) for n, c in numbered.items()])


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that three documents or more share, and count ``n_chars`` anew.

    All documents stay, if need be with an empty text; a NULL text becomes an empty one. A shared line stays in
    the document with the largest doc_id, and in all rows that repeat it."""
    out = drop_repeated_lines(docs)
    return out.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else qcol(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose five-word shingles overlap by 80 %, the smallest doc_id stays.

    Texts without a word have no likeness. Rows that repeat both doc_id and text are one
    document. One without a doc_id only stays if no document like it has one; of several such, one stays."""
    number = F.coalesce("doc_id", F.lit(_UNNUMBERED) + F.pmod(F.xxhash64("text"), F.lit(_UNNUMBERED)))
    groups = jaccard_groups(docs.select(number.alias("doc_id"), "text"), n=5, percent=80)
    gone = groups.where("doc_id <> component_id")
    gone = gone.withColumn("doc_id", F.when(F.col("doc_id") < _UNNUMBERED, F.col("doc_id")))
    return _without(docs, gone).dropDuplicates(["doc_id", "text"])


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go, word for word or with other values.

    Each row is judged by its own text, so rows that repeat a doc_id can part ways; NULL and
    empty texts hold nothing and stay."""
    return _without(docs, find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and the piece ids of each text, with merge-dropout: one row for each row. NULL
    and empty texts have no ids, repeated rows equal ones."""
    return encode_pieces(docs)


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_benchmarks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), spark, name.replace(" ", "-"))
    return docs
