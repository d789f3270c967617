"""Ready-made corpus jobs over a folder of Parquet tables (``documents``, ``labels``,
``benchmark`` and ``embeddings``); each takes (spark, data_dir) and
returns one row for each document unless it says otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, read_table
from tabloom.llm.decontamination import find_benchmark_items
from tabloom.llm.jaccard_join import jaccard_groups
from tabloom.llm.language_id import identify_language
from tabloom.llm.line_dedup import drop_repeated_lines
from tabloom.llm.piece_encoding import encode_pieces
from tabloom.llm.quality_classifier import score_quality
from tabloom.llm.quality_rules import quality_rules
from tabloom.llm.sharding import hilbert_shards
from tabloom.llm.token_counts import count_tokens
from tabloom.llm.top_k_search import top_k
from tabloom.llm.toxicity import score_toxicity
from tabloom.llm.vector_codes import digest, encode_vectors, learn_codebooks
from tabloom.llm.vectors import whole_vectors


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: a checksum of its id picks one fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 %."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), n=3, percent=90).drop("set_key", "text_key")


def hilbert_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, near in size, language and source."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "lang", "source",
    )
    out = hilbert_shards(rows, ["size", "lang", "source"], ["doc_id", "text_crc32"])
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items: one row for each pair."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_key")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that give junk away and the distance from the language's usual mix."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of a model that never saw the held-out quarter of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_quality(docs, docs, labels.where(~held_out(4, 2)))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once lines that three or more share are dropped."""
    out = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens of the 32k vocabulary each document takes."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, cut in varied ways by merge-dropout."""
    return encode_pieces(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of a model that never saw the held-out quarter of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, docs, labels.where(~held_out(4, 2)))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned without the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    out = identify_language(docs, docs.where(~held_out(5, 0)))
    return out.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    vectors = cut_lineage(whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64), spark, "vectors")
    return top_k(vectors, vectors.where("key % 20 = 0"), 20)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in codes of 16 parts, with the error of each and of its label."""
    rows = read_table(spark, data_dir, "embeddings")
    vectors = cut_lineage(whole_vectors(rows, "vec_id", "embedding", 256, keep=["label"]), spark, "vectors")
    books = learn_codebooks(vectors, parts=16, entries=64, rounds=2)
    coded = cut_lineage(encode_vectors(vectors, books), spark, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("key").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
