"""Removing lines that many documents repeat.

What is known about lines lives in *runs*: tables of line hashes, bucketed and sorted by
line, with how many documents hold a line and the last of them. Each batch of documents is
anti-joined with the runs, bucket by bucket and without a shuffle of the runs. The lines that
none of them holds become a run of the first level, so a line stands in one run only; for the
others the batch keeps what to add to their counts. Once a level has a few runs, they are
merged into one run of the next level, so any number of batches leaves only a few runs to
look into. Lines that enough documents repeat then go, except in the last document.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.core import cut_lineage, qcol, work_dir
from tabloom.llm.words import WHITE, ascii_lower

_FIRST = -(2**63)


class LineRuns:
    """Runs of (line, docs, last): a line's hash, the documents that hold it, the largest
    doc_id among them. Fewer than ``fanout`` runs stay on a level."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.known: list[DataFrame] = []

    def _stored(self, rows: DataFrame) -> DataFrame:
        """The rows written in buckets. Only a table in the catalog can have them; its entry
        is taken out again, and the files stay in the working folder."""
        name = f"lines_{uuid.uuid4().hex}"
        writer = rows.write.format("parquet").bucketBy(self.buckets, "line").sortBy("line")
        writer.option("path", work_dir(self.spark, "lines")).saveAsTable(name)
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, line), one row for each line of each document."""
        batch = self._stored(lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last")))
        run = batch
        if self.runs():
            for held in self.runs():
                run = run.join(held, "line", "left_anti")
            run = self._stored(run)
            self.known.append(batch.join(run, "line", "left_anti"))
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run = self._stored(reduce(DataFrame.union, self.levels[level]).repartition(self.buckets, "line"))
            self.levels[level] = []
            level += 1

    def lines(self) -> DataFrame:
        """Every line once, with its documents in all batches."""
        rows = [*self.runs(), *self.known]
        if not rows:
            return self.spark.createDataFrame([], "line long, docs long, last long")
        return reduce(DataFrame.union, rows).groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def _line_hash(line: Column, min_chars: int) -> Column:
    """The hash of a line's key; NULL for keys shorter than ``min_chars``."""
    bare = F.btrim(line, F.lit(WHITE))
    return F.when(F.length(bare) >= min_chars, F.xxhash64(ascii_lower(bare)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, fanout: int = 4) -> DataFrame:
    """Take out the lines that ``min_docs`` documents or more hold.

    ``docs`` needs ``doc_id`` (long) and ``text``; all its columns come back, with ``text``
    as it is afterwards, n_lines (before) and n_dropped. Lines end at ``\\n``. They are the
    same if they agree without white space at both ends and without case in A-Z; shorter
    ones than ``min_chars`` code points always stay. A dropped line stays where doc_id is
    largest: with all its occurrences there, and in all rows with that doc_id. A NULL doc_id
    is below any other. A NULL or empty text is one empty line. Existing columns of the
    names n_lines and n_dropped are replaced."""
    spark = docs.sparkSession
    number = F.coalesce(F.col("doc_id"), F.lit(_FIRST))
    hashes = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: _line_hash(line, min_chars)))
    held = docs.select(number.alias("doc_id"), F.explode_outer(hashes).alias("line")).where("line is not null")
    held = cut_lineage(held.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), spark, "held-lines")

    runs = LineRuns(spark, fanout)
    for i in range(batches):
        runs.add(held.where(F.col("batch") == i).select("doc_id", "line"))
    repeated = cut_lineage(runs.lines().where(F.col("docs") >= min_docs), spark, "repeated-lines")
    gone = held.join(repeated, "line").where("doc_id < last").groupBy("doc_id").agg(F.collect_set("line").alias("gone"))

    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    df = docs.select(F.struct(*[qcol(c) for c in others]).alias("row"), number.alias("doc_id"), F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    df = df.join(gone, "doc_id", "left")
    hashed = F.transform("lines", lambda line: F.struct(line.alias("line"), _line_hash(line, min_chars).alias("hash")))
    stays = F.filter(hashed, lambda x: ~F.coalesce(F.array_contains("gone", x["hash"]), F.lit(False)))
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(stays, lambda x: x["line"]))
    df = df.withColumn("kept", kept)
    return df.select(
        *[(F.array_join("kept", "\n") if c == "text" else F.col("row")[c]).alias(c) for c in others],
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )
