"""Structured Streaming jobs: file delivery, change-type routing, de-duplication
of the action log, hourly module activity and the live file registry.

Every job keeps its progress in a checkpoint folder, so a stopped query resumes
where it left off: file sinks commit each micro-batch exactly once, and the
``foreachBatch`` sinks below write each batch to a folder named by its batch id,
so a replayed batch overwrites its own output instead of adding to it.
Runs use ``trigger(availableNow=True)``: process everything present, then stop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabloom.core import ntz_from_micros, wall_micros
from tabloom.operators.activity import normal_change_type
from tabloom.sources.files import TIMESTAMP_TEXT, TIMESTAMP_JSON


def read_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", base: str | None = None, **options) -> DataFrame:
    """A folder (or glob) of files as a stream, files taken in arrival order."""
    reader = spark.readStream.schema(schema).format(fmt)
    if base:
        reader = reader.option("basePath", base)
    if fmt == "csv":
        reader = (
            reader.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("timestampNTZFormat", TIMESTAMP_TEXT)
        )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


EVENT = "_event_time"


def event_time(c: str) -> F.Column:
    """A ``TIMESTAMP`` for a wall-clock ``TIMESTAMP_NTZ`` column (read as UTC, so the
    session time zone plays no part): watermarks need an instant, and hour windows of
    it start on whole hours of the wall clock."""
    return F.timestamp_micros(wall_micros(F.col(c)))


def _event_of(df: DataFrame, c: str) -> F.Column:
    from pyspark.sql import types as T

    dtype = df.schema[c].dataType
    return event_time(c) if isinstance(dtype, T.TimestampNTZType) else F.col(c)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_to_files(
    spark: SparkSession,
    source: str,
    schema,
    target: str,
    fmt: str,
    checkpoint: str,
    source_format: str = "csv",
) -> StreamingQuery:
    """Deliver every file that has arrived in ``source`` to ``target`` as CSV or JSON
    Lines, each row exactly once across stops and restarts."""
    stream = read_stream(spark, source, schema, source_format)
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_TEXT)
        )
    else:
        writer = writer.option("ignoreNullFields", False).option("timestampNTZFormat", TIMESTAMP_JSON)
    return run_until_caught_up(writer.trigger(availableNow=True).start(target))


def cdc_split_stream(changes: DataFrame, target: str, checkpoint: str, type_col: str = "change_type") -> StreamingQuery:
    """Route change rows to one folder per change type as stored (``route=_<type>``, so
    that an empty type isn't taken for NULL, which has its own folder), appending each
    micro-batch exactly once."""
    routed = changes.withColumn("route", F.concat(F.lit("_"), F.col(type_col)))
    query = (
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    return run_until_caught_up(query)


def dedupe_stream(
    stream: DataFrame, event_time: str, lateness: str, target: str, checkpoint: str, cols: Sequence[str] | None = None
) -> StreamingQuery:
    """Drop repeated rows (all ``cols`` equal, NULL equal to NULL) from a stream whose
    rows arrive at most ``lateness`` behind the latest event time seen, appending
    each new distinct row once. State is dropped as the watermark passes."""
    cols = list(cols) if cols is not None else stream.columns
    timed = stream.withColumn(EVENT, _event_of(stream, event_time))
    clean = timed.withWatermark(EVENT, lateness).dropDuplicates(cols + [EVENT]).drop(EVENT)
    query = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    return run_until_caught_up(query)


ACTIVITY_SCHEMA = "window_start timestamp_ntz, module_id int, actions long"
#: After so many batches their counts are added up in one folder.
COMPACT_EVERY = 20


def _counts(spark: SparkSession, target: str, last: float = float("inf")) -> DataFrame:
    """The counts of all batches up to ``last``: an earlier sum, and each batch since."""
    sums = [i for i in _stored(spark, target, "upto=") if i < last][-1:]
    since = [i for i in _stored(spark, target, "batch=") if i <= last and i > max(sums, default=-1)]
    paths = [f"{target}/upto={i}" for i in sums] + [f"{target}/batch={i}" for i in since]
    rows = spark.read.schema(ACTIVITY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ACTIVITY_SCHEMA)
    return _summed(rows)


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "module_id").agg(F.sum("actions").alias("actions"))


def module_activity_stream(stream: DataFrame, target: str, checkpoint: str, event_time: str = "current_datetime") -> StreamingQuery:
    """Logged actions per module in one-hour event-time windows.

    Every micro-batch stores the counts of its own rows under its batch id, so a batch that
    is run again replaces them. :func:`module_activity_table` adds them up: a row counts
    however late it arrives, open windows show their count so far, and no window has to be
    kept in memory. Rows without a time or module have a NULL there."""
    spark, hour = stream.sparkSession, 3_600_000_000
    micros = F.unix_micros(_event_of(stream, event_time))
    timed = stream.select(ntz_from_micros(micros - F.pmod(micros, F.lit(hour))).alias("window_start"), "module_id", F.lit(1).cast("long").alias("actions"))

    def store(batch: DataFrame, batch_id: int) -> None:
        _summed(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            _counts(spark, target, batch_id).write.mode("overwrite").parquet(f"{target}/upto={batch_id}")

    query = timed.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    return run_until_caught_up(query)


def module_activity_table(spark: SparkSession, target: str) -> DataFrame:
    """The counts per window and module that a stream has stored under ``target``."""
    return _counts(spark, target)


SUMMARY_SCHEMA = "file_id long, last_change_type string, last_change_date timestamp_ntz, last_change_id long, change_count long"


def file_registry_stream(files: DataFrame, changes: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep a per-file change summary current while the change log streams in.

    NULL types and unknown files are ignored. The ids of counted changes are kept under
    ``target/ids=<batch id>``, so that a copy is known as one however late it comes; of
    these, a batch reads those between its own smallest and largest id. Each micro-batch is merged into the stored
    summary, whose versions live under ``target/v=<batch id>``. A late change never
    overrides a newer one, because the merge keeps the greatest (date, id)."""
    known = files.select("file_id")
    clean = (
        changes.where(F.col("change_type").isNotNull())
        .withColumn("change_type", normal_change_type(F.col("change_type")))
        .join(known, "file_id", "left_semi")
    )
    spark = files.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        order = F.struct("change_date", "change_id")
        batch = batch.dropDuplicates(["change_id"])
        earlier = [f"{target}/ids={i}" for i in _stored(spark, target, "ids=") if i < batch_id]
        low, high = batch.agg(F.min("change_id"), F.max("change_id")).first()
        if earlier and low is not None:
            counted = spark.read.schema("change_id long").parquet(*earlier).where(F.col("change_id").between(low, high))
            batch = batch.join(counted, "change_id", "left_anti")
        batch.write.mode("overwrite").parquet(f"{target}/ids={batch_id}")
        batch = spark.read.schema(batch.schema).parquet(f"{target}/ids={batch_id}")
        fresh = batch.groupBy("file_id").agg(
            F.max_by("change_type", order).alias("last_change_type"),
            F.max("change_date").alias("last_change_date"),
            F.max_by("change_id", order).alias("last_change_id"),
            F.count(F.lit(1)).alias("change_count"),
        )
        previous = _latest_version(spark, target, batch_id)
        if previous is not None:
            fresh = previous.unionByName(fresh)
        last = F.struct("last_change_date", "last_change_id")
        merged = fresh.groupBy("file_id").agg(
            F.max_by("last_change_type", last).alias("last_change_type"),
            F.max("last_change_date").alias("last_change_date"),
            F.max_by("last_change_id", last).alias("last_change_id"),
            F.sum("change_count").alias("change_count"),
        )
        merged.write.mode("overwrite").parquet(f"{target}/v={batch_id}")

    query = (
        clean.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return run_until_caught_up(query)


def _stored(spark: SparkSession, target: str, prefix: str) -> list[int]:
    """The batch ids of the complete folders ``target/<prefix><id>``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def _latest_version(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    versions = [v for v in _stored(spark, target, "v=") if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{target}/v={versions[-1]}")


def file_registry_table(files: DataFrame, target: str) -> DataFrame:
    """The registry: every file whose latest change is not DELETE, with that change
    and its number of distinct changes (0 and NULLs for files without changes)."""
    spark = files.sparkSession
    summary = _latest_version(spark, target)
    if summary is None:
        summary = spark.createDataFrame([], SUMMARY_SCHEMA)
    joined = files.select("file_id", "project_id", "file_name").join(summary, "file_id", "left")
    return joined.where(F.col("last_change_type").isNull() | (F.col("last_change_type") != "DELETE")).select(
        "file_id",
        "project_id",
        "file_name",
        "last_change_type",
        "last_change_date",
        F.coalesce("change_count", F.lit(0).cast("long")).alias("change_count"),
    )
