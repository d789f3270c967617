"""Shared building blocks: column kinds, missing values, quoting, seeded hashing,
working folders and dense row positions.

Every operator in the library is a function from DataFrames to a DataFrame. The
helpers here keep the cross-cutting rules in one place:

* a *missing* value is NULL, or NaN in a floating column;
* column names come from users and data, so they are always quoted;
* an order-dependent result needs an explicit, unique ``order_by``;
* anything written to disk goes under the session's checkpoint folder, which on a
  cluster must be a shared file system.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def qcol(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_categorical(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.BooleanType))


def field_type(df: DataFrame, name: str) -> T.DataType:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    raise KeyError(f"no column {name!r} in {df.columns}")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_categorical(f.dataType) and f.name not in skip]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {df.columns}")


def present(df: DataFrame, name: str) -> Column:
    """The column's value with NaN turned into NULL, so NULL alone means missing."""
    c = qcol(name)
    if isinstance(field_type(df, name), FLOAT_TYPES):
        return F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return c


def is_missing(df: DataFrame, name: str) -> Column:
    c = qcol(name)
    if isinstance(field_type(df, name), FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A repeatable 52-bit integer per row: the first 13 hex digits of
    ``md5('<seed>:<key>...')``. The same key and seed give the same number on any
    partitioning, which makes sampling exact and repeatable."""
    parts = [F.lit(str(seed))] + [(qcol(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 13), 16, 10).cast("long")


def type_name(dtype: T.DataType) -> str:
    """Spark's SQL name of a type (bigint, int, double, string, timestamp_ntz, ...)."""
    return dtype.simpleString()


# ---------------------------------------------------------------------------
# Working folders


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for outputs and lineage cuts of one run.

    It lives under ``spark.checkpoint.dir``, the shared folder a cluster names for
    checkpoints. Only a local session may fall back to a temporary folder, which it
    then also registers as the checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabloom-"))
        base = spark.sparkContext.getCheckpointDir()
    path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    _MADE.append(path)
    return path


#: Working folders that this process has named so far.
_MADE: list[str] = []


@atexit.register
def remove_work_dirs() -> None:
    """Delete the working folders of this process. DataFrames that read them end with it,
    so this runs by itself when Python exits with a live session; call it earlier to free
    the space of a long session once its results are written."""
    spark = SparkSession.getActiveSession()
    if spark is None or spark.sparkContext._jsc is None:
        return
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _MADE:
        path = jvm.org.apache.hadoop.fs.Path(_MADE.pop())
        path.getFileSystem(conf).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whichever file system ``path`` names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so the Python side can open a local folder."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def cut_lineage(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Materialise a DataFrame as Parquet under the checkpoint folder and read it back.

    Used where a result feeds several later jobs: it is computed once, survives the
    loss of executors, and later plans start from a plain scan."""
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Dense positions (row numbers) without a single-task window


def wall_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ`` wall-clock value,
    whatever the session time zone (casting to ``TIMESTAMP`` would shift values by
    the zone and reorder them around daylight-saving changes)."""
    seconds = F.date_format(c, "ss.SSSSSS").cast("decimal(8,6)")
    instant = F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))
    return F.unix_micros(instant)


def ntz_from_micros(c: Column) -> Column:
    """The ``TIMESTAMP_NTZ`` wall-clock value that is ``c`` microseconds after
    1970-01-01 00:00, whatever the session time zone."""
    seconds = (c.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "position",
    ascending: bool | Sequence[bool] = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a dense 1-based position in the order ``order_by`` (NULLs last).

    A plain ``row_number()`` over an unpartitioned window runs on one task. Here Spark
    deals the rows into ranges of all order keys together, so a value that many rows share
    is split by the next key, sorts each range and writes it once with its row numbers.
    What remains is to add the row counts of the earlier ranges. With ``by`` the numbering
    restarts in every group, NULL being a group of its own. Rows that agree in all keys
    are numbered in any order, the same one for every later read."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(order_by)
    groups = [f"_pos_by{i}" for i in range(len(by))]
    keys = [F.col(g) for g in groups]
    for c, asc in zip(order_by, ascending):
        keys.append(qcol(c).asc_nulls_last() if asc else qcol(c).desc_nulls_last())
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumns({g: qcol(b) for g, b in zip(groups, by)}).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    written = cut_lineage(ranged.withColumn("_pos_id", F.monotonically_increasing_id()), spark, "positions")
    # The id holds the range in its upper bits and the row within it in the lower 33.
    written = written.withColumn("_pos_range", F.shiftright("_pos_id", 33))
    counts = written.groupBy(*groups, "_pos_range").agg(F.count(F.lit(1)).alias("_pos_n"), F.min("_pos_id").alias("_pos_first"))
    earlier = Window.partitionBy(*groups).orderBy("_pos_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"{g}_") for g in groups], F.col("_pos_range").alias("_pos_range_"),
        (F.coalesce(F.sum("_pos_n").over(earlier), F.lit(0)) - F.col("_pos_first") + 1).alias("_pos_shift"),
    )
    same = F.col("_pos_range") == F.col("_pos_range_")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"{g}_"))
    out = written.join(offsets, same)
    return out.select(*[qcol(c) for c in df.columns], (F.col("_pos_id") + F.col("_pos_shift")).cast("long").alias(name))


def default_session(
    app: str = "tabloom", cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the settings this library assumes: adaptive execution on,
    UTC session time, Arrow transfer for pandas UDFs and no web UI. ``checkpoint_dir``
    names the folder for lineage cuts and outputs (``spark.checkpoint.dir``)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TABLOOM_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
