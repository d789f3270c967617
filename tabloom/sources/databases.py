"""Databases: SQL tables and queries over JDBC, document-store collections and
wide-column store tables.

These readers and writers only assemble Spark's connector options; the connector
jars (the MongoDB Spark connector, the Cassandra Spark connector, a JDBC driver)
must be on the cluster's classpath. Reads are parallel: JDBC splits a table on a
numeric column between bounds, and the store connectors read by partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def jdbc_table_options(
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    properties: dict | None = None,
) -> dict:
    opts = {"url": url, "dbtable": table, **(properties or {})}
    if partition_column is not None:
        if lower is None or upper is None or partitions is None:
            raise ValueError("a partition column needs lower, upper and partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=str(partitions),
        )
    return opts


def read_jdbc_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """A whole SQL table, read in parallel ranges of ``partition_column`` when given
    (the bounds only shape the ranges; every row is read once). A column named
    ``index`` is dropped."""
    df = spark.read.format("jdbc").options(**jdbc_table_options(url, table, **kwargs)).load()
    return df.drop("index") if "index" in df.columns else df


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """The result of a query evaluated by the source database."""
    return spark.read.format("jdbc").options(url=url, query=sql, **(properties or {})).load()


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Replace a SQL table with the rows of ``df`` (no index column), inserting
    ``batch_size`` rows per batch. ``truncate`` keeps the table's definition when the
    database allows it."""
    (
        df.write.format("jdbc")
        .mode("overwrite")
        .options(url=url, dbtable=table, batchsize=str(batch_size), truncate="true", **(properties or {}))
        .save()
    )


def mongodb_options(uri: str, database: str, collection: str) -> dict:
    return {"connection.uri": uri, "database": database, "collection": collection}


def read_mongodb(
    spark: SparkSession, uri: str, database: str, collection: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """A whole collection without the store's ``_id``; with a schema, a missing field
    is NULL."""
    reader = spark.read.format("mongodb").options(**mongodb_options(uri, database, collection))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    return df.drop("_id") if "_id" in df.columns else df


def write_mongodb(df: DataFrame, uri: str, database: str, collection: str) -> None:
    """Empty the collection, then store one document per row (repeated rows become
    separate documents)."""
    df.write.format("mongodb").mode("overwrite").options(**mongodb_options(uri, database, collection)).save()


def read_cassandra(spark: SparkSession, keyspace: str, table: str, where: str | None = None) -> DataFrame:
    """A wide-column table, or the rows matching ``where``; the filter is pushed to
    the store by the connector."""
    df = spark.read.format("org.apache.spark.sql.cassandra").options(keyspace=keyspace, table=table).load()
    return df.where(where) if where else df


def write_cassandra(df: DataFrame, keyspace: str, table: str) -> None:
    """Store every row (the table's primary key decides which rows collide)."""
    df.write.format("org.apache.spark.sql.cassandra").mode("append").options(keyspace=keyspace, table=table).save()
