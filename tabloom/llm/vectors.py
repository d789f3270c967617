"""Vectors of whole numbers, made from floating-point ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vector(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component x; NULL if the vector or one of its components
    is missing or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def whole_vectors(df: DataFrame, key: str, vector: str, scale: int, keep: Sequence[str] = ()) -> DataFrame:
    """(key, values) of all rows that have both, in whole numbers, with the columns in
    ``keep``. Of several rows under one key the one with the smallest vector counts."""
    others = [F.col(f"`{c}`").alias(c) for c in keep]
    rows = df.select(F.col(f"`{key}`").alias("key"), F.struct(whole_vector(f"`{vector}`", scale).alias("values"), *others).alias("row"))
    rows = rows.where("key is not null and row.values is not null")
    return rows.groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*")
