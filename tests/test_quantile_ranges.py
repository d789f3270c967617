"""Quantiles of many distinct values are found without gathering the whole column."""

from tabloom.operators import quantiles
from tabloom.operators.quantiles import exact_quantiles


def test_quantiles_gather_only_values_near_the_wanted_ranks(spark, monkeypatch):
    gathered, frequencies = [], quantiles._frequencies
    monkeypatch.setattr(quantiles, "_frequencies", lambda df, keys: gathered.append(df.count()) or frequencies(df, keys))
    long_df = spark.range(100_001).selectExpr("if(id % 2 = 0, 'even', null) as g", "cast(id as double) as value")
    got = exact_quantiles(long_df, ["g"], [0.25, 0.5], distinct_limit=0).collect()
    assert sorted((r.g or "", r.p, r.q) for r in got) == [("", 0.25, 25000.5), ("", 0.5, 50000.0), ("even", 0.25, 25000.0), ("even", 0.5, 50000.0)]
    assert sum(gathered) < 1_000
