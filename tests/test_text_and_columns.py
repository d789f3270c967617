"""Text functions, casts and column edits on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from tabloom.functions import text
from tabloom.operators import columns


def test_clean_symbols_example(spark):
    # Made-up passenger names.
    df = spark.createDataFrame([("O'Hara, Mr. Zoë",), ("Émile",), (None,)], "name string")
    got = [r[0] for r in text.clean_symbols(df, "name").collect()]
    assert got == ["O Hara Mr Zo", "mile", None]


def test_find_replace_groups(spark):
    df = spark.createDataFrame([("B57 C59",), ("x",), (None,)], "cabin string")
    got = [r[0] for r in text.find_replace(df, "cabin", "([A-G])([0-9]+)", r"\1-\2").collect()]
    assert got == ["B-57 C-59", "x", None]
    assert text.java_replacement(r"\1$") == "$1\\$"


def test_cleanse_keeps_unicode_letters(spark):
    df = spark.createDataFrame([("  Straße 12, Café!  ",)], "d string")
    got = text.cleanse(df, "d", casing="upper", find=r"\s+", replace="_").first()[0]
    assert got == "STRASSE_CAFÉ"


def test_change_case_idempotent(spark):
    df = spark.createDataFrame([("ÉCOLE Ǆ",), (None,)], "p string")
    once = text.change_case(df, "p", "lower")
    twice = text.change_case(once, "p", "lower")
    assert once.collect() == twice.collect()


def test_normalize_text_counts(spark):
    # Token counts do not depend on stemming: an exact oracle.
    df = spark.createDataFrame([("The données of a running test",), ("",), (None,)], "n string")
    out = text.normalize_text(df, "n", ["the", "of", "a"]).collect()
    assert out[0].clean_data == "donn es run test" and out[0].clean_data_len == 4
    assert out[1].clean_data == "" and out[1].clean_data_len == 0
    assert out[2].clean_data is None and out[2].clean_data_len is None


def test_strict_and_lenient_casts(spark):
    df = spark.createDataFrame([(" -1.5 ", 0.92), ("7", float("nan")), (None, -1.0)], "s string, x double")
    assert [r.x for r in columns.cast_column(df, "x", "int64").collect()] == [0, None, -1]
    assert [r.s for r in columns.convert_column(df, "s", "integer").collect()] == [None, 7, None]
    bad = spark.createDataFrame([("12a",)], "s string")
    with pytest.raises(Exception):
        columns.cast_column(bad, "s", "float64").collect()


def test_rename_and_drop(spark):
    df = spark.createDataFrame([(1, "a")], "a long, `b c` string")
    assert columns.rename_column(df, "b c", "  d ").columns == ["a", "d"]
    with pytest.raises(ValueError):
        columns.rename_column(df, "a", "b c")
    assert columns.drop_columns(df, ["a", "zzz"]).columns == ["b c"]


def test_whole_number_text_keeps_its_value(spark):
    from tabloom.operators.columns import strict_cast

    # 2^53 + 1 is the first whole number that a double can't hold.
    df = spark.createDataFrame([("9007199254740993",), (" -7 ",), ("3.9",), (None,)], "x string")
    assert [r[0] for r in df.select(strict_cast(df, "x", "bigint")).collect()] == [9007199254740993, -7, 3, None]


def test_constant_columns_have_no_correlation(spark):
    from tabloom.operators.correlation import corr_pearson

    df = spark.range(1000).selectExpr("0.1d as a", "cast(id as double) as b")
    got = {(r.col_a, r.col_b): r.value for r in corr_pearson(df).collect()}
    assert got == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


def test_ages_outside_the_range_are_reported(spark, sf001, monkeypatch, tmp_path):
    from pyspark.sql import functions as F

    from tabloom.core import read_table
    from tabloom.plans import cleaning

    monkeypatch.setattr(cleaning, "work_dir", lambda spark, label: str(tmp_path / label))
    kept = cleaning.filter_range(spark, sf001)
    ages = read_table(spark, sf001, "passengers").where("age is not null and not isnan(age)")
    outside = spark.read.parquet(str(tmp_path / "filter_range/outside")).first()[0]
    assert outside == ages.where((F.col("age") < 0) | (F.col("age") > 100)).count() > 0
    assert kept.count() == ages.count() - outside


def test_an_empty_change_type_has_its_own_route(spark, tmp_path):
    from tabloom.plans import activity

    # Made-up change rows with an empty and a missing type.
    rows = spark.sql("select id as change_id, if(id = 0, '', null) as change_type, id as file_id, timestamp_ntz'2024-01-01 00:00:00' as change_date from range(2)")
    rows.write.parquet(str(tmp_path / "file_changes.parquet"))
    assert {(r.change_id, r.route) for r in activity.cdc_split(spark, str(tmp_path)).collect()} == {(0, ""), (1, None)}
