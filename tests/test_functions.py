"""Column functions on hand-made edge cases (all ids and values below are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from itemsim.functions.devices import valid_device
from itemsim.functions.numbers import integral_key, reads_as_one
from itemsim.functions.vectors import vector_cosine, vector_normalize
from itemsim.operators.interactions import category_segment, client_segment, legacy_segment


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_device_rule(spark):
    ids = ["350000000000011", "000000000000000", "35000000000001", "3500000000000111",
           "35000000000001a", "3500000000 0011", "35000000000001d", None, "000000000000001"]
    assert _eval(spark, ids, valid_device) == [True, False, False, False, False, False, True, False, True]


def test_flags_reading_as_one(spark):
    vals = ["1", "01", "1.0", " 1 ", "", "x", "2", "0", None, "1.5", "1e0"]
    assert _eval(spark, vals, reads_as_one) == [True, True, True, True, False, False, False, False,
                                                 False, False, True]


def test_integral_keys(spark):
    vals = ["103894", " 103894", "103894.0", "103894.5", "x", "", "null", None, "7d"]
    assert _eval(spark, vals, integral_key) == [103894, 103894, 103894, None, None, None, None, None, 7]


def test_segment_rules(spark):
    cats = [0, 1, 13, 14, 31, 33, 34, 50, 51, 99, None]
    assert _eval(spark, cats, category_segment, "int") == [
        None, "app", "app", "app", "app", "app", "game", "game", None, None, None]
    assert _eval(spark, cats, legacy_segment, "int") == [
        "store", "store", "store", "game", "game", "store", "store", "store", "store", "store", None]
    df = spark.createDataFrame([(1, "com.example.market"), (1, "com.example.gamehub"),
                                (2, "com.example.gamehub"), (3, "com.example.market")], "c int, a string")
    got = [r[0] for r in df.select(client_segment(F.col("c"), F.col("a"))).collect()]
    assert got == ["app", None, "game", None]


def test_vector_math(spark):
    df = spark.createDataFrame([([3.0, 4.0], [4.0, 3.0]), ([0.0, 0.0], [1.0, 0.0]), ([1.0], [1.0, 2.0])],
                               "a array<float>, b array<float>")
    rows = df.select(vector_cosine("a", "b").alias("c"), vector_normalize(F.col("a")).alias("u")).collect()
    assert rows[0]["c"] == pytest.approx(24 / 25)
    assert rows[0]["u"] == pytest.approx([0.6, 0.8])
    assert rows[1]["c"] is None and rows[1]["u"] is None
    assert rows[2]["c"] is None


def test_stat_date_of_a_date_column(spark):
    from itemsim.sources.partitions import shift_stat_date, stat_date_of

    days = spark.sql("SELECT DATE'2024-03-01' AS d UNION ALL SELECT CAST(NULL AS DATE)")
    for back in (0, 1, 60):
        found = {r[0] for r in days.select(stat_date_of(days["d"], back)).collect()}
        assert found == {shift_stat_date(20240301, -back), None}
