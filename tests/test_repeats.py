"""Repeated rows found by their hashes. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from odflow.functions.bitmaps import bitmap_words, has_bit
from odflow.operators.repeats import distinct_rows, row_hash, split_shared


def test_bitmaps_hold_exactly_their_numbers(spark):
    numbers = {0, 7, 8, 63, 64, 4095, 4096, 99_999, 2**27 - 1}
    words = bitmap_words(spark.createDataFrame([(n,) for n in [*numbers, 7]], "n long"), "n")
    asked = spark.createDataFrame([(m,) for n in numbers for m in (n, n + 1, abs(n - 1))], "m long")
    held = asked.join(words, F.expr("m DIV 64") == F.col("word"), "left").where(has_bit(F.col("bits"), F.col("m")))
    assert {r.m for r in held.collect()} == numbers


def test_only_repeated_rows_are_set_apart(spark):
    rows = [(k, None if k % 3 else "x") for k in range(2000)]
    df = spark.createDataFrame(rows + rows[:20] + rows[:5] + [(None, None)] * 2, "k long, v string")
    repeated, single = split_shared(df, row_hash(df))
    assert repeated.count() + single.count() == df.count()
    assert {r.k for r in repeated.collect()} >= {None, *range(20)}
    assert repeated.count() < 60
    assert sorted(map(tuple, distinct_rows(df).collect()), key=str) == sorted([*rows, (None, None)], key=str)


def test_many_numbers_take_few_rows(spark):
    words = bitmap_words(spark.range(0, 2**20, 2), "id")
    assert words.count() == 2**20 // 64
    assert words.agg(F.sum(F.bit_count("bits"))).first()[0] == 2**19


def test_single_rows_are_not_shuffled_whole(spark):
    df = spark.range(1000).withColumn("v", F.col("id").cast("string"))
    repeated, single = split_shared(df, row_hash(df))
    plan = single._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert repeated.count() == 0
