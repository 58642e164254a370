"""Repeated rows, found without moving the rows that nothing else resembles.

Only hashes are shuffled to find those that matter. They are folded into a bitmap of fixed size, which
every task gets, so that the tasks can tell the few whole rows that must be compared from the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.bitmaps import bitmap_words, has_bit

#: Places in the bitmap, at most a million words. If it fills up, more rows are compared than needed, with the same result.
PLACES = 2**26


def row_hash(df: DataFrame) -> Column:
    """A hash of all values of a row."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def split_by_hash(df: DataFrame, of_row: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose hash ``of_row`` is among ``hashes``, with a few others, and the rest."""
    places = bitmap_words(hashes.select(F.pmod(F.col(hashes.columns[0]), F.lit(PLACES)).alias("place")), "place")
    placed = df.withColumn("_place", F.pmod(of_row, F.lit(PLACES)))
    marked = placed.join(F.broadcast(places), F.expr("_place DIV 64") == F.col("word"), "left")
    found = has_bit(F.col("bits"), F.col("_place"))
    return marked.where(found).select(df.columns), marked.where(~found).select(df.columns)


def split_shared(df: DataFrame, of_row: Column) -> tuple[DataFrame, DataFrame]:
    """All rows that share their hash ``of_row`` with another, with a few others, and the rest."""
    shared = df.groupBy(of_row.alias("hash")).count().where("count > 1").select("hash")
    return split_by_hash(df, of_row, shared)


def distinct_rows(df: DataFrame) -> DataFrame:
    """The different rows of ``df``, as ``distinct`` gives them."""
    repeated, single = split_shared(df, row_hash(df))
    return single.union(repeated.distinct())
