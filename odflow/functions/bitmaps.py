"""Sets of numbers as bitmaps, which stay small however many numbers there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap_words(numbers: DataFrame, column: str) -> DataFrame:
    """The numbers in ``column``, from 0 on, as a row per ``word`` of 64 numbers with its ``bits``."""
    bit = F.expr(f"shiftleft(1L, CAST(`{column}` % 64 AS int))")
    return numbers.groupBy(F.expr(f"`{column}` DIV 64").alias("word")).agg(F.bit_or(bit).alias("bits"))


def has_bit(bits: Column, number: Column) -> Column:
    """Whether the number's word holds it; false if there is no such word."""
    return F.coalesce(F.getbit(bits, (number % 64).cast("int")) == 1, F.lit(False))
