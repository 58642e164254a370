"""The stored survey as a table split by month, and new deliveries merged into it."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.operators.repeats import distinct_rows, split_by_hash
from odflow.schema import SURVEY_SCHEMA
from odflow.session import written

#: The partition column. It holds the month label in quotes, so that an empty label, which has no
#: folder name, stays apart from a missing one.
MONTH_FOLDER = "month"


def month_folder() -> Column:
    return F.coalesce(F.concat(F.lit("'"), "month_slot", F.lit("'")), F.lit("none"))


def append_months(rows: DataFrame, uri: str) -> None:
    """Add survey rows to the table at ``uri``, each to its month's folder. Other months stay untouched."""
    dealt = rows.withColumn(MONTH_FOLDER, month_folder()).repartition(MONTH_FOLDER, F.pmod(F.xxhash64("hh_id"), F.lit(8)))
    dealt.write.mode("append").partitionBy(MONTH_FOLDER).parquet(uri)


def read_months(spark: SparkSession, uri: str, schema: T.StructType = SURVEY_SCHEMA) -> DataFrame:
    """The stored survey with its partition column, by which readers can pick months."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(MONTH_FOLDER, T.StringType())])).parquet(uri)


def merge_delivery(stored_uri: str, delivery: DataFrame) -> DataFrame:
    """Add the rows of a delivery that the stored survey lacks, and report what changed per month.

    Rows are the same if all their values are, null included, so late rows and rows delivered before
    can be sent again. Stored rows are only looked up in the months that the delivery has, and only
    months that gain rows get new files. Nothing stored is moved or rewritten: if a merge stops midway,
    each new row is either in the table or not, and merging the delivery again adds the rest.

    Returns a row per month label: ``rows_before``, ``rows_delivered`` (different ones), ``rows_added``
    and ``rows_after``.
    """
    spark = delivery.sparkSession
    stored = read_months(spark, stored_uri)
    columns = [c for c in stored.columns if c != MONTH_FOLDER]

    def per_month(rows: DataFrame, kind: str) -> DataFrame:
        return rows.groupBy("month_slot").agg(F.count(F.lit(1)).alias("rows")).select("month_slot", F.lit(kind).alias("kind"), "rows")

    before = written(per_month(stored, "before"), "months-before")
    delivered = written(distinct_rows(delivery.select(*columns)).withColumn(MONTH_FOLDER, month_folder()), "delivered")
    # Rows whose hash isn't stored are new. The others are compared as whole rows, spread over tasks by the
    # hash, also within a month or household.
    of_row = F.xxhash64(*columns)
    hashes = [df.select(MONTH_FOLDER, of_row.alias("row_hash")) for df in (delivered, stored)]
    known = written(hashes[0].join(hashes[1], [MONTH_FOLDER, "row_hash"], "left_semi").select("row_hash"), "known-hashes")
    unsure, unknown = split_by_hash(delivered, of_row, known)
    alike, _ = split_by_hash(stored, of_row, known)
    new, old = (df.withColumn("row_hash", of_row).alias(a) for df, a in ((unsure, "new"), (alike, "old")))
    same = reduce(and_, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns])
    keys = (F.col(f"new.{MONTH_FOLDER}") == F.col(f"old.{MONTH_FOLDER}")) & (F.col("new.row_hash") == F.col("old.row_hash"))
    added = written(new.join(old, keys & same, "left_anti").select(*columns).union(unknown.select(*columns)), "added")
    append_months(added, stored_uri)

    counts = (
        before.unionByName(per_month(delivered, "delivered"))
        .unionByName(per_month(added, "added"))
        .unionByName(per_month(read_months(spark, stored_uri), "after"))
    )
    totals = [
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rows"))), F.lit(0)).alias(f"rows_{kind}")
        for kind in ("before", "delivered", "added", "after")
    ]
    return counts.groupBy("month_slot").agg(*totals)
