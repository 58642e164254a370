"""One trusted survey row per member and month; rows that can't be trusted are set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.functions.labels import is_well_formed_month
from odflow.operators.repeats import split_shared
from odflow.session import written
from odflow.sources.tables import write_table

STATUSES = ("Member of the household", "Emigrated", "Immigrated", "Deceased", "Not a member")
KEY = ("hh_id", "mem_id", "month_slot")


def repaired_status() -> Column:
    """The status without surrounding spaces, in its usual spelling if only the case differs."""
    trimmed = F.trim("mem_status")
    usual = F.create_map(*(F.lit(x) for s in STATUSES for x in (s.lower(), s)))
    return F.coalesce(usual[F.lower(trimmed)], trimmed)


def resolve_rows(survey: DataFrame) -> DataFrame:
    """The different repaired rows with their ``reason``: null for the row that a member's month keeps,
    'superseded' for older ones, otherwise why the row can't be used.

    The reasons are 'member' (no member id), 'status' (an unknown one), 'month' (a malformed label) and
    'conflict' (different rows share a member, month and latest entry time; then none of them counts).
    """
    rows = survey.withColumn("mem_status", repaired_status())
    unusable = (
        F.when(F.col("mem_id").isNull(), "member")
        .when(~F.coalesce(F.col("mem_status").isin(*STATUSES), F.lit(False)), "status")
        .when(~is_well_formed_month(), "month")
    )
    # Unusable rows are spread by their own values, as they may share a key such as a missing member.
    usable = unusable.isNull()
    key_hash = F.when(usable, F.xxhash64(*KEY)).otherwise(F.xxhash64(*survey.columns))
    # Most rows are alone with their key, which settles them where they are.
    contested, alone = split_shared(rows, key_hash)
    same_key = Window.partitionBy(*KEY, "unusable", F.when(~usable, F.xxhash64(*survey.columns)))
    newest = F.col("recorded_at").eqNullSafe(F.max("recorded_at").over(same_key))
    counted = contested.distinct().withColumn("unusable", unusable).withColumn("newest", newest)
    reason = (
        F.when(F.col("unusable").isNotNull(), F.col("unusable"))
        .when(F.count_if("newest").over(same_key) > 1, "conflict")
        .when(~F.col("newest"), "superseded")
    )
    resolved = counted.withColumn("reason", reason).select(*survey.columns, "reason")
    return resolved.union(alone.withColumn("reason", unusable))


def curate_survey(spark: SparkSession, survey: DataFrame, curated_uri: str, quarantine_uri: str) -> DataFrame:
    """Write the trusted rows to one table and the unusable ones with their ``reason`` to another, both
    replaced, and return the trusted rows as read back.

    The order of the input and repeated rows make no difference, and curating the result again returns
    it unchanged.
    """
    rows = written(resolve_rows(survey), "resolved-rows")
    write_table(rows.where("reason IS NOT NULL AND reason != 'superseded'"), quarantine_uri)
    write_table(rows.where("reason IS NULL").drop("reason"), curated_uri)
    return spark.read.schema(survey.schema).parquet(curated_uri)
