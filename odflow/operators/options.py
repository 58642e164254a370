"""Cascading filter options: the label values a user can pick, given the choices made so far.

Options ignore the level and null places, so an offered value can still give no flows. Each
list is a distinct over the prepared table followed by a rank over that distinct set, which is
bounded by the label's domain rather than by the number of survey rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.labels import is_usable_label
from odflow.operators.prepare import check_direction
from odflow.query import FlowQuery
from odflow.schema import LABEL_COLUMNS, REASON


def label_domains(prepared: DataFrame) -> DataFrame:
    """Distinct usable values (not null, '' or 'nan') of the four labels, over both directions,
    in one scan: the four columns are unpivoted to (label, value) before the distinct."""
    long = prepared.select(*LABEL_COLUMNS).unpivot(
        ids=[], values=list(LABEL_COLUMNS), variableColumnName="label", valueColumnName="value"
    )
    return long.where(is_usable_label("value")).distinct()


def _ranked(values: DataFrame) -> DataFrame:
    usable = values.where(is_usable_label("value")).distinct()
    return usable.withColumn("position", F.row_number().over(Window.orderBy("value")).cast("int"))


def _empty(prepared: DataFrame) -> DataFrame:
    return prepared.sparkSession.createDataFrame([], "value string, position int")


def breakdown_options(prepared: DataFrame, query: FlowQuery) -> DataFrame:
    """Sorted values of the query's breakdown column for its direction; none for 'overall'."""
    if query.breakdown not in ("caste_category", "religion"):
        return _empty(prepared)
    rows = prepared.where(F.col("mem_status") == F.lit(check_direction(query.direction)))
    return _ranked(rows.select(F.col(query.breakdown).alias("value")))


def caste_options(prepared: DataFrame, query: FlowQuery) -> DataFrame:
    """Sorted castes for the direction and optional category; none unless the breakdown is
    'caste_category'."""
    if query.breakdown != "caste_category":
        return _empty(prepared)
    rows = prepared.where(F.col("mem_status") == F.lit(check_direction(query.direction)))
    if query.breakdown_value:
        rows = rows.where(F.col("caste_category") == F.lit(query.breakdown_value))
    return _ranked(rows.select(F.col("caste").alias("value")))


def reason_options(prepared: DataFrame, query: FlowQuery) -> DataFrame:
    """Sorted reasons left after the direction, breakdown and caste filters."""
    rows = prepared.where(F.col("mem_status") == F.lit(check_direction(query.direction)))
    if query.breakdown != "overall" and query.breakdown_value:
        rows = rows.where(F.col(query.breakdown) == F.lit(query.breakdown_value))
    if query.caste:
        rows = rows.where(F.col("caste") == F.lit(query.caste))
    return _ranked(rows.select(F.col(REASON).alias("value")))
