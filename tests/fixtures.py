"""Small hand-made survey and place tables whose flows can be checked by hand.

Every name, code and label here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.schema import CROSSWALK_SCHEMA, STATE_POINTS_SCHEMA, SURVEY_SCHEMA

# hh_id, mem_id, status, state_code, state, district, away state, away district, reason,
# caste category, caste, religion, month.
HAND_ROWS = [
    (1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022"),
    (1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Apr 2022"),
    (1, 1, "Emigrated", 1, "A", "a1", "C", "C1", "Study", "K1", "J1", "X", "Sep 2023"),
    (1, 2, "Emigrated", 1, "A", "a1", "A", "A2", "Marriage", "K1", "J1", "X", "Dec 2024"),
    (2, 1, "Emigrated", 1, "A", "a2", "A", "A1", "Marriage", "K2", "J2", "Y", "Dec 2021"),
    (2, 2, "Emigrated", 1, "A", "a2", "A", "A2", None, "K2", "J2", "Y", "Jan 2024"),
    (3, 1, "Emigrated", 1, "A", "zz", "B", "B1", "Work", "K1", "J3", "", "Jan 2024"),
    (4, 1, "Emigrated", 2, "B", "b1", None, None, "Work", "K2", "J2", "nan", "Jan 2024"),
    (5, 1, "Emigrated", 2, "B", "b1", "Z", "Z1", "Work", None, None, None, "Jan 2025"),
    (6, 1, "Immigrated", 2, "B", "b1", "A", "A1", "Work", "K3", "J4", "W", "Jan 2024"),
    (7, 1, "Resident", 1, "A", "a1", None, None, None, "K4", "J5", "V", "Jan 2024"),
]

HAND_MAPPING = [(1, "a1", "A1"), (1, "a2", "A2"), (2, "b1", "B1")]
HAND_STATE_POINTS = [("A", 10.0, 70.0), ("B", 20.0, 80.0), ("C", 10.0, 60.0)]


def survey(spark: SparkSession, rows=None) -> DataFrame:
    """Survey rows given as their first thirteen columns; the rest are filled in."""
    rows = HAND_ROWS if rows is None else rows
    full = [tuple(r) + ("RURAL", 1, None, None) for r in rows]
    return spark.createDataFrame(full, SURVEY_SCHEMA)


def mapping(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(HAND_MAPPING if rows is None else rows, CROSSWALK_SCHEMA)


def state_points(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(HAND_STATE_POINTS if rows is None else rows, STATE_POINTS_SCHEMA)


def as_dict(df: DataFrame, value: str = "count") -> dict:
    """Rows keyed by all columns but ``value``."""
    keys = [c for c in df.columns if c != value]
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r[value] for r in df.collect()}
