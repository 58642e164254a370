"""Declared schemas and column names of the survey and place tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Survey fact table: one row per observed household member per survey month.
SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("hh_id", T.LongType()),
        T.StructField("mem_id", T.LongType()),
        T.StructField("mem_status", T.StringType()),
        T.StructField("state_code", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("emigrated_immigrated_state", T.StringType()),
        T.StructField("emigrated_immigrated_district", T.StringType()),
        T.StructField("emigration_immigration_reason", T.StringType()),
        T.StructField("caste_category", T.StringType()),
        T.StructField("caste", T.StringType()),
        T.StructField("religion", T.StringType()),
        T.StructField("month_slot", T.StringType()),
        T.StructField("region_type", T.StringType()),
        T.StructField("psu_id", T.LongType()),
        T.StructField("emigrated_immigrated_region_type", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

CROSSWALK_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.LongType()),
        T.StructField("district", T.StringType()),
        T.StructField("matched_district", T.StringType()),
    ]
)

STANDARD_DISTRICTS_SCHEMA = T.StructType(
    [
        T.StructField("district_code", T.LongType()),
        T.StructField("state_code", T.LongType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("district_name", T.StringType()),
    ]
)

STATE_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("state_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

DISTRICT_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("district_name", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

STATE_SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("state_name", T.StringType()),
        T.StructField("state_code", T.LongType()),
        T.StructField("geometry", T.BinaryType()),
    ]
)

DISTRICT_SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("district_code", T.LongType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("geometry", T.BinaryType()),
    ]
)

# Decoded geometry: parts of lines of [lon, lat] vertices. A polygon is a part whose lines are its
# rings, the outer ring first and then the holes. A line string is a part of one line, and a point a
# part of one line with one vertex.
GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "parts", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
        ),
    ]
)

AREA_TYPES = ("Polygon", "MultiPolygon")

TABLE_SCHEMAS = {
    "migration_records": SURVEY_SCHEMA,
    "district_crosswalk": CROSSWALK_SCHEMA,
    "standard_districts": STANDARD_DISTRICTS_SCHEMA,
    "state_points": STATE_POINTS_SCHEMA,
    "district_points": DISTRICT_POINTS_SCHEMA,
    "state_shapes": STATE_SHAPES_SCHEMA,
    "district_shapes": DISTRICT_SHAPES_SCHEMA,
}

# Status values of a move, and the four labels the flow queries filter on.
EMIGRATED = "Emigrated"
IMMIGRATED = "Immigrated"
DIRECTIONS = (EMIGRATED, IMMIGRATED)
LABEL_COLUMNS = ("caste_category", "caste", "religion", "emigration_immigration_reason")
REASON = "emigration_immigration_reason"

# Home and away place columns of a survey row.
HOME_STATE, HOME_DISTRICT = "state", "district"
AWAY_STATE, AWAY_DISTRICT = "emigrated_immigrated_state", "emigrated_immigrated_district"
