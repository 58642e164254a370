"""Preparation of survey rows: migrant filter, district harmonisation, person ids, orientation
and the optional query filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.labels import person_id
from odflow.query import BREAKDOWNS, FlowQuery
from odflow.schema import (
    AWAY_DISTRICT,
    AWAY_STATE,
    DIRECTIONS,
    EMIGRATED,
    HOME_DISTRICT,
    HOME_STATE,
    IMMIGRATED,
    LABEL_COLUMNS,
    REASON,
)


def keep_migrants(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'Emigrated' or 'Immigrated'; case and spaces matter."""
    return df.where(F.col("mem_status").isin(*DIRECTIONS))


def with_person_id(df: DataFrame) -> DataFrame:
    """Add ``unique_id``, the text form of the person identifier: household id, "_", member id."""
    return df.withColumn("unique_id", person_id())


def normalize_labels(df: DataFrame, cols: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Make the filter labels plain text. Values are unchanged: no trimming or case folding.

    Only a cast is applied, so filters on these columns still reach the Parquet scan.
    """
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def harmonize_districts(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left-join the crosswalk on (state_code, district), adding ``matched_district``.

    Text matches exactly and null matches null. Every matching crosswalk row yields one output
    row, so a repeated key repeats the survey row; no match gives a null ``matched_district``.
    Only the home district is harmonised. Spark broadcasts the crosswalk when its planned size
    is under the broadcast threshold.
    """
    m = mapping.select(
        F.col("state_code").alias("_cw_state_code"),
        F.col("district").alias("_cw_district"),
        F.col("matched_district"),
    )
    joined = df.join(
        m,
        on=df["state_code"].eqNullSafe(m["_cw_state_code"])
        & df[HOME_DISTRICT].eqNullSafe(m["_cw_district"]),
        how="left",
    )
    return joined.drop("_cw_state_code", "_cw_district")


def prepare_survey(survey: DataFrame, mapping: DataFrame) -> DataFrame:
    """The prepared migrant table every flow, option and cube query starts from."""
    return (
        survey.transform(keep_migrants)
        .transform(lambda d: harmonize_districts(d, mapping))
        .transform(with_person_id)
        .transform(normalize_labels)
    )


def check_direction(direction: str) -> str:
    if direction not in DIRECTIONS:
        raise ValueError(f"unknown direction {direction!r}; expected one of {DIRECTIONS}")
    return direction


def filter_direction(df: DataFrame, direction: str) -> DataFrame:
    """Rows whose status equals the direction exactly."""
    return df.where(F.col("mem_status") == F.lit(check_direction(direction)))


def orient_moves(df: DataFrame) -> DataFrame:
    """Add origin, destination, origin_district and destination_district.

    Emigrants move from home to away, immigrants from away to home. The home district is the
    harmonised ``matched_district`` when present in the input, else the survey spelling.
    """
    status = F.col("mem_status")
    home_district = "matched_district" if "matched_district" in df.columns else HOME_DISTRICT
    emi, imm = status == F.lit(EMIGRATED), status == F.lit(IMMIGRATED)

    def pick(when_emigrated: str, when_immigrated: str) -> F.Column:
        return F.when(emi, F.col(when_emigrated)).when(imm, F.col(when_immigrated))

    return df.withColumns(
        {
            "origin": pick(HOME_STATE, AWAY_STATE),
            "destination": pick(AWAY_STATE, HOME_STATE),
            "origin_district": pick(home_district, AWAY_DISTRICT),
            "destination_district": pick(AWAY_DISTRICT, home_district),
        }
    )


def filter_breakdown(df: DataFrame, breakdown: str, value: str | None) -> DataFrame:
    """Equality on ``caste_category`` or ``religion``; 'overall' or an empty value is no filter."""
    if breakdown not in BREAKDOWNS:
        raise ValueError(f"unknown breakdown {breakdown!r}; expected one of {BREAKDOWNS}")
    if breakdown == "overall" or not value:
        return df
    return df.where(F.col(breakdown) == F.lit(value))


def filter_caste(df: DataFrame, caste: str | None) -> DataFrame:
    """Optional equality on ``caste``, whatever the breakdown."""
    return df.where(F.col("caste") == F.lit(caste)) if caste else df


def filter_reason(df: DataFrame, reason: str | None) -> DataFrame:
    """Optional equality on the migration reason."""
    return df.where(F.col(REASON) == F.lit(reason)) if reason else df


def select_moves(prepared: DataFrame, query: FlowQuery) -> DataFrame:
    """The oriented rows of one query: direction, then breakdown, caste and reason filters."""
    return (
        filter_direction(prepared, query.direction)
        .transform(lambda d: filter_breakdown(d, query.breakdown, query.breakdown_value))
        .transform(lambda d: filter_caste(d, query.caste))
        .transform(lambda d: filter_reason(d, query.reason))
        .transform(orient_moves)
    )
