"""Data-quality reports: values the flow jobs drop silently or that break them, unmatched
district spellings, conflicting reference points, and per-column table profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.functions.labels import is_missing_month, is_well_formed_month, person_key
from odflow.operators.places import point_candidates
from odflow.operators.prepare import harmonize_districts, keep_migrants
from odflow.operators.repeats import row_hash, split_shared

# Every status value the survey defines.
KNOWN_STATUSES = ("Member of the household", "Emigrated", "Immigrated", "Deceased", "Not a member")


def validate_survey(survey: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per check and offending value with the number of input rows failing it.

    Checks: 'status' (unknown or null status), 'month' (a label that is not well formed),
    'month_missing' (null, '' or 'nan'), 'member' (null member id), 'district' (no crosswalk
    row with a standard name; value 'state_code:district'), and 'repeat' (surplus copies of a
    row equal in all columns to another). Row checks share one scan: rows failing any check
    yield the array of their failures, which is exploded and counted with map-side partial
    aggregation. The repeat check is an exact distinct over whole rows.
    """
    matched = (
        mapping.where(F.col("matched_district").isNotNull())
        .select(F.col("state_code").alias("_k_code"), F.col("district").alias("_k_district"))
        .distinct()
        .withColumn("_has_match", F.lit(True))
    )
    flagged = survey.join(
        matched,
        survey["state_code"].eqNullSafe(matched["_k_code"])
        & survey["district"].eqNullSafe(matched["_k_district"]),
        "left",
    )

    status = F.col("mem_status")
    month = F.col("month_slot")
    checks = [
        ("status", status.isNull() | ~F.coalesce(status.isin(*KNOWN_STATUSES), F.lit(False)), status),
        ("month", ~is_missing_month(month) & ~is_well_formed_month(month), month),
        ("month_missing", is_missing_month(month), month),
        ("member", F.col("mem_id").isNull(), F.lit(None)),
        (
            "district",
            F.col("_has_match").isNull(),
            F.concat(F.coalesce(F.col("state_code").cast("string"), F.lit("")), F.lit(":"), F.col("district")),
        ),
    ]
    any_failure = checks[0][1]
    for _, failed, _ in checks[1:]:
        any_failure = any_failure | failed
    # Most rows pass every check: filter first (compiled), then expand only the failing rows.
    failures = F.array(
        *[F.when(failed, F.struct(F.lit(c).alias("check"), v.cast("string").alias("value"))) for c, failed, v in checks]
    )
    row_checks = (
        flagged.where(any_failure)
        .select(F.explode(failures).alias("f"))
        .where(F.col("f").isNotNull())
        .groupBy(F.col("f.check").alias("check"), F.col("f.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    repeats = surplus_copies(survey).select(
        F.lit("repeat").alias("check"), F.lit(None).cast("string").alias("value"), "rows"
    )
    return row_checks.unionByName(repeats)


def surplus_copies(df: DataFrame) -> DataFrame:
    """One row with the number of rows equal in all columns to another row (copies beyond the
    first), or no row when there are none.

    Rows are first counted by a 64-bit hash; only those that share one are moved and compared as whole
    rows. Both groupings combine copies map-side, so even one row repeated a great many times costs one
    partial count per task.
    """
    suspects, _ = split_shared(df, row_hash(df))
    groups = suspects.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        groups.where(F.col("_copies") > 1)
        .agg(F.sum(F.col("_copies") - 1).alias("rows"))
        .where(F.col("rows").isNotNull())
    )


def unmatched_districts(survey: DataFrame, mapping: DataFrame) -> DataFrame:
    """Home district spellings of migrant rows left without a standard name, with the number of
    prepared rows and distinct people per (state_code, state, district)."""
    prepared = harmonize_districts(keep_migrants(survey), mapping)
    return (
        prepared.where(F.col("matched_district").isNull())
        .groupBy("state_code", "state", "district")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(person_key()).alias("people"))
    )


def centroid_conflicts(state_points: DataFrame, district_points: DataFrame) -> DataFrame:
    """Place keys whose reference points disagree, which the flow jobs treat as unlocated."""
    states = point_candidates(state_points, "state").select(
        F.lit("state").alias("level"),
        F.col("state_name").alias("name"),
        F.col("state_name"),
        "n_points",
        "n_rows",
    )
    districts = point_candidates(district_points, "district").select(
        F.lit("district").alias("level"),
        F.col("district_name").alias("name"),
        F.col("state_name"),
        "n_points",
        "n_rows",
    )
    both = states.unionByName(districts)
    return both.where(F.col("n_points") > 1).select(
        "level", "name", "state_name", F.col("n_points").cast("bigint"), F.col("n_rows").cast("bigint")
    )


FIXED_WIDTH = {
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.ShortType: 2,
    T.ByteType: 1,
    T.BooleanType: 1,
}


def _logical_bytes(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.sum(F.octet_length(c))
    if isinstance(field.dataType, T.BinaryType):
        return F.sum(F.length(c))
    width = FIXED_WIDTH.get(type(field.dataType))
    if width is not None:
        return F.count(c) * F.lit(width)
    return F.sum(F.octet_length(F.to_json(F.struct(c))))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: type, rows, non-null values and logical bytes (UTF-8 length for
    text, length for binary, fixed width times non-null values otherwise), plus one total row
    per table with null column name. Each table is profiled in a single aggregation."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"n{i}"))
            aggs.append(F.coalesce(_logical_bytes(f), F.lit(0)).cast("bigint").alias(f"b{i}"))
        wide = df.agg(*aggs)
        cols = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").cast("bigint").alias("non_null"),
                    F.col(f"b{i}").alias("bytes"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
        per_column = wide.select(F.col("_rows"), F.inline(cols))
        per_column = per_column.select(
            F.lit(name).alias("table_name"),
            "column_name",
            "data_type",
            F.col("_rows").alias("rows"),
            "non_null",
            "bytes",
        )
        total = per_column.groupBy("table_name", "rows").agg(F.sum("bytes").alias("bytes")).select(
            "table_name",
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("data_type"),
            "rows",
            F.lit(None).cast("bigint").alias("non_null"),
            F.col("bytes").cast("bigint"),
        )
        parts.extend([per_column, total])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def point_drift(centroids: DataFrame, points: DataFrame) -> DataFrame:
    """Per boundary feature: its area-weighted centre, the stored reference point of the same
    (district, state) when that point is located, and the planar distance between them in
    degrees; a large distance flags a point or a shape that needs a look."""
    from odflow.operators.places import place_points

    located = place_points(points, "district").select(
        "district_name", "state_name", F.col("lat").alias("point_lat"), F.col("lon").alias("point_lon")
    )
    joined = centroids.join(located, ["district_name", "state_name"], "left")
    return joined.select(
        *[c for c in centroids.columns if c not in ("lat", "lon", "area")],
        F.col("lat").alias("centre_lat"),
        F.col("lon").alias("centre_lon"),
        "point_lat",
        "point_lon",
        F.hypot(F.col("lat") - F.col("point_lat"), F.col("lon") - F.col("point_lon")).alias("distance"),
    )
