"""Offline preparation jobs: period extracts, the render bundle, dataset conversion and
boundary compaction. Each writes datasets through Spark and returns a small report DataFrame
computed from what was written."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.functions.labels import month_labels, parse_month
from odflow.operators.geometry import (
    COARSE_DISTRICT_TOLERANCE,
    COARSE_STATE_TOLERANCE,
    decode_geometry,
    ring_points,
    simplify_geometry,
)
from odflow.operators.periods import drop_columns, month_label_counts
from odflow.sources.geo import read_geojson, read_geojson_lines, read_geoparquet, write_geoparquet
from odflow.sources.storage import dataset_bytes, exists
from odflow.sources.tables import read_csv, read_table, write_table

# Columns the extracts leave out.
EXTRACT_DROP = ("region_type", "psu_id", "emigrated_immigrated_region_type")


def extract_period(
    spark: SparkSession,
    src: str,
    dst: str,
    first_year: int = 2022,
    last_year: int = 2024,
    drop: Sequence[str] = EXTRACT_DROP,
    schema: T.StructType | None = None,
    by: str = "label",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write the rows of the given years, without ``drop``, as Snappy Parquet to ``dst``
    (replacing it), and return one report row: rows before, kept and removed, percent removed,
    and the first and last kept month in calendar order with the number of months.

    With ``by='label'`` month labels are matched exactly, so malformed, null, '' and 'nan'
    labels are removed without raising; the filter is an ``IN`` list that reaches the Parquet
    scan. With ``by='date'`` labels are parsed strictly and the job fails on a label that does
    not parse. A column to drop that does not exist fails the job before anything is written.
    ``partition_by`` (for example ``("month_slot",)``) lays the extract out so later period
    filters prune whole folders.
    """
    survey = read_table(spark, src, schema)
    if by == "label":
        keep = F.col("month_slot").isin(month_labels(first_year, last_year))
    elif by == "date":
        from datetime import date

        keep = parse_month(F.col("month_slot"), strict=True).between(
            F.lit(date(first_year, 1, 1)), F.lit(date(last_year, 12, 31))
        )
    else:
        raise ValueError("by must be 'label' or 'date'")
    write_table(drop_columns(survey.where(keep), drop), dst, partition_by=partition_by)
    # The source is only counted, which reads no column; the rest comes from the extract's months.
    month = parse_month(F.col("month_slot"), strict=False)
    return month_label_counts(spark.read.parquet(dst)).agg(
        survey.agg(F.count(F.lit(1))).scalar().alias("rows_before"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_kept"),
        F.min_by("month_slot", month).alias("first_month"),
        F.max_by("month_slot", month).alias("last_month"),
        F.count("month_slot").alias("n_months"),
    ).select(
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.col("rows_kept").cast("bigint").alias("rows_kept"),
        F.coalesce(F.col("rows_before") - F.col("rows_kept"), F.lit(0)).cast("bigint").alias("rows_removed"),
        F.try_divide(F.lit(100.0) * (F.col("rows_before") - F.col("rows_kept")), F.col("rows_before")).alias(
            "pct_removed"
        ),
        "first_month",
        "last_month",
        F.col("n_months").cast("bigint").alias("n_months"),
    )


def _shape_report(spark: SparkSession, name: str, uri: str) -> DataFrame:
    written = read_geoparquet(spark, uri)
    sizes = dataset_bytes(spark, uri)
    stats = written.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(ring_points("geometry")).cast("bigint").alias("points")
    )
    return stats.select(F.lit(name).alias("dataset"), "rows", "points", sizes.select("bytes").scalar().alias("bytes"))


def render_bundle(
    spark: SparkSession,
    records: str,
    state_shapes: str,
    district_shapes: str,
    out_root: str,
    year: int = 2024,
    state_tolerance: float = COARSE_STATE_TOLERANCE,
    district_tolerance: float = COARSE_DISTRICT_TOLERANCE,
) -> DataFrame:
    """Write the small render set under ``out_root``: the survey rows of ``year``'s month labels
    (``records_<year>``) and both boundary sets simplified at the coarse tolerances as
    GeoParquet. Returns one row per written dataset with rows, ring points (null for records)
    and stored bytes. A rerun replaces all three outputs."""
    out_root = out_root.rstrip("/")
    rec_name = f"records_{year}"
    rec_uri = f"{out_root}/{rec_name}"
    survey = read_table(spark, records)
    write_table(survey.where(F.col("month_slot").isin(month_labels(year, year))), rec_uri)
    for name, src, tol in (
        ("state_shapes", state_shapes, state_tolerance),
        ("district_shapes", district_shapes, district_tolerance),
    ):
        shapes = decode_geometry(read_table(spark, src))
        write_geoparquet(simplify_geometry(shapes, tol), f"{out_root}/{name}")
    rec = spark.read.parquet(rec_uri).agg(F.count(F.lit(1)).alias("rows"))
    rec_bytes = dataset_bytes(spark, rec_uri).select("bytes").scalar()
    parts = [
        rec.select(
            F.lit(rec_name).alias("dataset"), "rows", F.lit(None).cast("bigint").alias("points"), rec_bytes.alias("bytes")
        ),
        _shape_report(spark, "state_shapes", f"{out_root}/state_shapes"),
        _shape_report(spark, "district_shapes", f"{out_root}/district_shapes"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@dataclass(frozen=True)
class DatasetSpec:
    """One entry of a conversion manifest.

    ``fmt`` is 'csv', 'geojson' (FeatureCollection files), 'geojsonl' (one Feature per line,
    which splits across tasks) or 'parquet'; ``tolerance`` simplifies boundaries when set;
    ``properties`` declares GeoJSON feature properties and ``schema`` the CSV column types.
    """

    name: str
    fmt: str
    uri: str
    tolerance: float | None = None
    properties: T.StructType | None = None
    schema: T.StructType | None = None


STATUS_SCHEMA = (
    "dataset string, format string, status string, rows bigint, simplified boolean, "
    "source_bytes bigint, output_bytes bigint"
)


def convert_datasets(
    spark: SparkSession, manifest: Sequence[DatasetSpec], out_root: str, on_missing: str = "skip"
) -> DataFrame:
    """Convert CSV, GeoJSON and Parquet datasets to Parquet, boundaries to (optionally
    simplified) GeoParquet, under ``out_root``/<name>, and return one status row per entry.

    A missing input gives status 'missing' with ``on_missing='skip'``; with 'fail' the job
    raises before writing anything.
    """
    if on_missing not in ("skip", "fail"):
        raise ValueError("on_missing must be 'skip' or 'fail'")
    present = {spec.name: exists(spark, spec.uri) for spec in manifest}
    missing = [n for n, ok in present.items() if not ok]
    if missing and on_missing == "fail":
        raise FileNotFoundError(f"missing inputs: {missing}")
    out_root = out_root.rstrip("/")
    rows = []
    for spec in manifest:
        if not present[spec.name]:
            rows.append(
                spark.createDataFrame(
                    [(spec.name, None, "missing", None, None, None, None)], STATUS_SCHEMA
                )
            )
            continue
        target = f"{out_root}/{spec.name}"
        if spec.fmt == "csv":
            write_table(read_csv(spark, spec.uri, spec.schema), target)
            simplified = False
        elif spec.fmt in ("geojson", "geojsonl"):
            reader = read_geojson if spec.fmt == "geojson" else read_geojson_lines
            shapes = reader(spark, spec.uri, spec.properties)
            if spec.tolerance is not None:
                shapes = simplify_geometry(shapes, spec.tolerance)
            write_geoparquet(shapes, target)
            simplified = spec.tolerance is not None
        elif spec.fmt == "parquet":
            write_table(read_table(spark, spec.uri), target)
            simplified = False
        else:
            raise ValueError(f"unknown format {spec.fmt!r}")
        count = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows"))
        src = dataset_bytes(spark, spec.uri).select("bytes").scalar()
        out = dataset_bytes(spark, target).select("bytes").scalar()
        rows.append(
            count.select(
                F.lit(spec.name).alias("dataset"),
                F.lit(spec.fmt).alias("format"),
                F.lit("converted").alias("status"),
                "rows",
                F.lit(simplified).alias("simplified"),
                src.alias("source_bytes"),
                out.alias("output_bytes"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def compact_boundaries(
    spark: SparkSession,
    sources: Sequence[tuple[str, str, float]],
    out_root: str,
) -> DataFrame:
    """Simplify stored WKB boundaries again at coarser tolerances into new GeoParquet datasets
    under ``out_root``/<name>. ``sources`` holds (name, uri, tolerance). Returns one row per
    dataset: features, ring points and stored bytes before and after."""
    out_root = out_root.rstrip("/")
    parts = []
    for name, uri, tol in sources:
        target = f"{out_root}/{name}"
        before = decode_geometry(read_table(spark, uri))
        write_geoparquet(simplify_geometry(before, tol), target)
        after = read_geoparquet(spark, target)
        points_before = before.agg(F.sum(ring_points("geometry")).cast("bigint")).scalar()
        a = after.agg(
            F.count(F.lit(1)).alias("features"), F.sum(ring_points("geometry")).cast("bigint").alias("points_after")
        )
        parts.append(
            a.select(
                F.lit(name).alias("dataset"),
                "features",
                points_before.alias("points_before"),
                "points_after",
                dataset_bytes(spark, uri).select("bytes").scalar().alias("bytes_before"),
                dataset_bytes(spark, target).select("bytes").scalar().alias("bytes_after"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
