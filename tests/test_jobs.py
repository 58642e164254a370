"""Preparation jobs: period extracts, the render bundle, boundary compaction and conversion."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from odflow.functions.labels import parse_month
from odflow.operators.periods import filter_date_range
from odflow.plans.jobs import DatasetSpec, compact_boundaries, convert_datasets, extract_period, render_bundle
from odflow.schema import DISTRICT_POINTS_SCHEMA, SURVEY_SCHEMA
from odflow.sources.geo import geo_metadata, read_geoparquet
from odflow.sources.tables import load, table_uri, write_csv

from .fixtures import survey


def test_extract_period_writes_and_reports(spark, data_root, scratch):
    src = table_uri(f"{data_root}/odd", "migration_records")
    target = f"{scratch}/extract"
    report = extract_period(spark, src, target, 2022, 2024, schema=SURVEY_SCHEMA).first()
    again = extract_period(spark, src, target, 2022, 2024, schema=SURVEY_SCHEMA).first()
    assert report == again
    written = spark.read.parquet(target)
    assert written.count() == report.rows_kept
    assert report.rows_kept + report.rows_removed == report.rows_before
    assert "psu_id" not in written.columns and "recorded_at" in written.columns
    assert (report.first_month, report.last_month, report.n_months) == ("Jan 2022", "Dec 2024", 36)


def test_extract_period_fails_on_unknown_drop_before_writing(spark, data_root, scratch):
    src = table_uri(f"{data_root}/sf0.001", "migration_records")
    with pytest.raises(ValueError):
        extract_period(spark, src, f"{scratch}/never", drop=("no_such_column",))
    import os

    assert not os.path.exists(f"{scratch}/never")


def test_strict_month_parsing_raises_naming_the_label(spark):
    rows = [(1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", m) for m in ("Jan 2022", "", "nan", None)]
    ok = survey(spark, rows)
    assert filter_date_range(ok, date(2022, 1, 1), date(2022, 12, 31)).count() == 1
    bad = survey(spark, rows + [(1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Sept 2024")])
    with pytest.raises(Exception, match="Sept 2024"):
        filter_date_range(bad, date(2022, 1, 1), date(2024, 12, 31)).count()
    lenient = filter_date_range(bad, date(2022, 1, 1), date(2024, 12, 31), strict=False)
    assert lenient.count() == 1
    parsed = {r.m: r.d for r in bad.select(F.col("month_slot").alias("m"), parse_month("month_slot", strict=False).alias("d")).collect()}
    assert parsed["Jan 2022"] == date(2022, 1, 1) and parsed["Sept 2024"] is None


def test_render_bundle_and_compaction(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    report = {
        r.dataset: r
        for r in render_bundle(
            spark,
            table_uri(root, "migration_records"),
            table_uri(root, "state_shapes"),
            table_uri(root, "district_shapes"),
            f"{scratch}/bundle",
        ).collect()
    }
    assert report["records_2024"].points is None
    assert report["records_2024"].rows == load(spark, root, "migration_records").where(
        F.col("month_slot").endswith(" 2024") & F.col("month_slot").rlike("^[A-Z][a-z]{2} 2024$")
    ).count()
    assert report["district_shapes"].rows == 591 and report["state_shapes"].rows == 37
    import glob

    for f in glob.glob(f"{scratch}/bundle/district_shapes/*.parquet"):
        assert geo_metadata(f)["columns"]["geometry"]["encoding"] == "WKB"
    comp = {
        r.dataset: r
        for r in compact_boundaries(
            spark, [("district_shapes", table_uri(root, "district_shapes"), 0.08)], f"{scratch}/compact"
        ).collect()
    }
    d = comp["district_shapes"]
    assert d.features == 591 and d.points_after <= d.points_before
    assert d.points_after == report["district_shapes"].points
    # Simplifying the result again at the same tolerance stays within the tolerance.
    again = {
        r.dataset: r
        for r in compact_boundaries(spark, [("district_shapes", f"{scratch}/compact/district_shapes", 0.08)], f"{scratch}/again").collect()
    }
    assert again["district_shapes"].points_after <= d.points_after
    back = read_geoparquet(spark, f"{scratch}/compact/district_shapes")
    assert back.where(F.col("geometry").isNull()).count() == load(spark, root, "district_shapes").where(
        F.col("geometry").isNull()
    ).count()


def test_convert_datasets_skip_and_fail(spark, data_root, scratch):
    pts = load(spark, f"{data_root}/sf0.001", "district_points")
    write_csv(pts, f"{scratch}/src/points")
    manifest = [
        DatasetSpec("district_points", "csv", f"{scratch}/src/points", schema=DISTRICT_POINTS_SCHEMA),
        DatasetSpec("towns", "csv", f"{scratch}/src/towns.csv"),
    ]
    rows = {r.dataset: r for r in convert_datasets(spark, manifest, f"{scratch}/out").collect()}
    assert rows["towns"].status == "missing" and rows["district_points"].rows == pts.count()
    back = spark.read.parquet(f"{scratch}/out/district_points")
    assert back.exceptAll(pts).count() == 0
    with pytest.raises(FileNotFoundError):
        convert_datasets(spark, manifest, f"{scratch}/out2", on_missing="fail")
    import os

    assert not os.path.exists(f"{scratch}/out2")


def test_extract_by_date_agrees_on_clean_labels(spark, data_root, scratch):
    from odflow.operators.periods import filter_months

    clean = load(spark, f"{data_root}/sf0.001", "migration_records").where(
        F.col("month_slot").rlike("^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}$")
    )
    clean.write.parquet(f"{scratch}/clean")
    a = extract_period(spark, f"{scratch}/clean", f"{scratch}/a", 2023, 2024).first()
    b = extract_period(spark, f"{scratch}/clean", f"{scratch}/b", 2023, 2024, by="date").first()
    assert a == b
    assert a.rows_kept == filter_months(clean, 2023, 2024).count()


def test_partitioned_extract_prunes_by_month(spark, data_root, scratch):
    import contextlib
    import io

    src = table_uri(f"{data_root}/sf0.001", "migration_records")
    report = extract_period(spark, src, f"{scratch}/byp", 2024, 2024, partition_by=("month_slot",)).first()
    back = spark.read.parquet(f"{scratch}/byp")
    assert back.count() == report.rows_kept
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        back.where(F.col("month_slot") == "Mar 2024").explain()
    assert "PartitionFilters: [isnotnull(month_slot" in out.getvalue()


def test_convert_newline_delimited_geojson(spark, data_root, scratch):
    from pyspark.sql import types as T

    from odflow.operators.geometry import decode_geometry
    from odflow.sources.geo import to_geojson, write_geojson_lines

    shapes = decode_geometry(load(spark, f"{data_root}/sf0.001", "district_shapes"))
    cols = ["district_code", "district_name", "state_name"]
    write_geojson_lines(to_geojson(shapes, cols), f"{scratch}/lines")
    props = T.StructType([load(spark, f"{data_root}/sf0.001", "district_shapes").schema[c] for c in cols])
    spec = DatasetSpec("district_shapes", "geojsonl", f"{scratch}/lines", tolerance=0.02, properties=props)
    row = convert_datasets(spark, [spec], f"{scratch}/out").first()
    assert (row.status, row.rows, row.simplified) == ("converted", shapes.count(), True)
    assert read_geoparquet(spark, f"{scratch}/out/district_shapes").count() == shapes.count()
