"""Data-quality reports on small tables built by the test."""

from __future__ import annotations

from odflow.operators.quality import centroid_conflicts, table_profile, unmatched_districts, validate_survey

from .fixtures import mapping, state_points, survey


def test_validate_survey_reports_each_check(spark):
    rows = [
        (1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022"),
        (1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022"),
        (1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022"),
        (2, None, " Immigrated", 1, "A", "zz", "B", "B1", "Work", "K1", "J1", "X", "Sept 2024"),
        (3, 1, None, 1, "A", "a1", None, None, None, "K1", "J1", "X", "nan"),
    ]
    report = {(r.check, r.value): r.rows for r in validate_survey(survey(spark, rows), mapping(spark)).collect()}
    assert report == {
        ("repeat", None): 2,
        ("member", None): 1,
        ("status", " Immigrated"): 1,
        ("status", None): 1,
        ("month", "Sept 2024"): 1,
        ("month_missing", "nan"): 1,
        ("district", "1:zz"): 1,
    }


def test_unmatched_districts_counts_rows_and_people(spark):
    rows = [
        (1, 1, "Emigrated", 1, "A", "zz", "B", "B1", "Work", "K1", "J1", "X", "Jan 2022"),
        (1, 1, "Emigrated", 1, "A", "zz", "B", "B1", "Work", "K1", "J1", "X", "Feb 2022"),
        (2, 1, "Immigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", "Feb 2022"),
        (3, 1, "Immigrated", 1, "A", "nomatch", "B", "B1", "Work", "K1", "J1", "X", "Feb 2022"),
    ]
    cw = mapping(spark, [(1, "a1", "A1"), (1, "nomatch", None)])
    got = {r.district: (r.rows, r.people) for r in unmatched_districts(survey(spark, rows), cw).collect()}
    assert got == {"zz": (2, 1), "nomatch": (1, 1)}


def test_centroid_conflicts(spark):
    states = state_points(spark, [("P", 1.0, 1.0), ("P", 1.0, 1.0), ("Q", 1.0, 1.0), ("Q", 2.0, 2.0)])
    districts = spark.createDataFrame(
        [("d", "P", 1.0, None), ("d", "P", 1.0, 2.0), ("e", "P", 0.0, 0.0)],
        "district_name string, state_name string, lat double, lon double",
    )
    got = {(r.level, r.name): (r.n_points, r.n_rows) for r in centroid_conflicts(states, districts).collect()}
    assert got == {("state", "Q"): (2, 2), ("district", "d"): (2, 2)}


def test_table_profile_bytes(spark):
    # Made-up rows; 'ā' takes two bytes in UTF-8.
    df = spark.createDataFrame([("ā", 1, b"xyz"), (None, None, b"")], "s string, n bigint, b binary")
    prof = {r.column_name: r for r in table_profile({"t": df}).collect()}
    assert (prof["s"].rows, prof["s"].non_null, prof["s"].bytes, prof["s"].data_type) == (2, 1, 2, "string")
    assert (prof["n"].non_null, prof["n"].bytes) == (1, 8)
    assert prof["b"].bytes == 3
    assert prof[None].bytes == 13 and prof[None].non_null is None


def test_surplus_copies_is_exact(spark):
    from odflow.operators.quality import surplus_copies

    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b"), (None, None)], "k bigint, v string"
    )
    assert surplus_copies(df).first().rows == 3
    assert surplus_copies(df.dropDuplicates()).count() == 0


def test_point_drift(spark):
    from odflow.operators.quality import point_drift

    centres = spark.createDataFrame(
        [(1, "d", "S", 10.0, 20.0, 1.0), (2, "e", "S", None, None, 0.0), (3, "f", "S", 5.0, 5.0, 1.0)],
        "district_code bigint, district_name string, state_name string, lat double, lon double, area double",
    )
    points = spark.createDataFrame(
        [("d", "S", 13.0, 24.0), ("e", "S", 1.0, 1.0), ("f", "S", 1.0, 1.0), ("f", "S", 2.0, 2.0)],
        "district_name string, state_name string, lat double, lon double",
    )
    got = {r.district_code: r for r in point_drift(centres, points).collect()}
    assert got[1].distance == 5.0
    assert got[2].distance is None and got[2].point_lat == 1.0
    assert got[3].point_lat is None and got[3].distance is None
