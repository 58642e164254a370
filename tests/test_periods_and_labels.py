"""Month parsing, period listings, previews and label domains on small built tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from odflow.functions.labels import month_labels, parse_month
from odflow.operators import options as op
from odflow.operators import periods as pe

from .fixtures import mapping, survey


def test_month_labels_are_calendar_ordered():
    labels = month_labels(2023, 2024)
    assert len(labels) == 24 and labels[0] == "Jan 2023" and labels[-1] == "Dec 2024"


def test_lenient_parse_accepts_any_case_only(spark):
    df = spark.createDataFrame(
        [("Jan 2024",), ("sep 2023",), ("SEP 2023",), ("Sept 2024",), ("2022-03",), ("Jun2021",), ("",), ("nan",), (None,)],
        "m string",
    )
    got = {r.m: r.d for r in df.select("m", parse_month("m", strict=False).alias("d")).collect()}
    assert got["Jan 2024"] == date(2024, 1, 1)
    assert got["sep 2023"] == got["SEP 2023"] == date(2023, 9, 1)
    assert all(got[k] is None for k in ("Sept 2024", "2022-03", "Jun2021", "", "nan", None))


def test_available_months_skip_malformed_and_rank_by_calendar(spark):
    rows = [(1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Work", "K1", "J1", "X", m)
            for m in ("Feb 2021", "Jan 2022", "Apr 2021", "sep 2023", "Feb 2021", None, "nan")]
    out = [(r.month_slot, r.month, r.position) for r in pe.available_months(survey(spark, rows)).orderBy("position").collect()]
    assert out == [
        ("Feb 2021", date(2021, 2, 1), 1),
        ("Apr 2021", date(2021, 4, 1), 2),
        ("Jan 2022", date(2022, 1, 1), 3),
    ]


def test_period_column_values_use_each_columns_own_order(spark):
    df = spark.createDataFrame(
        [("b", 2021, date(2020, 1, 2), 1), ("a", 2020, date(2020, 1, 1), 2), ("a", None, None, 3)],
        "Month_label string, survey_year int, visit_date date, other int",
    )
    got = {}
    for r in pe.period_column_values(df, 1).collect():
        got[r.column_name] = (r.rank, r.value)
    assert got == {"Month_label": (1, "a"), "survey_year": (1, "2020"), "visit_date": (1, "2020-01-01")}


def test_preview_rows_order_nulls_first(spark):
    df = spark.createDataFrame(
        [(2, 1, "x", datetime(2024, 1, 1)), (1, None, "y", None), (1, 2, "z", None), (1, None, "a", None)],
        "hh_id bigint, mem_id bigint, note string, recorded_at timestamp",
    )
    out = [(r.hh_id, r.mem_id, r.note, r.position) for r in pe.preview_rows(df, ["hh_id", "mem_id"], 3).orderBy("position").collect()]
    assert out == [(1, None, "a", 1), (1, None, "y", 2), (1, 2, "z", 3)]


def test_label_domains_keep_exact_text(spark):
    rows = [
        (1, 1, "Emigrated", 1, "A", "a1", "B", "B1", "Employment", "K1", "J1", "nan", "Jan 2022"),
        (2, 1, "Immigrated", 1, "A", "a1", "B", "B1", "Employment ", "", "J1", None, "Jan 2022"),
        (3, 1, "Deceased", 1, "A", "a1", "B", "B1", "Hidden", "K9", "J9", "R9", "Jan 2022"),
    ]
    from odflow.operators.prepare import prepare_survey

    prepared = prepare_survey(survey(spark, rows), mapping(spark))
    got = {(r.label, r.value) for r in op.label_domains(prepared).collect()}
    assert got == {
        ("emigration_immigration_reason", "Employment"),
        ("emigration_immigration_reason", "Employment "),
        ("caste_category", "K1"),
        ("caste", "J1"),
    }


def test_retention_of_an_empty_table(spark):
    empty = survey(spark, [])
    row = pe.retention_report(empty, F.col("month_slot").isin(month_labels(2024, 2024))).first()
    assert (row.rows_before, row.rows_kept, row.rows_removed, row.pct_removed) == (0, 0, 0, None)
    cov = pe.period_coverage(empty).first()
    assert cov.n_months == 0 and cov.first_month is None


def test_strict_parse_is_the_default(spark):
    import pytest

    df = spark.createDataFrame([("Jan 2024",), ("nan",), ("Sept 2024",)], "m string")
    with pytest.raises(Exception, match="Sept 2024"):
        df.select(parse_month("m")).collect()
    ok = spark.createDataFrame([("Jan 2024",), ("nan",), ("",), (None,)], "m string")
    assert [r[0] for r in ok.select(parse_month("m")).collect()].count(None) == 3
