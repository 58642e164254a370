"""Curated survey rows. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from odflow.operators.curate import curate_survey
from odflow.schema import SURVEY_SCHEMA


def test_each_row_is_kept_replaced_or_set_aside(spark, scratch):
    def row(hh, mem, status, month, day=None, state="A"):
        at = day and datetime(2024, 1, day)
        values = dict(hh_id=hh, mem_id=mem, mem_status=status, month_slot=month, recorded_at=at, state=state)
        return tuple(values.get(c) for c in SURVEY_SCHEMA.names)

    rows = [
        row(1, 1, " EMIGRATED ", "Jan 2024", 1),
        row(1, 1, "Emigrated", "Jan 2024", 1),  # the same row after the repair
        row(2, 1, "Deceased", "Jan 2024"),
        row(2, 1, "Emigrated", "Jan 2024", 2),  # later than a missing time
        row(3, 1, "Emigrated", "Jan 2024", 3, "A"),
        row(3, 1, "Emigrated", "Jan 2024", 3, "B"),
        row(3, 1, "Emigrated", "Jan 2024", 2, "C"),
        row(4, 1, "Deceased", "Jan 2024", None, "A"),
        row(4, 1, "Deceased", "Jan 2024", None, "B"),
        row(5, None, "gone", "2024"),
        row(5, 1, "gone", "2024"),
        row(5, 1, None, "Jan 2024", 9),
        row(5, 1, "Immigrated", "jan 2024"),
        row(5, 1, "not a Member", "Jan 2024", 1),
    ]
    survey = spark.createDataFrame(rows, SURVEY_SCHEMA)
    first = curate_survey(spark, survey, f"{scratch}/curated", f"{scratch}/aside")
    assert sorted((r.hh_id, r.mem_status) for r in first.collect()) == [(1, "Emigrated"), (2, "Emigrated"), (5, "Not a member")]
    aside = sorted((r.reason, r.hh_id, r.state) for r in spark.read.parquet(f"{scratch}/aside").collect())
    conflicts = [("conflict", 3, "A"), ("conflict", 3, "B"), ("conflict", 3, "C"), ("conflict", 4, "A"), ("conflict", 4, "B")]
    assert aside == [*conflicts, ("member", 5, "A"), ("month", 5, "A"), ("status", 5, "A"), ("status", 5, "A")]

    second = curate_survey(spark, first, f"{scratch}/again", f"{scratch}/nothing")
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))
    assert spark.read.parquet(f"{scratch}/nothing").count() == 0
