"""Deliveries merged into a survey stored by month. All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pytest

from odflow.plans import deliveries
from odflow.plans.deliveries import MONTH_FOLDER, append_months, merge_delivery, read_months
from odflow.schema import SURVEY_SCHEMA

MONTHS = [None, "", "nan", "'", "none", "Jan 2024", "jan 2024", "Feb/2024"]


def survey(spark, rows):
    """Survey rows given by household, member, month and entry day."""
    full = [
        {"hh_id": h, "mem_id": m, "month_slot": month, "recorded_at": day and datetime(2024, 1, day)} for h, m, month, day in rows
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in SURVEY_SCHEMA.names) for r in full], SURVEY_SCHEMA)


def stored_rows(spark, uri):
    return sorted(map(tuple, read_months(spark, uri).select("hh_id", "mem_id", "month_slot", "recorded_at").collect()), key=str)


def files(uri):
    return {str(p): p.stat().st_mtime_ns for p in Path(uri).rglob("*.parquet")}


def made_up_rows(seed):
    rng = random.Random(seed)
    rows = [(rng.randint(1, 9), rng.choice([None, 1, 2]), rng.choice(MONTHS), rng.choice([None, 1, 2])) for _ in range(500)]
    return rows[:250], rows[200:] + rows[-50:]


def test_merge_adds_each_new_row_once(spark, scratch):
    old, new = made_up_rows(1)
    append_months(survey(spark, set(old)), f"{scratch}/survey")
    report = {r.month_slot: tuple(r)[1:] for r in merge_delivery(f"{scratch}/survey", survey(spark, new)).collect()}

    def count(rows, month):
        return len({r for r in rows if r[2] == month})

    assert set(report) == {r[2] for r in old + new}
    for month, counts in report.items():
        after = count(old + new, month)
        assert counts == (count(old, month), count(new, month), after - count(old, month), after)
    both = survey(spark, set(old + new)).select("hh_id", "mem_id", "month_slot", "recorded_at")
    assert stored_rows(spark, f"{scratch}/survey") == sorted(map(tuple, both.collect()), key=str)

    before = files(f"{scratch}/survey")
    again = merge_delivery(f"{scratch}/survey", survey(spark, new)).collect()
    assert all(r.rows_added == 0 and r.rows_before == r.rows_after for r in again)
    assert files(f"{scratch}/survey") == before


def test_only_months_that_gain_rows_are_written(spark, scratch):
    append_months(survey(spark, [(1, 1, m, 1) for m in MONTHS]), f"{scratch}/survey")
    before = files(f"{scratch}/survey")
    merge_delivery(f"{scratch}/survey", survey(spark, [(1, 1, m, 1) for m in MONTHS] + [(2, 1, "Jan 2024", 1)]))
    after = files(f"{scratch}/survey")
    assert before.items() <= after.items()
    assert {Path(p).parent.name for p in set(after) - set(before)} == {f"{MONTH_FOLDER}=%27Jan 2024%27"}


def test_a_stopped_merge_can_be_run_again(spark, scratch, monkeypatch):
    old, new = made_up_rows(2)
    append_months(survey(spark, set(old)), f"{scratch}/survey")

    def stopped(rows, uri):
        append_months(rows.where("hh_id % 2 = 0"), uri)
        raise OSError("storage is gone")

    with monkeypatch.context() as m:
        m.setattr(deliveries, "append_months", stopped)
        with pytest.raises(OSError):
            merge_delivery(f"{scratch}/survey", survey(spark, new))
    halfway = stored_rows(spark, f"{scratch}/survey")
    assert len(set(old)) < len(halfway) < len(set(old + new))
    merge_delivery(f"{scratch}/survey", survey(spark, new))
    assert len(stored_rows(spark, f"{scratch}/survey")) == len(set(old + new))
