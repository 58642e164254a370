"""Retention, spells and emigration rates of a few made-up people, with results worked out by hand."""

from __future__ import annotations

from datetime import date

from odflow.operators.flows import caste_routes
from odflow.operators.panel import emigration_rates, migration_spells, panel_attrition, place_retention
from odflow.schema import CROSSWALK_SCHEMA, SURVEY_SCHEMA

AWAY = dict(mem_status="Emigrated", state="Avar", district="Dun", state_code=1, emigrated_immigrated_state="Belm")
HOME = AWAY | dict(mem_status="Member of the household", emigrated_immigrated_state=None)


def survey_rows(spark, rows):
    """Survey rows with the given columns, the others null."""
    return spark.createDataFrame([tuple(r.get(c) for c in SURVEY_SCHEMA.names) for r in rows], SURVEY_SCHEMA)


def as_set(df):
    return set(map(tuple, df.collect()))


def test_retention_counts_people_seen_again_in_the_next_year(spark):
    survey = survey_rows(
        spark,
        [
            AWAY | dict(hh_id=1, mem_id=1, month_slot="Jan 2022"),
            AWAY | dict(hh_id=1, mem_id=1, month_slot="Jan 2022"),
            AWAY | dict(hh_id=1, mem_id=1, month_slot="May 2023", district="Far"),
            AWAY | dict(hh_id=2, mem_id=None, month_slot="Feb 2022"),
            HOME | dict(hh_id=2, mem_id=None, month_slot="Feb 2023"),
            AWAY | dict(hh_id=3, mem_id=1, month_slot="2023-02"),
        ],
    )
    mapping = spark.createDataFrame([(1, "Dun", "Dūn"), (1, "Far", None)], CROSSWALK_SCHEMA)
    assert as_set(place_retention(survey, mapping)) == {
        ("state", "Avar", "Avar", 2023, 2, 1, 0.5),
        ("district", "Avar", "Dūn", 2023, 2, 0, 0.0),
    }


def test_spells_end_at_a_visit_without_the_move(spark):
    person = dict(hh_id=1, mem_id=1)
    survey = survey_rows(
        spark,
        [
            AWAY | person | dict(month_slot="Jan 2022"),
            AWAY | person | dict(month_slot="Sep 2022"),
            AWAY | person | dict(month_slot="Sep 2022"),
            HOME | person | dict(month_slot="Jan 2023"),
            AWAY | person | dict(month_slot="May 2023"),
            AWAY | person | dict(month_slot="May 2023", mem_status="Immigrated"),
            AWAY | person | dict(month_slot="May 2023\n"),
        ],
    )
    assert as_set(migration_spells(survey)) == {
        ("1_1", "Emigrated", "Avar", "Belm", date(2022, 1, 1), date(2022, 9, 1), 2, True),
        ("1_1", "Emigrated", "Avar", "Belm", date(2023, 5, 1), date(2023, 5, 1), 1, False),
        ("1_1", "Immigrated", "Belm", "Avar", date(2023, 5, 1), date(2023, 5, 1), 1, False),
    }


def test_rates_compare_groups_with_their_state(spark):
    survey = survey_rows(
        spark,
        [
            AWAY | dict(hh_id=1, mem_id=1, religion="R", caste="nan"),
            AWAY | dict(hh_id=1, mem_id=1, religion="R", caste="nan"),
            HOME | dict(hh_id=1, mem_id=1, religion="S", caste=""),
            HOME | dict(hh_id=2, mem_id=1, religion="R"),
            HOME | dict(hh_id=2, mem_id=None, mem_status=None),
            HOME | dict(hh_id=3, mem_id=1, religion="R"),
            HOME | dict(hh_id=4, mem_id=1, state="Calm", caste_category="K"),
        ],
    )
    assert as_set(emigration_rates(survey)) == {
        ("Avar", "overall", None, 4, 1, 0.25, 1.0),
        ("Avar", "religion", "R", 3, 1, 1 / 3, (1 / 3) / 0.25),
        ("Avar", "religion", "S", 1, 0, 0.0, 0.0),
        ("Calm", "overall", None, 1, 0, 0.0, None),
        ("Calm", "caste_category", "K", 1, 0, 0.0, None),
    }


def test_people_stay_return_or_are_lost(spark):
    """Person 1 skips a wave, 2 stays with another status, 3 is lost; repeats and odd labels don't count."""
    rows = [
        (1, 1, "A", None, "Jan 2023"), (1, 1, "A", None, "Apr 2023"), (1, 1, "A", None, "Sep 2023"),
        (2, 1, "A", None, "Feb 2023"), (2, 1, "B", "Emigrated", "Aug 2023"), (2, 1, "B", "Emigrated", "Dec 2023"),
        (3, None, "A", None, "Mar 2023"), (3, None, "A", None, "Mar 2023"), (3, None, "A", None, "sep 2023"),
    ]
    survey = spark.createDataFrame(rows, "hh_id long, mem_id long, state string, mem_status string, month_slot string")
    assert {(r.state, str(r.wave), *r[2:]) for r in panel_attrition(survey).collect()} == {
        ("A", "2023-01-01", None, 3, 1, 1, 1),
        ("B", "2023-05-01", "Emigrated", 1, 1, 0, 0),
    }
    assert panel_attrition(survey.limit(0)).count() == 0


def test_castes_prefer_routes(spark):
    """Of four emigrants two go to X, both of caste c; a null or empty caste is left out."""
    rows = [(1, "c", "X"), (1, "c", "X"), (2, "c", "X"), (3, "d", "Y"), (4, "d", "Y"), (5, None, "X"), (6, "", "X"), (7, "d", None)]
    survey = spark.createDataFrame(
        [(h, 1, "A", "Emigrated", *rest) for h, *rest in rows],
        "hh_id long, mem_id long, state string, mem_status string, caste string, emigrated_immigrated_state string",
    )
    assert {tuple(r) for r in caste_routes(survey).collect()} == {("A", "c", "X", 2, 1.0, 2.0), ("A", "d", "Y", 2, 1.0, 2.0)}
