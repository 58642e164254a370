"""Pointers followed to their ends, against following them one by one."""

from __future__ import annotations

import random

import pytest

from odflow.operators.chains import follow_to_end


def test_chains_match_single_steps(spark):
    rng = random.Random(3)
    pointers = {i: i + 1 for i in range(300)} | {300: None}
    pointers |= {i: rng.choice([None, rng.randrange(i + 1, 1001)]) for i in range(301, 1000)}  # 1000 has no row
    pointers |= {i: 5 for i in range(2000, 2400)}
    found = {r.id: (r.end, r.steps) for r in follow_to_end(spark.createDataFrame(list(pointers.items()), "id long, next long")).collect()}
    for i in pointers:
        end, steps = i, 0
        while pointers.get(end) is not None:
            end, steps = pointers[end], steps + 1
        assert found.pop(i) == (end, steps)
    assert not found


def test_no_pointers_and_circles(spark, monkeypatch):
    assert follow_to_end(spark.createDataFrame([], "id long, next long")).count() == 0
    monkeypatch.setattr("odflow.operators.chains.MOST_DOUBLINGS", 5)
    with pytest.raises(ValueError, match="circle"):
        follow_to_end(spark.createDataFrame([(1, 2), (2, 1)], "id long, next long"))
