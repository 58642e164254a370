"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``. In each round every id points to its smallest neighbour,
    the pointers are shortened until they end at an id that points to itself, and the links are
    rewritten to those ends, until none is left between different ends. Every step is a join or a
    grouping with partial results, so an id with very many links is no problem, and each round is
    written to the shared folder.
    """
    links = written(both_ways(links), "links")
    labels = links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    while not links.isEmpty():
        ends = written(pointers_to_ends(links), "ends")
        to = ends.select(F.col("id").alias("component"), "end")
        labels = written(
            labels.join(to, "component", "left").select("id", F.coalesce("end", "component").alias("component")),
            "labels",
        )
        from_a, from_b = (ends.select(F.col("id").alias(x), F.col("end").alias(f"end_{x}")) for x in "ab")
        moved = links.join(from_a, "a").join(from_b, "b").select(F.col("end_a").alias("a"), F.col("end_b").alias("b"))
        links = written(moved.where("a != b").distinct(), "links")
    return labels


def both_ways(links: DataFrame) -> DataFrame:
    pair = links.select("a", "b").where("a != b")
    return pair.union(pair.select("b", "a")).distinct()


def pointers_to_ends(links: DataFrame) -> DataFrame:
    """Point every id to its smallest neighbour or itself, and follow the pointers to their ends."""
    ends = written(links.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("end")), "pointers")
    while True:
        next_end = ends.select(F.col("id").alias("end"), F.col("end").alias("further"))
        step = written(ends.join(next_end, "end"), "pointers")
        ends = step.select("id", F.col("further").alias("end"))
        if step.where("further != end").isEmpty():
            return ends
