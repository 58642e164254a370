"""Chains of pointers between rows, followed to their ends over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.session import written

#: After so many doublings a chain is longer than any table, so it runs in a circle.
MOST_DOUBLINGS = 48


def follow_to_end(pointers: DataFrame) -> DataFrame:
    """Where each chain ends: columns ``id``, ``end`` and ``steps``.

    ``pointers`` has one row per ``id`` with the ``next`` id, null where the chain ends; a ``next``
    without a row of its own is an end too. Each round joins the table with itself and doubles the
    distance covered, so a chain of a thousand steps takes ten rounds. Every round is written to the
    session's shared folder, which keeps the lineage short and lets Spark split the join for an end
    that very many chains lead to. A circle raises an error.
    """
    moving = F.col("next").isNotNull().cast("long")
    reached = written(pointers.select("id", F.coalesce("next", "id").alias("end"), moving.alias("steps")), "chains")
    for _ in range(MOST_DOUBLINGS):
        onward = reached.where("steps > 0").select(
            F.col("id").alias("end"), F.col("end").alias("further"), F.col("steps").alias("more")
        )
        if reached.join(onward, "end", "left_semi").isEmpty():
            return reached
        reached = written(
            reached.join(onward, "end", "left").select(
                "id", F.coalesce("further", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
            ),
            "chains",
        )
    raise ValueError("pointers run in a circle")
