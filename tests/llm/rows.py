"""Small document tables for the tests, with odd rows. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Columns whose names the operators use inside; they must not get in the way.
CLASHING = "id long, run string, spans string, digest string"


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """A documents table over several partitions, with extra columns that are null."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, None, None, None, None) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {CLASHING}").repartition(3)


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found
