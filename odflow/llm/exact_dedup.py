"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition becomes one run of text digests, sorted by digest. Runs are merged in rounds,
``fan_in`` neighbouring runs at a time; each round keeps, per digest, the best row seen so far and
the number of rows behind it. The outcome then travels down the same tree to the rows. A text that
fills a third of the table therefore never meets in one task: a round hands on at most one row per
digest and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.storage import written

WHITE_SPACE = " \t\n\x0b\x0c\r"
TEXT_KEY = ["digest", "n_bytes", "check"]


def digest_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document with its text's digest, in one sorted run per input partition.

    ``n_bytes`` and ``check``, an independent hash, verify every match of two digests.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    bare = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("chars"),
        F.translate(text, WHITE_SPACE, "").alias("bare"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
    )
    return bare.select(
        "id",
        "run",
        F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.octet_length("bare").alias("n_bytes"),
        F.xxhash64("bare").alias("check"),
        # Orders the rows of a group: most characters, then smallest id, null ids last.
        F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "row").alias("best"),
    ).sortWithinPartitions("digest")


def merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge each ``fan_in`` neighbouring runs into one, a row per distinct text."""
    return (
        runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        .groupBy(*TEXT_KEY, "run")
        .agg(F.min("best").alias("best"), F.sum("size").alias("size"))
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16
) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal when they are the same after deleting ASCII white space; a null text counts as
    empty. The row with the most characters stays, then the one with the smallest id. Returns one
    row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Repeated
    rows are rows of their own, of which one stays; a null id sorts after all others. An empty table
    gives an empty result, and other columns are not read.
    """
    rows = written(digest_runs(docs, id_col, text_col), "digest-runs")
    last = rows.agg(F.max("run")).first()[0] or 0
    levels = [written(merge_round(rows.withColumn("size", F.lit(1)), 1), "digest-level")]
    while last > 0:
        last //= fan_in
        levels.append(written(merge_round(levels[-1], fan_in), "digest-level"))
    found = levels.pop()
    while levels:
        found = hand_down(levels.pop().select(*TEXT_KEY, "run"), found, fan_in)
    out = hand_down(rows, found.withColumnRenamed("best", "winner"), 1)
    return out.select(
        F.col("id").alias(id_col),
        F.col("winner.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("best.row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def hand_down(runs: DataFrame, merged: DataFrame, fan_in: int) -> DataFrame:
    """Give the rows of each run the outcome of the run that they were merged into."""
    above = merged.withColumnRenamed("run", "into")
    return (
        runs.withColumn("into", F.floor(F.col("run") / fan_in).cast("int"))
        .join(above, [*TEXT_KEY, "into"])
        .drop("into")
    )
