"""Stored sizes of datasets, listed by Spark without reading file contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether there is a file or folder at ``uri``."""
    try:
        spark.read.format("binaryFile").load(uri).select("path").limit(1).collect()
        return True
    except AnalysisException:
        return False


def dataset_version(spark: SparkSession, uris: Sequence[str]) -> str:
    """A short text that changes when files of the datasets are added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(uris))
    digest = F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))
    return files.agg(F.lower(F.hex(digest)).alias("version")).first().version


def file_sizes(spark: SparkSession, uri: str) -> DataFrame:
    """(path, length) of every data file under ``uri``; names starting with '_' or '.' are
    skipped. Only file metadata is read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(uri)
        .select("path", "length")
    )


def dataset_bytes(spark: SparkSession, uri: str) -> DataFrame:
    """One row: number of data files and their total stored bytes under ``uri``."""
    return file_sizes(spark, uri).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes")
    )


def storage_report(spark: SparkSession, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per (dataset, source uri, output uri): file counts, stored bytes, bytes saved and the
    output-to-source ratio (null when the source is empty)."""
    sides = []
    for name, source, output in pairs:
        for side, uri in (("source", source), ("output", output)):
            sides.append(
                file_sizes(spark, uri).select(
                    F.lit(name).alias("dataset"), F.lit(side).alias("side"), "length"
                )
            )
    listed = sides[0]
    for s in sides[1:]:
        listed = listed.unionByName(s)
    is_src, is_out = F.col("side") == "source", F.col("side") == "output"
    per = listed.groupBy("dataset").agg(
        F.count_if(is_src).alias("source_files"),
        F.count_if(is_out).alias("output_files"),
        F.coalesce(F.sum(F.when(is_src, F.col("length"))), F.lit(0)).cast("bigint").alias("source_bytes"),
        F.coalesce(F.sum(F.when(is_out, F.col("length"))), F.lit(0)).cast("bigint").alias("output_bytes"),
    )
    names = spark.createDataFrame([(n,) for n, _, _ in pairs], "dataset string")
    out = names.join(per, "dataset", "left").na.fill(0, ["source_files", "output_files", "source_bytes", "output_bytes"])
    return out.select(
        "dataset",
        "source_files",
        "output_files",
        "source_bytes",
        "output_bytes",
        (F.col("source_bytes") - F.col("output_bytes")).alias("saved"),
        F.try_divide(F.col("output_bytes").cast("double"), F.col("source_bytes").cast("double")).alias("ratio"),
    )
