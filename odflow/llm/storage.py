"""Written tables between the steps of a job, and the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odflow.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    It cuts the lineage: a later step reads the files, whichever executors are lost meanwhile, and
    identifiers that depend on the partitioning keep their values.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")
