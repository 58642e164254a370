"""Parquet and CSV tables with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.schema import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or stores it with another type."""


def check_columns(df: DataFrame, required: T.StructType) -> None:
    """Fail unless every required column is present with the declared type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in required.fields if f.name not in stored]
    wrong = [
        f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in required.fields
        if f.name in stored and stored[f.name] != f.dataType
    ]
    if missing or wrong:
        raise SchemaMismatch(f"missing columns {missing}; wrong types {wrong}")


def read_table(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table from a folder, file or object-store URI.

    With a declared ``schema`` the stored footer schema is checked first: a missing required
    column or one stored with another type raises before any row is read. Required columns come
    first in declared order; extra stored columns are carried along after them.
    """
    df = spark.read.parquet(uri)
    if schema is None:
        return df
    check_columns(df, schema)
    declared = [f.name for f in schema.fields]
    extras = [c for c in df.columns if c not in set(declared)]
    return df.select(*declared, *extras)


def table_uri(root: str, name: str) -> str:
    """Location of a named table inside a dataset folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known survey or place tables from ``root`` with its declared schema."""
    return read_table(spark, table_uri(root, name), TABLE_SCHEMAS[name])


def write_table(
    df: DataFrame, uri: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write Snappy Parquet through Spark's commit protocol, replacing the target by default.

    Only files of successful tasks are published, and a rerun after a stop replaces the output
    rather than adding a second copy.
    """
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)


# Field texts a CSV reader treats as missing before typing.
DEFAULT_NULL_TOKENS = ("", "NA", "NaN", "null", "NULL")


def read_csv(
    spark: SparkSession,
    uri: str,
    schema: T.StructType | None = None,
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read headed CSV files, turning any of ``null_tokens`` into null before typing.

    Fields are read as text first. With no ``schema``, a column whose non-null fields all parse
    as integers becomes bigint, one whose fields all parse as numbers becomes double, and any
    other column stays string; the inference is one aggregation over the data. With a schema,
    each column is cast to its declared type. Quoted fields may hold line breaks, so each file is one
    task; turn ``multi_line`` off to split large files that are known to have none.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(uri)
    )
    tokens = list(null_tokens)
    cleaned = raw.select(
        *[
            F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string"))
            .otherwise(F.col(f"`{c}`"))
            .alias(c)
            for c in raw.columns
        ]
    )
    if schema is not None:
        check_columns(cleaned, T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
        return cleaned.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
    probes = []
    for c in cleaned.columns:
        v = F.col(f"`{c}`")
        probes.append(F.bool_and(v.isNull() | v.try_cast("bigint").isNotNull()).alias(f"i_{c}"))
        probes.append(F.bool_and(v.isNull() | v.try_cast("double").isNotNull()).alias(f"d_{c}"))
    kinds = cleaned.agg(*probes).first() if cleaned.columns else None
    out = []
    for c in cleaned.columns:
        v = F.col(f"`{c}`")
        if kinds[f"i_{c}"]:
            out.append(v.cast("bigint").alias(c))
        elif kinds[f"d_{c}"]:
            out.append(v.cast("double").alias(c))
        else:
            out.append(v.alias(c))
    return cleaned.select(*out)


def write_csv(df: DataFrame, uri: str, null_value: str = "", mode: str = "overwrite") -> None:
    """Write headed CSV, quoting fields where needed and writing nulls as ``null_value``."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .csv(uri)
    )
