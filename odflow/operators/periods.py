"""Survey periods: month filters, column drops, month listings, coverage and retention
reports, and first looks at a table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.labels import is_well_formed_month, month_labels, parse_month


def filter_months(df: DataFrame, first_year: int, last_year: int, col: str = "month_slot") -> DataFrame:
    """Rows whose month label is exactly one of the labels of the given years.

    An ``IN`` list of literals, so Parquet row groups and partitions are pruned; malformed,
    null, '' and 'nan' labels are dropped silently.
    """
    return df.where(F.col(col).isin(month_labels(first_year, last_year)))


def filter_date_range(
    df: DataFrame, start: date, end: date, strict: bool = True, col: str = "month_slot"
) -> DataFrame:
    """Rows whose parsed month (its first day) lies in the closed range [start, end].

    Null, '' and 'nan' are dropped. In strict mode any other label that does not parse fails
    the job with an error naming it; in lenient mode such rows are dropped.
    """
    month = parse_month(F.col(col), strict=strict)
    return df.where(month.between(F.lit(start), F.lit(end)))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; naming a column that does not exist is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}")
    return df.drop(*cols)


def available_months(df: DataFrame, col: str = "month_slot") -> DataFrame:
    """Distinct well-formed month labels with their first day and calendar rank.

    The rank is a window over the distinct labels only, a set bounded by the calendar.
    """
    labels = df.select(F.col(col).alias("month_slot")).where(is_well_formed_month("month_slot")).distinct()
    labels = labels.withColumn("month", parse_month("month_slot", strict=False))
    return labels.withColumn(
        "position", F.row_number().over(Window.orderBy("month", "month_slot")).cast("int")
    )


def month_label_counts(df: DataFrame, col: str = "month_slot") -> DataFrame:
    """Rows per distinct month label (null included): a hash aggregation with map-side
    combining, after which label parsing runs once per label instead of once per row."""
    return df.groupBy(F.col(col).alias("month_slot")).agg(F.count(F.lit(1)).alias("rows"))


def period_coverage(df: DataFrame, col: str = "month_slot") -> DataFrame:
    """Earliest and latest well-formed month in calendar order, the number of distinct months,
    and the smallest and largest label in text order."""
    label = F.col("month_slot")
    ok = is_well_formed_month(label)
    kept = F.when(ok, label)
    month = F.when(ok, parse_month(label, strict=False))
    return month_label_counts(df, col).agg(
        F.min_by(kept, month).alias("first_month"),
        F.max_by(kept, month).alias("last_month"),
        F.count_distinct(kept).cast("bigint").alias("n_months"),
        F.min(kept).alias("text_first"),
        F.max(kept).alias("text_last"),
    )


def retention_report(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows before, kept and removed by ``predicate`` (null counts as not kept) and the percent
    removed, null when there are no rows. One aggregation over the input."""
    kept = F.count_if(F.coalesce(predicate, F.lit(False)))
    before = F.count(F.lit(1))
    return df.agg(before.alias("rows_before"), kept.alias("rows_kept")).select(
        "rows_before",
        "rows_kept",
        (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"),
        F.try_divide(
            F.lit(100.0) * (F.col("rows_before") - F.col("rows_kept")), F.col("rows_before")
        ).alias("pct_removed"),
    )


PERIOD_WORDS = ("date", "wave", "month", "year")


def period_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains 'date', 'wave', 'month' or 'year' in any case."""
    return [c for c in df.columns if any(w in c.lower() for w in PERIOD_WORDS)]


def period_column_values(df: DataFrame, k: int = 20) -> DataFrame:
    """For each period-like column, its ``k`` smallest distinct non-null values in the column's
    own type and order, as text with their rank.

    Each column is a distinct, then a top-k (Spark's TakeOrderedAndProject keeps k rows per
    task), so no task holds more than k values of a column.
    """
    parts = []
    for c in period_columns(df):
        values = df.select(F.col(c).alias("v")).where(F.col("v").isNotNull()).distinct()
        top = values.orderBy("v").limit(k)
        ranked = top.select(
            F.lit(c).alias("column_name"),
            F.row_number().over(Window.orderBy("v")).cast("int").alias("rank"),
            F.col("v").cast("string").alias("value"),
        )
        parts.append(ranked)
    if not parts:
        return df.sparkSession.createDataFrame([], "column_name string, rank int, value string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by ``order_by`` then every other column in table order,
    ascending with nulls first, with their ``position``. A top-n, not a sort of the table."""
    keys = list(order_by) + [c for c in df.columns if c not in set(order_by)]
    order = [F.col(c).asc_nulls_first() for c in keys]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
