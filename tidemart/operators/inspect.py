"""Inspecting query results: describe, chart series and preview."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import leading_number


def describe_table(df: DataFrame) -> DataFrame:
    """One row per column, in table order: position, name, Spark type, row and column counts.

    The column list comes from the schema; the row count is one aggregation over the data.
    """
    fields = df.schema.fields
    entries = [F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"))
               for i, f in enumerate(fields)]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.explode(F.array(*entries)).alias("c"), "row_count").select(
        "c.position", "c.column_name", "c.data_type", F.col("row_count").cast("bigint"),
        F.lit(len(fields)).cast("bigint").alias("column_count"))


def chart_series(df: DataFrame, x: int = 0, y: int | Sequence[int] = 1) -> DataFrame:
    """Label and value pairs for a chart, one per input row and chosen value column.

    The label is the x column as text (NULL kept).  The value is the number at the start
    of the y cell's text (sign, digits, optional fraction), else 0.  No aggregation.
    """
    ys = [y] if isinstance(y, int) else list(y)
    cols = df.columns
    parts = [df.select(F.lit(cols[j]).alias("y_column"), F.col(cols[x]).cast("string").alias("label"),
                       leading_number(F.col(cols[j]).cast("string")).alias("value"))
             for j in ys]
    return reduce(DataFrame.unionByName, parts)


def preview_rows(df: DataFrame, order_by: str | Sequence[str], n: int = 10) -> DataFrame:
    """The first n rows by the given columns, ascending with NULLs last (a top-n, not a full sort)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys]).limit(n)
