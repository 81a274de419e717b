"""Where the raw rows behind a mart end up: dropped by staging, without a partner in the joins, or kept.

A mart's inner joins leave out rows silently, and a repeated dimension id counts a row several times.  Both show
here without joining the fact row by row: facts are summed per key first, and each sum is weighted by the number
of partners of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import flag

OUTCOMES = ("dropped", "unmatched", "kept")


def partners(dimension: DataFrame, key: str) -> DataFrame:
    """Number of dimension rows per non-NULL key."""
    return dimension.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("partners"))


def fact_outcomes(mart: str, fact: DataFrame, amount: str, is_staged: Column, dimensions: Sequence[tuple[str, DataFrame]],
                  needs_partner: bool = True) -> DataFrame:
    """Three rows, one per outcome: mart, outcome, source_rows, source_total and joined_rows.

    dimensions holds the key of each join and the staged dimension.  Without needs_partner a row that has none
    stays in the mart once.
    """
    keys = [key for key, _ in dimensions]
    sums = fact.groupBy(*keys, flag(is_staged).alias("is_staged")).agg(
        F.count(F.lit(1)).alias("source_rows"), F.sum(F.coalesce(amount, F.lit(0))).alias("source_total"))
    joined = F.lit(1)
    for key, dimension in dimensions:
        sums = sums.join(partners(dimension, key).withColumnRenamed("partners", f"_{key}_partners"), key, "left")
        joined = joined * F.coalesce(f"_{key}_partners", F.lit(0 if needs_partner else 1))
    outcome = F.when(~F.col("is_staged"), "dropped").when(joined == 0, "unmatched").otherwise("kept")
    sums = sums.select("source_rows", "source_total", outcome.alias("outcome"), (F.col("source_rows") * joined).alias("joined_rows"))

    def total(column: str, of: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("outcome") == of, F.col(column))), F.lit(0))

    # One row for the whole mart, so that an outcome without rows is reported too.
    figures = sums.agg(*(F.struct(
        total("source_rows", of).cast("bigint").alias("source_rows"), total("source_total", of).cast("double").alias("source_total"),
        (total("joined_rows", of) if of == "kept" else F.lit(0)).cast("bigint").alias("joined_rows")).alias(of) for of in OUTCOMES))
    return figures.select(F.lit(mart).alias("mart"), F.inline(F.array(*(
        F.struct(F.lit(of).alias("outcome"), f"{of}.*") for of in OUTCOMES))))

