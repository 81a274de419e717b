"""Ranks and running totals over all rows of a large table, without one task that sorts them all.

Rows are counted per value first.  The values are cut into ranges of about equal size, totals run inside each
range, and what all earlier ranges hold is added.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import cut_lineage

RANGES = 200


def totals_before(groups: DataFrame, by: str, *totals: str, ranges: int = RANGES) -> DataFrame:
    """Adds before_<total> for each total: its sum over all rows with a larger value, null being the smallest.

    groups holds one row for each different value of the numeric column ``by``.
    """
    shares = [i / ranges for i in range(1, ranges)]
    bounds = groups.agg(F.percentile_approx(by, shares, 10_000)).scalar()
    larger = F.size(F.filter("_bounds", lambda bound: bound >= F.col(by)))
    place = F.when(F.col(by).isNull(), ranges).otherwise(F.coalesce(larger, F.lit(0)))
    placed = groups.withColumn("_bounds", bounds).withColumn("_range", place).drop("_bounds")
    earlier_rows = Window.partitionBy("_range").orderBy(F.desc_nulls_last(by)).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("_range").agg(*(F.sum(total).alias(total) for total in totals))
               .select("_range", *(F.sum(total).over(earlier_ranges).alias(f"_carried_{total}") for total in totals)))
    none = F.lit(0)
    return placed.join(carried, "_range").select(*groups.columns, *(
        (F.coalesce(F.sum(total).over(earlier_rows), none) + F.coalesce(f"_carried_{total}", none)).alias(f"before_{total}")
        for total in totals))


def with_ranks(df: DataFrame, ranks: Mapping[str, str]) -> DataFrame:
    """Adds ranks by numeric columns, given as {column: name of its rank}: largest first and nulls last.

    Equal values share a rank.  The rows are stored once, since every rank reads them again.
    """
    ranked = stored = cut_lineage(df)
    for by, name in ranks.items():
        counts = stored.groupBy(F.col(by).alias("_value")).agg(F.count(F.lit(1)).alias("rows"))
        places = totals_before(counts, "_value", "rows").select("_value", (F.col("before_rows") + 1).cast("bigint").alias(name))
        ranked = ranked.join(places, F.col(by).eqNullSafe(F.col("_value"))).drop("_value")
    return ranked
