"""Approximate distinct counts and percentiles for very large inputs.

Each figure is a mergeable sketch (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for percentiles) built per task and merged after the shuffle,
so a hot key costs one small sketch per task instead of its full list of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import utc_day
from tidemart.operators.throttle import client_key

# Relative standard deviation of the distinct-count sketches (2% gives ~4% at two sigma).
DISTINCT_RSD = 0.02
# Percentile summary accuracy: rank error at most readings / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def merchant_customers_approx(transactions: DataFrame) -> DataFrame:
    """Approximate distinct customers per merchant over staged payments."""
    return (transactions.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("approx_customers")))


def household_kwh_quantiles_approx(readings: DataFrame) -> DataFrame:
    """Exact reading count and approximate median and 95th percentile of kWh per household."""
    kwh = F.col("kwh_consumed").cast("double")
    return (readings.filter(F.col("household_id").isNotNull()).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(kwh, [0.5, 0.95], PERCENTILE_ACCURACY).alias("_q"))
        .select("household_id", "readings", F.col("_q")[0].alias("p50_kwh"), F.col("_q")[1].alias("p95_kwh")))


def daily_active_learners_approx(requests: DataFrame) -> DataFrame:
    """Approximate distinct learners and client addresses per UTC day and lesson."""
    return (requests.filter(F.col("lesson_id").isNotNull())
            .select(utc_day("ts").alias("day"), "lesson_id", "user_id",
                    client_key(F.col("forwarded_for"), F.col("remote_addr")).alias("client_key"))
            .groupBy("day", "lesson_id").agg(
                F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("approx_learners"),
                F.approx_count_distinct("client_key", DISTINCT_RSD).cast("bigint").alias("approx_clients")))
