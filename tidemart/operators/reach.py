"""Exact numbers of distinct customers in any period, from a summary that holds no customers.

For every merchant and day the summary counts that day's customers by the day on which they last paid there before.
A customer is the first one seen in a period on the day whose previous one lies before the period, so adding up
these counts gives each customer once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTHS = (1, 3, 12)


def daily_reach(payments: DataFrame) -> DataFrame:
    """merchant_id, day, previous_day (null for new customers) and customers.  Takes staged payments."""
    days = payments.filter("merchant_id IS NOT NULL AND customer_id IS NOT NULL").select(
        "merchant_id", "customer_id", F.col("transaction_date").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("merchant_id", "customer_id").orderBy("day"))
    return (days.withColumn("previous_day", before).groupBy("merchant_id", "day", "previous_day")
            .agg(F.count(F.lit(1)).alias("customers")))


def _new_since(start: Column) -> Column:
    return F.col("previous_day").isNull() | (F.col("previous_day") < start)


def customers_between(summary: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """merchant_id and customers: how many different ones paid from the first to the last day."""
    return (summary.filter(F.col("day").between(F.lit(first_day), F.lit(last_day)) & _new_since(F.lit(first_day)))
            .groupBy("merchant_id").agg(F.sum("customers").alias("customers")))


def merchant_reach(summary: DataFrame) -> DataFrame:
    """Per merchant and month with a payment: distinct customers in 1, 3 and 12 months up to it, and new ones."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(MONTHS) - 1)))
    spread = summary.withColumn("later", later).withColumn("month", F.add_months(F.trunc("day", "month"), F.col("later")))

    def reached(months: int) -> Column:
        counts = (F.col("later") < months) & _new_since(F.add_months("month", 1 - months))
        return F.sum(F.when(counts, F.col("customers")).otherwise(0)).alias(f"customers_{months}m")

    new = F.sum(F.when((F.col("later") == 0) & F.col("previous_day").isNull(), F.col("customers")).otherwise(0))
    return (spread.groupBy("merchant_id", "month").agg(*map(reached, MONTHS), new.alias("new_customers"))
            .filter("customers_1m > 0"))
