"""Commerce domain: customers and their orders.

``stg_customers`` and ``stg_orders`` clean the raw inputs row by row; ``customer_orders``
is the per-customer mart.  Staging functions keep money as exact decimals when called
with ``exact=True`` (as the marts do) and hand it out as doubles otherwise.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import (
    as_of_date, concat_strict, days_between, equals_exactly, run_instant, threshold_tier,
)
from tidemart.operators.ranking import totals_before
from tidemart.session import cut_lineage

CUSTOMER_KEYS = ["customer_id", "full_name", "email", "country", "signup_date"]


def stg_customers(raw: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Customers with an id, unchanged, plus the full name (NULL if either part is NULL)."""
    return raw.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "first_name", "last_name",
        concat_strict("first_name", "last_name").alias("full_name"),
        "email", F.col("signup_date").cast("date").alias("signup_date"), "country",
        run_instant(run_ts).alias("processed_at"),
    )


def is_order() -> Column:
    """Whether staging keeps a raw order."""
    return F.col("order_id").isNotNull()


def stg_orders(raw: DataFrame, run_ts: datetime | None = None, exact: bool = False) -> DataFrame:
    """Orders with an id plus never-NULL completed and cancelled flags (exact status text)."""
    amount = F.col("amount") if exact else F.col("amount").cast("double")
    return raw.filter(is_order()).select(
        "order_id", "customer_id", F.col("order_date").cast("date").alias("order_date"),
        amount.alias("amount"), "status",
        equals_exactly("status", "completed").alias("is_completed"),
        equals_exactly("status", "cancelled").alias("is_cancelled"),
        run_instant(run_ts).alias("processed_at"),
    )


def customer_orders(customers: DataFrame, orders: DataFrame, as_of: date | None = None,
                    run_ts: datetime | None = None) -> DataFrame:
    """Order history, revenue and segment per customer, keeping customers without orders.

    ``customers`` and ``orders`` are the staged frames (orders with exact amounts).  The
    result is one row per distinct customer key.  A customer row that appears k times
    matches each of its orders k times; instead of building that fan-out, orders are
    first aggregated per customer_id (map-side partial aggregation keeps a hot customer
    cheap) and the per-customer figures are weighted by the number of copies of each
    customer key.  Counts and sums scale with the copies; means, extremes and dates do not.
    """
    per_customer = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("n_orders"),
            F.count_if("is_completed").alias("n_completed"),
            F.count_if("is_cancelled").alias("n_cancelled"),
            F.sum(F.when(F.col("is_completed"), F.col("amount"))).alias("completed_amount"),
            F.count(F.when(F.col("is_completed"), F.col("amount"))).alias("n_completed_amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    keyed = customers.groupBy(*CUSTOMER_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    joined = keyed.join(per_customer, "customer_id", "left")
    copies = F.col("copies")
    total_orders = (F.coalesce(F.col("n_orders"), F.lit(0)) * copies).cast("bigint")
    revenue = F.col("completed_amount") * copies
    return joined.select(
        *CUSTOMER_KEYS,
        total_orders.alias("total_orders"),
        (F.coalesce(F.col("n_completed"), F.lit(0)) * copies).cast("bigint").alias("completed_orders"),
        (F.coalesce(F.col("n_cancelled"), F.lit(0)) * copies).cast("bigint").alias("cancelled_orders"),
        F.coalesce(revenue.cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.col("completed_amount").cast("double"), F.col("n_completed_amount"))
        .alias("avg_order_value"),
        "first_order_date", "last_order_date",
        days_between("first_order_date", as_of_date(as_of)).alias("days_since_first_order"),
        threshold_tier(total_orders, [(3, "Frequent"), (2, "Regular")], "New").alias("customer_segment"),
        run_instant(run_ts).alias("calculated_at"),
    )


def customer_revenue_shares(orders: DataFrame) -> DataFrame:
    """Customers from highest to lowest revenue, with the share of all revenue that they and those before bring.

    ``orders`` are staged with exact amounts.  Equal customers share a rank and its totals.
    """
    revenue = cut_lineage(orders.filter("is_completed AND customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.sum("amount").alias("revenue")).filter("revenue > 0"))
    values = revenue.groupBy(F.col("revenue").alias("value")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("together"))
    running = totals_before(values, "value", "customers", "together").select(
        "value", (F.col("before_customers") + 1).cast("bigint").alias("revenue_rank"),
        (F.col("before_together") + F.col("together")).cast("double").alias("running_revenue"))
    everything = revenue.agg(F.sum("revenue").cast("double")).scalar()
    return revenue.join(running, F.col("revenue") == F.col("value")).select(
        "revenue_rank", "customer_id", F.col("revenue").cast("double").alias("revenue"), "running_revenue",
        (F.col("running_revenue") / everything * 100).alias("running_share_pct")).orderBy(F.desc("revenue"), "customer_id")
