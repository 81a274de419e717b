"""Retail domain: cafe sales, the product catalogue and stores.

The catalogue is small and does not grow with sales volume, so Spark broadcasts it.
Sales are aggregated before the store dimension is joined, and repeated dimension ids
are turned into copy weights instead of a row fan-out.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import (
    as_count_decimal, as_of_date, month_boundaries, percent, range_bucket, ratio, round_half_up,
    run_instant, threshold_tier,
)
from tidemart.operators.ranking import with_ranks

TIME_PERIODS = [(6, 10, "Morning"), (11, 14, "Lunch"), (15, 17, "Afternoon")]
PERIOD_COLUMNS = [("Morning", "morning"), ("Lunch", "lunch"), ("Afternoon", "afternoon"), ("Evening", "evening")]
SALE_METHODS = ["credit_card", "debit_card", "cash"]


def is_sale() -> Column:
    """Whether staging keeps a raw sale."""
    return F.col("sale_id").isNotNull() & (F.col("total_amount") > 0)


def stg_sales(raw: DataFrame, run_ts: datetime | None = None, exact: bool = False) -> DataFrame:
    """Identified sales with a positive total; date and hour split; time period labelled.

    Every hour outside 6-17, the small hours included, is 'Evening'.
    """
    money = (lambda c: F.col(c)) if exact else (lambda c: F.col(c).cast("double"))
    ts = F.col("sale_datetime").cast("timestamp_ntz")
    return raw.filter(is_sale()).select(
        "sale_id", "store_id", "product_id",
        ts.alias("sale_timestamp"),
        F.to_date(ts).alias("sale_date"),
        F.hour(ts).cast("bigint").alias("sale_hour"),
        range_bucket(F.hour(ts), TIME_PERIODS, "Evening").alias("time_period"),
        "quantity", money("unit_price").alias("unit_price"), money("total_amount").alias("total_amount"),
        "payment_method",
        run_instant(run_ts).alias("processed_at"),
    )


def stg_products(raw: DataFrame, run_ts: datetime | None = None, exact: bool = False) -> DataFrame:
    """Catalogue rows with an id: unit profit, margin percent and price tier."""
    money = (lambda c: c) if exact else (lambda c: c.cast("double"))
    selling, cost = F.col("selling_price"), F.col("cost_price")
    profit = selling - cost
    return raw.filter(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "category",
        money(cost).alias("cost_price"), money(selling).alias("selling_price"),
        money(profit).alias("profit_per_unit"),
        percent(profit, selling).alias("profit_margin_pct"),
        threshold_tier(selling, [(6, "Premium"), (4, "Standard")], "Budget").alias("price_tier"),
        run_instant(run_ts).alias("processed_at"),
    )


def stg_stores(raw: DataFrame, as_of: date | None = None, run_ts: datetime | None = None) -> DataFrame:
    """Stores with an id: months open, rent per square foot and size category."""
    return raw.filter(F.col("store_id").isNotNull()).select(
        "store_id", "store_name", "city", "state",
        F.col("opened_date").cast("date").alias("opened_date"),
        month_boundaries("opened_date", as_of_date(as_of)).alias("months_open"),
        "store_size_sqft",
        F.col("monthly_rent").cast("double").alias("monthly_rent"),
        round_half_up(ratio(F.col("monthly_rent"), as_count_decimal("store_size_sqft")), 2).alias("rent_per_sqft"),
        threshold_tier("store_size_sqft", [(1400, "Large"), (1100, "Medium")], "Small").alias("store_size_category"),
        run_instant(run_ts).alias("processed_at"),
    )


def fact_daily_sales(sales: DataFrame, stores: DataFrame, products: DataFrame,
                     run_ts: datetime | None = None) -> DataFrame:
    """Revenue, profit, period and payment mix and peak hour per store and day.

    ``sales`` and ``products`` are staged with exact money.  Each sale is weighted by the
    number of catalogue rows of its product (inner join, so orphans drop), aggregated per
    store, day and hour, then per store and day with the peak hour picked as the most
    frequent hour (lowest hour on ties).  Stores are joined last, weighted by copies.
    """
    catalogue = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("p_copies"),
        F.sum("profit_per_unit").alias("p_profit"),
    )
    weighted = sales.join(catalogue, "product_id", "inner")
    w = F.col("p_copies")
    hourly = weighted.groupBy("sale_date", "store_id", "sale_hour").agg(
        F.sum(w).alias("n"),
        F.sum(F.col("quantity") * w).alias("items"),
        F.sum(F.col("total_amount") * w).alias("revenue"),
        F.sum(F.when(F.col("total_amount").isNotNull(), w)).alias("n_amount"),
        F.sum(F.col("quantity") * F.col("p_profit")).alias("profit"),
        *[F.sum(F.when(F.col("time_period") == label, w).otherwise(0)).alias(f"n_{name}")
          for label, name in PERIOD_COLUMNS],
        *[F.sum(F.when(F.col("payment_method") == m, w).otherwise(0)).alias(f"n_{m}") for m in SALE_METHODS],
    )
    daily = hourly.groupBy("sale_date", "store_id").agg(
        F.sum("n").alias("n"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue"),
        F.sum("n_amount").alias("n_amount"), F.sum("profit").alias("profit"),
        *[F.sum(f"n_{name}").alias(f"n_{name}") for _, name in PERIOD_COLUMNS],
        *[F.sum(f"n_{m}").alias(f"n_{m}") for m in SALE_METHODS],
        F.max_by("sale_hour", F.struct(F.col("n"), -F.col("sale_hour"))).alias("peak_hour"),
    )
    store_keys = stores.groupBy("store_id", "store_name", "city").agg(F.count(F.lit(1)).alias("s_copies"))
    joined = daily.join(store_keys, "store_id", "inner")
    s = F.col("s_copies")
    return joined.select(
        "sale_date", "store_id", "store_name", "city",
        (F.col("n") * s).cast("bigint").alias("total_transactions"),
        (F.col("items") * s).cast("bigint").alias("total_items_sold"),
        (F.col("revenue") * s).cast("double").alias("daily_revenue"),
        F.try_divide(F.col("revenue").cast("double"), F.col("n_amount")).alias("avg_transaction_value"),
        (F.col("profit") * s).cast("double").alias("daily_profit"),
        *[(F.col(f"n_{name}") * s).cast("bigint").alias(f"{name}_transactions") for _, name in PERIOD_COLUMNS],
        *[(F.col(f"n_{m}") * s).cast("bigint").alias(f"{m}_count") for m in SALE_METHODS],
        F.col("peak_hour").cast("bigint").alias("peak_hour"),
        run_instant(run_ts).alias("calculated_at"),
    )


def dim_product(products: DataFrame, sales: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Sales performance, tier and two global ranks per catalogue product, keeping unsold ones."""
    per_product = sales.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("n_quantity"),
        F.sum("total_amount").alias("revenue"),
    )
    keys = ["product_id", "product_name", "category", "selling_price", "profit_per_unit",
            "profit_margin_pct", "price_tier"]
    catalogue = products.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    joined = catalogue.join(per_product, "product_id", "left")
    c = F.col("copies")
    units = F.col("units") * c
    revenue = F.col("revenue") * c
    base = joined.select(
        "product_id", "product_name", "category",
        F.col("selling_price").cast("double").alias("selling_price"),
        F.col("profit_per_unit").cast("double").alias("profit_per_unit"),
        "profit_margin_pct", "price_tier",
        F.coalesce(F.col("n_sales") * c, F.lit(0)).cast("bigint").alias("total_sales_count"),
        units.cast("bigint").alias("total_units_sold"),
        revenue.cast("double").alias("total_revenue"),
        (units * F.col("profit_per_unit")).cast("double").alias("total_profit"),
        F.try_divide(F.col("units").cast("double"), F.col("n_quantity")).alias("avg_quantity_per_sale"),
        threshold_tier(revenue, [(100, "High Performer"), (50, "Medium Performer")], "Low Performer")
        .alias("performance_tier"),
        units.alias("_units"), revenue.alias("_revenue"),
    )
    ranked = with_ranks(base, {"_units": "popularity_rank", "_revenue": "revenue_rank"})
    return ranked.select(
        *[c for c in base.columns if not c.startswith("_")], "popularity_rank", "revenue_rank",
        run_instant(run_ts).alias("calculated_at"),
    )
