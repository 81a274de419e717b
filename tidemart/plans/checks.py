"""Data-quality and inspection jobs over a folder of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import commerce, energy, inspect, payments, quality, reconcile, retail
from tidemart.session import scratch_dir
from tidemart.sources.schemas import RAW_SCHEMAS
from tidemart.sources.tables import read_table, table_path


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def check_unique(spark: SparkSession, data_dir: str, table: str = "raw_transactions",
                 column: str = "transaction_id") -> DataFrame:
    return quality.check_unique(read_table(spark, data_dir, table), column)


def check_not_null(spark: SparkSession, data_dir: str, table: str = "raw_meter_readings",
                   column: str = "kwh_consumed") -> DataFrame:
    return quality.check_not_null(read_table(spark, data_dir, table), column)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {n for link in quality.RELATIONSHIPS for n in (link[0], link[2])}
    return quality.all_relationships(_tables(spark, data_dir, names))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {t for t, _, _ in quality.ACCEPTED_VALUES}
    return quality.all_accepted_values(_tables(spark, data_dir, names))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_tables(spark, data_dir, RAW_SCHEMAS))


def describe_table(spark: SparkSession, data_dir: str, table: str = "raw_transactions") -> DataFrame:
    return inspect.describe_table(read_table(spark, data_dir, table))


def chart_series(spark: SparkSession, data_dir: str, table: str = "raw_orders", x: int = 0,
                 y: tuple[int, ...] = (4, 3)) -> DataFrame:
    return inspect.chart_series(read_table(spark, data_dir, table), x, y)


def preview_rows(spark: SparkSession, data_dir: str, table: str = "raw_sales", order_by: str = "sale_id",
                 n: int = 10) -> DataFrame:
    return inspect.preview_rows(read_table(spark, data_dir, table), order_by, n)


def quarantine_sources(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Splits every raw table into clean rows and quarantined ones; one row of counts per table.

    ``folder/clean`` holds the clean tables as a data folder that every other job can read, ``folder/quarantine``
    the other rows with failed_checks and the number of their copies.  Repeated rows are reduced to one first.
    """
    folder = folder or scratch_dir(spark, "quarantine")
    reports = []
    for name in RAW_SCHEMAS:
        rows = quality.distinct_rows(read_table(spark, data_dir, name)).persist()
        judged = quality.row_verdicts(rows, [c for t, c in quality.UNIQUE_CHECKS if t == name],
                                      [c for t, c in quality.NOT_NULL_CHECKS if t == name])
        is_clean = F.size("failed_checks") == 0
        clean, quarantine = (table_path(f"{folder}/{part}", name) for part in ("clean", "quarantine"))
        judged.filter(is_clean).drop("copies", "failed_checks").write.parquet(clean)
        judged.filter(~is_clean).write.parquet(quarantine)
        read, repeats = rows.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()
        rows.unpersist()
        reports.append((name, read, repeats, spark.read.parquet(quarantine).count(), spark.read.parquet(clean).count()))
    return spark.createDataFrame(
        reports, "table_name string, rows_read bigint, repeats_removed bigint, rows_quarantined bigint, rows_clean bigint")


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the four fact marts, how many raw rows staging drops, the joins lose, and the mart counts how often."""
    raw = _tables(spark, data_dir, RAW_SCHEMAS)
    tariffs = energy.stg_rate_plans(raw["raw_rate_plans"]).select("rate_plan")
    parts = [
        reconcile.fact_outcomes("customer_orders", raw["raw_orders"], "amount", commerce.is_order(),
                                [("customer_id", commerce.stg_customers(raw["raw_customers"]))]),
        reconcile.fact_outcomes("fact_daily_revenue", raw["raw_transactions"], "amount", payments.is_payment(),
                                [("merchant_id", payments.stg_merchants(raw["raw_merchants"]))], needs_partner=False),
        reconcile.fact_outcomes("fact_daily_sales", raw["raw_sales"], "total_amount", retail.is_sale(),
                                [("product_id", retail.stg_products(raw["raw_products"])),
                                 ("store_id", retail.stg_stores(raw["raw_stores"]))]),
        reconcile.fact_outcomes("fact_hourly_consumption", raw["raw_meter_readings"], "kwh_consumed", energy.is_reading(),
                                [("household_id", energy.stg_households(raw["raw_households"]).join(tariffs, "rate_plan"))]),
    ]
    return reduce(DataFrame.unionByName, parts)
