"""Staging models and marts run over a folder of raw tables.

Each function takes a session and the folder holding the ``raw_*`` Parquet tables and
returns the model's rows as a lazy DataFrame.  The reporting date defaults to
2025-01-01, the day after the shipped facts end, and the audit stamp to midnight UTC of
that day, so repeated runs give identical rows; pass other values for a live run.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import commerce, energy, payments, reach, retail
from tidemart.session import scratch_dir
from tidemart.sources.tables import read_table

REPORT_DATE = date(2025, 1, 1)
RUN_TS = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---- staging models -------------------------------------------------------------------

def stg_customers(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return commerce.stg_customers(_raw(spark, data_dir, "raw_customers"), run_ts)


def stg_orders(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return commerce.stg_orders(_raw(spark, data_dir, "raw_orders"), run_ts)


def stg_transactions(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return payments.stg_transactions(_raw(spark, data_dir, "raw_transactions"), run_ts)


def stg_merchants(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                  run_ts: datetime = RUN_TS) -> DataFrame:
    return payments.stg_merchants(_raw(spark, data_dir, "raw_merchants"), as_of, run_ts)


def stg_sales(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return retail.stg_sales(_raw(spark, data_dir, "raw_sales"), run_ts)


def stg_products(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return retail.stg_products(_raw(spark, data_dir, "raw_products"), run_ts)


def stg_stores(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
               run_ts: datetime = RUN_TS) -> DataFrame:
    return retail.stg_stores(_raw(spark, data_dir, "raw_stores"), as_of, run_ts)


def stg_meter_readings(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return energy.stg_meter_readings(_raw(spark, data_dir, "raw_meter_readings"), run_ts)


def stg_households(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return energy.stg_households(_raw(spark, data_dir, "raw_households"), run_ts)


def stg_rate_plans(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return energy.stg_rate_plans(_raw(spark, data_dir, "raw_rate_plans"), run_ts)


# ---- marts ----------------------------------------------------------------------------

def customer_orders(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                    run_ts: datetime = RUN_TS) -> DataFrame:
    customers = commerce.stg_customers(_raw(spark, data_dir, "raw_customers"), run_ts)
    orders = commerce.stg_orders(_raw(spark, data_dir, "raw_orders"), run_ts, exact=True)
    return commerce.customer_orders(customers, orders, as_of, run_ts)


def _staged_payments(spark: SparkSession, data_dir: str, as_of: date, run_ts: datetime):
    txns = payments.stg_transactions(_raw(spark, data_dir, "raw_transactions"), run_ts, exact=True)
    merchants = payments.stg_merchants(_raw(spark, data_dir, "raw_merchants"), as_of, run_ts, exact=True)
    return txns, merchants


def fact_daily_revenue(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                       run_ts: datetime = RUN_TS) -> DataFrame:
    txns, merchants = _staged_payments(spark, data_dir, as_of, run_ts)
    return payments.fact_daily_revenue(txns, merchants, run_ts)


def dim_merchant_segments(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                          run_ts: datetime = RUN_TS) -> DataFrame:
    txns, merchants = _staged_payments(spark, data_dir, as_of, run_ts)
    return payments.dim_merchant_segments(txns, merchants, run_ts)


def fact_fraud_analysis(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    txns = payments.stg_transactions(_raw(spark, data_dir, "raw_transactions"), run_ts, exact=True)
    return payments.fact_fraud_analysis(txns, _raw(spark, data_dir, "raw_fraud_flags"), run_ts)


def fact_daily_sales(spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE,
                     run_ts: datetime = RUN_TS) -> DataFrame:
    sales = retail.stg_sales(_raw(spark, data_dir, "raw_sales"), run_ts, exact=True)
    stores = retail.stg_stores(_raw(spark, data_dir, "raw_stores"), as_of, run_ts)
    products = retail.stg_products(_raw(spark, data_dir, "raw_products"), run_ts, exact=True)
    return retail.fact_daily_sales(sales, stores, products, run_ts)


def dim_product(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    products = retail.stg_products(_raw(spark, data_dir, "raw_products"), run_ts, exact=True)
    sales = retail.stg_sales(_raw(spark, data_dir, "raw_sales"), run_ts, exact=True)
    return retail.dim_product(products, sales, run_ts)


def _staged_energy(spark: SparkSession, data_dir: str, run_ts: datetime):
    readings = energy.stg_meter_readings(_raw(spark, data_dir, "raw_meter_readings"), run_ts, exact=True)
    households = energy.stg_households(_raw(spark, data_dir, "raw_households"), run_ts)
    plans = energy.stg_rate_plans(_raw(spark, data_dir, "raw_rate_plans"), run_ts, exact=True)
    return readings, households, plans


def fact_hourly_consumption(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    readings, households, plans = _staged_energy(spark, data_dir, run_ts)
    return energy.fact_hourly_consumption(readings, households, plans, run_ts)


def dim_household_usage(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    readings, households, plans = _staged_energy(spark, data_dir, run_ts)
    return energy.dim_household_usage(households, readings, plans, run_ts)


def household_daily_cost(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    readings, households, plans = _staged_energy(spark, data_dir, run_ts)
    return energy.household_daily_cost(readings, households, plans)


def peak_hour_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.peak_hour_contributions(
        energy.stg_meter_readings(_raw(spark, data_dir, "raw_meter_readings"), exact=True))


def fraud_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.fraud_review_queue(fact_fraud_analysis(spark, data_dir))


def household_best_plan(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    readings, households, plans = _staged_energy(spark, data_dir, run_ts)
    return energy.household_best_plan(households, readings, plans)


def customer_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.customer_revenue_shares(commerce.stg_orders(_raw(spark, data_dir, "raw_orders"), exact=True))


def merchant_reach(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the summary per merchant and day below a folder, and answers the monthly periods from it."""
    folder = folder or scratch_dir(spark, "merchant-reach")
    reach.daily_reach(payments.stg_transactions(_raw(spark, data_dir, "raw_transactions"))).write.parquet(folder)
    return reach.merchant_reach(spark.read.parquet(folder))
