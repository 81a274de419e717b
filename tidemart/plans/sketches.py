"""Approximate aggregates over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import energy, payments, sketches
from tidemart.plans.marts import RUN_TS
from tidemart.sources.tables import read_table


def merchant_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = payments.stg_transactions(read_table(spark, data_dir, "raw_transactions"), RUN_TS)
    return sketches.merchant_customers_approx(txns)


def household_kwh_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = energy.stg_meter_readings(read_table(spark, data_dir, "raw_meter_readings"), RUN_TS)
    return sketches.household_kwh_quantiles_approx(readings)


def daily_active_learners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.daily_active_learners_approx(read_table(spark, data_dir, "app_requests"))
