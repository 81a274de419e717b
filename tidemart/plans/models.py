"""Learned-model jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import energy, models, payments
from tidemart.plans.marts import RUN_TS
from tidemart.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.stg_meter_readings(read_table(spark, data_dir, "raw_meter_readings"), RUN_TS)


def fraud_flag_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = payments.stg_transactions(read_table(spark, data_dir, "raw_transactions"), RUN_TS)
    scored = models.fraud_flag_scoring(txns, read_table(spark, data_dir, "raw_fraud_flags"))
    return scored.select("transaction_id", "fraud_score", "is_training")


def consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.consumption_forecast(_readings(spark, data_dir))


def household_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    households = energy.stg_households(read_table(spark, data_dir, "raw_households"), RUN_TS)
    return models.household_usage_clusters(_readings(spark, data_dir), households)


def reading_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.reading_anomaly_model(_readings(spark, data_dir))
