"""Activity jobs over a folder holding the request log (and conversations)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import activity, throttle
from tidemart.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_requests")


def progress_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.progress_rollup(_requests(spark, data_dir))


def progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    return activity.progress_summary(requests, activity.progress_rollup(requests))


def lesson_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.lesson_funnel(_requests(spark, data_dir))


def merge_executed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.merge_executed_models(_requests(spark, data_dir))


def resolve_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.resolve_overrides(_requests(spark, data_dir))


def latest_model_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.latest_model_sql(_requests(spark, data_dir))


def last_n_turns(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return activity.last_n_turns(read_table(spark, data_dir, "conversations"), n)


def learner_schema_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.learner_schema_names(_requests(spark, data_dir))


def step_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.step_labels(_requests(spark, data_dir))


def merge_edits_into_table(spark: SparkSession, table: str, changes: DataFrame, storage_root: str) -> DataFrame:
    """Merges saved edits into a stored edits table, keeping the latest edit per key.

    The merged rows are written to a new folder below ``storage_root`` first, and only
    then is the table pointed at that folder, so the table being read is never
    overwritten in place and a failed write leaves it untouched.
    """
    current = spark.table(table)
    merged = activity.upsert_latest(current, changes.select(*current.columns))
    target = f"{storage_root.rstrip('/')}/{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def throttle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return throttle.throttle_requests(_requests(spark, data_dir))
