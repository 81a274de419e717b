"""Reading raw tables by name, and namespaces."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemart.sources.schemas import ALL_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the Parquet copy of a known table with its declared schema (no inference)."""
    schema = ALL_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def ensure_namespace(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Creates the namespace if missing, with its folder at the given shared location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")


@contextmanager
def current_namespace(spark: SparkSession, db: str) -> Iterator[None]:
    """Makes a namespace the current one, and afterwards the one that was before."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(db)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)


def run_sql(spark: SparkSession, db: str, sql_text: str) -> DataFrame:
    """Runs user SQL with the namespace as the current database."""
    with current_namespace(spark, db):
        return spark.sql(sql_text)
