"""Lineage jobs over a folder holding the request log: the graph of every learner project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import activity, lineage
from tidemart.session import scratch_dir
from tidemart.sources.files import export_json_lines
from tidemart.sources.tables import read_table


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.latest_model_sql(read_table(spark, data_dir, "app_requests"))


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.lineage_edges(_models(spark, data_dir))


def model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.model_metadata(_models(spark, data_dir))


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.model_columns(_models(spark, data_dir))


def lineage_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.lineage_nodes(_models(spark, data_dir))


def lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.lineage_summary(lineage.lineage_nodes(_models(spark, data_dir)))


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.downstream_impact(lineage.lineage_edges(_models(spark, data_dir)))


def model_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.model_build_order(_models(spark, data_dir))


def publish_lineage_graph(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Writes each learner project's lineage graph as a JSON object, one per line, and returns the written graphs."""
    folder = folder or scratch_dir(spark, "lineage-graphs")
    graphs = lineage.lineage_graphs(_models(spark, data_dir))
    export_json_lines(graphs, folder)
    return spark.read.schema(graphs.schema).json(folder)
