"""Keeping a stored daily mart current when sales arrive late: only the days that a delivery touches are rebuilt."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import retail
from tidemart.plans.marts import REPORT_DATE, RUN_TS
from tidemart.session import cut_lineage
from tidemart.sources.schemas import RAW_SCHEMAS


class DailySales:
    """The daily sales mart in one folder per day, and the deliveries of raw sales that it was built from.

    A reader of one month scans only that month's folders.
    """

    def __init__(self, spark: SparkSession, folder: str, stores: DataFrame, products: DataFrame, as_of: date = REPORT_DATE,
                 run_ts: datetime = RUN_TS) -> None:
        self.spark, self.folder, self.run_ts = spark, folder, run_ts
        self.stores = retail.stg_stores(stores, as_of, run_ts)
        self.products = retail.stg_products(products, run_ts, exact=True)

    def mart(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/mart")

    def apply(self, name: str, delivery: DataFrame) -> DataFrame:
        """Stores a delivery of raw sales and rebuilds the days it holds; returns these days.

        A delivery of the same name takes the place of the earlier one, so repeating it changes nothing.
        """
        delivery.write.mode("overwrite").parquet(f"{self.folder}/sales/delivery={name}")
        arrived = self.spark.read.schema(RAW_SCHEMAS["raw_sales"]).parquet(f"{self.folder}/sales/delivery={name}")
        days = cut_lineage(retail.stg_sales(arrived).select("sale_date").distinct())
        sales = self.spark.read.schema(RAW_SCHEMAS["raw_sales"]).parquet(f"{self.folder}/sales")
        touched = retail.stg_sales(sales, self.run_ts, exact=True).join(F.broadcast(days), "sale_date", "left_semi")
        rebuilt = retail.fact_daily_sales(touched, self.stores, self.products, self.run_ts)
        (rebuilt.repartition("sale_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("sale_date").parquet(f"{self.folder}/mart"))
        return days


def revenue_per_day(mart: DataFrame) -> DataFrame:
    """sale_date, number of rows and their revenue, summed to the cent."""
    return mart.groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows"),
                                         F.sum(F.col("daily_revenue").cast("decimal(38,2)")).cast("double").alias("revenue"))


def delivery_report(before: DataFrame, after: DataFrame, days: DataFrame) -> DataFrame:
    """What a delivery changed, per day of the mart: its state, and rows and revenue before and after."""
    old, touched = before.toDF("sale_date", "rows_before", "revenue_before"), days.withColumn("is_touched", F.lit(True))
    state = F.when(F.col("rows_before").isNull(), "new").when(F.col("is_touched"), "restated").otherwise("unchanged")
    return (after.toDF("sale_date", "rows_after", "revenue_after").join(old, "sale_date", "left").join(touched, "sale_date", "left")
            .select("sale_date", state.alias("state"), F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                    "rows_after", F.coalesce("revenue_before", F.lit(0.0)).alias("revenue_before"),
                    F.coalesce("revenue_after", F.lit(0.0)).alias("revenue_after")))
