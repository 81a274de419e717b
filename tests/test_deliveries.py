"""Late sales in a stored mart, periods of merchants' customers, and the order of the revenue list."""

from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from tidemart.operators import payments, reach
from tidemart.plans import deliveries, marts
from tidemart.sources.tables import read_table


def files_of(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_late_sales_rebuild_only_their_days(spark, sf01, tmp_path):
    raw = {name: read_table(spark, sf01, name) for name in ("raw_sales", "raw_stores", "raw_products")}
    late = F.dayofmonth("sale_datetime") == 5
    sales = deliveries.DailySales(spark, str(tmp_path), raw["raw_stores"], raw["raw_products"])
    sales.apply("a", raw["raw_sales"].filter(~late | (F.col("sale_id") % 2 == 0)))
    before = files_of(tmp_path / "mart")
    rest = raw["raw_sales"].filter(late & F.coalesce(F.col("sale_id") % 2 != 0, F.lit(True)))
    for _ in range(2):
        days = {row.sale_date.day for row in sales.apply("b", rest).collect()}
        wanted = marts.fact_daily_sales(spark, sf01)
        stored = sales.mart().select(wanted.columns)
        assert days == {5} and stored.exceptAll(wanted).isEmpty() and wanted.exceptAll(stored).isEmpty()
    after = files_of(tmp_path / "mart")
    assert all("-05/" in str(path) for path in before.items() ^ after.items() for path in path[:1])
    plan = sales.mart().filter("sale_date BETWEEN '2024-03-01' AND '2024-03-31'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan


def test_distinct_customers_of_any_period(spark, sf01):
    staged = payments.stg_transactions(read_table(spark, sf01, "raw_transactions"))
    summary = reach.daily_reach(staged).cache()
    for first, last in ((date(2023, 1, 1), date(2024, 12, 31)), (date(2023, 5, 17), date(2024, 2, 3)), (date(2024, 3, 3), date(2024, 3, 3))):
        wanted = staged.filter(F.col("transaction_date").between(F.lit(first), F.lit(last)) & F.col("merchant_id").isNotNull()).groupBy(
            "merchant_id").agg(F.countDistinct("customer_id").alias("n")).filter("n > 0")
        assert {tuple(row) for row in reach.customers_between(summary, first, last).collect()} == {tuple(row) for row in wanted.collect()}


def test_revenue_list_is_in_descending_order(spark, odd):
    rows = marts.customer_revenue_shares(spark, odd).collect()
    assert rows == sorted(rows, key=lambda row: (-row.revenue, row.customer_id)) and rows[-1].running_share_pct == 100
