"""Staging models and marts on small made-up tables, with the expected rows worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators import energy
from tidemart.plans import marts
from tidemart.sources.schemas import RAW_SCHEMAS

TABLES = {
    "raw_customers": [
        (1, "Ada", "Byron", "a@x", "2024-01-05", "UK"), (1, "Ada", "Byron", "a@x", "2024-01-05", "UK"),
        (2, " Bo ", None, "b@x", None, None), (3, " Cy", "Doe ", "c@x", "2024-02-01", "FR"), (None, "No", "Id", None, None, None)],
    "raw_orders": [
        (10, 1, "2024-03-01", 10, "completed"), (11, 1, "2024-04-01", 5.5, "Completed"), (12, 2, "2024-05-01", -3, "cancelled"),
        (13, None, "2024-05-01", 9, "completed"), (14, 99, "2024-05-01", None, None), (None, 1, "2024-06-01", 100, "completed")],
    "raw_merchants": [
        ("m1", "One", "food", "DE", "2024-12-22", "enterprise", 99.99, "active"),
        ("m1", "One", "food", "DE", "2024-12-22", "enterprise", 99.99, "suspended"),
        ("m2", "Two", None, None, None, "Enterprise", None, "active "), ("m3", "Three", None, None, None, "premium", 1, None)],
    "raw_transactions": [
        *[("t1", "m1", "c1", "2024-06-01T10:00", 100, "USD", "credit_card", "completed", 3, "DE")] * 2,
        ("t2", "m1", "c2", "2024-06-01T23:59:59", 50, "USD", "paypal", "failed", None, "DE"),
        ("t3", "mX", "c1", "2024-06-02T00:00", 10, "USD", "Credit_Card", "completed", 1, "de"),
        ("t4", "m1", "c1", "2024-06-02T00:00", 0, "USD", "paypal", "completed", 1, "DE"),
        ("t5", "m1", None, "2024-06-03T00:00", 5, "USD", "paypal", "Completed", 0.1, "DE"),
        (None, "m1", "c9", "2024-06-04T00:00", 7, "USD", "paypal", "failed", 0.1, "DE")],
    "raw_fraud_flags": [
        ("f1", "t1", "velocity_check", "high", "2024-06-01T10:00", False, "seen\ntwice"),
        (None, "t2", "payment_decline", "low", "2024-06-01T10:00", False, None),
        ("f3", "t3", "chargeback", "High", "2024-06-01T10:00", None, None),
        (None, "t5", "geo_anomaly", "low", "2024-06-01T10:00", False, None), ("f9", "t99", "geo_anomaly", "low", "2024-06-01T10:00", False, None)],
    "raw_products": [
        (1, "Latte", "drink", 1.5, 4), (1, "Latte", "drink", 1.5, 4.25), (2, "Cake", "food", 2, 6), (3, "Gift", "misc", 1, 0),
        (4, "New", None, None, None), (None, "None", None, 1, 1)],
    "raw_stores": [(1, "Flag", "Rome", "IT", "2024-12-31", 1400, 1407), (2, "Mini", "Oslo", "NO", None, 0, 100), (3, "Mid", "Bonn", "DE", "2024-01-31", 1100, 1)],
    "raw_sales": [
        (1, 1, 2, "2024-05-01T08:10", 2, 6, 12, "cash"), (2, 1, 1, "2024-05-01T08:30", 1, 4, 4, "credit_card"),
        (3, 1, 2, "2024-05-01T12:00", 1, 6, 6, "CASH"), (4, 1, 2, "2024-05-01T12:30", 1, 6, 6, "cash"),
        (5, 1, 2, "2024-05-01T12:59", 1, 6, 6, "debit_card"), (6, 9, 2, "2024-05-02T05:00", 1, 6, 6, "cash"),
        (7, 1, 2, "2024-05-01T17:00", 1, 6, 0, "cash"), (None, 1, 2, "2024-05-01T17:00", 1, 6, 6, "cash")],
    "raw_households": [("h1", "A", "X", "01234", "Time-of-Use", 1500, 4), ("h2", "B", "Y", "2", "Legacy", None, 0), (None, "C", "Z", "3", "Standard", 1000, 2)],
    "raw_rate_plans": [("Standard", 0.1, 0.1, "flat"), ("Time-of-Use", 0.1, 0.3, None), ("Zero", 0, 0.1, None)],
    "raw_meter_readings": [
        (1, "m", "h1", "2024-01-01T05:59", 4, 50, True), (2, "m", "h1", "2024-01-01T06:00", 4.0001, 50, None),
        (3, "m", "h1", "2024-01-01T12:00", 1, None, False), (4, "m", "h2", "2024-01-01T20:00", 2, 50, True),
        (5, "m", "h1", "2024-01-01T20:00", -1, 50, True), (6, "m", "h1", "2024-01-01T20:00", None, 50, True), (None, "m", "h1", "2024-01-01T20:00", 1, 50, True)],
}
D = date.fromisoformat


def typed(value, kind):
    if value is None:
        return None
    if isinstance(kind, T.DecimalType):
        return Decimal(str(value))
    return {"date": D, "timestamp_ntz": datetime.fromisoformat}.get(kind.typeName(), lambda x: x)(value)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        schema = RAW_SCHEMAS[name]
        spark.createDataFrame([tuple(map(typed, row, [f.dataType for f in schema])) for row in rows], schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


#: By model: the columns looked at, and their rows.
EXPECTED = {
    "stg_customers": ("customer_id full_name country", [(1, "Ada Byron", "UK"), (1, "Ada Byron", "UK"), (2, None, None), (3, " Cy Doe ", "FR")]),
    "stg_orders": ("order_id amount is_completed is_cancelled", [
        (10, 10.0, True, False), (11, 5.5, False, False), (12, -3.0, False, True), (13, 9.0, True, False), (14, None, False, False)]),
    "stg_transactions": ("transaction_id transaction_date net_amount is_successful is_failed", [
        ("t1", D("2024-06-01"), 97.0, True, False), ("t1", D("2024-06-01"), 97.0, True, False), ("t2", D("2024-06-01"), None, False, True),
        ("t3", D("2024-06-02"), 9.0, True, False), ("t5", D("2024-06-03"), 4.9, False, False), (None, D("2024-06-04"), 6.9, False, True)]),
    "stg_merchants": ("merchant_id tenure_days value_segment is_active", [
        ("m1", 10, "High Value", True), ("m1", 10, "High Value", False), ("m2", None, "Standard Value", False)]),
    "stg_sales": ("sale_id sale_hour time_period total_amount", [
        (1, 8, "Morning", 12.0), (2, 8, "Morning", 4.0), (3, 12, "Lunch", 6.0), (4, 12, "Lunch", 6.0), (5, 12, "Lunch", 6.0), (6, 5, "Evening", 6.0)]),
    "stg_products": ("product_id profit_per_unit profit_margin_pct price_tier", [
        (1, 2.5, 62.5, "Standard"), (1, 2.75, 64.71, "Standard"), (2, 4.0, 66.67, "Premium"), (3, -1.0, None, "Budget"), (4, None, None, "Budget")]),
    "stg_stores": ("store_id months_open rent_per_sqft store_size_category", [(1, 1, 1.01, "Large"), (2, None, None, "Small"), (3, 12, 0.0, "Medium")]),
    "stg_meter_readings": ("reading_id reading_hour time_of_day kwh_consumed is_peak_hour", [
        (1, 5, "Night", 4.0, True), (2, 6, "Morning", 4.0001, None), (3, 12, "Afternoon", 1.0, False), (4, 20, "Evening", 2.0, True)]),
    "stg_households": ("household_id state sq_ft_per_person home_size_category household_type", [
        ("h1", "01234", 375.0, "Large", "Large Family"), ("h2", "2", None, "Small", "Single")]),
    "stg_rate_plans": ("rate_plan peak_premium premium_pct plan_type", [
        ("Standard", 0.0, 0.0, "Flat Rate"), ("Time-of-Use", 0.2, 200.0, "Time-of-Use"), ("Zero", 0.1, None, "Time-of-Use")]),
    "customer_orders": ("customer_id total_orders completed_orders cancelled_orders total_revenue avg_order_value last_order_date "
                        "days_since_first_order customer_segment", [
        (1, 4, 2, 0, 20.0, 10.0, D("2024-04-01"), 306, "Frequent"), (2, 1, 0, 1, 0.0, None, D("2024-05-01"), 245, "New"),
        (3, 0, 0, 0, 0.0, None, None, None, "New")]),
    "fact_daily_revenue": ("transaction_date merchant_id tier total_transactions successful_transactions failed_transactions daily_gmv "
                           "daily_revenue avg_transaction_value credit_card_count success_rate_pct revenue_per_transaction", [
        (D("2024-06-01"), "m1", "enterprise", 6, 4, 2, 400.0, 12.0, 100.0, 4, 66.67, 3.0), (D("2024-06-02"), "mX", None, 1, 1, 0, 10.0, 1.0, 10.0, 0, 100.0, 1.0),
        (D("2024-06-03"), "m1", "enterprise", 2, 0, 0, 0.0, 0.0, None, 0, 0.0, None), (D("2024-06-04"), "m1", "enterprise", 2, 0, 2, 0.0, 0.0, None, 0, 0.0, None)]),
    "dim_merchant_segments": ("merchant_id total_transaction_count successful_transaction_count total_gmv total_revenue_generated "
                              "unique_customer_count success_rate_pct days_with_activity volume_category is_key_account", [
        ("m1", 5, 2, 200.0, 6.0, 3, 40.0, 4, "Low Volume", False)]),
    "fact_fraud_analysis": ("transaction_id has_fraud_flag flag_type severity risk_score needs_review risk_category", [
        *[("t1", True, "velocity_check", "high", 3, True, "Behavioral")] * 2, ("t2", False, "payment_decline", "low", 1, False, "Payment Issue"),
        ("t3", True, "chargeback", "High", 0, False, "Other"), (None, False, None, None, 0, False, "Other")]),
    "fraud_review_queue": ("review_rank transaction_id notes", [(1, "t1", "seen\ntwice")] * 2),
    "fact_daily_sales": ("sale_date store_id total_transactions total_items_sold daily_revenue daily_profit morning_transactions lunch_transactions "
                         "credit_card_count debit_card_count cash_count peak_hour", [(D("2024-05-01"), 1, 6, 7, 38.0, 25.25, 3, 3, 2, 1, 2, 8)]),
    "dim_product": ("product_id selling_price total_sales_count total_units_sold total_revenue total_profit avg_quantity_per_sale popularity_rank "
                    "revenue_rank", [
        (1, 4.0, 1, 1, 4.0, 2.5, 1.0, 2, 2), (1, 4.25, 1, 1, 4.0, 2.75, 1.0, 2, 2), (2, 6.0, 5, 6, 36.0, 24.0, 1.2, 1, 1),
        (3, 0.0, 0, None, None, None, None, 4, 4), (4, None, 0, None, None, None, None, 4, 4)]),
    "fact_hourly_consumption": ("reading_id cost_dollars kwh_per_person kwh_per_sqft consumption_level is_anomaly", [
        (1, 1.2, 1.0, 0.0027, "High", False), (2, 0.40001, 1.0, 0.0027, "High", True), (3, 0.1, 0.25, 0.0007, "Low", False)]),
    "dim_household_usage": ("household_id total_readings total_kwh_consumed total_cost peak_hour_kwh off_peak_kwh pct_peak_usage avg_evening_kwh "
                            "avg_night_kwh total_kwh_per_person total_kwh_per_sqft efficiency_rating savings_opportunity", [
        ("h1", 3, 9.0001, 1.70001, 4.0, 1.0, 44.44, None, 4.0, 2.25, 0.006, "Highly Efficient", "High Savings Potential"),
        ("h2", 1, 2.0, None, 2.0, 0.0, 100.0, 2.0, None, None, None, "Inefficient", "Optimized")]),
    "household_best_plan": ("household_id total_kwh current_cost best_plan best_cost saving", [
        ("h1", 9.0001, 1.70001, "Zero", 0.4, 1.30001), ("h2", 2.0, None, "Standard", 0.2, None)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, folder, name):
    columns, wanted = EXPECTED[name]
    found = [tuple(round(v, 9) if isinstance(v, float) else v for v in row)
             for row in getattr(marts, name)(spark, folder).select(*columns.split()).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_daily_cost_sums_readings_by_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(energy, "READINGS_PER_TASK", 2, raising=False)
    # Made-up readings; household a is listed twice, with two plans, and household c is unknown.
    readings = spark.sql("""SELECT * FROM VALUES ('a', DATE'2024-01-01', 5.0001BD, true), ('a', DATE'2024-01-01', 1.5BD, NULL),
        ('a', DATE'2024-01-02', 2BD, false), ('b', DATE'2024-01-01', 3BD, true), ('c', DATE'2024-01-01', 3BD, true), (NULL, DATE'2024-01-01', 9BD, true)
        AS t(household_id, reading_date, kwh_consumed, is_peak_hour)""").withColumn("kwh_consumed", F.col("kwh_consumed").cast("decimal(12,4)"))
    households = spark.sql("""SELECT *, '' AS address, 1L AS sq_footage, 1L AS occupants, '' AS household_type
        FROM VALUES ('a', 'x'), ('a', 'y'), ('b', 'y'), ('d', 'x') AS t(household_id, rate_plan)""")
    plans = spark.sql("""SELECT rate_plan, CAST(off AS decimal(12,4)) AS off_peak_rate, CAST(peak AS decimal(12,4)) AS peak_rate
        FROM VALUES ('x', 0.1, 0.3), ('y', 0.2, NULL) AS t(rate_plan, off, peak)""")
    found = energy.household_daily_cost(readings, households, plans)
    assert {tuple(row) for row in found.collect()} == {
        ("a", date(2024, 1, 1), 4, 13.0002, 10.0002, 1.95003, 2), ("a", date(2024, 1, 2), 2, 4.0, 0.0, 0.6, 0),
        ("b", date(2024, 1, 1), 1, 3.0, 3.0, None, 0)}
    assert "RepartitionByExpression [household_id#" in found._jdf.queryExecution().optimizedPlan().toString()
