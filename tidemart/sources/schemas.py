"""Declared schemas of the raw inputs.

Money is decimal(18,2), energy and tariffs decimal(12,4), local wall-clock times are
timestamps without zone.  Every column is nullable: nothing is validated upstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
ENERGY = T.DecimalType(12, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _schema(
        ("customer_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("email", T.StringType()), ("signup_date", T.DateType()), ("country", T.StringType())),
    "raw_orders": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.DateType()),
        ("amount", MONEY), ("status", T.StringType())),
    "raw_merchants": _schema(
        ("merchant_id", T.StringType()), ("merchant_name", T.StringType()), ("industry", T.StringType()),
        ("country", T.StringType()), ("signup_date", T.DateType()), ("tier", T.StringType()),
        ("monthly_fee", MONEY), ("status", T.StringType())),
    "raw_transactions": _schema(
        ("transaction_id", T.StringType()), ("merchant_id", T.StringType()), ("customer_id", T.StringType()),
        ("transaction_date", T.TimestampNTZType()), ("amount", MONEY), ("currency", T.StringType()),
        ("payment_method", T.StringType()), ("status", T.StringType()), ("processing_fee", MONEY),
        ("country_code", T.StringType())),
    "raw_fraud_flags": _schema(
        ("flag_id", T.StringType()), ("transaction_id", T.StringType()), ("flag_type", T.StringType()),
        ("severity", T.StringType()), ("flagged_at", T.TimestampNTZType()), ("reviewed", T.BooleanType()),
        ("notes", T.StringType())),
    "raw_products": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()), ("category", T.StringType()),
        ("cost_price", MONEY), ("selling_price", MONEY)),
    "raw_stores": _schema(
        ("store_id", T.LongType()), ("store_name", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("opened_date", T.DateType()), ("store_size_sqft", T.LongType()),
        ("monthly_rent", MONEY)),
    "raw_sales": _schema(
        ("sale_id", T.LongType()), ("store_id", T.LongType()), ("product_id", T.LongType()),
        ("sale_datetime", T.TimestampNTZType()), ("quantity", T.LongType()), ("unit_price", MONEY),
        ("total_amount", MONEY), ("payment_method", T.StringType())),
    "raw_households": _schema(
        ("household_id", T.StringType()), ("address", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("rate_plan", T.StringType()), ("sq_footage", T.LongType()),
        ("occupants", T.LongType())),
    "raw_rate_plans": _schema(
        ("rate_plan", T.StringType()), ("off_peak_rate", ENERGY), ("peak_rate", ENERGY),
        ("description", T.StringType())),
    "raw_meter_readings": _schema(
        ("reading_id", T.LongType()), ("meter_id", T.StringType()), ("household_id", T.StringType()),
        ("reading_datetime", T.TimestampNTZType()), ("kwh_consumed", ENERGY), ("temperature_f", T.LongType()),
        ("is_peak_hour", T.BooleanType())),
}

ACTIVITY_SCHEMAS: dict[str, T.StructType] = {
    "app_requests": _schema(
        ("request_id", T.LongType()), ("ts", T.TimestampType()), ("forwarded_for", T.StringType()),
        ("remote_addr", T.StringType()), ("path", T.StringType()), ("user_id", T.LongType()),
        ("user_name", T.StringType()), ("lesson_id", T.StringType()), ("action", T.StringType()),
        ("models", T.ArrayType(T.StringType())), ("model_name", T.StringType()), ("body", T.StringType()),
        ("passed", T.BooleanType())),
    "gateway_requests": _schema(
        ("request_id", T.LongType()), ("ts", T.TimestampType()), ("forwarded_for", T.StringType()),
        ("remote_addr", T.StringType()), ("path", T.StringType())),
    "conversations": _schema(
        ("conv_id", T.LongType()), ("turn", T.LongType()), ("role", T.StringType()), ("text", T.StringType())),
}

ALL_SCHEMAS: dict[str, T.StructType] = {**RAW_SCHEMAS, **ACTIVITY_SCHEMAS}
