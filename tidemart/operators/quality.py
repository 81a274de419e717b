"""Data-quality checks on the raw inputs.

Each check returns only the failing values, so its output is small whatever the table
size.  Checks aggregate by value first (map-side partial aggregation), and a parent-key
check anti-joins the distinct child values, not the child rows, against the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared source checks of the raw tables: (table, column) pairs.
UNIQUE_CHECKS: list[tuple[str, str]] = [
    ("raw_customers", "customer_id"), ("raw_customers", "email"), ("raw_orders", "order_id"),
    ("raw_transactions", "transaction_id"), ("raw_merchants", "merchant_id"), ("raw_fraud_flags", "flag_id"),
    ("raw_sales", "sale_id"), ("raw_products", "product_id"), ("raw_stores", "store_id"),
    ("raw_meter_readings", "reading_id"), ("raw_households", "household_id"), ("raw_rate_plans", "rate_plan"),
]
NOT_NULL_CHECKS: list[tuple[str, str]] = [
    ("raw_customers", "customer_id"), ("raw_orders", "order_id"), ("raw_transactions", "transaction_id"),
    ("raw_transactions", "amount"), ("raw_merchants", "merchant_id"), ("raw_fraud_flags", "flag_id"),
    ("raw_sales", "sale_id"), ("raw_sales", "total_amount"), ("raw_products", "product_id"),
    ("raw_stores", "store_id"), ("raw_meter_readings", "reading_id"), ("raw_meter_readings", "kwh_consumed"),
    ("raw_households", "household_id"), ("raw_rate_plans", "rate_plan"),
]

# Declared parent links: (child table, child column, parent table, parent column).
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_sales", "store_id", "raw_stores", "store_id"),
    ("raw_sales", "product_id", "raw_products", "product_id"),
    ("raw_transactions", "merchant_id", "raw_merchants", "merchant_id"),
    ("raw_fraud_flags", "transaction_id", "raw_transactions", "transaction_id"),
    ("raw_meter_readings", "household_id", "raw_households", "household_id"),
    ("raw_households", "rate_plan", "raw_rate_plans", "rate_plan"),
]

# Accepted values per (table, column), in the order they are documented.
ACCEPTED_VALUES: list[tuple[str, str, list[str]]] = [
    ("raw_orders", "status", ["completed", "cancelled"]),
    ("raw_transactions", "status", ["completed", "failed", "pending"]),
    ("raw_transactions", "payment_method", ["credit_card", "debit_card", "paypal", "bank_transfer"]),
    ("raw_merchants", "tier", ["standard", "premium", "enterprise"]),
    ("raw_fraud_flags", "flag_type", ["unusual_amount", "payment_decline", "multiple_attempts", "geo_anomaly",
                                      "velocity_check"]),
    ("raw_fraud_flags", "severity", ["low", "medium", "high"]),
    ("raw_sales", "payment_method", ["credit_card", "debit_card", "cash"]),
]


def check_unique(df: DataFrame, column: str, as_text: bool = True) -> DataFrame:
    """Non-NULL values, as text if wanted, that occur more than once, with their row counts."""
    value = F.col(column).cast("string") if as_text else F.col(column)
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(value.alias("value"), F.col("occurrences").cast("bigint")))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows, all columns, whose column is NULL."""
    return df.filter(F.col(column).isNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str,
                        child_table: str = "child") -> DataFrame:
    """Non-NULL child keys without a parent row, with the number of child rows holding each."""
    values = (child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_key"))
              .agg(F.count(F.lit(1)).alias("orphan_rows")))
    keys = parent.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct()
    orphans = values.join(keys, "_key", "left_anti")
    return orphans.select(
        F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
        F.col("_key").cast("string").alias("orphan_value"), F.col("orphan_rows").cast("bigint"))


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str], table: str = "table") -> DataFrame:
    """Non-NULL values outside the accepted list (exact text), with their row counts."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
    return bad.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("bad_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("_v").cast("string").alias("bad_value"), F.col("bad_rows").cast("bigint"))


def all_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """check_relationships over every declared parent link."""
    parts = [check_relationships(tables[c], cc, tables[p], pc, child_table=c)
             for c, cc, p, pc in RELATIONSHIPS]
    return reduce(DataFrame.unionByName, parts)


def all_accepted_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """check_accepted_values over every declared accepted list."""
    parts = [check_accepted_values(tables[t], c, values, table=t) for t, c, values in ACCEPTED_VALUES]
    return reduce(DataFrame.unionByName, parts)


def quality_report(tables: Mapping[str, DataFrame],
                   unique_checks: Sequence[tuple[str, str]] = UNIQUE_CHECKS,
                   not_null_checks: Sequence[tuple[str, str]] = NOT_NULL_CHECKS) -> DataFrame:
    """One row per declared check: table, column, check name, failures and whether it passed.

    A unique check fails on every row whose non-NULL value occurs more than once; a
    not-null check fails on every NULL row.  Each unique column is grouped once, NULLs
    included, which answers its not-null check too; the first one of a table also counts
    the NULLs of columns that need not be unique.
    """
    open_checks = list(not_null_checks)
    parts: list[DataFrame] = []
    for table, column in unique_checks:
        others = [c for t, c in open_checks if t == table and (t, c) not in unique_checks]
        nulls = [c for t, c in open_checks if t == table and (c == column or c in others)]
        open_checks = [check for check in open_checks if check[0] != table or check[1] not in nulls]
        counts = tables[table].groupBy(F.col(column).alias("value")).agg(
            F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in nulls])
        repeated = F.sum(F.when(F.col("value").isNotNull() & (F.col("n") > 1), F.col("n")))
        summed = counts.agg(repeated.alias("repeated"), *[F.sum(f"null_{c}").alias(f"null_{c}") for c in nulls])
        checks = [(column, "unique", "repeated"), *((c, "not_null", f"null_{c}") for c in nulls)]
        parts.append(summed.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(check).alias("check_name"),
                     F.coalesce(F.col(figure), F.lit(0)).cast("bigint").alias("failures"))
            for c, check, figure in checks]))))
    if open_checks:
        raise ValueError(f"tables without a unique column: {open_checks}")
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every different row once (NULL equals NULL), with the number of its copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def row_verdicts(rows: DataFrame, unique_columns: Sequence[str], not_null_columns: Sequence[str]) -> DataFrame:
    """Adds failed_checks: the names of the checks that a row fails, an empty list for a clean one.

    All rows that share a value of a unique column fail, since nothing tells which is right.
    """
    judged, verdicts = rows, [F.when(F.col(c).isNull(), F.lit(f"not_null {c}")) for c in not_null_columns]
    for i, column in enumerate(unique_columns):
        repeated = check_unique(rows, column, as_text=False).select(F.col("value").alias(f"_value_{i}"))
        judged = judged.join(repeated, F.col(column) == F.col(f"_value_{i}"), "left")
        verdicts.append(F.when(F.col(f"_value_{i}").isNotNull(), F.lit(f"unique {column}")))
    return judged.select(*rows.columns, F.array_compact(F.array(*verdicts)).alias("failed_checks"))
