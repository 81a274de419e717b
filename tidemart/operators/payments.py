"""Payments domain: transactions, merchants and fraud flags.

Marts aggregate the payment fact first, per merchant (and day), and only then join the
merchant dimension.  A merchant id staged twice would fan each payment out once per
copy; the join multiplies the pre-aggregated counts and sums by the number of copies
of each distinct merchant key, which gives the same figures without the fan-out and
keeps the hot marketplace merchant inside map-side partial aggregation.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.columns import (
    as_count_decimal, as_of_date, category_map, count_percent, days_between, equals_exactly,
    flag, ratio, round_half_up, run_instant, threshold_tier,
)

METHODS = ["credit_card", "debit_card", "paypal", "bank_transfer"]

SEVERITY_SCORES = [("high", 3), ("medium", 2), ("low", 1)]
RISK_CATEGORIES = [
    (["velocity_check", "multiple_attempts"], "Behavioral"),
    (["geo_anomaly", "unusual_amount"], "Pattern Anomaly"),
    (["payment_decline"], "Payment Issue"),
]


def is_payment() -> Column:
    """Whether staging keeps a raw transaction."""
    return F.col("amount") > 0


def stg_transactions(raw: DataFrame, run_ts: datetime | None = None, exact: bool = False) -> DataFrame:
    """Payments with a positive amount; timestamp and date split; net amount and status flags."""
    money = (lambda c: c) if exact else (lambda c: c.cast("double"))
    gross = F.col("amount")
    fee = F.col("processing_fee")
    return raw.filter(is_payment()).select(
        "transaction_id", "merchant_id", "customer_id",
        F.col("transaction_date").cast("timestamp_ntz").alias("transaction_timestamp"),
        F.to_date("transaction_date").alias("transaction_date"),
        money(gross).alias("gross_amount"),
        money(fee).alias("processing_fee"),
        money(gross - fee).alias("net_amount"),
        "currency", "payment_method", "status", "country_code",
        equals_exactly("status", "completed").alias("is_successful"),
        equals_exactly("status", "failed").alias("is_failed"),
        run_instant(run_ts).alias("processed_at"),
    )


def stg_merchants(raw: DataFrame, as_of: date | None = None, run_ts: datetime | None = None,
                  exact: bool = False) -> DataFrame:
    """Merchants with a status; tenure in days, value segment and an exact active flag."""
    fee = F.col("monthly_fee") if exact else F.col("monthly_fee").cast("double")
    return raw.filter(F.col("status").isNotNull()).select(
        "merchant_id", "merchant_name", "industry", "country",
        F.col("signup_date").cast("date").alias("signup_date"),
        days_between("signup_date", as_of_date(as_of)).alias("tenure_days"),
        "tier", fee.alias("monthly_fee"), "status",
        category_map("tier", [("enterprise", "High Value"), ("premium", "Medium Value")],
                     "Standard Value").alias("value_segment"),
        equals_exactly("status", "active").alias("is_active"),
        run_instant(run_ts).alias("processed_at"),
    )


def _merchant_copies(merchants: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct merchant keys with the number of staged rows holding each."""
    return merchants.filter(F.col("merchant_id").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"))


def daily_revenue_totals(transactions: DataFrame) -> DataFrame:
    """Counts and exact money sums per merchant and day; a streaming query keeps these in state."""
    ok = F.col("is_successful")
    return transactions.groupBy("transaction_date", "merchant_id").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(ok).alias("n_ok"),
        F.count_if("is_failed").alias("n_failed"),
        F.sum(F.when(ok, F.col("gross_amount"))).alias("gmv"),
        F.sum(F.when(ok, F.col("processing_fee"))).alias("fees"),
        F.sum(F.when(ok, F.col("net_amount"))).alias("net"),
        F.count(F.when(ok, F.col("gross_amount"))).alias("n_ok_gross"),
        *[F.count_if(ok & (F.col("payment_method") == m)).alias(f"n_{m}") for m in METHODS],
    )


def fact_daily_revenue(transactions: DataFrame, merchants: DataFrame,
                       run_ts: datetime | None = None) -> DataFrame:
    """Volume, fees and method mix per merchant and day, keeping unknown merchants.

    ``transactions`` and ``merchants`` are the staged frames with exact money.
    """
    return daily_revenue_rows(daily_revenue_totals(transactions), merchants, run_ts)


def daily_revenue_rows(daily: DataFrame, merchants: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """The mart rows from the daily totals: merchant attributes joined, figures derived."""
    keys = ["merchant_id", "merchant_name", "industry", "tier", "value_segment"]
    dims = _merchant_copies(merchants, keys)
    joined = daily.join(dims, "merchant_id", "left")
    w = F.coalesce(F.col("copies"), F.lit(1))

    def scaled_count(c: str):
        return (F.col(c) * w).cast("bigint")

    fees = F.col("fees") * w
    return joined.select(
        "transaction_date", "merchant_id", "merchant_name", "industry", "tier", "value_segment",
        scaled_count("n_total").alias("total_transactions"),
        scaled_count("n_ok").alias("successful_transactions"),
        scaled_count("n_failed").alias("failed_transactions"),
        F.coalesce((F.col("gmv") * w).cast("double"), F.lit(0.0)).alias("daily_gmv"),
        F.coalesce(fees.cast("double"), F.lit(0.0)).alias("daily_revenue"),
        F.coalesce((F.col("net") * w).cast("double"), F.lit(0.0)).alias("daily_net_to_merchant"),
        F.try_divide(F.col("gmv").cast("double"), F.col("n_ok_gross")).alias("avg_transaction_value"),
        *[scaled_count(f"n_{m}").alias(f"{m}_count") for m in METHODS],
        count_percent("n_ok", "n_total").alias("success_rate_pct"),
        round_half_up(ratio(F.coalesce(F.col("fees"), F.lit(0)), as_count_decimal("n_ok")), 2)
        .alias("revenue_per_transaction"),
        flag(F.coalesce(fees, F.lit(0)) >= 1000).alias("is_high_value_day"),
        run_instant(run_ts).alias("calculated_at"),
    )


def dim_merchant_segments(transactions: DataFrame, merchants: DataFrame,
                          run_ts: datetime | None = None) -> DataFrame:
    """Lifetime metrics and segments per active merchant that has payments."""
    ok = F.col("is_successful")
    lifetime = transactions.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(ok).alias("n_ok"),
        F.sum(F.when(ok, F.col("gross_amount"))).alias("gmv"),
        F.sum(F.when(ok, F.col("processing_fee"))).alias("fees"),
        F.count(F.when(ok, F.col("gross_amount"))).alias("n_ok_gross"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_distinct("customer_id").alias("unique_customer_count"),
    )
    keys = ["merchant_id", "merchant_name", "industry", "tier", "tenure_days", "value_segment"]
    dims = _merchant_copies(merchants.filter(F.col("is_active")), keys)
    joined = lifetime.join(dims, "merchant_id", "inner")
    w = F.col("copies")
    n_total = F.col("n_total") * w
    n_ok = F.col("n_ok") * w
    fees = F.coalesce(F.col("fees") * w, F.lit(0))
    customers = F.col("unique_customer_count").cast("bigint")
    return joined.select(
        *keys,
        n_total.cast("bigint").alias("total_transaction_count"),
        n_ok.cast("bigint").alias("successful_transaction_count"),
        F.coalesce((F.col("gmv") * w).cast("double"), F.lit(0.0)).alias("total_gmv"),
        fees.cast("double").alias("total_revenue_generated"),
        F.try_divide(F.col("gmv").cast("double"), F.col("n_ok_gross")).alias("avg_transaction_size"),
        "first_transaction_date", "last_transaction_date",
        customers.alias("unique_customer_count"),
        count_percent("n_ok", "n_total").alias("success_rate_pct"),
        (days_between("first_transaction_date", "last_transaction_date") + 1).alias("days_with_activity"),
        threshold_tier(fees, [(500, "High Volume"), (100, "Medium Volume")], "Low Volume")
        .alias("volume_category"),
        threshold_tier(customers, [(10, "Large Customer Base"), (5, "Medium Customer Base")],
                       "Small Customer Base").alias("customer_base_size"),
        # success ratio >= 0.90 compared exactly on integers: 10 * ok >= 9 * total
        flag((fees >= 300) & (F.col("n_ok") * 10 >= F.col("n_total") * 9)).alias("is_key_account"),
        run_instant(run_ts).alias("calculated_at"),
    )


def fact_fraud_analysis(transactions: DataFrame, raw_flags: DataFrame,
                        run_ts: datetime | None = None) -> DataFrame:
    """Risk scoring of payments that failed or carry a fraud flag; one row per payment and flag.

    Failed payments keep their place without a flag, all others need one.  Joined apart, most payments can be
    filtered by the flags' ids before they are shuffled.  Failed payments without an id skip the join.
    """
    flags = raw_flags.filter(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "flag_id", "flag_type", "severity", "reviewed", "notes")
    payments = transactions.select("transaction_id", "transaction_date", "merchant_id", "customer_id", "gross_amount",
                                   "payment_method", "status", "country_code", "is_failed")
    has_id = F.col("transaction_id").isNotNull()
    failed = payments.filter("is_failed")
    rows = (failed.filter(has_id).join(flags, "transaction_id", "left")
            .unionByName(payments.filter(has_id & ~F.col("is_failed"))
                         .join(flags.filter(F.col("flag_id").isNotNull()), "transaction_id"))
            .unionByName(failed.filter(~has_id), allowMissingColumns=True))
    has_flag = F.col("flag_id").isNotNull()
    return rows.select(
        "transaction_id", "transaction_date", "merchant_id", "customer_id",
        F.col("gross_amount").cast("double").alias("gross_amount"),
        "payment_method", "status", "country_code",
        has_flag.alias("has_fraud_flag"),
        "flag_type", "severity", "reviewed", "notes",
        category_map("severity", SEVERITY_SCORES, 0).cast("bigint").alias("risk_score"),
        flag(has_flag & (F.col("reviewed") == F.lit(False))).alias("needs_review"),
        category_map("flag_type", RISK_CATEGORIES, "Other").alias("risk_category"),
        run_instant(run_ts).alias("analyzed_at"),
    )


def fraud_review_queue(analysis: DataFrame, length: int = 100) -> DataFrame:
    """The rows that need review with a rank of at most ``length``: highest risk first, then newest.

    Rows alike in both share a rank and stay together.  Ranks come from the number of rows
    per risk and day, so only these few counts meet in one task, not the rows.
    """
    open_rows = analysis.filter("needs_review")
    order = [F.desc_nulls_last("risk_score"), F.desc_nulls_last("transaction_date")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (open_rows.groupBy("risk_score", "transaction_date").agg(F.count("*").alias("n"))
             .select(F.col("risk_score").alias("_risk"), F.col("transaction_date").alias("_date"),
                     (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).alias("review_rank"))
             .filter(F.col("review_rank") <= length))
    return (open_rows.join(ranks, F.col("risk_score").eqNullSafe(F.col("_risk"))
                           & F.col("transaction_date").eqNullSafe(F.col("_date")))
            .select("review_rank", "transaction_id", "transaction_date", "merchant_id", "customer_id", "gross_amount",
                    "payment_method", "status", "country_code", "flag_type", "severity", "risk_score", "risk_category",
                    "notes")
            .orderBy("review_rank"))
