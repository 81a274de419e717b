"""Energy domain: smart-meter readings, households and tariffs.

Readings are by far the largest input and one master account holds a large share of
them.  The per-reading mart is a row-level join (Spark broadcasts households if they are small, else
adaptive execution splits the skewed partitions of a shuffle join); the per-household
mart aggregates readings per household first, so the hot account stays inside map-side
partial aggregation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import (
    as_count_decimal, below_tier, flag, percent, range_bucket, ratio, round_half_up, run_instant,
    tariff_cost, threshold_tier,
)

TIMES_OF_DAY = [(0, 5, "Night"), (6, 11, "Morning"), (12, 17, "Afternoon")]
TIME_OF_DAY_COLUMNS = [("Morning", "morning"), ("Afternoon", "afternoon"), ("Evening", "evening"), ("Night", "night")]
EFFICIENCY_CUTS = [(0.02, "Highly Efficient"), (0.04, "Efficient"), (0.06, "Average")]


def is_reading() -> Column:
    """Whether staging keeps a raw meter reading."""
    return F.col("reading_id").isNotNull() & (F.col("kwh_consumed") >= 0)


def stg_meter_readings(raw: DataFrame, run_ts: datetime | None = None, exact: bool = False) -> DataFrame:
    """Identified, non-negative readings (zero kept); date and hour split; time of day labelled."""
    ts = F.col("reading_datetime").cast("timestamp_ntz")
    kwh = F.col("kwh_consumed") if exact else F.col("kwh_consumed").cast("double")
    return raw.filter(is_reading()).select(
        "reading_id", "meter_id", "household_id",
        ts.alias("reading_timestamp"),
        F.to_date(ts).alias("reading_date"),
        F.hour(ts).cast("bigint").alias("reading_hour"),
        range_bucket(F.hour(ts), TIMES_OF_DAY, "Evening").alias("time_of_day"),
        kwh.alias("kwh_consumed"), "temperature_f", "is_peak_hour",
        run_instant(run_ts).alias("processed_at"),
    )


def stg_households(raw: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Households with an id: area per person, home size category and household type."""
    return raw.filter(F.col("household_id").isNotNull()).select(
        "household_id", "address", "city", "state", "rate_plan", "sq_footage", "occupants",
        round_half_up(ratio(as_count_decimal("sq_footage"), as_count_decimal("occupants")), 2)
        .alias("sq_ft_per_person"),
        threshold_tier("sq_footage", [(1500, "Large"), (1000, "Medium")], "Small").alias("home_size_category"),
        threshold_tier("occupants", [(4, "Large Family"), (2, "Family")], "Single").alias("household_type"),
        run_instant(run_ts).alias("processed_at"),
    )


def stg_rate_plans(raw: DataFrame, run_ts: datetime | None = None, exact: bool = False) -> DataFrame:
    """Tariffs with a name: peak premium, premium percent and plan type."""
    money = (lambda c: c) if exact else (lambda c: c.cast("double"))
    off, peak = F.col("off_peak_rate"), F.col("peak_rate")
    premium = peak - off
    return raw.filter(F.col("rate_plan").isNotNull()).select(
        "rate_plan", money(off).alias("off_peak_rate"), money(peak).alias("peak_rate"), "description",
        money(premium).alias("peak_premium"),
        percent(premium, off).alias("premium_pct"),
        F.when(peak == off, F.lit("Flat Rate")).otherwise(F.lit("Time-of-Use")).alias("plan_type"),
        run_instant(run_ts).alias("processed_at"),
    )


def priced_readings(readings: DataFrame, households: DataFrame, plans: DataFrame) -> DataFrame:
    """Readings of known households with a known plan, with the plan's two rates attached.

    Plans are joined to households first, so the readings, by far the largest input, take part in one join.
    """
    hh = households.select("household_id", "address", "rate_plan", "sq_footage", "occupants", "household_type")
    tariffs = plans.select("rate_plan", "off_peak_rate", "peak_rate")
    hh_priced = hh.join(tariffs, "rate_plan", "inner")
    return readings.join(hh_priced, "household_id", "inner")


#: Readings that one task sums up by household and day; it keeps some hundred bytes for each day among them.
READINGS_PER_TASK = 500_000


def household_daily_cost(readings: DataFrame, households: DataFrame, plans: DataFrame) -> DataFrame:
    """kWh, peak kWh, tariff cost and anomalies per household and day, summed exactly.

    Sums run on the exact decimals of the staged readings, so the figures do not depend
    on the order of partial sums.  A household and day has few readings, so they are brought together
    before they are summed: partial sums would hold most days of a task's input in memory.  Only the sums are
    joined to the rates.  A repeated household counts its readings once per row.  The readings are counted
    at once, to choose the number of tasks.
    """
    tasks = readings.count() // READINGS_PER_TASK + 1
    kwh, is_peak = F.col("kwh_consumed"), flag(F.col("is_peak_hour"))
    days = (readings.filter(F.col("household_id").isNotNull())
            .select("household_id", "reading_date", "kwh_consumed", "is_peak_hour")
            .repartition(tasks, "household_id", "reading_date").groupBy("household_id", "reading_date").agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(F.when(is_peak, kwh)).alias("peak"),
                F.sum(F.when(~is_peak, kwh)).alias("off_peak"),
                F.count_if(flag(kwh > 4)).alias("anomalies")))
    # With 14 digits for the summed rates, the products and their sum keep all decimals.
    rates = (households.select("household_id", "rate_plan").join(plans, "rate_plan").groupBy("household_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *(F.sum(rate).cast("decimal(14,4)").alias(rate) for rate in ("peak_rate", "off_peak_rate"))))

    def both(peak: Column, off_peak: Column) -> Column:
        return F.coalesce(peak + off_peak, peak, off_peak).cast("double")

    peak, off_peak, copies = F.col("peak"), F.col("off_peak"), F.col("copies")
    return days.join(rates, "household_id").select(
        "household_id", "reading_date",
        (F.col("n") * copies).alias("readings"),
        both(peak * copies, off_peak * copies).alias("total_kwh"),
        F.coalesce(peak * copies, F.lit(0)).cast("double").alias("peak_kwh"),
        both(peak * F.col("peak_rate"), off_peak * F.col("off_peak_rate")).alias("total_cost"),
        (F.col("anomalies") * copies).alias("anomaly_readings"),
    )


def peak_hour_contributions(readings: DataFrame) -> DataFrame:
    """Each month's clock hour of highest total use, and the share of every household with a reading in it.

    The earliest hour wins a tie.  Readings without a household share one row, those without a time belong to no
    month.  Hours are summed up first, so that only the peak hours, one row a month, go to every task.
    ``readings`` are staged with exact numbers.
    """
    kwh = F.sum("kwh_consumed")
    dated = (readings.filter(F.col("reading_date").isNotNull())
             .select(F.trunc("reading_date", "month").alias("month"), "reading_date", "reading_hour", "household_id", "kwh_consumed"))
    peaks = (dated.groupBy("month", "reading_date", "reading_hour").agg(kwh.alias("hour_kwh"))
             .groupBy("month").agg(F.min(F.struct(-F.col("hour_kwh"), "reading_date", "reading_hour")).alias("peak"),
                                   F.sum("hour_kwh").alias("all_kwh"), F.max("hour_kwh").alias("hour_kwh")))
    day, hour = F.col("peak.reading_date"), F.col("peak.reading_hour")
    in_peak = (F.col("reading_date") == day) & (F.col("reading_hour") == hour)
    start = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour.cast("int"), F.lit(0), F.lit(0))

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")) * 100

    return (dated.join(F.broadcast(peaks), "month")
            .groupBy("month", start.alias("peak_hour"), "household_id", "hour_kwh", "all_kwh")
            .agg(F.sum(F.when(in_peak, F.col("kwh_consumed"))).alias("peak_kwh"), kwh.alias("month_kwh"))
            .filter(F.col("peak_kwh").isNotNull())
            .select("month", "peak_hour", "household_id", F.col("peak_kwh").cast("double").alias("peak_kwh"),
                    share("peak_kwh", "hour_kwh").alias("peak_share_pct"), share("month_kwh", "all_kwh").alias("month_share_pct")))


def fact_hourly_consumption(readings: DataFrame, households: DataFrame, plans: DataFrame,
                            run_ts: datetime | None = None) -> DataFrame:
    """Tariff cost, intensity ratios and anomaly flag for every reading of a known household and plan.

    No aggregation: one row per reading and matching household row (repeated household
    ids fan out).  ``readings`` and ``plans`` are staged with exact numbers.
    """
    joined = priced_readings(readings, households, plans)
    kwh = F.col("kwh_consumed")
    return joined.select(
        "reading_id", "reading_timestamp", "reading_date", "reading_hour", "time_of_day",
        "household_id", "address", "rate_plan", "sq_footage", "occupants", "household_type",
        kwh.cast("double").alias("kwh_consumed"), "temperature_f", "is_peak_hour",
        tariff_cost(kwh, "is_peak_hour", "peak_rate", "off_peak_rate").cast("double").alias("cost_dollars"),
        round_half_up(ratio(kwh, as_count_decimal("occupants")), 3).alias("kwh_per_person"),
        round_half_up(ratio(kwh, as_count_decimal("sq_footage")), 4).alias("kwh_per_sqft"),
        threshold_tier(kwh, [(3, "High"), (1.5, "Medium")], "Low").alias("consumption_level"),
        flag(kwh > 4).alias("is_anomaly"),
        run_instant(run_ts).alias("calculated_at"),
    )


def dim_household_usage(households: DataFrame, readings: DataFrame, plans: DataFrame,
                        run_ts: datetime | None = None) -> DataFrame:
    """Usage, cost, peak share, efficiency and savings potential per household.

    Readings are aggregated per household with kWh split by peak flag (true, false,
    NULL), so the tariff cost of the household's plan is peak_rate x peak kWh +
    off_peak_rate x the rest, exactly as the per-reading sum.  Households without
    readings keep zero counts and NULL means; an unknown plan gives a NULL cost.
    """
    kwh = F.col("kwh_consumed")
    is_peak = F.col("is_peak_hour")
    per_household = readings.filter(F.col("household_id").isNotNull()).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(kwh).alias("kwh_sum"),
        F.max(kwh).alias("kwh_max"),
        F.min(kwh).alias("kwh_min"),
        F.sum(F.when(is_peak == F.lit(True), kwh)).alias("kwh_peak"),
        F.sum(F.when(is_peak == F.lit(False), kwh)).alias("kwh_off"),
        F.sum(F.when(~flag(is_peak), kwh)).alias("kwh_not_peak"),
        *[F.sum(F.when(F.col("time_of_day") == label, kwh)).alias(f"kwh_{name}") for label, name in TIME_OF_DAY_COLUMNS],
        *[F.count(F.when(F.col("time_of_day") == label, kwh)).alias(f"n_{name}") for label, name in TIME_OF_DAY_COLUMNS],
    )
    tariffs = plans.select("rate_plan", "off_peak_rate", "peak_rate")
    keys = ["household_id", "address", "city", "rate_plan", "sq_footage", "occupants", "household_type",
            "home_size_category", "off_peak_rate", "peak_rate"]
    hh = households.join(tariffs, "rate_plan", "left").groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    joined = hh.join(per_household, "household_id", "left")
    c = F.col("copies")
    total = F.col("kwh_sum") * c
    peak_kwh = F.coalesce(F.col("kwh_peak") * c, F.lit(0))
    cost = F.when(
        F.col("n").isNotNull(),
        (F.col("peak_rate") * F.coalesce(F.col("kwh_peak"), F.lit(0))
         + F.col("off_peak_rate") * F.coalesce(F.col("kwh_not_peak"), F.lit(0))))
    peak_share = ratio(F.coalesce(F.col("kwh_peak"), F.lit(0)), F.col("kwh_sum"))
    per_sqft = ratio(total, as_count_decimal("sq_footage"))
    return joined.select(
        "household_id", "address", "city", "rate_plan", "sq_footage", "occupants", "household_type",
        "home_size_category",
        F.coalesce(F.col("n") * c, F.lit(0)).cast("bigint").alias("total_readings"),
        total.cast("double").alias("total_kwh_consumed"),
        F.try_divide(F.col("kwh_sum").cast("double"), F.col("n")).alias("avg_kwh_per_hour"),
        F.col("kwh_max").cast("double").alias("peak_kwh"),
        F.col("kwh_min").cast("double").alias("min_kwh"),
        (cost * c).cast("double").alias("total_cost"),
        F.try_divide(cost.cast("double"), F.col("n")).alias("avg_hourly_cost"),
        peak_kwh.cast("double").alias("peak_hour_kwh"),
        F.coalesce(F.col("kwh_off") * c, F.lit(0)).cast("double").alias("off_peak_kwh"),
        percent(F.coalesce(F.col("kwh_peak"), F.lit(0)), F.col("kwh_sum")).alias("pct_peak_usage"),
        *[F.try_divide(F.col(f"kwh_{name}").cast("double"), F.col(f"n_{name}")).alias(f"avg_{name}_kwh")
          for _, name in TIME_OF_DAY_COLUMNS],
        round_half_up(ratio(total, as_count_decimal("occupants")), 2).alias("total_kwh_per_person"),
        round_half_up(per_sqft, 4).alias("total_kwh_per_sqft"),
        below_tier(per_sqft, EFFICIENCY_CUTS, "Inefficient").alias("efficiency_rating"),
        F.when((F.col("rate_plan") == "Time-of-Use") & (peak_share > 0.40), F.lit("High Savings Potential"))
        .when((F.col("rate_plan") == "Time-of-Use") & (peak_share > 0.25), F.lit("Medium Savings Potential"))
        .otherwise(F.lit("Optimized")).alias("savings_opportunity"),
        run_instant(run_ts).alias("calculated_at"),
    )


def household_best_plan(households: DataFrame, readings: DataFrame, plans: DataFrame) -> DataFrame:
    """Every metered household's cost under its own plan and under the cheapest one, exact to the last digit.

    Takes the staged frames with exact numbers.  On a tie the own plan wins, else the first name.
    """
    used = readings.filter("household_id IS NOT NULL").groupBy("household_id").agg(
        F.sum("kwh_consumed").alias("total"),
        F.coalesce(F.sum(F.when(F.col("is_peak_hour"), F.col("kwh_consumed"))), F.lit(0)).alias("peak"))
    # The tariffs are a handful of rows; as one array they go to every household without a product of rows.
    tariffs = plans.agg(F.collect_list(F.struct("rate_plan", "off_peak_rate", "peak_rate")).alias("tariffs"))
    priced = (households.select("household_id", "rate_plan").distinct().join(used, "household_id")
              .withColumn("everyone", F.lit(1)).join(tariffs.withColumn("everyone", F.lit(1)), "everyone")
              .withColumn("costs", F.transform("tariffs", lambda x: F.struct(
                  (F.col("peak") * x["peak_rate"] + (F.col("total") - F.col("peak")) * x["off_peak_rate"]).alias("cost"),
                  (~x["rate_plan"].eqNullSafe(F.col("rate_plan"))).alias("is_other"), x["rate_plan"].alias("plan")))))
    own, best = F.get(F.filter("costs", lambda x: ~x["is_other"]), 0)["cost"], F.array_min("costs")
    return priced.select(
        "household_id", "rate_plan", F.col("total").cast("double").alias("total_kwh"), own.cast("double").alias("current_cost"),
        best["plan"].alias("best_plan"), best["cost"].cast("double").alias("best_cost"),
        (own - best["cost"]).cast("double").alias("saving"))
