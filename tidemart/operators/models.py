"""Learned models on the payment and meter data, trained and applied with Spark MLlib.

Features are built with DataFrame aggregations and joins; training and scoring run as
distributed MLlib jobs.  The fraud model is fitted on payments before a cut-off date, so
the later ones serve as held-out data; the others learn from all rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import cut_lineage

FRAUD_TRAIN_BEFORE = date(2024, 7, 1)
SEED = 7


# ---- fraud flags ------------------------------------------------------------------------

def flagged_transactions(raw_flags: DataFrame) -> DataFrame:
    """Distinct payment ids named by a flag with an id."""
    return raw_flags.filter(F.col("flag_id").isNotNull()).select("transaction_id").distinct()


def payment_features(payments: DataFrame) -> DataFrame:
    """What the payment's own columns say; no flag columns."""
    log_amount = F.log1p(F.coalesce(F.col("gross_amount"), F.lit(0.0)))
    country = F.upper("country_code")
    return payments.select(
        "transaction_id", "merchant_id", "transaction_date", "is_failed", country.alias("country"),
        log_amount.alias("f_log_amount"),
        F.coalesce(F.lower(F.trim(F.col("status"))), F.lit("unknown")).alias("f_status"),
        F.coalesce(F.lower(F.col("payment_method")), F.lit("unknown")).alias("f_method"),
        F.coalesce(F.upper(F.col("currency")), F.lit("unknown")).alias("f_currency"),
        F.coalesce(country, F.lit("unknown")).alias("f_country"),
        F.coalesce(F.col("processing_fee") / F.col("gross_amount"), F.lit(0.0)).alias("f_fee_rate"),
    )


def merchant_history(training: DataFrame) -> DataFrame:
    """One row per merchant: payments, failure rate, mean log amount and payments by country, from training rows."""
    failed = F.col("is_failed").cast("double")
    per_country = training.groupBy("merchant_id", "country").agg(
        F.count(F.lit(1)).alias("n"), F.count(failed).alias("judged"), F.sum(failed).alias("failed"),
        F.sum("f_log_amount").alias("log_amount"))
    return per_country.groupBy("merchant_id").agg(
        F.sum("n").alias("m_payments"),
        F.try_divide(F.sum("failed"), F.sum("judged")).alias("m_fail_rate"),
        (F.sum("log_amount") / F.sum("n")).alias("m_log_amount"),
        F.map_from_entries(F.collect_list(F.when(F.col("country").isNotNull(), F.struct("country", "n")))).alias("m_countries"))


def with_history(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Adds how a payment compares with its merchant's training history, in one join."""
    log_amount = F.col("f_log_amount")
    return payments.join(history, "merchant_id", "left").select(
        *(payments[c] for c in payments.columns if c != "merchant_id"),
        F.pow(log_amount, 2).alias("f_log_amount_sq"),
        (log_amount - F.coalesce(F.col("m_log_amount"), log_amount)).alias("f_amount_vs_merchant"),
        F.coalesce(F.try_element_at("m_countries", F.col("country")) / F.col("m_payments"), F.lit(0.0)).alias("f_country_share"),
        F.coalesce(F.col("m_fail_rate"), F.lit(0.0)).alias("f_merchant_fail_rate"),
        F.log1p(F.coalesce(F.col("m_payments"), F.lit(0))).alias("f_merchant_size"),
    )


CATEGORIES = ["f_status", "f_method", "f_currency", "f_country"]


def category_encoder() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_ix" for c in CATEGORIES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_oh" for c in CATEGORIES],
                            handleInvalid="keep")
    return Pipeline(stages=[indexer, encoder])


def fraud_classifier() -> Pipeline:
    numeric = ["f_log_amount", "f_log_amount_sq", "f_amount_vs_merchant", "f_country_share", "f_merchant_fail_rate",
               "f_merchant_size", "f_fee_rate"]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in CATEGORIES], outputCol="features",
                                handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[assembler, model])


def fraud_flag_scoring(payments: DataFrame, raw_flags: DataFrame,
                       train_before: date = FRAUD_TRAIN_BEFORE) -> DataFrame:
    """Flag probability for every staged payment with an id; trained on payments before the cut-off.

    The categories are learned before any join, and labels are joined to the finished scores, so that
    payments cross the network as few and as narrow as possible.
    """
    flagged = flagged_transactions(raw_flags).withColumn("label", F.lit(1.0))

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.join(flagged, "transaction_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))

    rows = payment_features(payments.filter(F.col("transaction_id").isNotNull())).withColumn(
        "is_training", F.col("transaction_date") < F.lit(train_before))
    training = rows.filter("is_training")
    history = cut_lineage(merchant_history(training))  # a row per merchant, used for fitting and for scoring
    categories = category_encoder().fit(training)
    model = fraud_classifier().fit(categories.transform(with_history(labelled(training), history)))
    scored = model.transform(categories.transform(with_history(rows, history)))
    return labelled(scored.select("transaction_id", vector_to_array("probability")[1].alias("fraud_score"), "is_training"))


# ---- consumption forecast ---------------------------------------------------------------

def daily_usage(readings: DataFrame) -> DataFrame:
    """kWh, readings and mean temperature per household and day."""
    return (readings.filter(F.col("household_id").isNotNull()).groupBy("household_id", "reading_date").agg(
        F.sum("kwh_consumed").cast("double").alias("kwh"),
        F.count(F.lit(1)).alias("n"),
        F.avg("temperature_f").alias("temp")))


def forecast_features(daily: DataFrame) -> DataFrame:
    """What was known of a household before each of its days: recent use by the calendar, and its last record.

    Days without a record are common.  A mean over calendar days in which nothing was recorded falls back to
    the mean of all earlier days.  Windows are partitioned by household: the daily table has one row per
    household and day, so even the largest account is a few hundred rows here.
    """
    day = F.datediff("reading_date", F.lit(date(1970, 1, 1)))
    by_day = Window.partitionBy("household_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)

    def recent(days: int) -> Column:
        return F.coalesce(F.avg("kwh").over(by_day.rangeBetween(-days, -1)), F.avg("kwh").over(earlier))

    return daily.withColumn("day", day).select(
        "household_id", "reading_date", "kwh",
        recent(1).alias("yesterday"), recent(7).alias("week"), recent(28).alias("month"),
        F.avg("kwh").over(earlier).alias("always"), F.last("kwh").over(earlier).alias("last"),
        F.avg("n").over(earlier).alias("records"), F.avg("kwh").over(by_day.rowsBetween(-7, -1)).alias("naive"),
        F.last("temp", ignorenulls=True).over(earlier).alias("temperature"),
        F.dayofweek("reading_date").cast("double").alias("weekday"),
        (F.col("day") - F.lag("day").over(by_day)).cast("double").alias("days_since"))


#: Household days in one partition; fitting keeps each partition in memory, at some 350 bytes a day.
DAYS_PER_PARTITION = 200_000


def _spread(daily: DataFrame, days: int) -> DataFrame:
    """Deals households over as many partitions as that number of days needs."""
    return daily.repartition(days // DAYS_PER_PARTITION + 1, "household_id")


FORECAST_INPUTS = ["yesterday", "week", "month", "always", "last", "records", "temperature", "weekday", "days_since"]


def _fit_forecaster(features: DataFrame) -> PipelineModel:
    """Trees that learn how a day differs from the household's mean so far."""
    assembler = VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="features", handleInvalid="keep")
    trees = GBTRegressor(featuresCol="features", labelCol="difference", maxIter=20, maxDepth=3, stepSize=0.1,
                         minInstancesPerNode=20, seed=SEED)
    examples = features.filter("kwh IS NOT NULL AND always IS NOT NULL").withColumn("difference", F.expr("kwh - always"))
    return Pipeline(stages=[assembler, trees]).fit(examples.fillna(0.0, ["temperature"]))


def _forecast(model: PipelineModel, features: DataFrame) -> DataFrame:
    known = features.filter("always IS NOT NULL").fillna(0.0, ["temperature"])
    return model.transform(known).withColumn("forecast", F.greatest(F.expr("always + prediction"), F.lit(0.0)))


def consumption_forecast(readings: DataFrame) -> DataFrame:
    """kWh on the day after each household's last reading, by gradient-boosted trees fitted on all days.

    ``naive_kwh`` is the mean of the last seven recorded days, for comparison.
    """
    daily = daily_usage(readings)
    upcoming = daily.groupBy("household_id").agg(F.date_add(F.max("reading_date"), 1).alias("reading_date"))
    features = forecast_features(_spread(daily.unionByName(upcoming, allowMissingColumns=True), daily.count()))
    # A recorded day always has kWh, since staged readings do.
    return _forecast(_fit_forecaster(features), features.filter("kwh IS NULL")).select(
        "household_id", F.col("reading_date").alias("forecast_date"), F.col("forecast").alias("forecast_kwh"),
        F.col("naive").alias("naive_kwh"))


def forecast_holdout_errors(readings: DataFrame, train_before: date) -> DataFrame:
    """Mean absolute error of the model and of the seven-day mean on days from a date on, fitted on those before."""
    daily = daily_usage(readings)
    features = forecast_features(_spread(daily, daily.count()))
    is_later = F.col("reading_date") >= F.lit(train_before)
    held = _forecast(_fit_forecaster(features.filter(~is_later)), features.filter(is_later))
    return held.agg(F.avg(F.abs(F.col("forecast") - F.col("kwh"))).alias("model_mae"),
                    F.avg(F.abs(F.col("naive") - F.col("kwh"))).alias("naive_mae"), F.count("*").alias("days"))


# ---- usage clusters ---------------------------------------------------------------------

TIMES = ["Night", "Morning", "Afternoon", "Evening"]


def usage_profile(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Per household: kWh share by time of day, peak share, kWh per reading and per square foot."""
    kwh = F.col("kwh_consumed")
    per = readings.filter(F.col("household_id").isNotNull()).groupBy("household_id").agg(
        F.sum(kwh).alias("total"), F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.coalesce(F.col("is_peak_hour"), F.lit(False)), kwh).otherwise(0)).alias("peak"),
        *[F.sum(F.when(F.col("time_of_day") == t, kwh).otherwise(0)).alias(f"kwh_{t.lower()}") for t in TIMES])
    size = households.groupBy("household_id").agg(F.max("sq_footage").alias("sq_footage"))
    total = F.col("total").cast("double")
    return per.join(size, "household_id", "left").filter(F.col("total") > 0).select(
        "household_id",
        *[(F.col(f"kwh_{t.lower()}").cast("double") / total).alias(f"share_{t.lower()}") for t in TIMES],
        (F.col("peak").cast("double") / total).alias("peak_share"),
        (total / F.col("n")).alias("kwh_per_reading"),
        F.coalesce(F.try_divide(total / F.col("n") * 1000, F.col("sq_footage")), F.lit(0.0)).alias("kwh_per_ksqft"),
    )


def household_usage_clusters(readings: DataFrame, households: DataFrame, k: int = 4) -> DataFrame:
    """K-means groups of households by the shape and intensity of their use; no group without any use."""
    profile = usage_profile(readings, households)
    inputs = [f"share_{t.lower()}" for t in TIMES] + ["peak_share", "kwh_per_reading", "kwh_per_ksqft"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED)])
    model = pipeline.fit(profile)
    grouped = model.transform(profile).select("household_id", F.col("cluster").cast("bigint"), *inputs)
    everyone = households.select("household_id").union(readings.select("household_id")).filter("household_id IS NOT NULL")
    return everyone.distinct().join(grouped, "household_id", "left")


# ---- reading anomalies ------------------------------------------------------------------

Z_LIMIT = 3.0
RULE_KWH = 4


# The weight of all households' norm for an hour, in readings of the household's own.
PRIOR_READINGS = 5


def reading_anomaly_model(readings: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    """Every reading with the use to expect of its household at that hour, and both anomaly flags.

    A reading is judged by the household's other readings at the hour, never by itself.  They
    are joined by what all households use then, which decides where a household has few
    readings or a reading has no household.  The rule flag is the fixed kWh threshold.
    """
    kwh = F.col("kwh_consumed").cast("double")
    sums = [F.count(kwh).alias("n"), F.sum(kwh).alias("total"), F.sum(kwh * kwh).alias("squares")]
    own = readings.groupBy("household_id", "reading_hour").agg(*sums)
    hours = own.groupBy("reading_hour").agg(*(F.sum(c).alias(f"all_{c}") for c in ("n", "total", "squares")))
    known = F.when(F.col("household_id").isNotNull(), 1).otherwise(0)

    def others(name: str, own_part: Column) -> Column:
        """A sum over the household's other readings, and over the prior's share of all readings."""
        return (F.coalesce(F.col(name) - own_part, F.lit(0.0)) * known
                + PRIOR_READINGS * F.col(f"all_{name}") / F.col("all_n"))

    count = others("n", F.lit(1))
    mean = others("total", kwh) / count
    spread = F.sqrt(F.greatest(others("squares", kwh * kwh) / count - mean * mean, F.lit(0.0)))
    z = F.when(F.col("spread") > 0, (kwh - F.col("expected_kwh")) / F.col("spread"))
    return (readings.join(own.filter("household_id IS NOT NULL"), ["household_id", "reading_hour"], "left")
            .join(hours, "reading_hour")
            .withColumn("expected_kwh", mean).withColumn("spread", spread)
            .select("reading_id", "household_id", "reading_timestamp", kwh.alias("kwh_consumed"), "expected_kwh",
                    z.alias("z_score"), F.coalesce(F.abs(z) > z_limit, F.lit(False)).alias("is_model_anomaly"),
                    F.coalesce(kwh > RULE_KWH, F.lit(False)).alias("is_rule_anomaly")))
