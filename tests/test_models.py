"""Learned models: held-out quality, coverage, and behaviour on small made-up inputs."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidemart.operators import energy, models, payments
from tidemart.plans import models as model_jobs
from tidemart.sources.schemas import RAW_SCHEMAS
from tidemart.sources.tables import read_table


def test_fraud_scores_hold_out(spark, sf01):
    txns = payments.stg_transactions(read_table(spark, sf01, "raw_transactions"))
    scored = models.fraud_flag_scoring(txns, read_table(spark, sf01, "raw_fraud_flags")).cache()
    held = scored.filter("not is_training")
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(held)
    assert auc >= 0.70
    assert scored.count() == txns.filter("transaction_id IS NOT NULL").count()
    assert scored.filter("fraud_score < 0 OR fraud_score > 1 OR fraud_score IS NULL").count() == 0


def test_forecast_beats_naive_on_held_out_days(spark, sf01):
    readings = energy.stg_meter_readings(read_table(spark, sf01, "raw_meter_readings"))
    err = models.forecast_holdout_errors(readings, date(2024, 10, 1)).first()
    assert err.days > 100 and err.model_mae < err.naive_mae
    forecast = model_jobs.consumption_forecast(spark, sf01)
    households = readings.filter("household_id IS NOT NULL").select("household_id").distinct().count()
    assert forecast.count() == households
    assert forecast.filter("forecast_kwh < 0").count() == 0 and forecast.filter("forecast_kwh IS NULL").count() == 0


def test_payments_meet_their_merchants_once_and_labels_last(spark):
    # Made-up payments and flags.
    rows = [(f"t{i}", f"m{i % 3}" if i % 7 else None, datetime(2024, 5 + i % 4, 1), Decimal(i + 1), "USD", "card",
             "failed" if i % 5 == 0 else "completed", Decimal(1), "de" if i % 2 else None) for i in range(60)]
    raw = spark.createDataFrame(rows, "transaction_id string, merchant_id string, transaction_date timestamp_ntz, amount decimal(18,2), "
                                "currency string, payment_method string, status string, processing_fee decimal(18,2), country_code string")
    txns = payments.stg_transactions(raw.withColumn("customer_id", F.lit("c")))
    flags = spark.createDataFrame([("f", f"t{i}") for i in range(0, 60, 10)] + [("g", "t0")], "flag_id string, transaction_id string")
    scored = models.fraud_flag_scoring(txns, flags)
    assert scored.count() == 60 and scored.filter("label = 1").count() == 6
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2


def test_fitting_spreads_many_days_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(models, "DAYS_PER_PARTITION", 20, raising=False)
    fit, partitions = models._fit_forecaster, []

    def watched(features):
        partitions.append(features.rdd.getNumPartitions())
        return fit(features)

    monkeypatch.setattr(models, "_fit_forecaster", watched)
    rows = [(i, f"h{i % 20}", f"2024-01-{i // 20 + 1:02}T05:00", 1 + i % 3) for i in range(200)]
    assert models.consumption_forecast(staged(spark, rows)).count() == 20
    assert partitions == [11]


def staged(spark, rows):
    """Made-up staged readings: (id, household, time, kWh)."""
    raw = spark.createDataFrame([(i, "m", home, datetime.fromisoformat(time), Decimal(str(kwh)), 50, False)
                                 for i, home, time, kwh in rows], RAW_SCHEMAS["raw_meter_readings"].fieldNames()).select(
        *[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["raw_meter_readings"].fields])
    return energy.stg_meter_readings(raw)


def test_forecast_inputs_follow_the_calendar(spark):
    rows = [(1, "a", "2024-01-01T05:00", 2), (2, "a", "2024-01-02T05:00", 4), (3, "a", "2024-01-20T05:00", 9)]
    found = models.forecast_features(models.daily_usage(staged(spark, rows))).orderBy("reading_date").collect()
    assert [(r.yesterday, r.week, r.month, r.always, r.last, r.days_since) for r in found] == [
        (None, None, None, None, None, None), (2, 2, 2, 2, 2, 1), (3, 3, 3, 3, 4, 18)]


def test_clusters_cover_households(spark, odd):
    rows = model_jobs.household_usage_clusters(spark, odd).collect()
    assert len({r.household_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} - {None} == {0, 1, 2, 3}
    for r in rows:
        assert (r.cluster is None) == (r.share_night is None)
        if r.cluster is not None:
            assert abs(r.share_night + r.share_morning + r.share_afternoon + r.share_evening - 1) < 1e-9


def test_clusters_with_unused_and_sizeless_households(spark):
    readings = staged(spark, [(i, f"h{i % 8}", f"2024-01-01T{i % 24:02}:00", i % 5 + 1) for i in range(80)] + [(99, "idle", "2024-01-01T01:00", 0)])
    households = spark.createDataFrame([(f"h{i}", 0 if i % 2 else None) for i in range(8)] + [("empty", 900)],
                                       "household_id string, sq_footage bigint")
    found = {r.household_id: r.cluster for r in models.household_usage_clusters(readings, households, k=2).collect()}
    assert len(found) == 10 and {home for home, cluster in found.items() if cluster is None} == {"idle", "empty"}


def test_spikes_are_flagged_even_with_few_readings(spark):
    rows = [(i, f"h{i // 5}", f"2024-01-{i % 5 + 1:02}T08:00", 1 + i % 3 / 10) for i in range(500)]
    rows[7] = (7, "h1", "2024-01-03T08:00", 9)
    rows += [(1000, None, "2024-01-03T08:00", 8), (1001, None, "2024-01-03T08:00", 1), (1002, "new", "2024-01-03T08:00", 1.1)]
    found = models.reading_anomaly_model(staged(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.reading_id for r in found if r.is_model_anomaly} == {7, 1000} == {r.reading_id for r in found if r.is_rule_anomaly}


def test_every_reading_is_judged(spark, odd):
    found = model_jobs.reading_anomaly_model(spark, odd)
    staged_rows = energy.stg_meter_readings(read_table(spark, odd, "raw_meter_readings")).count()
    assert found.count() == staged_rows and 0 < found.filter("is_model_anomaly").count() < staged_rows / 20
