"""Lesson funnel and peak-hour shares on small made-up rows, with the results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tidemart.operators import activity, energy
from tidemart.sources.schemas import RAW_SCHEMAS

REQUESTS = "request_id bigint, user_id bigint, lesson_id string, action string, passed boolean, ts timestamp"


def at(hour, minute=0):
    return datetime(2024, 5, 1, hour, minute)


def funnel(spark, rows):
    found = activity.lesson_funnel(spark.createDataFrame(rows, REQUESTS)).collect()
    return {(r.lesson_id, r.step): (r.learners, r.median_hours) for r in found}


def test_steps_count_only_in_order(spark):
    found = funnel(spark, [
        (1, 1, "a", "initialize", None, at(0)),  # before the page was opened
        (2, 1, "a", "view_page", None, at(1)), (2, 1, "a", "view_page", None, at(1)), (3, 1, "a", "initialize", None, at(3)),
        (4, 1, "a", "run_seeds", None, at(3)),  # the same time, but a later request
        (5, 2, "a", "view_page", None, at(1)), (6, 2, "a", "initialize", None, at(2)),
        (7, 2, "a", "run_models", None, at(4)),  # run_seeds is missing
        (8, None, "a", "view_page", None, at(1)), (9, 3, "b", "run_query", None, at(1)), (10, 3, None, "view_page", None, at(1))])
    assert found == {
        ("a", 1): (2, None), ("a", 2): (2, 1.5), ("a", 3): (1, 0.0), ("a", 4): (0, None), ("a", 5): (0, None), ("a", 6): (0, None),
        **{("b", step): (0, None) for step in range(1, 7)}}


def test_only_passed_validations_end_a_lesson(spark):
    rows = [(i, 1, "a", action, None, at(i)) for i, action in enumerate(activity.FUNNEL[:-1], 1)]
    for passed, learners in ((None, 0), (False, 0), (True, 1)):
        assert funnel(spark, [*rows, (9, 1, "a", "validate", passed, at(9))])["a", 6][0] == learners


def test_no_requests_no_lessons(spark):
    assert funnel(spark, []) == {}


def peaks(spark, rows):
    schema = RAW_SCHEMAS["raw_meter_readings"]
    given = [{"reading_id": i, "household_id": household, "reading_datetime": when, "kwh_consumed": Decimal(kwh)}
             for i, (household, when, kwh) in enumerate(rows)]
    raw = spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in given], schema)
    return sorted(map(tuple, energy.peak_hour_contributions(energy.stg_meter_readings(raw, exact=True)).collect()), key=str)


def test_peak_hour_and_shares(spark):
    found = peaks(spark, [
        ("h1", at(8), 1), ("h1", at(8, 30), 2), (None, at(8, 59), 1), ("h2", at(9), 4),  # a tie: the earlier hour
        ("h1", at(10), 2), ("h3", None, 100), ("h4", datetime(2024, 6, 1), 0)])
    may, june = (date(2024, 5, 1), at(8)), (date(2024, 6, 1), datetime(2024, 6, 1))
    assert found == [(*may, "h1", 3.0, 75.0, 50.0), (*may, None, 1.0, 25.0, 10.0), (*june, "h4", 0.0, None, None)]


@pytest.mark.parametrize("rows", [[], [("h1", None, 1)]])
def test_no_dated_readings_no_peaks(spark, rows):
    assert peaks(spark, rows) == []
