"""Ranks over all rows against a plain sort."""

import random

from tidemart.operators import ranking


def test_ranks_with_ties_nulls_and_skew(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, rng.randrange(5), rng.randrange(100_000)])) for i in range(20_000)]
    found = {row.id: row.place for row in ranking.with_ranks(
        spark.createDataFrame(rows, "id bigint, value bigint"), {"value": "place"}).collect()}
    in_order = sorted((-1 if value is None else value for _, value in rows), reverse=True)
    first = {}
    for place, value in enumerate(in_order):
        first.setdefault(value, place + 1)
    assert found == {i: first[-1 if value is None else value] for i, value in rows}


def test_no_rows(spark):
    assert ranking.with_ranks(spark.createDataFrame([], "value bigint"), {"value": "place"}).collect() == []
