"""Shared passages against all pairs compared directly, on texts made up for the tests."""

import random

import pytest

from tidemart.llm import passages


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) + str(rng.randrange(10**6)) for _ in range(n)]


def covered(texts):
    """For each document, its word positions in passages of 50 or more words that another document has."""
    grams = {}
    for doc_id, text in texts:
        found = (text or "").split()
        for i in range(len(found) - 49):
            grams.setdefault(tuple(found[i:i + 50]), []).append((doc_id, i))
    result = {}
    for places in grams.values():
        if len({doc_id for doc_id, _ in places}) > 1:
            for doc_id, i in places:
                result.setdefault(doc_id, set()).update(range(i, i + 50))
    return result


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    shared = [words(rng, n) for n in (49, 50, 51, 75, 400)]
    rows = [(i, " ".join(words(rng, rng.randint(0, 150)) + rng.choice(shared) + words(rng, rng.randint(0, 150)))) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(40)]  # copies
    rows += [(200 + i, " ".join(words(rng, 200))) for i in range(20)]  # nothing shared
    twice = words(rng, 80)
    rows += [(300, " ".join(twice + twice)), (301, None), (302, ""), (303, "same " * 500), (304, " ".join(shared[3]).replace(" ", "\n"))]
    return rows + [rows[0]]


def test_passages_cover_what_documents_share(spark, texts):
    docs = spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, text string, place int").repartition(5)
    found, rows = {}, passages.shared_passages(docs).collect()
    for row in rows:
        assert row.end_word - row.first_word >= 50 and row.other_id != row.doc_id
        found.setdefault(row.doc_id, set()).update(range(row.first_word, row.end_word))
    assert found == covered(texts)
    assert len(rows) == len({(row.doc_id, row.first_word) for row in rows})


def test_a_common_ending_hides_no_longer_passage(spark):
    rng = random.Random(8)
    ending = words(rng, 25)
    rows = []
    for pair in range(10):
        longer = words(rng, 30) + ending
        rows += [(1000 * i + pair, " ".join(words(rng, 60) + longer + words(rng, 60))) for i in (0, 2)]
    rows += [(1000 + i, " ".join(words(rng, 60) + ending + words(rng, 60))) for i in range(30)]
    found = {}
    for row in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(row.doc_id, set()).update(range(row.first_word, row.end_word))
    assert len(found) == 20 and found == covered(rows)


def test_borders_between_sorted_parts(spark, texts):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "97")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repeated = " ".join(texts[0][1].split()[:60])
        rows = texts[:12] + texts[60:63] + [(400, " ".join([repeated] * 40)), (401, f"{repeated} end")]
        found = {}
        for row in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
            found.setdefault(row.doc_id, set()).update(range(row.first_word, row.end_word))
        assert found == covered(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_empty_table(spark):
    assert passages.shared_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
