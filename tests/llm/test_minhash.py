"""Near-duplicates by shingles against a comparison of all pairs, on texts made up for the tests."""

import random

import pytest

from tidemart.llm import minhash


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_components(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[find(i)] = find(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[find(i)] = min(first.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(own), first[find(i)], doc_id == first[find(i)]) for i, ((doc_id, _), own) in enumerate(zip(rows, sets)))


def test_components_match_comparison_of_all_pairs(spark):
    rng = random.Random(6)

    def prose(n):
        return [rng.choice("abcdefgh") + str(rng.randrange(300)) for _ in range(n)]

    rows = [(i, " ".join(prose(rng.randint(1, 150)))) for i in range(60)]
    for i in range(200):  # copies with up to ten changed words, on either side of the limit
        words = rows[rng.randrange(len(rows))][1].split()
        for _ in range(rng.randrange(10)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((100 + i, " ".join(words)))
    base = prose(400)
    for i in range(150):  # near a common text, but hardly near each other
        words = list(base)
        for at in rng.sample(range(400), 9):
            words[at] = f"x{rng.random()}"
        rows.append((1000 + i, " ".join(words)))
    rows += [(2000, " ".join(base)), (3000, None), (3001, ""), (3002, " \n"), (3003, "one"), (3004, "One"), (3005, "one two"),
             (3006, "same " * 5000), (3007, rows[0][1].upper())]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, low int, bands string").repartition(4)
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == plain_components(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, "a b c d e"), (5, "a b c d e"), (5, "a b c d e"), (None, "f"), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (None, 1, None, True), (None, 0, None, True)], key=str)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_compare(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert minhash.near_duplicates(docs).count() == len(rows)
