"""Exact and near copies against plain versions, on texts made up for the tests."""

import hashlib
import random

import pytest
import xxhash

from tidemart.llm import components, exact, simhash


def documents(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "doc_id long, text string, keep_id string, fingerprint int").repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)

    def prose(n):
        return " ".join(rng.choice(["the", "of", "and"]) + str(rng.randrange(500)) for _ in range(n))

    long = prose(20_000)
    rows = [(i, prose(rng.randint(0, 300))) for i in range(40)]
    rows += [(100 + i, rows[i % 7][1]) for i in range(30)]
    rows += [(200, None), (201, ""), (202, " "), (203, "\n"), (204, long), (205, long), (206, long + " "), (207, "Ab c"), (208, "aB  c"),
             (209, "a" * 40_000), (210, "a" * 40_001)]
    for i in range(20):  # near copies, and copies of these
        words = rows[i % 5][1].split() + ["end"]
        words[rng.randrange(len(words))] = "changed"
        rows.append((300 + i, " ".join(words)))
    return rows + rows[:2] + [(None, "no id"), (None, rows[3][1])]


@pytest.mark.parametrize("digest_bytes", [16, 1])  # with digests of one byte many different chunks clash
def test_exact_duplicates(spark, texts, digest_bytes):
    groups = {}
    for doc_id, text in texts:
        groups.setdefault(text or "", []).append(doc_id)
    found = exact.exact_duplicates(documents(spark, texts), digest_bytes).collect()
    wanted = []
    for doc_id, text in texts:
        group = groups[text or ""]
        keep = max((x for x in group if x is not None), default=None)
        wanted.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_one_row_of_each_text_stays(spark, texts):
    kept = exact.drop_exact_duplicates(documents(spark, texts)).collect()
    assert sorted(row.text or "" for row in kept) == sorted({text or "" for _, text in texts})
    assert kept[0].keep_id == "x" and len(kept[0]) == 4


def test_chunks_end_where_the_text_says():
    rng = random.Random(9)
    text = rng.randbytes(200_000)
    ends = exact.chunk_ends(text)
    sizes = [b - a for a, b in zip([0, *ends], ends, strict=False)]
    assert ends[-1] == len(text) and max(sizes) <= exact.LARGEST and min(sizes[:-1]) >= exact.SMALLEST
    shifted = {end - 100 for end in exact.chunk_ends(rng.randbytes(100) + text)}
    assert len(shifted & set(ends)) > 0.8 * len(ends)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def plain_components(values, edges):
    parent = {value: value for value in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {value: root(value) for value in values}


def close(a, b):
    return (a ^ b).bit_count() <= 3


def test_near_duplicates(spark, texts):
    prints = [plain_fingerprint(text) for _, text in texts]
    distinct = sorted(set(prints))
    classes = plain_components(distinct, [(a, b) for a in distinct for b in distinct if a < b and close(a, b)])
    smallest = {}
    for (doc_id, _), value in zip(texts, prints, strict=True):
        if doc_id is not None:
            smallest[classes[value]] = min(doc_id, smallest.get(classes[value], doc_id))
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    wanted = [(doc_id, value - (value >> 63 << 64), smallest.get(classes[value]))
              for (doc_id, _), value in zip(texts, prints, strict=True)]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    kept = simhash.drop_near_duplicates(documents(spark, texts)).collect()
    assert sorted(classes[plain_fingerprint(row.text)] for row in kept) == sorted(set(classes.values()))
    assert {row.doc_id for row in kept} == {smallest.get(component) for component in classes.values()}


def test_unrelated_texts_stay_without_an_id_or_with_the_same(spark):
    rows = [(None, "one two three four"), (None, "red green blue"), (None, None), (7, "some other words here"),
            (7, "nothing alike at all"), (7, "nothing alike at all"), (None, "nothing alike at all")]
    kept = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(((row.doc_id, row.text) for row in kept), key=str) == sorted(rows[:5], key=str)


def test_links_of_clustered_fingerprints(spark):
    rng = random.Random(10)
    values = []
    for _ in range(80):
        values.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 8)):
            flips = rng.sample(range(64), rng.randint(1, 4))
            values.append(rng.choice(values[-5:]) ^ sum(1 << bit for bit in flips))
    signed = {value: value - (value >> 63 << 64) for value in values}
    frame = spark.createDataFrame([(x,) for x in set(signed.values())], "fingerprint long")
    found = [(row.a, row.b) for row in simhash.links(frame).collect()]
    wanted = [(signed[a], signed[b]) for a in signed for b in signed if a < b and close(a, b)]
    assert plain_components(signed.values(), found) == plain_components(signed.values(), wanted)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(1000, 1000 + i) for i in range(200)] + [(7, 7), (-5, 2000), (2000, -5)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(1000, 1200), 1000), -5: -5, 2000: -5}


def test_small_graph_takes_few_tasks(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long")
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before, context = {key: spark.conf.get(key) for key in settings}, spark.sparkContext
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        context.setJobGroup("small graph", "")
        assert components.connected_components(edges).filter("component = 0").count() == 51
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("small graph") for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info]
    assert sum(tasks) < 20 * len(tasks)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for operator in (exact.exact_duplicates, exact.drop_exact_duplicates, simhash.near_duplicates, simhash.drop_near_duplicates):
        assert operator(empty).collect() == []
