"""Importance resampling against a plain version, on texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tidemart.llm import resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target):
    s, t = (Counter(bucket for text in texts for bucket in features(text)[1]) for texts in ([x for _, x in docs], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for doc_id, text in docs:
        words, own = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    able = sorted((row for row in rows if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    rank = {row[0]: i for i, row in enumerate(able[:5 * len(able) // 100], 1)}
    return sorted((*row[:4], rank.get(row[0])) for row in rows)


def test_draw_matches_plain_version(spark):
    rng = random.Random(4)
    words = ["Der", "die", "été", "ÉTÉ", "x9", "a", "b", "c", "🙂", "naïve", "two"]
    docs = [(i, "".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", ", "\x7f"]) for _ in range(rng.randrange(80)))) for i in range(600)]
    docs += [(1000, None), (1001, ""), (1002, " . "), (1003, "one"), (1004, "long " * 50_000), (1005, "a b")]
    docs += [(2000 + i, docs[1][1]) for i in range(50)]
    target = [" ".join(rng.choices(words[5:], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, score int, rank string").repartition(5)
    found = resampling.resample(frame, spark.createDataFrame([(text,) for text in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=lambda row: row[0]) == plain_draw(docs, target)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 20)] * 30 + [(1, "a b " * 20)] * 30, "doc_id long, text string")
    rows = resampling.resample(docs, docs.limit(0)).collect()
    assert len(rows) == 60 and sorted(row.rank for row in rows if row.rank) == [1, 2, 3]
    assert resampling.resample(docs.limit(0), docs).collect() == []
