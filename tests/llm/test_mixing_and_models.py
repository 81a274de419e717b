"""Source mixes, document scores, the quality classifier and the pipeline, on texts made up for the tests."""

import os
import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemart.llm import mixing, quality_model, scoring
from tidemart.llm.bit_mixing import SLOTS, BitMixer
from tidemart.llm.word_model import KIND_BITS, KIND_PREDICTORS, KINDS, LETTERS, TEXT_END, kind_decisions, letter_decisions


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Gives out the share by weight, again and again, until no source has more than it may."""
    order = sorted(sizes, key=lambda source: (source is None, source))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    target, free, rest = {}, set(order), share * sum(sizes.values())
    while free:
        level = rest / sum(weight[source] for source in free)
        full = {source for source in free if level * weight[source] >= most * sizes[source]}
        target |= {source: most * sizes[source] if source in full else level * weight[source] for source in full or free}
        rest -= sum(target[source] for source in full)
        free = free - full if full else set()
    return target


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_its_targets(spark, seed):
    rng = random.Random(seed)
    rows = [(i, "w " * rng.choice([0, 1, 5, 30, 100]), rng.choice(["a", "a", "a", "a", "b", "é", "z", None, "c"]), 1)
            for i in range(1500)]
    docs = spark.createDataFrame([*rows, rows[1], (None, None, None, 1), (5000, "w " * 9, "tiny", 1)],
                                 "doc_id long, text string, source string, size int").repartition(4)
    found = mixing.mix(docs).collect()
    assert len(found) == 1503 and {row.copies for row in found} <= {0, 1, 2}
    sizes, taken = Counter(), Counter()
    for row in found:
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
    wanted = plain_targets(sizes)
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(wanted[row.source])
    assert all(abs(taken[source] - wanted[source]) <= 101 for source in sizes)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    if not seed:
        assert mixing.take_mix(docs).count() == sum(row.copies for row in found)
        assert mixing.mix(docs.limit(0)).collect() == [] and mixing.take_mix(docs.limit(0)).collect() == []


def test_chances_are_fair(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(1 + id % 7 as int))").alias("text"),
                                    F.lit("a").alias("source"))
    shares = mixing.mix(docs).groupBy("size").agg(F.avg("copies").alias("share")).collect()
    assert all(abs(row.share - 1.5) < 0.1 for row in shares)


def made_up_words(rng, n):
    return ["".join(rng.choices(["ka", "to", "mi", "ren"], k=rng.randint(1, 4))) for _ in range(n)]


def test_scores_match_plain_counts_and_prefer_known_language(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 20)  # so that most words take the way of the rare ones
    rng = random.Random(11)
    rows = [(i, " ".join(made_up_words(rng, rng.randint(0, 60))).capitalize(), None) for i in range(200)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "zzqx 9%% QQ", "x"), (203, "kato " * 30_000, "x"), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    found = scoring.score_documents(docs, F.col("doc_id") % 5 != 0).collect()
    tokens = {doc_id: [*(text or "").encode().lower().split(), TEXT_END] for doc_id, text, _ in rows}
    known = Counter(token for doc_id, *_ in rows if doc_id % 5 for token in tokens[doc_id])
    total = sum(known.values())
    assert len(found) == len(rows)
    for row in found:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(known[x] > 0 for x in own), total)
        assert row.base_score == pytest.approx(sum(log10((known[x] + 1) / (total + len(known) + 1)) for x in own))
        assert row.score < 0
    by_id = {row.doc_id: row for row in found}
    assert by_id[202].bits_per_byte > 2 * by_id[1].bits_per_byte
    assert scoring.score_documents(docs.limit(0), F.lit(True)).collect() == []
    assert all(row.score < 0 for row in scoring.score_documents(docs.limit(9), F.lit(False)).collect())


def test_order_of_words_counts(spark):
    rng = random.Random(13)
    words = sorted(set(made_up_words(rng, 300)))[:60]
    after = {word: rng.sample(words, 3) for word in words}

    def walk():
        text = [rng.choice(words)]
        while len(text) < 60:
            text.append(rng.choice(after[text[-1]]))
        return text

    rows = [(i, " ".join(walk())) for i in range(400)]
    new = [walk() for _ in range(20)]
    rows += [(1000 + i, " ".join(text)) for i, text in enumerate(new)]
    rows += [(2000 + i, " ".join(rng.sample(text, len(text)))) for i, text in enumerate(new)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {row.doc_id: row for row in scoring.score_documents(docs, F.col("doc_id") < 1000).collect()}
    for i in range(20):
        assert found[1000 + i].base_score == pytest.approx(found[2000 + i].base_score)
        assert found[1000 + i].score > found[2000 + i].score and found[1000 + i].score > found[1000 + i].base_score


def test_each_word_of_a_batch_is_looked_up_once():
    # Made up, with a broken character on purpose.
    texts = [None, b"", b" \x0b ", b" One\ttwo one\r\n", "Été ONE\x1cx two".encode(), b"two\xff"]
    words, which, lengths = scoring.split_words(pa.array([b"left out", *texts], pa.binary()).slice(1))
    words = words.to_pylist()
    assert len(words) == len(set(words)) == 6
    expected = [[*(text or b"").lower().split(), TEXT_END] for text in texts]
    assert [words[i] for i in which] == [word for text in expected for word in text]
    assert lengths.tolist() == [len(text) for text in expected]


def test_probabilities_sum_to_one():
    seen = np.random.default_rng(14).integers(0, 50, (KIND_PREDICTORS, SLOTS, 2))
    model = BitMixer.from_counts(seen)
    texts = np.stack([np.full(KINDS, 7), np.full(KINDS, 600), np.arange(KINDS)], axis=1)
    scores = np.concatenate([model.log10_probabilities(*x) for x in kind_decisions(texts.ravel(), np.full(KINDS, 3))])
    last = scores.astype(float).reshape(KINDS, 3, KIND_BITS)[:, 2].sum(axis=1)
    assert (10 ** last).sum() == pytest.approx(1, abs=1e-3)
    letters = BitMixer.from_counts(seen[:len(LETTERS)])
    total = np.zeros(256)
    for slots, bits, owner in letter_decisions([bytes([i]) for i in range(256)]):
        np.add.at(total, owner, letters.log10_probabilities(slots, bits))
    assert 0 < (10 ** total).sum() < 1


def test_quality_of_held_out_documents_and_of_hosts(spark):
    rng = random.Random(12)
    rows = []
    for i in range(600):
        words = made_up_words(rng, 80)
        bad = i % 4 == 0
        rows.append((i, "!! ".join(words).upper() if bad else ", ".join(words), "bad host" if bad and i % 8 else f"host {i % 9}", "en"))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "a", "en"), rows[1]],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600) if i % 3] + [(900, None), (None, 1)],
                                   "doc_id long, quality int")
    found = quality_model.classify_quality(docs, labels).collect()
    assert len(found) == 603
    assert all(row.kept == (row.doc_id < 600 and row.doc_id % 4 > 0) for row in found)
    rates = {row.doc_id: row.path_rate for row in found}
    assert rates[4] < 0.5 < rates[1] and 0 < min(rates.values()) and max(rates.values()) < 1
    unlabelled = quality_model.classify_quality(docs, labels.limit(0)).collect()
    assert sum(row.kept for row in unlabelled) == 601
    assert quality_model.classify_quality(docs.limit(0), labels).collect() == []


def test_pipeline(spark, data_root):
    stages = corpus_pipeline.run(spark, str(data_root / "odd"))
    assert stages.columns == ["doc_id", "token_ids", "decoded"] and stages.count() > 500
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), "").columns == docs.columns
