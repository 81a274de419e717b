"""Draws the documents that look most like a target, by importance weights of hashed word n-grams.

A feature is a run of one to three words.  How much more often the target has the features of a bucket than the
corpus is the bucket's gain, and a document weighs the sum of its features' gains.  Noise of the right shape on the
weights turns the highest ones into a draw without replacement.

Texts go through Arrow kernels a batch at a time: lower-cased, split and dictionary-encoded.  Shifted against itself,
the column of word numbers gives the n-grams, and only different ones are hashed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.batches import small_batches
from tidemart.operators.ranking import totals_before
from tidemart.session import cut_lineage, ship_package

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
SEED = 42
#: What stands between words once A-Z are lower-cased: ASCII signs other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n-grams of one word, two and three: the rows of all features, and their buckets.  Null texts have none."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts.cast(pa.string())), BETWEEN_WORDS)
    words, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    present = pc.not_equal(words, "")
    coded, rows = pc.filter(words, present).dictionary_encode(), pc.filter(rows, present).to_numpy()
    first = coded.indices.to_numpy().astype(np.int64)
    names = [name.encode() for name in coded.dictionary.to_pylist()]
    following = [b" " + name for name in names]
    grams, hashes = first, np.fromiter(map(crc32, names), np.int64, len(names))
    yield rows, hashes[grams] % BUCKETS
    for length in range(2, LONGEST + 1):
        if len(rows) < length:
            return
        within = rows[length - 1:] == rows[:len(rows) - length + 1]
        pairs = pa.array(grams[:-1] * len(names) + first[length - 1:]).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), len(names))
        # The checksum of a longer n-gram goes on from that of the words before.
        hashes = np.fromiter(map(crc32, map(following.__getitem__, right.tolist()), hashes[left].tolist()), np.int64, len(left))
        grams = pairs.indices.to_numpy().astype(np.int64)
        yield rows[:len(within)][within], (hashes[grams] % BUCKETS)[within]


def count_features(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            for _, buckets in feature_buckets(batch.column("text")):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    summed = (texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target has each bucket, rounded down."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """A draw from the standard Gumbel distribution in thousandths, rounded down; the same for the same id."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features, weight and score (weight and noise) of every document."""
    gains = docs.sparkSession.sparkContext.broadcast(gains)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, features, weight = np.zeros((3, len(batch)), np.int64)
            for length, (rows, buckets) in enumerate(feature_buckets(batch.column("text")), 1):
                begins = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])[:len(rows)])
                own = rows[begins]
                number = np.diff(np.append(begins, len(rows)))
                features[own] += number
                if length == 1:
                    words[own] = number
                if len(own):
                    weight[own] += np.add.reduceat(gains.value[buckets], begins)
            ids = batch.column("doc_id")
            score = weight + np.fromiter(map(noise, ids.to_pylist()), np.int64, len(ids))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (words, features, weight, score))],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        apply, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and its rank in the draw, null if it isn't drawn.

    Of the documents with at least LEAST_WORDS words the given percentage is drawn, rounded down: those of the highest
    scores, and of equal scores those of the smaller doc_id.  Null and blank texts have no features and weigh nothing.
    Repeated rows are documents of their own with one score, and may all be drawn.  Without a target text the draw
    still prefers what is rare in the corpus.  Other columns play no part.
    """
    ship_package(docs.sparkSession)
    scored = cut_lineage(weigh(docs, bucket_gains(count_features(docs), count_features(target))))
    eligible = F.col("n_words") >= LEAST_WORDS
    to_draw = scored.filter(eligible).count() * percent // 100
    per_score = scored.filter(eligible).groupBy("score").agg(F.count("*").alias("rows"))
    # Documents after the last score that is drawn need no place among their equals.
    reached = totals_before(per_score, "score", "rows").filter(F.col("before_rows") < to_draw).select(
        F.col("score").alias("_score"), "before_rows")
    drawn = scored.filter(eligible).join(reached, F.col("score") == F.col("_score"))
    place = F.col("before_rows") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    in_draw = drawn.withColumn("rank", F.when(place <= to_draw, place).cast("bigint"))
    rest = scored.join(reached.select("_score"), eligible & (F.col("score") == F.col("_score")), "left_anti")
    return in_draw.select(*columns, "rank").union(rest.select(*columns, F.lit(None).cast("bigint")))
