"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import small_batches
from tidemart.session import ship_package

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
#: The model is a matrix of languages and buckets that goes to every task; this bounds its size.
MOST_LANGUAGES = 1000
#: Per language the fit reads about this many documents, drawn by a hash of the text.
SAMPLE_PER_LANGUAGE = 5_000
UNKNOWN = "und"
_BLOCK = 1 << 20


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of the lower-cased text, in blocks."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    for start in range(0, len(points), _BLOCK):
        block = points[start:start + _BLOCK + max(ORDERS) - 1]
        rows = min(_BLOCK, len(points) - start)
        state = np.zeros(len(block), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            state = state[:len(block) - order + 1] * np.uint32(0x01000193) + block[order - 1:] + np.uint32(order)
            if order in ORDERS:
                yield (state[:rows] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of rows (text, lang), and for each the log-probabilities of all buckets.

    Rows without a language or text are left out.  Priors are equal, so a rare language isn't disfavoured.
    """
    labelled = labelled.select("text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows")).limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    languages = sorted(row["lang"] for row in sizes)
    if not languages:
        return [], np.zeros((0, BUCKETS), np.float32)
    share = {row["lang"]: min(1.0, SAMPLE_PER_LANGUAGE / row["rows"]) for row in sizes}
    row_of = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in small_batches(batches):
            for text, lang in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                row = counts.setdefault(row_of[lang], np.zeros(BUCKETS, np.int64))
                for buckets in ngram_buckets(text):
                    row += np.bincount(buckets, minlength=BUCKETS)
        for row, values in counts.items():
            used = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), row)), pa.array(used), pa.array(values[used])], ["row", "bucket", "n"])

    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (
        F.create_map([F.lit(x) for pair in share.items() for x in pair])[F.col("lang")] * (1 << 20))
    summed = (labelled.filter(drawn).mapInArrow(count, "row bigint, bucket bigint, n bigint")
              .groupBy("row", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.ones((len(languages), BUCKETS))
    counts[summed["row"].to_numpy(), summed["bucket"].to_numpy()] += summed["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(text: str | None, languages: list[str], log_probabilities: np.ndarray) -> tuple[str | None, float]:
    """The most probable language of a text and its probability among the learned ones."""
    if text is None or not has_letter(text):
        return UNKNOWN, 0.0
    if not languages:
        return None, 0.0
    counts = np.zeros(BUCKETS, np.int64)
    for buckets in ngram_buckets(text):
        counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    scores = log_probabilities[:, used].astype(np.float64) @ counts[used]
    best = int(scores.argmax())
    return languages[best], float(1 / np.exp(scores - scores[best]).sum())


def language(docs: DataFrame, training: Column) -> Column:
    """A column for docs with lang_pred and score (0 to 1), learned from its rows where training is true.

    A text that is null or has no letter is "und" with score 0.  If no row has a language, the language of
    all others is null.  Of equally probable languages the first by name is taken.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(fit_languages(docs.filter(training)))

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [identify(text.as_py(), *model.value) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["lang_pred", "score"])

    return predict(docs["text"])


def identify_languages(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document: doc_id, lang_pred and score.  Repeated rows get the same result."""
    return docs.select("doc_id", language(docs, training).alias("found")).select("doc_id", "found.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents that have a language, with the predicted one where lang is null; columns as they came.

    Null texts and those without a letter have none.  A lang that is given stays as it is.
    """
    found = docs.withColumn("_found", language(docs, F.lit(True)))
    return (found.filter(~F.col("_found.lang_pred").eqNullSafe(UNKNOWN))
            .withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(docs.columns))
