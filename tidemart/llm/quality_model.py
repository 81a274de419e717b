"""Quality classification with evidence from the text, its host and its path, by hierarchical empirical Bayes.

A logistic regression judges each document by its text alone.  The judgements of all documents are summed by
host and by path.  A path's rate is drawn towards its host's, and a host's towards the global one, the more
the fewer documents there are.  How strongly is learned from how much the groups really differ.  The odds of a
document are those of its text times how much its path's rate differs from the global one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.session import cut_lineage, ship_package

FEATURES = ("length", "distinct words", "longest share of a word", "repeated pairs", "word length", "capitals", "digits",
            "signs", "exclamations", "repeated lines", "lines per word", "sentence ends")
_LETTER_KINDS = tuple(map(regex.compile, (r"\p{Lu}", r"\p{N}", r"[^\s\p{L}\p{N}.,]", r"!", r"[.?!]")))
_ADD_WEIGHT, _MOST_WEIGHT = 1.0, 1e6


def text_features(text: str | None) -> list[float]:
    """Figures about form and repetition, of the whole text; all zero without a word."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, names = len(words), {}
    places = np.array([names.setdefault(word, len(names)) for word in words])
    pairs = len(np.unique(places[1:] * len(names) + places[:-1]))
    lines = [line for line in text.split("\n") if line]
    capitals, digits, signs, exclamations, ends = (len(kind.findall(text)) for kind in _LETTER_KINDS)
    characters = sum(map(len, words))
    return [np.log(n), len(names) / n ** 0.8, float(np.bincount(places).max()) / n, 1 - pairs / max(1, n - 1),
            min(characters / n, 30.0), capitals / characters, digits / characters, signs / characters,
            exclamations / n, 1 - len(set(lines)) / len(lines), len(lines) / n, ends / n]


def _log_odds(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))


def _group_rates(groups: DataFrame, towards: str) -> DataFrame:
    """Adds rate: that of the group's documents, drawn towards another rate by a weight learned from all groups.

    The variance of rates beyond what the variance inside the groups explains says how many documents the prior
    is worth.
    """
    mean, n, good = F.col(towards), F.col("n"), F.col("good")
    documents, parts, inside, between = groups.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("squares") - good * good / n), F.sum(n * (good / n - mean) ** 2)).first()
    weight = _MOST_WEIGHT
    if documents and documents > parts:
        inside /= documents - parts
        spread = (between - parts * inside) / documents
        weight = min(inside / spread, _MOST_WEIGHT) if spread > 0 else _MOST_WEIGHT
    return groups.withColumn("rate", (F.col("good") + mean * (weight + _ADD_WEIGHT)) / (n + weight + _ADD_WEIGHT))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """One row per document: doc_id, text_score, path_rate, score (all 0 to 1) and kept, which is score >= 0.5.

    labels holds doc_id and quality (1 good, 0 bad); rows with nulls are left out.  Without labels of both
    kinds nothing can be learned, and all documents are kept with score 0.5.  Documents without a word are
    never kept.  A null host or path is a group of its own.  Repeated rows get the same result.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text) for text in texts.to_pylist()], pa.list_(pa.float64()))

    rows = cut_lineage(docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"),
                                   features("text").alias("values"))).withColumn("features", array_to_vector("values"))
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).filter("label IN (0, 1)")
    has_words = F.col("values")[4] > 0
    examples = rows.filter(has_words).join(known, "doc_id").select("features", "label").cache()
    if examples.select("label").distinct().count() < 2:
        return rows.select("doc_id", F.lit(0.5).alias("text_score"), F.lit(0.5).alias("path_rate"), F.lit(0.5).alias("score"),
                           has_words.alias("kept"))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(examples)
    examples.unpersist()
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), vector_to_array("probability")[1]))
    judged = cut_lineage(model.transform(rows).select("doc_id", "host", "path", has_words.alias("has_words"),
                                                      bounded.alias("text_score")))
    sums = (F.sum("text_score").alias("good"), F.sum(F.col("text_score") ** 2).alias("squares"), F.count("*").alias("n"))
    paths = judged.groupBy("host", "path").agg(*sums)
    overall = judged.agg(F.avg("text_score")).first()[0]
    hosts = _group_rates(paths.groupBy("host").agg(*(F.sum(name).alias(name) for name in ("good", "squares", "n"))).withColumn(
        "overall", F.lit(overall)), "overall").select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"))
    rates = _group_rates(paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))), "host_rate").select(
        "_host", F.col("path").alias("_path"), F.col("rate").alias("path_rate"))
    odds = _log_odds(F.col("text_score")) + _log_odds(F.col("path_rate")) - _log_odds(F.lit(overall))
    return (judged.join(rates, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "text_score", "path_rate", "score", (F.col("has_words") & (F.col("score") >= 0.5)).alias("kept")))
