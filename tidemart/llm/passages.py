"""Passages that several documents share, found by digests of the words that follow selected positions.

The text itself selects the places to look at: the smallest hash of eight words among every 42 in a row.  Equal
passages select equal places, and one of 50 words or more has a place among the first 42 of its words.  Before
the places whose eight words stand in different texts, every sixth position keeps its suffix, by a digest of the 45 words
that follow.  Where different texts have equal ones, these are extended to the left and right to all 50 words, in each of
the six ways to do so, and equal extended suffixes meet, whatever other texts hold.  Only texts with such a place are moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.components import join_groups
from tidemart.llm.filters import may_hold
from tidemart.session import cut_lineage, ship_package

LEAST_WORDS = 50
GRAM = 8
WINDOW = LEAST_WORDS - GRAM
#: Of the words before a place, every so many-th one starts a suffix.
STEP = 6


def selected_places(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word positions with the smallest hash of GRAM words within WINDOW, and these hashes.

    Of equal hashes the last one is taken and kept as long as it can be, so that text that repeats itself
    doesn't select every position.
    """
    if len(words) < GRAM + WINDOW - 1:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    single = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    hashes = np.zeros(len(words) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + single[i:len(single) - GRAM + 1 + i]
    hashes *= np.uint64(0xD6E8FEB86659FD93)

    def last_smallest(start: int) -> int:
        return start + WINDOW - 1 - int(hashes[start:start + WINDOW][::-1].argmin())

    places = [last_smallest(0)]
    while True:
        at = places[-1]
        ahead = hashes[at + 1:at + WINDOW]
        smaller = ahead < hashes[at]
        first = int(smaller.argmax()) if len(ahead) else 0
        if len(ahead) and smaller[first]:
            # Places up to the first full window's end were already weighed against each other.
            places.append(at + 1 + first)
        elif at + 1 + WINDOW <= len(hashes):
            places.append(last_smallest(at + 1))
        else:
            break
    chosen = np.array(places, np.int32)
    return chosen, hashes[chosen].view(np.int64)


def possible_starts(places: list[int], n_words: int, length: int) -> np.ndarray:
    """Every STEP-th position before a place, where so many words follow.

    A passage with a place among its first WINDOW words has such a start among its first STEP words.
    """
    starts = np.unique(np.array(places, np.int64)[:, None] - np.arange(0, WINDOW, STEP))
    return starts[(starts >= 0) & (starts + length <= n_words)]


def core_and_edges(words: list[bytes], start: int, length: int) -> tuple[int, list[int | None]]:
    """A digest of the words from a start on, and one of the STEP - 1 words around them for each way to place these.

    With i of these words before the start and the rest after the end, it is one for the passage that starts i words
    earlier; None if that passes an end of the text.
    """
    around, end = STEP - 1, start + length
    return xxhash.xxh3_64_intdigest(b" ".join(words[start:end])) - (1 << 63), [
        xxhash.xxh3_64_intdigest(b" ".join(words[start - i:start] + [b""] + words[end:end + around - i]), i) - (1 << 63)
        if i <= start and end + around - i <= len(words) else None for i in range(STEP)]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while held := list(islice(rows, size)):
        columns = zip(zip(*held, strict=True), schema.types, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=schema)


_PLACE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int32()), ("place", pa.int32()),
                           ("gram", pa.int64())])


def shared_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """A row per passage of a document that another one has too: doc_id, first_word, end_word, other_id.

    first_word counts from 0; end_word is the one after the last.  Words are what white space separates, and
    their case counts.  other_id is one document that has words of the passage, not a list of all.  least_words
    is 50 or more.  Passages that overlap or touch are joined.  Null and short texts share nothing.  Rows that repeat a doc_id count as one document; rows without one are left out.
    """
    if least_words < LEAST_WORDS:
        raise ValueError(f"passages of fewer than {LEAST_WORDS} words may have no entry")
    ship_package(docs.sparkSession)
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def places() -> Iterator[tuple]:
            for doc_id, text_key, text in _rows(batches):
                words = text.split()
                yield from ((doc_id, text_key, len(words), place, gram) for place, gram in zip(
                    *(found.tolist() for found in selected_places(words)), strict=True))
        return _batches(places(), _PLACE_SCHEMA, 100_000)

    chosen = cut_lineage(texts.mapInArrow(select, "doc_id bigint, text_key bigint, n_words int, place int, gram bigint"))
    low_and_high = F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other_id")

    # Copies share all they have.  From here on each text is looked at once, for what other texts have of it.
    holders = chosen.filter(F.col("n_words") >= least_words).groupBy("text_key", "n_words", "doc_id").agg(F.lit(1).alias("one"))
    copied = holders.groupBy("text_key", "n_words").agg(*low_and_high).filter("low < high").withColumnRenamed("n_words", "length")
    copies = (join_groups(holders, copied, "text_key").filter("n_words = length")
              .select("doc_id", F.lit(0).alias("start"), F.col("n_words").alias("stop"), other))

    different = (chosen.groupBy("gram").agg(F.min("text_key").alias("least"), F.max("text_key").alias("most"))
                 .filter("least < most").select("gram"))
    # What the filters let through beside shared values costs time only: extended suffixes are compared in full.
    places = cut_lineage(chosen.filter(may_hold(different, "gram")(F.col("gram"))).groupBy("text_key")
                         .agg(*low_and_high, F.sort_array(F.collect_set("place")).alias("places")))

    core = least_words - STEP + 1
    low_and_high_of_texts = F.min("low").alias("low"), F.max("high").alias("high")

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, digests, edges = [], [], [], []
            for row, (own_places, text) in enumerate(zip(batch.column("places").to_pylist(), batch.column("text"), strict=True)):
                words = text.as_py().split()
                for start in possible_starts(own_places, len(words), core).tolist():
                    digest, around = core_and_edges(words, start, core)
                    rows.append(row)
                    starts.append(start)
                    digests.append(digest)
                    edges.append(around)
            row = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("low").take(row), batch.column("high").take(row), pa.array(starts, pa.int32()),
                 pa.array(digests, pa.int64()), pa.array(edges, pa.list_(pa.int64()))], ["low", "high", "start", "digest", "edges"])

    entries = cut_lineage(
        texts.filter(may_hold(places, "text_key")(F.col("text_key"))).withColumnRenamed("doc_id", "low")
        .join(places, ["low", "text_key"]).select("low", "high", "places", "text")
        .mapInArrow(follow, "low bigint, high bigint, start int, digest bigint, edges array<bigint>"))
    common = entries.groupBy("digest").agg(*low_and_high_of_texts).filter("low < high").select("digest")
    both = F.col("digest"), F.col("rest")
    entries = entries.filter(may_hold(common, "digest")(F.col("digest"))).select(
        "low", "high", "start", "digest", F.posexplode("edges").alias("before", "rest")).filter("rest IS NOT NULL").select(
            "low", "high", (F.col("start") - F.col("before")).alias("start"), F.xxhash64(*both).alias("digest"), F.hash(*both).alias("rest"))
    shared = (entries.groupBy("digest", "rest").agg(*low_and_high_of_texts)
              .filter("low < high").withColumnRenamed("rest", "_rest"))
    single = entries.filter("low = high").select(F.col("low").alias("doc_id"), "start", "digest", "rest")
    matches = (join_groups(single, shared, "digest").filter("rest = _rest")
               .select("doc_id", "start", (F.col("start") + least_words).alias("stop"), other).union(copies))
    by_start = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("starts", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("first_word"), F.max("stop").alias("end_word"), F.min("other_id").alias("other_id"))
            .drop("passage"))
