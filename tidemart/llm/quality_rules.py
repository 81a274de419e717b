"""Quality rules: repetition within a document, and lines that too many documents of a host share.

Menus, licence notes and other boilerplate recur on page after page of a host.  Lines that more documents of
a host hold than a limit are taken out, and a document of which too little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.components import connected_components, join_groups
from tidemart.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: Near copies have so many of all their different windows in common, judged by the smallest SKETCH hashes.
COPY_PERCENT, SKETCH = 80, 64
#: Near copies at that limit miss all bands twice in 10,000 times.
BANDS, BAND_ROWS = 12, 3


def _with_repetition(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the text (null: none), and a sketch of its windows."""
    text = F.coalesce("text", F.lit(""))
    with_words = (
        docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word))).drop("_words"))
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windows = with_words.withColumn("_windows", F.transform(
        starts, lambda at: F.xxhash64(*(F.get("_hashes", at + i) for i in range(WINDOW))))).drop("_hashes")
    # Only texts with a repeated window need to know where it stands: sorted, equal windows are neighbours.
    # The upper halves of the smallest hashes tell texts apart as well, in half the space.
    sketched = windows.withColumn("sketch", F.transform(
        F.slice(F.sort_array(F.array_distinct("_windows")), 1, SKETCH), lambda window: F.shiftright(window, 32).cast("int")))
    placed = sketched.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))))).drop(
            "_windows")

    def same(item: Column, at: Column) -> Column:
        return F.coalesce(F.get("_sorted", at)["window"] == item["window"], F.lit(False))

    repeated = placed.withColumn("_at", F.sort_array(F.transform(
        F.filter("_sorted", lambda item, k: same(item, k - 1) | same(item, k + 1)), lambda item: item["at"]))).drop("_sorted")
    # Overlapping windows share words: each adds those up to the next repeated window.
    covered = F.transform("_at", lambda at, k: F.least(F.lit(WINDOW), F.get("_at", k + 1) - at))
    return repeated.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, words: total + words), F.lit(0).cast("long"))).drop("_at")


def _normalised(line: Column) -> Column:
    """Lines that differ only in case, digits or punctuation count as the same; those without letters stay as they are."""
    letters = F.trim(F.regexp_replace(F.lower(line), r"[\s\p{Punct}0-9]+", " "))
    return F.when(letters == "", F.trim(line)).otherwise(letters)


def _near_copies(texts: DataFrame) -> DataFrame:
    """node and component for every document that is a near copy of another one, from one row of document and sketch for each.

    Near copies share the key of a band.  The members of a key are compared with one of them, so that many copies don't
    make many pairs.
    """
    least = [F.array_min(F.transform("sketch", lambda window, i=i: F.xxhash64(window, F.lit(i)))) for i in range(BANDS * BAND_ROWS)]
    keys = F.array(*(F.xxhash64(F.lit(band), *least[band * BAND_ROWS:(band + 1) * BAND_ROWS]) for band in range(BANDS)))
    members = texts.filter(F.size("sketch") > 0).select("document", F.explode(keys).alias("key"))
    hubs = members.groupBy("key").agg(F.min("document").alias("hub"), F.max("document").alias("last")).filter("hub < last")
    pairs = join_groups(members, hubs.select("key", "hub"), "key").filter("document <> hub").select("document", "hub").distinct()
    both = join_groups(pairs.join(texts, "document"), texts.select(F.col("document").alias("hub"), F.col("sketch").alias("other")), "hub")
    smallest = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.array_intersect(smallest, F.array_intersect("sketch", "other"))
    return connected_components(both.filter(100 * F.size(shared) >= COPY_PERCENT * F.size(smallest)).select(
        F.col("document").alias("a"), F.col("hub").alias("b")))


def quality_rules(docs: DataFrame, host: str = "source", most_documents: int = 50, most_share: float = 0.01,
                  least_left: float = 0.3, least_words: int = 10) -> DataFrame:
    """One row per document: its counts, base_failed, words_left without the host's common lines, and kept.

    A document fails the base rules with fewer than ten words or more than a fifth of them in repeated
    five-word windows.  A line is common if more than most_documents documents of the host hold it, and more than the
    share most_share of all its different texts.  Copies, exact or near, count as one document, so that they don't make
    their own lines common.  A document is kept if it passes the base rules and without common lines has at least least_words words and
    the share least_left of what it had.

    Null texts count as empty.  A null host is a host of its own.  Repeated rows get the same result.
    """
    lines = F.transform("_lines", lambda line: F.struct(
        F.xxhash64(_normalised(line)).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words")))
    counted = cut_lineage(
        _with_repetition(docs.select("doc_id", F.col(host).alias("host"), "text", F.xxhash64("text").alias("document")))
        .select("doc_id", "host", "document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                lines.alias("lines"), "sketch"))
    numbered = counted.withColumn("row", F.monotonically_increasing_id())
    rows = numbered.drop("sketch")
    each = rows.select("row", "host", "document", F.inline("lines"))
    sizes = (rows.groupBy("host", "document").agg(F.lit(1).alias("one")).groupBy(F.col("host").alias("_of_host"))
             .agg(F.count("*").alias("all_documents")))
    enough = (F.col("documents") > most_documents) & (F.col("documents") > most_share * F.col("all_documents"))
    # Only lines that different texts make common can still be so without near copies.
    widespread = (each.groupBy("host", "line", "document").agg(F.lit(1).alias("one"))
                  .groupBy("host", "line").agg(F.count("*").alias("documents")).filter(F.col("documents") > most_documents)
                  .join(sizes, F.col("host").eqNullSafe(F.col("_of_host"))).filter(enough)
                  .select(F.xxhash64("host", "line").alias("key"), F.col("host").alias("_host"), F.col("line").alias("_line"),
                          "all_documents"))
    held = cut_lineage(each.withColumn("key", F.xxhash64("host", "line"))
                       .join(widespread, "key").filter(F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")))
                       .select("row", "document", "key", "words", "all_documents"))
    holders = held.groupBy("document").agg(F.min("row").alias("row"))
    copies = _near_copies(cut_lineage(numbered.select("row", "document", "sketch").join(holders, ["row", "document"]).drop("row")))
    common = (held.select("key", "document", "all_documents").distinct().join(copies, F.col("document") == F.col("node"), "left")
              .select("key", "all_documents", F.coalesce("component", "document").alias("document")).distinct()
              .groupBy("key", "all_documents").agg(F.count("*").alias("documents")).filter(enough).select("key"))
    removed = join_groups(held, common, "key").groupBy("row").agg(F.sum("words").alias("removed"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (rows.drop("lines").join(removed, "row", "left")
            .withColumn("base_failed", failed).withColumn("words_left", left)
            .withColumn("kept", ~failed & (left >= least_words) & (left >= least_left * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "words_left"))
