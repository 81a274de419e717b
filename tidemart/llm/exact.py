"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its own bytes say so, which gives equal texts equal chunks.  Every distinct chunk
crosses the network once per task, to check that chunks of one digest are equal; from then on a document is the
ordered list of its chunk identifiers (16 bytes for some 2 kB of text), and only these lists are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import as_bytes, small_batches
from tidemart.session import ship_package

#: Bytes of a chunk: at least, about on average, at most.
SMALLEST, AVERAGE, LARGEST = 512, 2048, 16384
#: Digests of 128 bits practically never clash; more clashes than this mean that the digest is broken.
MOST_CLASHES = 10_000
_WINDOW = 8


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end.  An empty text has none."""
    n = len(text)
    if n <= SMALLEST:
        return [n] if n else []
    windows = np.ndarray(n - _WINDOW + 1, "<u8", text, strides=(1,))
    mixed = windows * np.uint64(0x9E3779B97F4A7C15)
    marks = np.flatnonzero(mixed >> np.uint64(40) < (1 << 24) // (AVERAGE - SMALLEST)) + _WINDOW
    ends, last = [], 0
    while n - last > SMALLEST:
        at = np.searchsorted(marks, last + SMALLEST)
        last = min(int(marks[at]) if at < len(marks) else n, last + LARGEST, n)
        ends.append(last)
    if last < n:
        ends.append(n)
    return ends


def _chunks(text: bytes, digest_bytes: int) -> Iterator[tuple[bytes, bytes]]:
    start = 0
    for end in chunk_ends(text):
        chunk = text[start:end]
        yield xxhash.xxh3_128_digest(chunk)[:digest_bytes], chunk
        start = end


def clashing_digests(docs: DataFrame, digest_bytes: int = 16) -> set[bytes]:
    """Digests that stand for more than one chunk.  Expected to be none; the number is checked."""
    def distinct_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            # A chunk that many documents share leaves a batch once, and by the grouping below a task once.
            found = {chunk for text in as_bytes(batch.column("text")) for chunk in _chunks(text, digest_bytes)}
            digests, chunks = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(chunks, pa.binary())],
                                             ["digest", "chunk"])

    clashes = (
        docs.select("text").mapInArrow(distinct_chunks, "digest binary, chunk binary")
        .groupBy("digest", "chunk").agg(F.lit(1).alias("one"))
        .groupBy("digest").agg(F.count("*").alias("chunks")).filter("chunks > 1")
        .limit(MOST_CLASHES + 1).collect())
    if len(clashes) > MOST_CLASHES:
        raise ValueError(f"more than {MOST_CLASHES} chunk digests clash")
    return {bytes(row["digest"]) for row in clashes}


def recipes(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """doc_id, text_sha256 and the recipe: the identifiers of the text's chunks in order.

    The identifier is the chunk's digest.  Where digests clash, length and bytes of the chunk follow it.
    """
    clashes = clashing_digests(docs, digest_bytes)

    def identifier(digest: bytes, chunk: bytes) -> bytes:
        return digest + len(chunk).to_bytes(4, "big") + chunk if digest in clashes else digest

    @F.arrow_udf("binary")
    def recipe(texts: pa.Array) -> pa.Array:
        return pa.array([b"".join(identifier(*x) for x in _chunks(text, digest_bytes)) for text in as_bytes(texts)],
                        pa.binary())

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), recipe(text).alias("recipe"))


def exact_duplicates(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """One row per document: the one that stays of all with its text, their number, and whether it is this one.

    Null texts count as empty, and empty texts equal each other.  Of equal texts the largest doc_id stays;
    a null doc_id stays only if the group has no other.  Rows that repeat doc_id and text share their
    decision.  Other columns play no part.
    """
    ship_package(docs.sparkSession)
    members = recipes(docs, digest_bytes)
    # Grouped by one column more than the join below uses: then both of its sides are shuffled for it,
    # and adaptive execution can split the members of a text with very many copies.
    groups = (members.groupBy("recipe", "text_sha256")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .drop("text_sha256"))
    return (members.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies: one row for each distinct text, columns as they came."""
    kept = (exact_duplicates(docs).filter("kept")
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha")).distinct())
    key = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    return (docs.withColumn("_text_sha", key)
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_sha") == F.col("_kept_sha")))
            .dropDuplicates(["_kept_id", "_kept_sha"])
            .select(docs.columns))
