"""Near-duplicates by SimHash fingerprints, found with balls that meet in the middle.

Two fingerprints that differ in up to three bits have a variant in common that is one flipped bit away from
the one and one or two away from the other.  Every fingerprint therefore emits its variants, and equal
variants bring the pair together.  Two facts keep the numbers low:

- A distance of three joins an even and an odd number of set bits, so only odd fingerprints flip two bits.
- Of three differing bits two lie in the same half of the fingerprint.  It is enough to flip pairs within a
  half, and the other half, unchanged, serves as the shuffle key.  66 short rows per distinct fingerprint
  cross the network; the variants themselves are written out where the rows arrive, and only for keys
  that different fingerprints share.

A variant has at most 2081 fingerprints around it, so its group is small however many documents there are.
All in a group link to one hub, never to each other.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.batches import as_bytes
from tidemart.llm.components import connected_components, join_groups
from tidemart.session import cut_lineage, ship_package

MAX_DISTANCE = 3
SEED = 42
_HALF = 32
#: Shingles hashed at a time, so that a very long text needs little memory.
_BLOCK = 100_000


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()  # of bytes: A-Z and the six ASCII white-space characters only
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))
    total, set_bits = len(words) - size + 1, np.zeros(64, np.int64)
    while block := b"".join(map(xxhash.xxh64_digest, islice(shingles, _BLOCK), repeat(SEED))):
        bits = np.unpackbits(np.frombuffer(block, np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, *more: Column) -> DataFrame:
    """doc_id, more columns if wanted, and fingerprint of every document; texts without a word, and null ones, have fingerprint 0."""
    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, words_per_shingle) for text in as_bytes(texts)], pa.int64())

    ship_package(docs.sparkSession)
    return docs.select("doc_id", *more, of_texts("text").alias("fingerprint"))


def _flips(*flipped: int) -> int:
    """A number with the given bits set, as a signed long."""
    value = sum(1 << bit for bit in flipped)
    return value - (1 << 64) if value >= 1 << 63 else value


def _masks(masks: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{mask}L' if mask > -1 << 63 else 'shiftleft(1L, 63)' for mask in masks)})")


def _links_by_half(distinct: DataFrame, kept: range, free: range) -> DataFrame:
    """Links of fingerprints with a common variant, where pairs of bits are flipped in the free half only.

    The kept half, with one bit of it flipped or none, is the shuffle key.  The variants of the free half are
    written out only for keys that different fingerprints share.
    """
    value, flip = F.col("fingerprint"), F.col("flip")
    rows = distinct.select(value, F.explode(_masks([0, *(_flips(i) for i in kept)])).alias("flip")).withColumn(
        "key", value.bitwiseXOR(flip).bitwiseAND(F.lit(_flips(*kept))))
    same_key = Window.partitionBy("key")
    shared = rows.withColumn("lowest", F.min(value).over(same_key)).withColumn("highest", F.max(value).over(same_key)).filter(
        "lowest < highest")

    def variants(masks: list[int], near: bool) -> Column:
        return F.transform(_masks(masks), lambda mask: F.struct(
            value.bitwiseXOR(flip).bitwiseXOR(mask).alias("variant"), F.lit(near).alias("near")))

    near = variants([0, *(_flips(i) for i in free)], near=True)
    far = variants([_flips(i, j) for i in free for j in free if i < j], near=False)
    around = F.when(flip != 0, variants([0], near=True)).when(F.bit_count(value) % 2 == 1, F.concat(near, far)).otherwise(near)
    groups = (shared.select("key", value, F.inline(around)).groupBy("key", "variant")
              .agg(F.min(F.when(F.col("near"), value)).alias("hub"), F.collect_set(value).alias("members"))
              .filter(F.col("hub").isNotNull() & (F.size("members") > 1)))
    return groups.select(F.col("hub").alias("a"), F.explode("members").alias("b"))


def links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) of fingerprints at most three bits apart that connect all that are so close."""
    low, high = range(_HALF), range(_HALF, 64)
    found = _links_by_half(distinct, low, high).union(_links_by_half(distinct, high, low))
    return found.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, MAX_DISTANCE)).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id, the smallest doc_id reachable.

    Documents are linked if their fingerprints differ in at most three bits.  Null, empty and blank texts
    have fingerprint 0 and are linked like any others.  Repeated rows get the same result.  A null doc_id
    never names a component that has another one.  Other columns play no part.
    """
    prints = cut_lineage(fingerprints(docs, words_per_shingle))
    return join_groups(prints, _classes(prints), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _classes(prints: DataFrame) -> DataFrame:
    """For each fingerprint its component, named by a fingerprint, and the smallest doc_id in it."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = connected_components(links(distinct.select("fingerprint")))
    named = (distinct.join(nodes, distinct["fingerprint"] == nodes["node"], "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return join_groups(named, smallest, "component").select("fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """The documents with one row of each group of near-duplicates, that of the smallest doc_id; columns as they came.

    Rows are told apart by doc_id and text, so unrelated texts with the same doc_id, or with none, all stay.
    A row without a doc_id stays only if its group has no other.
    """
    text_hash = F.xxhash64("text")
    prints = cut_lineage(fingerprints(docs, words_per_shingle, text_hash.alias("text_hash")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    # First by fingerprint and then by component, so that a large component meets as a few rows.
    chosen = (prints.groupBy("fingerprint").agg(first).join(_classes(prints), "fingerprint")
              .groupBy("component").agg(F.min("first").alias("first"))
              .select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_hash").alias("_kept_hash")))
    return (docs.withColumn("_text_hash", text_hash)
            .join(chosen, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_hash") == F.col("_kept_hash")))
            .dropDuplicates(["_kept_id", "_kept_hash"]).select(docs.columns))
