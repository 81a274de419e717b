"""Near-duplicates by the share of word shingles that texts have in common, found with MinHash.

Under each of many universal hash functions, two sets have the same smallest value as often as they overlap.  Sets that
agree on all values of a band share a key.  The members of a key are first compared with one of them, the one whose own
keys are the most crowded, which joins a group of near copies without looking at all its pairs.  Only sets that are still apart after that are compared with each other, in blocks.  A pair counts as linked
once the full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.arrow import whole_groups
from tidemart.llm.batches import as_bytes, small_batches
from tidemart.llm.components import connected_components, in_fewer_parts, join_groups
from tidemart.llm.filters import may_hold
from tidemart.session import cut_lineage, ship_package

SHINGLE = 4
#: A pair with a similarity of 0.8 misses all bands once in 20 million times.
BANDS, BAND_ROWS = 32, 4
SIMILAR_PERCENT = 80
#: Sketches of linked sets agree at least so often: five deviations below what is expected.
_LEAST_AGREEMENT = 0.62
_BLOCK = 4000
_HASHES = BANDS * BAND_ROWS
_ODD = np.random.default_rng(1).integers(0, 1 << 63, (2, _HASHES), np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the different shingles of a text; the whole text is one if it has fewer words."""
    words = text.lower().split()  # of bytes: A-Z and the six ASCII white-space characters only
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ mixed >> np.uint64(31)) * _MIX + hashed[i:len(words) - size + 1 + i]
    return np.unique((mixed ^ mixed >> np.uint64(29)) * _MIX)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each non-empty set, a row each, under every hash function."""
    values, begins = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * factor + term, begins) for factor, term in _ODD.T], axis=1)


def _describe(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, two halves of the set's digest, its band keys, and a sketch of a byte per hash."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_hashes(text) for text in as_bytes(batch.column("text"))]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(own.tobytes()) for own in sets), np.int64).reshape(-1, 2)
            filled = np.array(list(map(len, sets))) > 0
            keys, sketches = np.zeros((len(sets), BANDS), np.int64), np.zeros((len(sets), _HASHES), np.uint8)
            if filled.any():
                least = signatures([own for own in sets if len(own)])
                mixed = (least ^ least >> np.uint64(29)) * _MIX
                sketches[filled] = mixed >> np.uint64(56)
                key = np.arange(BANDS, dtype=np.uint64)
                for row in range(BAND_ROWS):
                    key = (key ^ key >> np.uint64(32)) * _MIX + mixed[:, row::BAND_ROWS]
                keys[filled] = key.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(list(map(len, sets)), pa.int64()), *map(pa.array, digests.T),
                 pa.array([row if full else None for row, full in zip(keys, filled, strict=True)], pa.list_(pa.int64())),
                 pa.array([row.tobytes() for row in sketches], pa.binary())],
                ["doc_id", "text_key", "n_shingles", "high", "low", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.md5("text").alias("text_key"), "text").mapInArrow(
        describe, "doc_id bigint, text_key string, n_shingles bigint, high bigint, low bigint, bands array<bigint>, sketch binary")


def _still_apart(members: DataFrame, count: int, nodes: DataFrame) -> DataFrame:
    """key, set and component, for keys with members of several components."""
    grouped = in_fewer_parts(members.select("key", "set").join(nodes, members["set"] == nodes["node"], "left"), count).select(
        "key", "set", F.coalesce("component", "set").alias("component"))
    keys = grouped.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    crossed = in_fewer_parts(keys.filter("least < most").select("key"), count)
    return cut_lineage(in_fewer_parts(join_groups(grouped, crossed, "key"), count))


def _hub_pairs(members: DataFrame, count: int) -> DataFrame:
    """Pairs (a, b) of each member of a key with the one whose keys have the most members."""
    def with_groups(groups: DataFrame, column: str) -> DataFrame:
        return in_fewer_parts(join_groups(members, in_fewer_parts(groups, count), column), count)

    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    crowd = with_groups(sizes, "key").groupBy("set").agg(F.sum("size").alias("crowd"))
    hubs = with_groups(crowd, "set").groupBy("key").agg(F.max_by("set", F.struct("crowd", "set")).alias("hub"))
    pairs = with_groups(hubs, "key").filter("set <> hub").select(F.col("set").alias("a"), F.col("hub").alias("b"))
    return in_fewer_parts(pairs.distinct(), count)


def _is_similar(left: np.ndarray, right: np.ndarray) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= SIMILAR_PERCENT * (len(left) + len(right) - common)


def compare_blocks(ids: np.ndarray, component: np.ndarray, is_left: np.ndarray, is_right: np.ndarray, sketches: np.ndarray,
                   sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Confirmed links between left and right rows, one for every two components that they join."""
    component, found = component.copy(), []
    sizes, rights = np.array(list(map(len, sets))), np.flatnonzero(is_right)
    for i in np.flatnonzero(is_left):
        rest = rights[component[rights] != component[i]]
        alike = 100 * np.minimum(sizes[rest], sizes[i]) >= SIMILAR_PERCENT * np.maximum(sizes[rest], sizes[i])
        rest = rest[alike]
        for j in rest[(sketches[rest] == sketches[i]).mean(axis=1) >= _LEAST_AGREEMENT]:
            if component[i] != component[j] and _is_similar(sets[i], sets[j]):
                found.append((int(ids[i]), int(ids[j])))
                component[component == component[j]] = component[i]
    return found


def _links_apart(apart: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) among sets that meet through shared keys but are in different components still.

    All sets that meet, directly or through others, form a cluster.  A large one is cut into blocks, and a task
    compares two of them.  It hands on no pairs, only links that join components.
    """
    firsts = apart.groupBy("key").agg(F.min("set").alias("first"))
    clusters = connected_components(join_groups(apart, firsts, "key").select(F.col("set").alias("a"), F.col("first").alias("b")))
    members = cut_lineage(apart.select("set", "component").distinct().withColumnRenamed("component", "joined")
                          .join(clusters, F.col("set") == F.col("node")).select("set", "joined", F.col("component").alias("cluster")))
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    full = _full_sets(members.select("set"), sets, docs)
    placed = (join_groups(members, sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
              .join(sets.select("set", "sketch"), "set").join(full, "set")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("cluster", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "set",
                      "joined", "sketch", "hashes"))
    groups = ["cluster", "left", "right"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, groups):
            columns = {name: table[name].to_numpy() for name in (*groups, "block", "set", "joined")}
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, _HASHES)
            hashes = [np.frombuffer(own, np.uint64) for own in table["hashes"].to_pylist()]
            begins = np.flatnonzero(np.append(True, np.any([columns[name][1:] != columns[name][:-1] for name in groups], axis=0)))
            for begin, end in zip(begins, np.append(begins[1:], len(table)), strict=True):
                own = {name: column[begin:end] for name, column in columns.items()}
                found = compare_blocks(own["set"], own["joined"], own["block"] == own["left"], own["block"] == own["right"],
                                       sketches[begin:end], hashes[begin:end])
                yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return cut_lineage(placed.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(compare, "a bigint, b bigint"))


def _agree(a: pa.Array, b: pa.Array) -> pa.Array:
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, _HASHES) for x in (a, b))
    return pa.array((left == right).mean(axis=1) >= _LEAST_AGREEMENT)


def _confirm(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether the full sets overlap enough."""
    return pa.array([_is_similar(np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64))
                     for left, right in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.bool_())


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Adds a value of either set of each pair (a, b), as left and right."""
    return (pairs.join(values.select(F.col("set").alias("a"), F.col(column).alias("left")), "a")
            .join(values.select(F.col("set").alias("b"), F.col(column).alias("right")), "b"))


def _full_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """set and hashes: all shingles of the wanted sets, from one text of each."""
    @F.arrow_udf("binary")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(text).tobytes() for text in as_bytes(texts)], pa.binary())

    needed = cut_lineage(sets.select("set", "text_key", F.xxhash64("text_key").alias("number")).join(wanted, "set", "left_semi"))
    key = F.md5("text")
    texts = (docs.select(key.alias("text_key"), "text").filter(may_hold(needed, "number")(F.xxhash64(key)))
             .join(needed.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"]))
    return cut_lineage(texts.join(needed, "text_key").select("set", hashes("text").alias("hashes")))


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that the sketches, and then the full sets of their texts, confirm."""
    agree, confirm = F.arrow_udf(_agree, "boolean"), F.arrow_udf(_confirm, "boolean")
    likely = cut_lineage(_with_both(pairs, sets, "sketch").filter(agree("left", "right")).select("a", "b"))
    full = _full_sets(likely.select(F.explode(F.array("a", "b")).alias("set")).distinct(), sets, docs)
    return cut_lineage(_with_both(likely, full, "hashes").filter(confirm("left", "right")).select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept.

    Documents are linked if they have SIMILAR_PERCENT of all their different shingles in common.  kept is true for the
    document that names its component.  Null, empty and blank texts have no shingles and are linked with nothing, not
    even each other.  Rows that repeat a text are copies.  A null doc_id never names a component that has another one.
    Other columns play no part.
    """
    ship_package(docs.sparkSession)
    described = cut_lineage(_describe(docs))
    filled = described.filter("n_shingles > 0")
    sets = cut_lineage(in_fewer_parts(filled.groupBy("high", "low").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("text_key", "bands", "sketch")).alias("any"))
        .select("high", "low", "first_id", "any.*"), filled.count())).withColumn("set", F.monotonically_increasing_id())
    banded = sets.select("set", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1").select("key")
    # Keys that the filter lets through beside shared ones have one member and no pairs.
    members = cut_lineage(banded.filter(may_hold(shared, "key")(F.col("key"))))
    n_members = members.count()
    links = _linked(_hub_pairs(members, n_members), sets, docs)
    apart = _still_apart(members, n_members, connected_components(links))
    nodes = connected_components(links.union(_links_apart(apart, sets, docs)))
    named = sets.join(nodes, sets["set"] == nodes["node"], "left").select(
        "high", "low", "first_id", F.coalesce("component", "set").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = join_groups(named, smallest, "component").select("high", F.col("low").alias("_low"), "component_id")
    found = join_groups(filled.select("doc_id", "n_shingles", "high", "low"), classes, "high").filter("low = _low")
    return (found.select("doc_id", "n_shingles", "component_id")
            .union(described.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
