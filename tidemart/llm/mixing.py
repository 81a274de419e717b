"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words, and so each of its documents a number of copies that is mostly
not whole.  Rounding each document on its own would miss the target by chance.  Instead two documents with
fractional copies are paired, and words move from one to the other, in a random direction, until one of
them is whole: the sum stays exactly as it was, and no document is favoured.  The other goes on to the next
pair.  Blocks of documents do this side by side; what is left of each block meets in the next level of the
tree, until one document per source remains, which is rounded to the nearer whole number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import cut_lineage

#: Documents that one block of the tree pairs off.
FAN_IN = 128
#: Parts that a source's documents are dealt to when they get its figures, so that a large source has many tasks.
SOURCE_PARTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_copies: int) -> DataFrame:
    """Target words per source: the share of all words by weight, none above most_copies times its own.

    Sources take the weights in turn, by code point with null last.  What a full source can't take goes to
    the others by their weight.  Sorted by how soon they are full, running sums show where this ends.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    # One row per source, not per document.
    weighted = by_source.withColumn(
        "weight", F.element_at(F.lit(list(weights)), ((place - 1) % len(weights) + 1).cast("int")))
    limit = most_copies * F.col("source_size")
    all_sources = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_fullness = Window.orderBy(limit / F.col("weight"), "source")
    before = F.coalesce(F.sum(limit).over(by_fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    from_here = F.sum("weight").over(by_fullness.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(all_sources) - before) / from_here
    levels = weighted.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= limit)
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(all_sources)  # that of the first one not full
    return levels.select("source", "source_size",
                         F.when(F.col("full"), limit).otherwise(common * F.col("weight")).cast("double").alias("target"))


def _with_source(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds the figures of its source to each unit; null is a source too."""
    parts = F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))
    dealt = sources.withColumnRenamed("source", "_source").withColumn("_source_part", F.explode(parts))
    return (units.withColumn("_part", F.pmod(F.xxhash64("unit"), F.lit(SOURCE_PARTS)).cast("int"))
            .join(dealt, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_source_part")))
            .drop("_source", "_part", "_source_part"))


def _uniform(seed: int, *columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the columns' values only, so that reruns agree."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / float(1 << 52)


def _pair(state: Column, other: Column) -> Column:
    """One step: moves words between the open document and another until one of them is whole."""
    one = state["open"]
    words = one["size"] * one["part"]
    room = one["size"] * (1 - one["part"])
    other_words = other["size"] * other["part"]
    other_room = other["size"] * (1 - other["part"])
    rise, fall = F.least(room, other_words), F.least(words, other_room)

    def with_part(document: Column, part: Column) -> Column:
        bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
        return F.struct(document["unit"].alias("unit"), document["size"].alias("size"), bounded.alias("part"))

    def step(moved: Column, first_is_whole: Column, whole: float, other_whole: float) -> Column:
        return F.when(first_is_whole, F.struct(
            with_part(other, other["part"] - moved / other["size"]).alias("open"),
            F.concat(state["done"], F.array(with_part(one, F.lit(whole)))).alias("done"))).otherwise(F.struct(
                with_part(one, one["part"] + moved / one["size"]).alias("open"),
                F.concat(state["done"], F.array(with_part(other, F.lit(other_whole)))).alias("done")))

    rises = _uniform(1, one["unit"], other["unit"]) * (rise + fall) < fall
    return F.when(rises, step(rise, room <= other_words, 1.0, 0.0)).otherwise(
        step(-fall, words <= other_room, 0.0, 1.0))


def _round_in_blocks(open_units: DataFrame, level: int) -> DataFrame:
    """A row per block: the documents that became whole, and the one that is still open."""
    unit = F.struct("unit", F.col("size").cast("double").alias("size"), "part")
    blocks = open_units.groupBy("source", F.pmod(F.xxhash64(F.lit(level), "unit"), F.col("blocks")).alias("block")).agg(
        F.array_sort(F.collect_list(unit)).alias("units"))
    start = F.struct(F.col("units")[0].alias("open"), F.slice("units", 1, 0).alias("done"))
    folded = F.aggregate(F.slice("units", 2, F.size("units")), start, _pair)
    return blocks.select("source", folded.alias("state")).select("source", "state.*")


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """One row per document: doc_id, source, size in words, source_size, target (its source's) and copies to take.

    The words that a source's copies have together differ from its target by at most half a document.  Null
    texts have no words.  Documents without words don't count for the target and are rounded by chance.  Rows
    that repeat doc_id, source and size are decided together.  Reruns over the same rows agree.  Other columns
    play no part.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                    .cast("long").alias("size")))
    unit = F.struct("doc_id", "size")
    targets = source_targets(sizes, weights, share, most_copies)
    each = sizes.groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows")).withColumn("unit", unit)
    units = (_with_source(each, targets)
             .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(share)))
             .withColumn("whole", F.floor("rate")).withColumn("part", F.col("rate") - F.col("whole")))
    units = cut_lineage(units)
    by_chance = units.filter("size = 0 OR part = 0").select(
        "source", "unit", (F.col("part") > _uniform(2, "unit")).cast("double").alias("part"))
    open_units = units.filter("size > 0 AND part > 0").select(
        "source", "unit", (F.col("size") * F.col("rows")).alias("size"), "part")
    decided, level = [by_chance], 0
    while True:
        per_source = open_units.groupBy("source").agg(F.ceil(F.count("*") / FAN_IN).alias("blocks"))
        most = per_source.agg(F.max("blocks")).first()[0]
        if not most:
            break
        level += 1
        blocks = cut_lineage(_round_in_blocks(_with_source(open_units, per_source), level))
        decided.append(blocks.select("source", F.inline("done")).select("source", "unit", "part"))
        open_units = blocks.select("source", "open.*")
        if most == 1:
            decided.append(open_units.select("source", "unit", F.round("part").alias("part")))
            break
    extra = decided[0]
    for rows in decided[1:]:
        extra = extra.union(rows)
    extra = extra.select(F.col("source").alias("_source"), F.col("unit").alias("_unit"), F.col("part").alias("extra"))
    return (units.join(extra, F.col("unit").eqNullSafe(F.col("_unit")) & F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.col("extra")).cast("int").alias("copies")))


def take_mix(docs: DataFrame, **parameters) -> DataFrame:
    """The documents as often as the mix takes them, columns as they came."""
    copies = mix(docs, **parameters).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies").distinct()
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source"))
                      & (size == F.col("_size")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns))
