"""Language-model scores of documents: logistic mixing of bit predictors over the running text.

A word is told in two steps.  The bits of its kind are predicted from the kinds of the words before it.  Within
the kind, a word known from training has its share of the kind's occurrences there; all known words count,
however rare, in a table that grows with the corpus.  An unknown word is told letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import small_batches
from tidemart.llm.bit_mixing import fit_bits
from tidemart.llm.word_model import (
    KIND_BITS, KIND_PREDICTORS, LETTERS, MOST_HEADS, TEXT_END, ending_kind, kind_by_ending, kind_decisions, letter_decisions,
)
from tidemart.session import cut_lineage, ship_package

#: At most so many of the most frequent words go to every task; all others are looked up by a join.
FREQUENT_WORDS = 200_000
#: One of so many training documents, and known words, is for the weights of the predictors and not for their counts.
WEIGHING = 16


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of binary texts, lower-cased (A-Z only), with the end of a text as the last one.

    Then which of them stand in the texts, in order, each text with its end; and how many each text has.
    """
    text = pc.ascii_trim_whitespace(pc.ascii_lower(texts.view(pa.string())))
    split = pc.ascii_split_whitespace(pc.if_else(pc.greater(pc.binary_length(text), 0), text, None))
    found = split.flatten().dictionary_encode()
    lengths = pc.list_value_length(split).fill_null(0).to_numpy().astype(np.int64) + 1
    which = np.full(lengths.sum(), len(found.dictionary), np.int32)
    inside = np.ones(len(which), bool)
    inside[np.cumsum(lengths) - 1] = False
    which[inside] = found.indices.to_numpy()
    return pa.concat_arrays([found.dictionary.view(pa.binary()), pa.array([TEXT_END], pa.binary())]), which, lengths


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """word, occurrences n in all documents and c in those for training."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learns = batch.column("learn").fill_null(False)
            for learn in (False, True):
                for part in small_batches([batch.filter(pc.equal(learns, learn))]):
                    words, which, _ = split_words(part.column("text"))
                    n = pa.array(np.bincount(which, minlength=len(words)))
                    yield pa.RecordBatch.from_arrays([words, n, n if learn else pa.array(np.zeros(len(n), np.int64))], ["word", "n", "c"])

    return (docs.select(F.col("text").cast("binary").alias("text"), training.alias("learn"))
            .mapInArrow(count, "word binary, n bigint, c bigint")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The words with the highest n, as near to the given number as equal counts allow, but never more.

    Found by how many words there are per step of the count, a few thousand rows, without sorting the words.
    """
    step = F.floor(F.ln("n") * 100)
    room, least = most, None
    for row in sorted(words.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    return words.filter(step >= least) if least is not None else words.limit(0)


def _for_weights(value: Column) -> Column:
    return F.pmod(F.xxhash64(value, F.lit(WEIGHING)), F.lit(WEIGHING)) == 0


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document, scored by what the rows where training is true hold.

    n_tokens: words and one end; n_known: those seen in training; train_tokens: all tokens there; base_score:
    log10 probability by smoothed word frequency; score: that of the running text, whose words depend on the three
    before; bits_per_byte: the latter as bits for each byte of the text.  Null texts count as empty: they have the
    end only.  Repeated rows count as often as they occur and get the same result.  Without training rows every
    word is unknown.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counted = cut_lineage(count_words(docs, training))
    total, distinct = counted.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    known = F.col("c") > 0
    heads = {bytes(row["word"]): kind for kind, row in enumerate(
        counted.filter(known).orderBy(F.desc("c"), "word").limit(MOST_HEADS).collect(), 1)}

    def kind_of(word: bytes) -> int:
        return heads.get(word) or kind_by_ending(word)

    def running_text(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in small_batches([batch]):
            words, which, lengths = split_words(part.column("text"))
            yield from kind_decisions(np.array([kind_of(word) for word in words.to_numpy(zero_copy_only=False)])[which], lengths)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    weighs = _for_weights(F.coalesce("text", F.lit(b"")))
    order = spark.sparkContext.broadcast(fit_bits(
        texts.filter(F.col("learn") & ~weighs).select("text"), texts.filter(F.col("learn") & weighs).select("text"),
        running_text, KIND_PREDICTORS))

    def letters(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return ((slots, bits) for slots, bits, _ in letter_decisions(batch.column("word").to_pylist()))

    spelled = counted.filter(known).select("word")
    speller = spark.sparkContext.broadcast(fit_bits(
        spelled.filter(~_for_weights(F.col("word"))), spelled.filter(_for_weights(F.col("word"))), letters, len(LETTERS)))

    @F.arrow_udf("double")
    def spelling(words: pa.Array) -> pa.Array:
        """For words that are not null."""
        found = np.zeros(len(words))
        places = np.flatnonzero(words.is_valid().to_numpy(zero_copy_only=False))
        for slots, bits, owner in letter_decisions(words.drop_null().to_pylist()):
            np.add.at(found, places[owner], speller.value.log10_probabilities(slots, bits))
        return pa.array(found)

    frequent_kinds = spark.createDataFrame(pa.table({
        "word": pa.array(heads.keys(), pa.binary()), "head": pa.array(heads.values(), pa.int64())}))
    sorted_words = (counted.join(F.broadcast(frequent_kinds), "word", "left")
                    .withColumn("kind", F.coalesce("head", ending_kind(F.col("word")))).drop("head"))
    # What words that were seen once make up of a kind is what words never seen will make up of it.
    of_kind = (sorted_words.groupBy("kind")
               .agg(F.sum("c").alias("size"), ((F.count_if(F.col("c") == 1) + 0.5) / (F.sum("c") + 1)).alias("new")))
    word, size, new = F.col("c") / F.col("size"), F.col("size"), F.col("new")
    words = cut_lineage(
        sorted_words.join(F.broadcast(of_kind), "kind").select(
            "word", "n", "kind", known.cast("long").alias("known"),
            F.log10((F.col("c") + 1) / F.lit(float(total + distinct + 1))).alias("base"),
            F.when(known, F.log10(word * (1 - F.least(new, F.lit(0.5))))).otherwise(
                F.log10(F.when(size > 0, F.least(new, F.lit(0.5))).otherwise(1.0)) + spelling(F.when(~known, F.col("word")))
            ).alias("score")))
    speller.destroy()  # the words are stored
    frequent = most_frequent(words, FREQUENT_WORDS).toArrow()
    table = spark.sparkContext.broadcast((
        {word: i for i, word in enumerate(frequent["word"].to_pylist())}, frequent["kind"].to_numpy(),
        np.stack([frequent[name].to_numpy() for name in ("known", "base", "score")], axis=1)))

    def places_and_kinds(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each word its row in the table, or -1, and its kind."""
        places, kinds_there, _ = table.value
        at = np.fromiter((places.get(word, -1) for word in found), np.int64, len(found))
        own = kinds_there[at] if len(kinds_there) else np.zeros(len(at), np.int64)
        for i in np.flatnonzero(at < 0):
            own[i] = kind_of(found[i])
        return at, own

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = table.value[2]
        for batch in small_batches(batches):
            words, which, lengths = split_words(batch.column("text"))
            at, own = (found[which] for found in places_and_kinds(words.to_numpy(zero_copy_only=False)))
            starts = np.cumsum(lengths) - lengths
            in_table = np.zeros((len(at), 3))
            in_table[at >= 0] = values[at[at >= 0]]
            sums = np.add.reduceat(in_table, starts)
            by_word = [order.value.log10_probabilities(*x).reshape(-1, KIND_BITS).sum(axis=1, dtype=float)
                       for x in kind_decisions(own, lengths)]
            sums[:, 2] += np.add.reduceat(np.concatenate(by_word), starts)
            ends = np.cumsum(np.add.reduceat(at < 0, starts, dtype=np.int32), dtype=np.int32)
            rare = pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), words.take(pa.array(which[at < 0])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learn"), pa.array(lengths),
                 pc.binary_length(batch.column("text")).fill_null(0).cast(pa.int64()),
                 pa.array(sums[:, 0].astype(np.int64)), *map(pa.array, sums[:, 1:].T), rare],
                ["doc_id", "learn", "n_tokens", "n_bytes", "n_known", "base_score", "score", "rare"])

    scored = cut_lineage(texts.mapInArrow(
        look_up, "doc_id bigint, learn boolean, n_tokens bigint, n_bytes bigint, n_known bigint, base_score double, "
                 "score double, rare array<binary>").withColumn("row", F.monotonically_increasing_id()))
    rest = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy("row").agg(*(F.sum(name).alias(f"rare_{name}") for name in ("known", "base", "score"))))

    def with_rare(name: str, rare: str) -> Column:
        return (F.col(name) + F.coalesce(rare, F.lit(0))).alias(name)

    return (scored.drop("rare").join(rest, "row", "left")
            .select("doc_id", "learn", "n_tokens", with_rare("n_known", "rare_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    with_rare("base_score", "rare_base"), with_rare("score", "rare_score"), "n_bytes")
            .withColumn("bits_per_byte", F.try_divide(-F.col("score") * float(np.log2(10)), F.col("n_bytes"))).drop("n_bytes"))
