"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into a more frequent word.

Of two words one letter apart, either the first or the second half of the one stands unchanged in the other.  Halves
are therefore shuffle keys, and a word meets only words that share one with it.  Where they arrive, an index of suffix
ranks over the delimited words matches the half exactly and goes on across the other half, allowing one error on the
way.  First halves are searched in the same way, with all words reversed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.arrow import whole_groups
from tidemart.llm.batches import small_batches
from tidemart.session import cut_lineage, ship_package

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A variant's form is at least so many times as frequent.
TIMES = 2
#: Words counted in a task before they are handed on, and words of one index.
_HELD, _INDEXED = 300_000, 100_000
#: Searched at a time.
_QUERIES = 10_000


def count_words(docs: DataFrame) -> DataFrame:
    """word and n, for runs of letters with A-Z lower-cased that are long and frequent enough."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, found = re.compile(LETTERS), Counter()

        def rows() -> pa.RecordBatch:
            kept = {word: n for word, n in found.items() if len(word) >= LEAST_LENGTH}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in small_batches(batches):
            for text in batch.column("text").cast(pa.binary()):
                found.update(letters.findall((text.as_py() or b"").lower().decode()))
            if len(found) > _HELD:
                yield rows()
                found.clear()
        yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT))


class SuffixRanks:
    """The suffixes of words between delimiters in sorted order, as ranges that grow by a letter to the left.

    A range (low, high) holds the suffixes that begin with what was matched so far.
    """

    def __init__(self, words: list[bytes]) -> None:
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        size, longest = len(text), max(map(len, words)) + 3
        self.word_at = np.cumsum(text == 0) - 1
        symbols, codes = np.unique(text, return_inverse=True)
        self.code = np.full(256, len(symbols))
        self.code[symbols] = np.arange(len(symbols))
        # Sorted by eight letters first, then by twice as many each time until whole words are compared.
        padded = np.append(text, np.zeros(8, np.uint8)).tobytes()
        rank = np.unique(np.ndarray(size, ">u8", padded, strides=(1,)), return_inverse=True)[1]
        compared = 8
        while compared < longest:
            after = np.append(rank[compared:] + 1, np.zeros(min(compared, size), np.int64))
            rank = np.unique(rank * (size + 1) + after, return_inverse=True)[1]
            compared *= 2
        self.order = np.argsort(rank, kind="stable")
        before = codes[self.order - 1]
        # One symbol more than there are, for letters that no word has.
        self.sigma = len(symbols) + 1
        self.first = np.searchsorted(np.sort(codes), np.arange(self.sigma))
        blocks = size // 64 + 1
        held = np.bincount(np.arange(size) // 64 * self.sigma + before, minlength=blocks * self.sigma).reshape(blocks, -1)
        self.counts = self.first + np.cumsum(held, axis=0) - held
        filled = np.append(before, np.full(blocks * 64 - size, -1))
        self.bits = np.stack([np.packbits(filled == symbol, bitorder="little").view(np.uint64) for symbol in range(self.sigma)], axis=1)

    def extend(self, places: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The ends of ranges after a letter to their left."""
        block, rest = places // 64, (places % 64).astype(np.uint64)
        return self.counts[block, letters] + np.bitwise_count(self.bits[block, letters] & ((np.uint64(1) << rest) - np.uint64(1)))

    def extend_by_all(self, places: np.ndarray) -> np.ndarray:
        """The same for every letter, one in each column."""
        block, rest = places // 64, (places % 64).astype(np.uint64)
        return self.counts[block] + np.bitwise_count(self.bits[block] & ((np.uint64(1) << rest) - np.uint64(1))[:, None])

    def one_error_away(self, words: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) one letter apart whose last letters, as many as given for the query, are the same."""
        length = np.array(list(map(len, words)))
        letters = self.code[np.frombuffer(b"".join(word.ljust(length.max(), b"\0") for word in words), np.uint8)].reshape(len(words), -1)
        query, left = np.arange(len(words)), length
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.first[1])
        for matched in range(int(exact.max())):
            more = exact > matched
            letter = letters[query[more], left[more] - 1]
            low[more], high[more] = self.extend(low[more], letter), self.extend(high[more], letter)
            left = left - more
        found = []
        while len(query):
            lows, highs = self.extend_by_all(low), self.extend_by_all(high)
            row, letter = np.nonzero(highs > lows)
            row, letter = row[letter > 0], letter[letter > 0]
            next_letter = np.where(left > 0, letters[query, left - 1], -1)
            replaced = (left[row] > 0) & (letter != next_letter[row])
            deleted = left > 0
            changed = [(query[row], lows[row, letter], highs[row, letter], left[row]),
                       (query[row[replaced]], lows[row[replaced], letter[replaced]], highs[row[replaced], letter[replaced]], left[row[replaced]] - 1),
                       (query[deleted], low[deleted], high[deleted], left[deleted] - 1)]
            found.append(self._finish(letters, *map(np.concatenate, zip(*changed, strict=True))))
            row = np.flatnonzero(deleted)
            low, high = lows[row, next_letter[row]], highs[row, next_letter[row]]
            alive = high > low
            query, low, high, left = query[row][alive], low[alive], high[alive], left[row][alive] - 1
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]

    def _finish(self, letters: np.ndarray, query: np.ndarray, low: np.ndarray, high: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Matches the rest exactly, and then the delimiter before the word."""
        done = []
        while len(query):
            letter = np.where(left > 0, letters[query, left - 1], 0)
            low, high = self.extend(low, letter), self.extend(high, letter)
            alive = high > low
            ended = alive & (left == 0)
            done.append(np.stack([query[ended], self.word_at[self.order[low[ended]]]]))
            alive &= left > 0
            query, low, high, left = query[alive], low[alive], high[alive], left[alive] - 1
        return np.concatenate(done, axis=1) if done else np.zeros((2, 0), np.int64)


def _share_first_half(a: np.ndarray, b: np.ndarray, words: np.ndarray, others: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Whether words and others, rows of two letter matrices, begin with the same letters, as many as given."""
    same = np.ones(len(words), bool)
    for i in range(min(int(half.max(initial=0)), a.shape[1])):
        same &= (half <= i) | (a[words, i] == (b[others, i] if i < b.shape[1] else 0))
    return same


def _letter_rows(words: list[bytes]) -> np.ndarray:
    width = max(map(len, words))
    return np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(len(words), -1)


def _near_words(rows: pa.Table, is_reversed: bool) -> Iterator[pa.RecordBatch]:
    """For each word that is searched here: word, n, how many near words, and the count and name of the best one."""
    numbers = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True))
    named = sorted(numbers)
    coded = [word.encode("latin-1")[::-1 if is_reversed else 1] for word in named]
    counts = np.array([numbers[word] for word in named])
    place = {word: i for i, word in enumerate(named)}
    own = rows.filter(rows["searched"])["word"].to_pylist()
    for first in range(0, len(coded), _INDEXED):
        ranks = SuffixRanks(coded[first:first + _INDEXED])
        indexed = _letter_rows(coded[first:first + _INDEXED])
        for start in range(0, len(own), _QUERIES):
            asked = np.array([place[word] for word in own[start:start + _QUERIES]])
            texts = [coded[i] for i in asked]
            length = np.array(list(map(len, texts)))
            query, near = ranks.one_error_away(texts, length // 2 if is_reversed else length - length // 2)
            if not is_reversed:  # the search of reversed words finds those that share the first half
                new = ~_share_first_half(_letter_rows(texts), indexed, query, near, length[query] // 2)
                query, near = query[new], near[new]
            near = near + first
            by_rank = np.lexsort((near, -counts[near], query))
            query, near = query[by_rank], near[by_rank]
            n_near = np.bincount(query, minlength=len(asked))
            best = np.append(near, 0)[np.minimum(np.searchsorted(query, np.arange(len(asked))), len(near))]
            none = n_near == 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([named[i] for i in asked]), pa.array(counts[asked]), pa.array(n_near),
                 pa.array(counts[best], mask=none), pa.array(np.array([named[i] for i in best], object), pa.string(), mask=none)],
                ["word", "n", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """word, n, n_near (words one letter away), and of these the most frequent: form_n and form.

    Takes different words of Latin letters up to U+00FF with their counts.  Equally frequent ones go by code points.
    """
    length = F.length("word")

    def halves(text: Column, is_reversed: bool) -> Column:
        # A word one letter shorter or longer has other halves, so each word waits under all of theirs.
        sizes = F.array_distinct(F.transform(F.array(length, length - 1, length + 1), lambda n: (
            F.floor(n / 2) if is_reversed else F.ceil(n / 2)).cast("int")))
        own = (F.floor(length / 2) if is_reversed else F.ceil(length / 2)).cast("int")
        return F.transform(sizes, lambda size: F.struct(
            F.concat(F.lit("<" if is_reversed else ">"), F.right(text, size) if not is_reversed else F.left(text, size)).alias("half"),
            (size == own).alias("searched")))

    routed = words.select("word", "n", F.inline(F.concat(halves(F.col("word"), False), halves(F.col("word"), True))))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["half"], _INDEXED):
            is_reversed = pc.starts_with(table["half"], "<")
            for part, backwards in ((table.filter(pc.invert(is_reversed)), False), (table.filter(is_reversed), True)):
                if len(part):
                    yield from _near_words(part, backwards)

    found = routed.repartition("half").sortWithinPartitions("half").mapInArrow(
        search, "word string, n bigint, n_near bigint, form_n bigint, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form"))))
    return (found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form")))


def follow_forms(words: DataFrame) -> DataFrame:
    """Adds root: where the forms of a word lead to in the end.

    Every round doubles how far each word looks.  A form is at least twice as frequent as its word, so chains are short.
    """
    steps = cut_lineage(words.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next")).filter("root <> next")
        if steps.join(further, "root", "left_semi").isEmpty():
            return words.join(steps, "word")
        steps = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per frequent word of the texts: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters of at least LEAST_LENGTH, with A-Z lower-cased, that occur at least LEAST_COUNT times.
    n_near counts the words one letter away.  The most frequent of them is the word's form if it is TIMES as frequent;
    root is where forms lead to, the word itself without one.  Null and empty texts hold no words; repeated rows count
    each time.  Other columns play no part.
    """
    ship_package(docs.sparkSession)
    near = near_words(cut_lineage(count_words(docs)))
    clear = F.col("form_n") >= TIMES * F.col("n")
    found = cut_lineage(near.select("word", F.when(clear, F.col("form")).alias("form"), "n", "n_near",
                                    F.when(clear, F.col("form_n")).alias("form_n")))
    return follow_forms(found).select("word", "form", "root", "n", "n_near", "form_n")
