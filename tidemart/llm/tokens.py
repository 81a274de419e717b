"""Byte-level BPE token ids with the tiktoken library and a local rank file, and the way back to bytes.

Null texts count as empty and give an empty list.  Every text is encoded whole.  Runs of white space
beyond a thousand characters, on which the library's pattern engine runs out of stack, are cut out
beforehand where the split pattern would end a match anyway, so the ids stay the library's own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import small_batches
from tidemart.session import ship_package

#: How the vocabulary's texts are split before merging: the published pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts up to this many characters go to the library in one call.
PART_CHARS = 50_000
_LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")
_WORD_END = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")


@lru_cache(maxsize=4)
def load_encodings(rank_file: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding of a rank file, and one with the same merges that takes each text as a single match."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    return encoding(SPLIT_PATTERN), encoding(r"(?s).+")


def split_long_text(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of a text with a flag for those that are one match of the split pattern.

    A match never runs from a visible character into white space, so every word end is a safe cut.
    Of a run of white space before a word, the pattern leaves the last character to that word.
    """
    def words(part: str) -> Iterator[tuple[str, bool]]:
        start = 0
        while len(part) - start > PART_CHARS and (cut := _WORD_END.search(part, start + PART_CHARS)):
            yield part[start:cut.start()], False
            start = cut.start()
        yield part[start:], False

    start = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield from words(text[start:run.start()])
        yield text[run.start():end], True
        start = end
    yield from words(text[start:])


def encode_text(text: str, rank_file: str) -> np.ndarray:
    by_pattern, as_one = load_encodings(rank_file)
    if len(text) <= PART_CHARS and not _LONG_SPACE.search(text):
        return by_pattern.encode_to_numpy(text, disallowed_special=())
    return np.concatenate([
        (as_one if whole else by_pattern).encode_to_numpy(part, disallowed_special=())
        for part, whole in split_long_text(text)])


def encode_batch(texts: pa.Array, rank_file: str) -> pa.ListArray:
    ids = [encode_text(text.as_py() or "", rank_file) for text in texts]
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(x) for x in ids], out=offsets[1:])
    flat = np.concatenate(ids).view(np.int32) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def decode_batch(lists: pa.ListArray, rank_file: str) -> pa.Array:
    encoding = load_encodings(rank_file)[0]
    # One document's ids at a time become Python numbers; a null list has none.
    return pa.array([encoding.decode_bytes(ids.values.to_numpy().tolist() if ids.is_valid else [])
                     for ids in lists], pa.binary())


def token_ids(text: Column, rank_file: str) -> Column:
    """Array of token ids of a text column.  The rank file must be readable on every executor."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_batch(texts, rank_file)

    return encode(text)


def token_bytes(ids: Column, rank_file: str) -> Column:
    """The bytes that an array of token ids stands for; no text encoding is assumed."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_batch(lists, rank_file)

    return decode(ids)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: doc_id, its token ids, and the bytes they decode to."""
    ship_package(docs.sparkSession)

    def round_trip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = encode_batch(batch.column("text"), rank_file)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decode_batch(ids, rank_file)],
                                             ["doc_id", "token_ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(round_trip, f"doc_id {id_type}, token_ids array<int>, decoded binary")
