"""What the bits of a text are: kinds of words, coded in the order of the text, and letters of unknown words.

The most frequent words are kinds of their own.  All others are sorted by how they end, which tells much of
their language and grammar, and can be seen without looking the word up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.llm.bit_mixing import hashed_slots

KIND_BITS = 10
KINDS = 1 << KIND_BITS
#: Kinds from 1 on are frequent words, in order; 0 stands before the text; the other half are endings.
MOST_HEADS = KINDS // 2 - 1
KIND_PREDICTORS = 5
#: Letters before that the predictors of letters see.
LETTERS = (1, 2, 3, 4)
#: Ends every word; a text ends with a word of its own.
WORD_END, TEXT_END = b" ", b"\n"
_BLOCK = 1 << 15


def kind_by_ending(word: bytes) -> int:
    return KINDS // 2 + zlib.crc32(word[-3:]) % (KINDS // 2)


def ending_kind(word: Column) -> Column:
    """The same for a column of binary words."""
    return F.crc32(F.substring(word, -3, 3)) % (KINDS // 2) + KINDS // 2


def kind_decisions(kinds: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots and bits for the kinds of all words of several texts, in blocks; lengths are those of the texts.

    The predictors see nothing, the word before, the one before that, both, and the last three.
    """
    place = np.arange(len(kinds)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kinds = kinds.astype(np.uint32)
    before = []
    for back in (1, 2, 3):
        shifted = np.zeros_like(kinds)
        shifted[back:] = kinds[:-back]
        before.append(np.where(place >= back, shifted, 0).astype(np.uint32))
    one, two, three = before
    both = one * np.uint32(KINDS) + two
    contexts = (np.zeros_like(one), one + np.uint32(1 << 21), two + np.uint32(1 << 22), (both + np.uint32(1)) * np.uint32(0x2C1B3C6D),
                ((both + np.uint32(7)) * np.uint32(0x297A2D39) + three) * np.uint32(0x2C1B3C6D))
    order = (0, 1, 2, 4, 3)  # the last one chooses the weights
    down = np.arange(KIND_BITS, 0, -1, dtype=np.uint32)
    for start in range(0, len(kinds), _BLOCK):
        own = kinds[start:start + _BLOCK, None]
        node = (own | np.uint32(KINDS)) >> down
        slots = np.stack([hashed_slots(contexts[i][start:start + _BLOCK], node).ravel() for i in order])
        yield slots, (own >> (down - np.uint32(1)) & np.uint32(1)).ravel()


def letter_decisions(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slots and bits for the letters of words and their ends, in blocks, and the word that each bit is of."""
    start = 0
    while start < len(words):
        stop, size = start, 0
        while stop < len(words) and (stop == start or size + len(words[stop]) < _BLOCK):
            size += len(words[stop]) + 1
            stop += 1
        coded = [word + WORD_END for word in words[start:stop]]
        lengths = np.array([len(word) for word in coded])
        text = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint32)
        place = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        node = (text[:, None] | np.uint32(256)) >> np.arange(8, 0, -1, dtype=np.uint32)
        context, slots = np.zeros(len(text), np.uint32), []
        for back in range(1, max(LETTERS) + 1):
            before = np.zeros(len(text), np.uint32)
            before[back:] = text[:-back]
            context = (context + np.where(place >= back, before + 1, 0).astype(np.uint32)) * np.uint32(0x2C1B3C6D)
            if back in LETTERS:
                slots.append(hashed_slots(context, node).ravel())
        bits = text[:, None] >> np.arange(7, -1, -1, dtype=np.uint32) & np.uint32(1)
        yield np.stack(slots), bits.ravel(), np.repeat(np.arange(start, stop), 8 * lengths)
        start = stop
