"""Logistic mixing of bit predictors whose statistics are gathered from rows of any number.

A predictor keeps, for each hashed context, how often a bit was clear and how often it was set there.  Its
opinion is the log-odds.  The opinions are added up by weights, and how much the last predictor has seen in
its context chooses the set of weights.  The weights are learned online, in every task on its own rows, and
averaged; they learn from other rows than the counts, so they know how far counts can be trusted.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contexts share the slots of a table.  With this fixed size it can go to every task.
SLOTS = 1 << 20
GATES = 16
_PRIOR = 0.4
#: Counts travel in pieces of so many; this many tasks are summed up first, then their sums.
_PIECE, _TASKS = 1 << 16, 64
_STEP, _RATE = 4096, 0.02

#: What a model says about a batch: slots by predictor and bit, and the bits.
Decisions = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]


def hashed_slots(context: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Slots of one predictor for rows of contexts and, in each, the nodes that the bits before lead to."""
    mixed = ((context ^ context >> np.uint32(15))[:, None] + node * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B)
    return (mixed ^ mixed >> np.uint32(13)) * np.uint32(0xC2B2AE35) >> np.uint32(33 - SLOTS.bit_length())


@dataclass
class BitMixer:
    """opinions: log-odds by predictor and slot.  gates: by slot of the last one.  weights: by gate and predictor."""

    opinions: np.ndarray
    gates: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(cls, seen: np.ndarray) -> BitMixer:
        """seen: by predictor, slot and value of the bit."""
        opinions = np.log((seen[..., 1] + _PRIOR) / (seen[..., 0] + _PRIOR)).astype(np.float32)
        gates = np.minimum(2 * np.log2(1 + seen[-1].sum(axis=-1, dtype=np.float64)), GATES - 1).astype(np.uint8)
        return cls(opinions, gates, np.full((GATES, len(seen)), 1 / len(seen), np.float32))

    def _inputs(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.stack([table[own] for table, own in zip(self.opinions, slots, strict=True)]), self.gates[slots[-1]]

    def log10_probabilities(self, slots: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Of each bit."""
        gate = self.gates[slots[-1]]
        mixed = sum(table[own] * weight[gate] for table, own, weight in zip(self.opinions, slots, self.weights.T, strict=True))
        return np.log1p(np.exp(np.clip(np.where(bits, -mixed, mixed), -30, 30))) / np.float32(-np.log(10))

    def learn(self, slots: np.ndarray, bits: np.ndarray, squares: np.ndarray) -> None:
        """Moves the weights towards those that would have predicted the bits better, part by part."""
        opinions, gate = self._inputs(slots)
        for start in range(0, len(bits), _STEP):
            part = slice(start, start + _STEP)
            mixed = np.einsum("ki,ik->i", opinions[:, part], self.weights[gate[part]])
            error = bits[part] - 1 / (1 + np.exp(-np.clip(mixed, -30, 30)))
            slope = np.stack([np.bincount(gate[part], error * opinion, GATES) for opinion in opinions[:, part]], axis=1)
            squares += slope ** 2
            self.weights += (_RATE * slope / np.sqrt(squares)).astype(np.float32)


def _sum_pieces(batches: Iterable[pa.RecordBatch], sent: type = np.int64) -> Iterator[pa.RecordBatch]:
    """sent: the type of the numbers that arrive; sums leave as int64."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for piece, tasks, counts in zip(*(batch.column(name) for name in ("piece", "tasks", "counts")), strict=True):
            added = np.frombuffer(zlib.decompress(counts.as_py()), sent).astype(np.int64)
            key = piece.as_py(), tasks.as_py()
            sums[key] = sums[key] + added if key in sums else added
    for (piece, tasks), counts in sums.items():
        yield pa.RecordBatch.from_pydict({"piece": [piece], "tasks": [tasks], "counts": [zlib.compress(counts.tobytes(), 1)]})


def fit_bits(rows: DataFrame, weighing: DataFrame, decisions: Decisions, predictors: int) -> BitMixer:
    """Counts the bits of all rows, and learns the weights from those of weighing, all inside the tasks."""
    schema = "piece bigint, tasks bigint, counts binary"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((predictors, 2 * SLOTS), np.uint32)  # of one task, so they stay small
        for batch in batches:
            for slots, bits in decisions(batch):
                for table, own in zip(seen, slots, strict=True):
                    np.add.at(table, 2 * own.astype(np.int64) + bits, np.uint32(1))
        for piece, counts in enumerate(seen.reshape(-1, _PIECE)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"piece": [piece], "counts": [zlib.compress(counts.tobytes(), 1)]})

    pieces = rows.mapInArrow(count, "piece bigint, counts binary").select(
        "piece", F.floor(F.spark_partition_id() / _TASKS).alias("tasks"), "counts")
    summed = pieces.repartition("piece", "tasks").mapInArrow(lambda batches: _sum_pieces(batches, np.uint32), schema)
    summed = summed.withColumn("tasks", F.lit(0).cast("bigint")).repartition("piece").mapInArrow(_sum_pieces, schema)
    seen = np.zeros((predictors * 2 * SLOTS // _PIECE, _PIECE), np.int64)
    for row in summed.collect():
        seen[row["piece"]] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    mixer = BitMixer.from_counts(seen.reshape(predictors, SLOTS, 2))
    shared = rows.sparkSession.sparkContext.broadcast(mixer)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, learned = BitMixer(shared.value.opinions, shared.value.gates, shared.value.weights.copy()), 0
        squares = np.full(own.weights.shape, 1e-3)
        for batch in batches:
            for slots, bits in decisions(batch):
                own.learn(slots, bits, squares)
                learned += len(bits)
        if learned:
            yield pa.RecordBatch.from_pydict({"place": np.arange(own.weights.size), "n": np.full(own.weights.size, float(learned)),
                                              "weight": own.weights.ravel().astype(float)})

    averages = (weighing.mapInArrow(learn, "place bigint, n double, weight double").groupBy("place")
                .agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")).collect())
    shared.destroy()
    for row in averages:
        mixer.weights.ravel()[row["place"]] = row["weight"]
    return mixer
