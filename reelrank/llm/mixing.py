"""Interleaving of sources so that every stretch of the mix keeps the target weights.

Each source's documents are dealt into blocks. A source of weight w is owed its k-th
block (from 0) between slot floor(k / w), its release, and slot ceil((k + 1) / w), its
deadline. Filling every slot with the released block of the earliest deadline meets all
deadlines, so at any slot a source is less than one block away from its share.

Weights are taken as they are, in whole numbers without rounding. The slots are cut into
stretches that are worked out apart from each other: which blocks come before a cut follows
from the weights alone, by filling the stretch before it. As no block is owed over a whole
stretch, these choices never get in each other's way. No step runs through the corpus in order.
"""

from __future__ import annotations

import heapq
from array import array
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelrank.llm.common import Shared, boxed, table
from reelrank.llm.running import with_positions

STRETCH = 4096       # slots worked out at a time, at least
BLOCK_DOCS = 16
TEMPER = 0.7


class Schedule:
    """The slot of every block of every source, for positive ``weights``.

    A stretch is longer than the time between two blocks of the smallest source, so the work
    for one grows with the inverse of the smallest share."""

    def __init__(self, weights: dict[str, float]):
        exact = [Fraction(w) for w in weights.values()]
        unit = max(w.denominator for w in exact)  # of floats, a power of two
        self.at = {s: i for i, s in enumerate(weights)}
        self.weights = [int(w * unit) for w in exact]
        self.total = sum(self.weights)
        self.stretch = max(STRETCH, self.total // min(self.weights) + 3)
        self.cuts: dict[int, list[int]] = {0: [0] * len(exact)}
        self.filled: dict[int, list[array]] = {}

    def _deadline(self, i: int, k: int) -> int:
        return -(-(k + 1) * self.total // self.weights[i])

    def _fill(self, number: int, done: list[int], until: list[int] | None = None) -> list[array]:
        """Each source's slots in a stretch, after ``done`` blocks of each and up to ``until``."""
        start, end = number * self.stretch, (number + 1) * self.stretch
        done, slots = list(done), [array("q") for _ in done]
        waiting = [(k * self.total // self.weights[i], i) for i, k in enumerate(done) if not until or k < until[i]]
        heapq.heapify(waiting)
        ready: list[tuple[int, int]] = []
        for slot in range(start, end):
            while waiting and waiting[0][0] <= slot:
                i = heapq.heappop(waiting)[1]
                due = self._deadline(i, done[i])
                heapq.heappush(ready, (min(due, end) if until else due, i))
            i = heapq.heappop(ready)[1]
            slots[i].append(slot)
            done[i] += 1
            if not until or done[i] < until[i]:
                heapq.heappush(waiting, (done[i] * self.total // self.weights[i], i))
        return slots

    def _cut(self, number: int) -> list[int]:
        """How many blocks of each source come before a stretch."""
        if number not in self.cuts:
            before = (number - 1) * self.stretch
            done = [w * before // self.total for w in self.weights]
            begun = [i for i, w in enumerate(self.weights) if w * before % self.total]
            for i in sorted(begun, key=lambda i: (self._deadline(i, done[i]), i))[:before - sum(done)]:
                done[i] += 1
            self.cuts[number] = [n + len(own) for n, own in zip(done, self._fill(number - 1, done))]
        return self.cuts[number]

    def slot(self, source: str, block: int) -> int:
        i = self.at[source]
        number = block * self.total // self.weights[i] // self.stretch
        if block >= self._cut(number + 1)[i]:
            number += 1
        if number not in self.filled:
            if len(self.filled) > 3:
                self.filled.pop(next(iter(self.filled)))
            self.filled[number] = self._fill(number, self._cut(number), self._cut(number + 1))
        return self.filled[number][i][block - self._cut(number)[i]]

    def first_gap(self, blocks: dict[str, int]) -> int:
        """The first slot that finds its source used up, if each source has so many blocks."""
        found = None
        for release, source in sorted((n * self.total // self.weights[self.at[s]], s) for s, n in blocks.items()):
            if found is not None and release >= found:
                break
            slot = self.slot(source, blocks[source])
            found = slot if found is None else min(found, slot)
        return found or 0


def count_sources(docs: DataFrame) -> dict[str, int]:
    """Documents per source, a missing source counting as ''."""
    return {r["s"]: r["count"] for r in docs.groupBy(F.coalesce("source", F.lit("")).alias("s")).count().collect()}


def tempered_weights(counts: dict[str, int], temper: float = TEMPER) -> dict[str, float]:
    """A weight per source that grows slower than its documents, which lifts small sources."""
    return {s: n ** temper for s, n in counts.items()}


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` plus ``block`` (number in its source), ``slot`` (place of the block in the mix),
    ``place`` (in the block) and ``on_target``, which replace columns of these names.

    Every row gets exactly one place. ``weights`` has a positive weight for each source (a
    missing source counts as ''); without it, tempered weights apply. Once a source runs out
    its slots stay empty and the others go on in their proportions; ``on_target`` is true up
    to that point. A source without a weight raises ValueError."""
    docs = docs.drop("block", "slot", "place", "on_target")
    source = F.coalesce(F.col("source"), F.lit(""))
    counts = count_sources(docs)
    weights = weights or tempered_weights(counts)
    if missing := sorted(set(counts) - set(weights)):
        raise ValueError(f"no target weight for {missing[:5]}")
    if not weights:
        return docs.withColumns({"block": F.lit(0).cast("long"), "slot": F.lit(0).cast("long"),
                                 "place": F.lit(0), "on_target": F.lit(True)})
    schedule = Schedule(weights)
    shared = Shared(docs.sparkSession, schedule)

    @pandas_udf("long")
    def slot(sources: pd.Series, blocks: pd.Series) -> pd.Series:
        found: dict[tuple[str, int], int] = {}
        for key in zip(sources, blocks):
            if key not in found:
                found[key] = shared.value.slot(*key)
        return pd.Series([found[key] for key in zip(sources, blocks)], dtype="int64")

    # Order within a source: by a hash of the id, so that neighbours in the corpus are spread out.
    dealt = (with_positions(boxed(docs, "doc_id", "source").withColumns({"_s": source, "_h": F.xxhash64("doc_id")}), ["_h"], "_s")
             .withColumn("block", F.floor(F.col("position") / block_docs))
             .withColumn("place", (F.col("position") % block_docs).cast("int"))
             .withColumn("slot", slot("_s", "block")))
    end = schedule.first_gap({s: -(-count // block_docs) for s, count in counts.items()})
    return dealt.withColumn("on_target", F.col("slot") < end).select("_row.*", "block", "slot", "place", "on_target")


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """All rows of ``docs`` in the order of the mix: its partitions, read one after the other."""
    mixed = mix_sources(boxed(docs, "doc_id", "source"), weights)
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("_row.*")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's block and slot in a mix of all sources at tempered weights."""
    return mix_sources(table(spark, base, "documents").select("doc_id", "source"))
