"""Documents drawn so that their words are distributed like those of a target collection.

Every run of words (feature) falls into one of ``BUCKETS`` buckets. A bucket's gain is the logarithm
of how much more common it is in the target than in the corpus, and a document's weight is the mean
gain of its features. Adding Gumbel noise, fixed by the seed and the doc_id, and taking the largest
sums draws documents without replacement, each in proportion to its weight.

Features repeat a lot. In each batch they are interned in an open-addressed table of NumPy arrays:
the xxHash64 of a feature tells where to look, and its bytes are compared before a slot counts as
its own. A slot holds the feature's bucket and how often it occurred. The slots of all occurrences,
in order, then pick their gains in one step.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelrank.llm.common import boxed, pinned, table
from reelrank.llm.running import with_positions

BUCKETS = 10_000
MAX_WORDS = 1        # words per feature
MIN_DOC_WORDS = 20   # shorter documents are never drawn
DRAWN_PERCENT = 10
SEED = 2024
BATCH = 1 << 18      # occurrences interned at once

# A-Z become a-z; every other ASCII character but a-z and 0-9 separates words.
_SIGNS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class FeatureTable:
    """An open-addressed table for up to ``BATCH`` occurrences of features."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.size = 2 * BATCH
        self.keys = np.zeros(self.size, dtype=np.uint64)
        self.features = np.full(self.size, None, dtype=object)
        self.bucket = np.full(self.size, -1, dtype=np.int64)  # -1: free
        self.count = np.zeros(self.size, dtype=np.int64)

    def intern(self, features: list[bytes]) -> np.ndarray:
        """The slot of each occurrence; equal features share one, and no others do."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, features), dtype=np.uint64, count=len(features))
        given = np.empty(len(features), dtype=object)
        given[:] = features
        slots = (keys & np.uint64(self.size - 1)).astype(np.int64)
        todo = np.arange(len(features))
        while len(todo):
            at = slots[todo]
            free = self.bucket[at] < 0
            # Of those that find the same free slot, one takes it; the others compare with that one.
            taken, first = np.unique(at[free], return_index=True)
            new = todo[free][first]
            self.keys[taken], self.features[taken] = keys[new], given[new]
            self.bucket[taken] = [zlib.crc32(f) % self.buckets for f in given[new]]
            own = self.keys[at] == keys[todo]
            own[own] = self.features[at[own]] == given[todo[own]]
            todo = todo[~own]
            slots[todo] = (slots[todo] + 1) & (self.size - 1)
        np.add.at(self.count, slots, 1)
        return slots


def _features(text: str | None, max_words: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of up to ``max_words`` of them."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_SIGNS).split()
    return len(words), words + [b" ".join(words[i:i + n]) for n in range(2, max_words + 1) for i in range(len(words) - n + 1)]


def _interned(features: Iterable[list[bytes]], buckets: int) -> Iterator[tuple[FeatureTable, np.ndarray, np.ndarray]]:
    """Per batch: its table, the slot of every occurrence, and the number of the text it is from."""
    waiting: list[bytes] = []
    owners: list[np.ndarray] = []

    def batch() -> tuple[FeatureTable, np.ndarray, np.ndarray]:
        known = FeatureTable(buckets)
        return known, known.intern(waiting), np.concatenate(owners)

    for number, own in enumerate(features):
        for at in range(0, len(own), BATCH):
            some = own[at:at + BATCH]
            if len(waiting) + len(some) > BATCH:
                yield batch()
                waiting, owners = [], []
            waiting += some
            owners.append(np.full(len(some), number))
    if waiting:
        yield batch()


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of ``texts.text`` fall into each bucket."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for known, _, _ in _interned((_features(t, max_words)[1] for frame in frames for t in frame["text"]), buckets):
            used = known.bucket >= 0
            np.add.at(total, known.bucket[used], known.count[used])
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets, dtype=np.int64)
    for row in (texts.select("text").mapInPandas(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more common in the target, rounded down."""
    t, s, buckets = target.astype(float), corpus.astype(float), len(corpus)
    share = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.array([math.floor(1000 * math.log(x)) for x in share], dtype=np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` plus ``importance``, a struct of ``n_words``, ``n_features`` and ``weight``.

    ``target`` has the texts to resemble. NULL texts and texts without words have weight 0."""
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(target, max_words, buckets), bucket_counts(docs, max_words, buckets)))

    @pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sizes = np.zeros((len(texts), 2), dtype=np.int64)

            def features() -> Iterator[list[bytes]]:
                for number, text in enumerate(texts):
                    n_words, own = _features(text, max_words)
                    sizes[number] = n_words, len(own)
                    yield own

            sums = np.zeros(len(texts), dtype=np.int64)
            for known, slots, owners in _interned(features(), buckets):
                np.add.at(sums, owners, gains.value[known.bucket[slots]])
            yield pd.DataFrame({"n_words": sizes[:, 0], "n_features": sizes[:, 1], "weight": sums // np.maximum(sizes[:, 1], 1)})

    return docs.withColumn("importance", weigh("text"))


def draw_documents(weighed: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_DOC_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` (doc_id, importance) plus ``score`` and ``rank``, which replace columns of these names.

    ``percent`` of the documents with ``min_words`` words or more are drawn and ranked from 1; ``rank``
    is NULL for all others. Ties go to the smaller doc_id. Each repeated row counts; a missing doc_id
    has noise of its own."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    columns = [c for c in weighed.columns if c not in ("score", "rank")]
    # Pinned, as sorting reads the rows twice.
    scored = pinned(boxed(weighed, "doc_id", "importance").select(
        "doc_id", "_row", (F.col("importance.n_words") >= min_words).alias("able"),
        (F.col("importance.weight") + noise).alias("score")))
    drawn = scored.where("able").count() * percent // 100
    placed = with_positions(scored, [F.desc("able"), F.desc("score"), F.asc("doc_id")])
    return placed.select(*[F.col(f"_row.`{c}`").alias(c) for c in columns], "score",
                         F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))


def resample_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's weight towards the benchmark's texts, and its rank if it is drawn."""
    weighed = weigh_documents(table(spark, base, "documents").select("doc_id", "text"), table(spark, base, "benchmark"))
    return draw_documents(weighed.select("doc_id", "importance")).select(
        "doc_id", "importance.n_features", "importance.weight", "score", "rank")
