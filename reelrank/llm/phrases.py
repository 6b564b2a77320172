"""Phrases whose words keep company more than chance would have it, mined in two passes.

All phrases of a language that occur ``MIN_COUNT`` times are found and counted exactly, without
sending every phrase of the corpus through a shuffle as text:

1. The corpus is dealt into ``SHARDS`` shards. A phrase that occurs often enough overall occurs at
   least ``MIN_COUNT`` / ``SHARDS`` times, rounded up, in one of them. Each shard is mined
   completely at this lowered support, by 64-bit keys alone.
2. The union of what is frequent in some shard makes the candidates, kept as a bit per key in a
   filter of fixed size. All texts are read again and every candidate is counted as text. A key
   that shares its bit with a candidate costs some work, but no wrong count.

A phrase then scores by its weakest cut in two: its count squared against the product of its parts'
counts. Phrases that mostly occur as part of a longer one are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import new_folder, table

MAX_WORDS = 3
MIN_COUNT = 10
PART_PERCENT = 50    # a phrase goes when a longer one around it has this share of its count
TOP = 2_000
SHARDS = 4
FILTER_POWER = 27    # the filter has two to this power bits
BLOCK_WORDS = 2_000_000
GROUP_BYTES = 1 << 24  # text whose keys are compared in one task
NO_LANG = "und"

_BREAK = b"."
# A-Z are lower-cased apart; what ends a piece becomes one sign, and a tab is a space.
_SIGNS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """Numbers for words, in the order in which they are first asked for; 0 is the break."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Per block and language: the texts as word numbers with breaks between pieces, and the words."""
    known: dict[str, tuple[_Codes, list[np.ndarray]]] = {}
    size = 0

    def flush() -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        while known:
            lang, (codes, texts) = known.popitem()
            words = np.empty(len(codes), dtype=object)
            words[:] = list(codes)
            yield lang, np.concatenate(texts), words

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            codes, texts = known.setdefault(lang, (_Codes({_BREAK: 0}), []))
            words = text.as_buffer().to_pybytes().lower().translate(_SIGNS).replace(_BREAK, b" . ").split()
            words.append(_BREAK)
            texts.append(np.fromiter(map(codes.__getitem__, words), dtype=np.int64, count=len(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from flush()
                size = 0
    yield from flush()


def _keys(lang: str, hashes: np.ndarray, codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key for each phrase of ``length`` words that starts ``at`` a place in ``codes``."""
    keys = np.full(len(at), xxhash.xxh64_intdigest(lang), dtype=np.uint64)
    for k in range(length):
        keys = keys * _STEP + hashes[codes[at + k]]
    return keys


def _distinct_phrases(lang: str, codes: np.ndarray, words: np.ndarray, max_words: int,
                      bits: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: key, one place and number of occurrences of every phrase whose key has a bit in ``bits``."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    at = np.flatnonzero(codes)
    ids = codes[at]
    for length in range(1, max_words + 1):
        _, first, rank, counts = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
        places = at[first]
        keys = _keys(lang, hashes, codes, places, length)
        on = np.ones(len(keys), dtype=bool) if bits is None else _has_bit(bits, keys)
        yield length, keys[on], places[on], counts[on]
        # A phrase can only be frequent if it begins with a frequent one. The last code is a break.
        further = on[rank] & (codes[np.minimum(at + length, len(codes) - 1)] > 0)
        at = at[further]
        ids = rank[further] * len(words) + codes[at + length]


def _has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - (8 * len(bits)).bit_length() + 1)
    return (bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 > 0


def _candidates(texts: DataFrame, max_words: int, min_count: int, shards: int, power: int) -> np.ndarray:
    """The filter: a bit for each key that is frequent in some shard, and for no more than chance adds."""
    support = -(-min_count // shards)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    top = min(power - 3, max(6, (total // GROUP_BYTES).bit_length()))  # so many first bits of a key name its group

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for lang, codes, words in _blocks(batches):
            for _, keys, _, counts in _distinct_phrases(lang, codes, words, max_words):
                # More repeats than the support tell nothing new.
                keys = np.sort(np.repeat(keys, np.minimum(counts, support)))
                groups, first = np.unique(keys >> np.uint64(64 - top), return_index=True)
                parts = np.split(keys, first[1:]) if len(keys) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups, pa.int64()), pa.array([shard] * len(parts), pa.int32()),
                     pa.array([part.tobytes() for part in parts], pa.binary())], ["group", "shard", "keys"])

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(1 << (power - top), dtype=bool)
        for _, shard in group.groupby("shard"):
            keys = np.sort(np.frombuffer(b"".join(shard["keys"]), dtype=np.uint64))
            often = keys[support - 1:][keys[support - 1:] == keys[:len(keys) - support + 1]]
            flags[(often >> np.uint64(64 - power)) & np.uint64(len(flags) - 1)] = True
        return pd.DataFrame({"group": [group["group"].iloc[0]], "bits": [np.packbits(flags).tobytes()]})

    found = (texts.mapInArrow(mine, "group long, shard int, keys binary").groupBy("group")
             .applyInPandas(unite, "group long, bits binary"))
    bits = np.zeros((1 << top, 1 << (power - top - 3)), dtype=np.uint8)
    for row in found.toLocalIterator():  # together as large as the filter, whatever the corpus
        bits[row["group"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(-1)


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, shards: int = SHARDS,
                  filter_power: int = FILTER_POWER) -> DataFrame:
    """(lang, size, phrase, n): every phrase of up to ``max_words`` words that occurs ``min_count`` times
    in its language, and one row of size 0 with the number of all words.

    A-Z count as a-z. Phrases lie between the signs ``.,;:!?`` and line ends. A NULL language is
    ``NO_LANG``; NULL and empty texts have no words. The result is read from a written table."""
    spark = docs.sparkSession
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), "text")
    bits = spark.sparkContext.broadcast(_candidates(texts, max_words, min_count, shards, filter_power))

    def rows(lang: str, size: int, found: list[str], counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array([size] * len(found), pa.int32()),
             pa.array(found, pa.string()), pa.array(counts, pa.int64())], ["lang", "size", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words in _blocks(batches):
            yield rows(lang, 0, [""], [np.count_nonzero(codes)])
            for length, _, places, counts in _distinct_phrases(lang, codes, words, max_words, bits.value):
                parts = [words[codes[places + k]] for k in range(length)]
                yield rows(lang, length, [b" ".join(p).decode() for p in zip(*parts)], counts)

    path = new_folder(spark, "phrases")
    (texts.mapInArrow(count, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase")
     .agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0)).write.parquet(path))
    return spark.read.schema("lang string, size int, phrase string, n long").parquet(path)


def _part(phrase: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(16,0)")


def score_phrases(counts: DataFrame, top: int = TOP, part_percent: int = PART_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language of ``counts``, as ``count_phrases`` returns them.

    (lang, rank, phrase, a, l, r, n, score): ``a`` is the phrase's count, ``l`` and ``r`` those of
    its parts at the weakest cut, ``n`` the language's words, and the score a million times
    a * a / (l * r), rounded down. Products are exact up to counts of 10^16."""
    phrases = counts.where("size >= 2").withColumnRenamed("n", "a")
    around = (counts.where("size >= 3").select("lang", "n", "phrase", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"), "size")
              .select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1),
                                                         lambda at: _part(F.col("phrase"), at, F.col("part")))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    own = (phrases.join(around, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < part_percent * F.col("a"))))
    known = counts.where("size >= 1")
    cuts = (own.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("left", _part(F.col("phrase"), 1, F.col("k")))
            .withColumn("right", _part(F.col("phrase"), F.col("k") + 1, F.col("size")))
            .join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .withColumns({"aa": _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "lr": _exact("l") * _exact("r")})
            .withColumn("score", F.expr("aa div lr")))
    weakest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(counts.where("size = 0").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def find_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return score_phrases(count_phrases(table(spark, base, "documents")))
