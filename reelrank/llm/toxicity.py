"""Toxicity scores from the nearest labelled examples, with those examples as evidence.

Documents are TF-IDF vectors over all of their terms; document frequencies are counted over the
whole corpus. A term weighs more the better it tells toxic from other examples, beyond
what chance would show among so many terms; no term weighs less than its TF-IDF. A document's
neighbours are the examples of
the largest cosine, found exactly in a block-max inverted index: rare terms have short postings,
read whole; for common terms, examples are grouped into
blocks, a term's largest weight in each block bounds what the block can reach, and after the
most promising blocks only those are read that could still hold a nearer example. The neighbours
vote with their similarity as weight. Held-back labelled documents turn votes into
probabilities that rise with the vote.

Examples and held-back documents are bounded samples of the labelled rows (``EXAMPLES`` and
``HELD_BACK``), so the index fits every task. Documents whose crc32(doc_id) leaves
``TEST_FOLD`` modulo 4 are never learned from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelrank.llm.common import Shared, pinned, table

EXAMPLES = 2_000
HELD_BACK = 10_000
ALLOWANCE = 0.5      # of a term's evidence, this times the logarithm of the number of terms is put down to chance
NEIGHBOURS = 15
BLOCK = 64
COMMON = 16          # terms in one of so many examples are common
FIRST_BLOCKS = 8     # read first, to learn how near the nearest examples are
TEST_FOLD, CALIBRATION_FOLD = 2, 3
THRESHOLD = 0.3
_WORD = re.compile(r"\w+")


def terms(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def fold() -> Column:
    return F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 4


def telling(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """A factor from 1 for each term, given how many examples of each kind hold it.

    It is one plus the log-likelihood ratio of different shares against one share, less what
    the most telling of so many unrelated terms would reach."""
    def evidence(seen: np.ndarray, n: int, share: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return (np.where(seen > 0, seen * np.log(seen / (n * share)), 0.0)
                    + np.where(seen < n, (n - seen) * np.log((n - seen) / (n * (1 - share))), 0.0))

    share = (toxic + other) / (n_toxic + n_other)
    ratio = 2 * (evidence(toxic, n_toxic, share) + evidence(other, n_other, share))
    return 1 + np.maximum(ratio - ALLOWANCE * math.log(max(len(ratio), 1)), 0)


class Index:
    """Examples by term, in blocks, with each common term's largest weight per block.

    ``df`` has the documents holding each term of the examples, of ``documents`` in all. Terms
    that no example holds count towards a document's length as if no other document had them."""

    def __init__(self, df: dict[str, int], documents: int, examples: list[tuple[int, int, dict[str, int]]]):
        held: dict[str, list[int]] = {}
        for _, label, counts in examples:
            for term in counts:
                held.setdefault(term, [0, 0])[label] += 1
        held = dict(sorted(held.items(), key=lambda e: -sum(e[1])))  # common terms first
        self.terms = {term: i for i, term in enumerate(held)}
        both = np.array(list(held.values()), dtype=float).reshape(-1, 2)
        sizes = Counter(label for _, label, _ in examples)
        frequency = np.array([df.get(t, 0) for t in held], dtype=float)
        self.unseen = math.log(documents + 1)
        self.weight = np.log((documents + 1) / (np.minimum(frequency, documents) + 1)) * telling(both[:, 1], both[:, 0], sizes[1], sizes[0])
        vectors = [(doc, label, *self.weigh(counts)) for doc, label, counts in examples]
        # Examples that share their heaviest term lie together, which keeps the bounds tight.
        vectors = sorted((v for v in vectors if v[3].any()), key=lambda v: (v[2][v[3].argmax()], v[0]))
        self.doc_ids = np.array([v[0] for v in vectors], dtype=np.int64)
        self.labels = np.array([v[1] for v in vectors], dtype=np.float64)
        blocks = -(-len(vectors) // BLOCK)
        self.common = int(np.count_nonzero(both.sum(axis=1) * COMMON >= len(examples)))
        self.rows = np.zeros((self.common, blocks, BLOCK))  # weights of common terms, by block and example
        at = np.repeat(np.arange(len(vectors)), [len(v[2]) for v in vectors])
        terms_, weights = (np.concatenate([np.zeros(0), *[v[i] for v in vectors]]) for i in (2, 3))
        terms_, often = terms_.astype(np.int64), terms_ < self.common
        self.rows[terms_[often], at[often] // BLOCK, at[often] % BLOCK] = weights[often]
        self.most = self.rows.max(axis=2, initial=0)
        order = np.argsort(terms_[~often], kind="stable")
        self.at, self.weights = at[~often][order], weights[~often][order]
        self.starts = np.searchsorted(terms_[~often][order], np.arange(len(held) + 1))

    def weigh(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a document that examples hold, and their part of its unit vector."""
        places = np.fromiter(map(self.terms.get, counts, repeat(-1)), dtype=np.int64, count=len(counts))
        tf = 1 + np.log(np.fromiter(counts.values(), dtype=float, count=len(counts)))
        known = places >= 0
        places, unseen = places[known], tf[~known] * self.unseen
        raw = tf[known] * self.weight[places]
        return places, raw / max(math.sqrt(raw @ raw + unseen @ unseen), 1e-300)

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples with a term in common, nearest first."""
        terms_, weights = self.weigh(counts)
        often = terms_ < self.common
        own, rare = weights[often], self._rare(terms_[~often], weights[~often])
        bound = own @ self.most[terms_[often]] + rare.max(axis=1, initial=0)
        places, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        order = np.argsort(-bound, kind="stable")
        for first, last in ((0, FIRST_BLOCKS), (FIRST_BLOCKS, len(order))):
            # With as many neighbours as wanted, only blocks that could hold a nearer one are read.
            enough = scores[-1] - 1e-9 if len(scores) == k else 0.0
            chosen = order[first:last]
            chosen = chosen[(bound[chosen] > 0) & (bound[chosen] >= enough)]
            sums = np.tensordot(own, self.rows[np.ix_(terms_[often], chosen)], 1) + rare[chosen]
            block, place = np.nonzero(sums > max(enough, 0.0))
            places, scores = np.append(places, chosen[block] * BLOCK + place), np.append(scores, sums[block, place])
            best = np.lexsort((self.doc_ids[places], -scores))[:k]
            places, scores = places[best], scores[best]
        return places, scores

    def _rare(self, terms_: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What rare terms add to each example's cosine, by block: their postings are short and read whole."""
        sizes = self.starts[terms_ + 1] - self.starts[terms_]
        read = np.arange(sizes.sum()) + np.repeat(self.starts[terms_] - np.cumsum(sizes) + sizes, sizes)
        sums = np.bincount(self.at[read], self.weights[read] * np.repeat(weights, sizes), minlength=self.rows.shape[1] * BLOCK)
        return sums.reshape(-1, BLOCK)

    def vote(self, text: str | None) -> tuple[float, np.ndarray, np.ndarray]:
        """The toxic share of the neighbours' similarity (-1: no neighbours), and the neighbours."""
        places, scores = self.nearest(Counter(terms(text)))
        if not len(places):
            return -1.0, places, scores
        return float(scores @ self.labels[places] / scores.sum()), places, scores


def calibrate(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps (vote, probability) that rise with the vote: pooled adjacent violators, smoothed by the base rate."""
    base = ((weights @ labels) + 0.5) / (weights.sum() + 1) if len(labels) else 0.0
    pools: list[list[float]] = []  # lowest vote, weight of the toxic, weight
    for vote in np.unique(votes):
        same = votes == vote
        pools.append([vote, weights[same] @ labels[same], weights[same].sum()])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, positive, n = pools.pop()
            pools[-1][1] += positive
            pools[-1][2] += n
    if not pools:
        return np.array([-1.0]), np.array([base])
    rates = np.array([(p + base) / (n + 1) for _, p, n in pools])
    return np.array([v for v, _, _ in pools]), np.maximum.accumulate(rates)


def _sample(labels: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` labelled ids, half of them toxic where there are as many; chosen by hash."""
    halves = [labels.where(F.col("label") == one).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for one in (0, 1)]
    return halves[0].unionByName(halves[1])


def train(docs: DataFrame, labels: DataFrame) -> tuple[Index, tuple[np.ndarray, np.ndarray]]:
    """The index and the calibration, from (doc_id, text) and (doc_id, toxic)."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    learned = _sample(known.where((fold() != TEST_FOLD) & (fold() != CALIBRATION_FOLD)), EXAMPLES).withColumn("use", F.lit(0))
    held = _sample(known.where(fold() == CALIBRATION_FOLD), HELD_BACK).withColumn("use", F.lit(1))
    chosen = pinned(docs.join(F.broadcast(learned.unionByName(held)), "doc_id").select("doc_id", "text", "label", "use"))
    # Copies of one text are one example, or all of its words would seem telling.
    examples = chosen.where("use = 0").groupBy(F.xxhash64("text")).agg(
        F.min_by(F.struct("doc_id", "text", "label"), "doc_id").alias("one")).select("one.*")

    @pandas_udf("map<string,int>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([dict(Counter(terms(t))) for t in texts], dtype=object)

    known_examples = [(r["doc_id"], r["label"], r["c"]) for r in
                      examples.select("doc_id", "label", counted("text").alias("c")).orderBy("doc_id").collect()]
    if {label for _, label, _ in known_examples} != {0, 1}:
        return Index({}, 0, []), calibrate(np.zeros(0), np.zeros(0), np.zeros(0))
    vocabulary = docs.sparkSession.sparkContext.broadcast(frozenset(t for _, _, c in known_examples for t in c))

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = Counter(), 0
        for frame in frames:
            for text in frame["text"]:
                n += 1
                total.update(vocabulary.value.intersection(terms(text)))
        yield pd.DataFrame({"term": ["", *total], "n": [n, *total.values()]})

    df = {r["term"]: r["n"] for r in docs.select("text").mapInPandas(frequencies, "term string, n long")
          .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    index = Index(df, df.pop("", 0), known_examples)
    shared = Shared(docs.sparkSession, index)

    @pandas_udf("double")
    def voted(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.vote(t)[0] for t in texts], dtype="float64")

    # The sample holds more toxic documents than the fold it stands for; weights undo that.
    trial = chosen.where("use = 1").select("label", voted("text").alias("vote")).toPandas()
    fold_sizes = {r["label"]: r["count"] for r in known.where(fold() == CALIBRATION_FOLD).groupBy("label").count().collect()}
    weights = trial["label"].map(fold_sizes) / trial.groupby("label")["label"].transform("size")
    return index, calibrate(trial["vote"].to_numpy(dtype=float), trial["label"].to_numpy(dtype=float), weights.to_numpy(dtype=float))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` plus ``toxicity``: a struct of ``score`` (0 to 1) and ``evidence``, the nearest
    examples with their similarity and label.

    A NULL or empty text, like any text without a word of the examples, has no neighbours and gets the
    share of toxic documents among held-back ones like it. Without labels of both kinds all score 0."""
    model = Shared(docs.sparkSession, train(docs.select("doc_id", "text"), labels))

    @pandas_udf("score double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index, (steps, rates) = model.value
        for texts in batches:
            scores, evidence = [], []
            for text in texts:
                vote, places, near = index.vote(text)
                scores.append(float(rates[max(0, np.searchsorted(steps, vote, side="right") - 1)]))
                evidence.append([{"doc_id": int(index.doc_ids[p]), "similarity": float(s), "toxic": int(index.labels[p])}
                                 for p, s in zip(places[:3], near)])
            yield pd.DataFrame({"score": scores, "evidence": evidence})

    return docs.withColumn("toxicity", scored("text"))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score, the decision at ``THRESHOLD`` and the nearest examples."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return score_toxicity(docs, table(spark, base, "labels").select("doc_id", "toxic")).select(
        "doc_id", (fold() == TEST_FOLD).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"), F.col("toxicity.evidence").alias("evidence"))
