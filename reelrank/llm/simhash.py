"""Near-duplicate documents by SimHash: fingerprints a few bits apart, joined along a binary trie.

A fingerprint summarizes a text's word shingles in 64 bits; similar texts differ in few
of them. All pairs within ``max_bits`` are found by walking a binary trie of the distinct
fingerprints with itself: a pair of nodes carries the number of bits in which its paths
differ, and is left as soon as that exceeds the budget. A task walks everything below one
top node. So that no close pair lies under two of them, there is a trie for each of
``max_bits`` + 1 stretches of bits, with that stretch on top: a fingerprint goes to that
many tasks, however large the corpus. A group of equal fingerprints is one trie leaf,
however many documents it has, and each task reports a spanning forest of the links it
finds instead of every pair, so large groups of copies stay small. Components are then
joined across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelrank.llm.common import boxed, pinned, table, unboxed
from reelrank.llm.components import component_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints per trie node that one task takes; more documents mean more tasks.
NODE_SIZE = 500_000
MIN_DEPTH = 3
_LEAF = 32           # both nodes this small: compare directly
_COMPARED = 1 << 17  # fingerprint pairs compared at once
_FRONTIER = 200_000  # node pairs walked at once
_HASHES = 1 << 16    # shingle hashes unpacked into bits at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is set in over half of its shingles' hashes.

    A-Z count as a-z; a text shorter than a shingle is one shingle; no words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
    if not hashes:
        hashes = [digest(line, HASH_SEED)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES):
        some = np.array(hashes[at:at + _HASHES], dtype=">u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(shingle_words: int):
    @pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in some], dtype="int64")

    return of


def _upper(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where the upper child of each node [lo, hi) of sorted ``values`` starts."""
    one = np.uint64(1 << bit)
    first = (values[lo] >> np.uint64(bit + 1) << np.uint64(bit + 1)) | one
    return np.clip(np.searchsorted(values, first), lo, hi)


def _compare(values: np.ndarray, pairs: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``max_bits`` among the members of small node pairs.

    Nodes are padded to one width by repeating their last member, so a pair may come twice."""
    wide = np.arange(_LEAF)
    step = max(1, _COMPARED // _LEAF ** 2)
    for at in range(0, pairs.shape[1], step):
        a_lo, a_hi, b_lo, b_hi = pairs[:, at:at + step, None]
        i, j = np.minimum(a_lo + wide, a_hi - 1), np.minimum(b_lo + wide, b_hi - 1)
        near = np.flatnonzero(np.bitwise_count(values[i][:, :, None] ^ values[j][:, None, :]) <= max_bits)
        node, member = np.divmod(near, _LEAF ** 2)
        yield i[node, member // _LEAF], j[node, member % _LEAF]


def close_pairs(values: np.ndarray, max_bits: int, equal_bits: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) of ``values`` at most ``max_bits`` apart, in bounded pieces.

    ``values`` are sorted distinct uint64, walked as a binary trie with itself. Every pair
    that agrees in the first ``equal_bits`` comes at least once, in either order; of the
    others only some do."""
    if not len(values):
        return
    todo = [(63, np.array([[0], [len(values)], [0], [len(values)]]), np.zeros(1, dtype=np.int64))]
    while todo:
        bit, nodes, differ = todo.pop()
        small = (nodes[1] - nodes[0] <= _LEAF) & (nodes[3] - nodes[2] <= _LEAF)
        if bit < 0:
            small[:] = True
        if small.any():
            yield from _compare(values, nodes[:, small], max_bits)
            nodes, differ = nodes[:, ~small], differ[~small]
        if not nodes.shape[1]:
            continue
        if nodes.shape[1] > _FRONTIER:
            half = nodes.shape[1] // 2
            todo += [(bit, nodes[:, :half], differ[:half]), (bit, nodes[:, half:], differ[half:])]
            continue
        budget = 0 if bit >= 64 - equal_bits else max_bits
        a_lo, a_hi, b_lo, b_hi = nodes
        a_mid, b_mid = _upper(values, a_lo, a_hi, bit), _upper(values, b_lo, b_hi, bit)
        below, counts = [], []
        for left, right, more in (((a_lo, a_mid), (b_lo, b_mid), 0), ((a_mid, a_hi), (b_mid, b_hi), 0),
                                  ((a_lo, a_mid), (b_mid, b_hi), 1), ((a_mid, a_hi), (b_lo, b_mid), 1)):
            # The mirror image of a node pair holds the same pairs.
            on = (left[0] < left[1]) & (right[0] < right[1]) & (differ + more <= budget) & (left[0] <= right[0])
            below.append(np.stack([left[0][on], left[1][on], right[0][on], right[1][on]]))
            counts.append(differ[on] + more)
        todo.append((bit - 1, np.concatenate(below, axis=1), np.concatenate(counts)))


def _forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes, taking the links piece by piece."""
    root = np.arange(n)
    for i, j in links:
        while True:
            x, y = root[i], root[j]
            apart = x != y
            if not apart.any():
                break
            i, j, x, y = i[apart], j[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect every two values of ``distinct.fp`` at most ``max_bits`` (below
    64) apart, directly or over other links.

    There is one trie for each of ``max_bits`` + 1 separate stretches of bits, which reads its
    stretch first. A close pair agrees on one stretch at least, and in that trie lies under
    one and the same top node, so nodes are joined with themselves only."""
    stretch = 64 // (max_bits + 1)
    depth = min(stretch, max(MIN_DEPTH, math.ceil(math.log2(max(1, distinct.count()) / NODE_SIZE))))
    turned = F.array(*[F.shiftleft("fp", k * stretch).bitwiseOR(F.shiftrightunsigned("fp", 64 - k * stretch))
                       for k in range(max_bits + 1)])

    def walk(node: pd.DataFrame) -> pd.DataFrame:
        bits = node["bits"].to_numpy().view(np.uint64)
        order = np.argsort(bits)
        fp = node["fp"].to_numpy()[order]
        root = _forest(len(fp), close_pairs(bits[order], max_bits, stretch))
        linked = root != np.arange(len(fp))
        return pd.DataFrame({"a": fp[linked], "b": fp[root[linked]]})

    return (distinct.select("fp", F.posexplode(turned).alias("trie", "bits"))
            .groupBy("trie", F.shiftrightunsigned("bits", 64 - depth).alias("node"))
            .applyInPandas(walk, "a long, b long"))


def _classes(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fp, class, first) per distinct ``rows.fp``: its component and the component's smallest
    (doc_id, text_hash) pair."""
    distinct = pinned(rows.groupBy("fp").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")))
    roots = component_roots(link_fingerprints(distinct.select("fp"), max_bits))
    members = pinned(distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                     .withColumn("class", F.coalesce("root", "fp")).drop("root"))
    firsts = members.groupBy("class").agg(F.min("first").alias("first"))
    return members.drop("first").join(firsts, "class")


def find_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_hash, fp, first) per row of ``docs``; ``first`` names the component.

    Rows with equal or missing doc_ids are separate rows with their own texts. Texts
    without words share the fingerprint 0 and link like any other."""
    rows = pinned(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                              _fingerprints(shingle_words)("text").alias("fp")))
    return rows.join(_classes(rows, max_bits).drop("class"), "fp")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of every group of near-duplicates: that of the smallest doc_id."""
    # Both the join and the removal of repeated rows go by these columns, so the texts move once.
    key = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"), "text_hash"]
    chosen = (find_near_duplicates(docs, shingle_words, max_bits)
              .where(F.col("first").eqNullSafe(F.struct("doc_id", "text_hash"))).select(*key).distinct())
    rows = boxed(docs, "doc_id", "text", without=("text",)).withColumn("text_hash", F.xxhash64("text"))
    kept = (rows.select("text", "_row", *key).join(chosen, ["id", "no_id", "text_hash"], "left_semi")
            .dropDuplicates(["id", "no_id", "text_hash"]))
    return unboxed(kept, docs.columns, text=F.col("text"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its direct and indirect near copies."""
    found = find_near_duplicates(table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("first.doc_id").alias("component_id"))
