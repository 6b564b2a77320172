"""Approximate nearest neighbours by inner product, abandoning candidates on partial sums.

Vectors are dealt into lists by direction, around centres fitted on a bounded sample; every
vector is in a list. A query looks into the lists whose centres promise the largest inner
products; how many lists is learned from exact searches within the sample, whose neighbours
are farther apart than those in the whole table. There, vectors and queries are rotated at random, which spreads a vector's length
evenly over its dimensions, and read in blocks of columns. After each block, the cosine so far
and the lengths that remain give an estimate of the whole inner product: a candidate whose
estimate stays below the query's best so far by more than ``DOUBT`` standard errors is
abandoned. What survives is scored exactly on the original vectors.

A query takes its lists in turns: the most promising one first, then four times as many in each
turn. What it has found sets a bar for the next turn, so a list only returns vectors that can still
be among the nearest, and the rows found grow with the queries, not with the lists.

Lists are split into parts of bounded size, and so are the queries that visit them, so a
vector that is repeated without end still spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import pinned, table

NEAREST = 20
QUERY_EVERY = 20
SAMPLE = 20_000      # vectors that centres are fitted on
LIST_SIZE = 2_000    # vectors per list, on average, up to MAX_LISTS lists
MAX_LISTS = 4_096
TRIALS = 256         # sample queries that show how many lists to look into
FOUND = 0.96         # share of their nearest vectors that these lists must hold
PART_ROWS = 4_096
QUERY_ROWS = 128     # queries that are compared with a part at a time
COLUMNS = 16
DOUBT = 3.0
SEED = 42

VECTOR = "vec_id long, embedding array<double>"


def _usable(embedding: Column) -> Column:
    """Not NULL, not all zero, and every component a finite number."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Unit vectors around which the sample's directions gather (spherical k-means)."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    distinct = np.unique(unit, axis=0)
    centres = distinct[np.random.default_rng(SEED).permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        own = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many lists, most promising first, hold ``FOUND`` of the nearest vectors within the sample."""
    own = (sample @ centres.T).argmax(axis=1)
    queries = sample[:TRIALS]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(queries @ centres.T), axis=1), axis=1)
    return int(np.quantile(np.take_along_axis(place, own[nearest], axis=1), FOUND, method="higher")) + 1


def _scan(vectors: np.ndarray, queries: np.ndarray, bars: np.ndarray, rotation: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (vector, query) that may be among the query's ``k`` largest inner products and reach its bar."""
    x, q = vectors @ rotation, queries @ rotation
    dims = x.shape[1]
    # A first look at some vectors in full gives each query a bar to pass.
    first = min(len(x), max(4 * k, len(x) // 4))
    some = q @ x[:first].T
    bar = np.partition(some, first - k - 1, axis=1)[:, first - k - 1] if first > k else np.full(len(q), -np.inf)
    bar = np.maximum(bar, bars)
    bar = np.where(np.isfinite(bar), bar - 1e-9 * (1 + np.abs(bar)), bar)
    seen_j, seen_i = np.nonzero(some >= bar[:, None])
    x = x[first:]
    sums, pairs = np.zeros((len(q), len(x))), None
    for low in range(0, dims, COLUMNS):
        high = min(low + COLUMNS, dims)
        # The columns to come have the cosine of those seen, give or take the error of both.
        (x_seen, x_left), (q_seen, q_left) = ([np.linalg.norm(v[:, :high], axis=1), np.linalg.norm(v[:, high:], axis=1)] for v in (x, q))
        x_more, q_more = x_left / np.maximum(x_seen, 1e-150), q_left / np.maximum(q_seen, 1e-150)
        error = DOUBT * np.sqrt(1 / high + 1 / max(1, dims - high))
        if pairs is None:
            sums += q[:, low:high] @ x[:, low:high].T
            hopeful = sums * np.outer(q_more, x_more) + sums + np.outer(error * q_left, x_left) >= bar[:, None]
            # While many are left, whole matrices are faster than single pairs.
            if high == dims or np.count_nonzero(hopeful) < hopeful.size / 16:
                pairs = np.nonzero(hopeful)
                sums = sums[pairs]
        else:
            j, i = pairs
            sums = sums + np.einsum("ij,ij->i", x[i, low:high], q[j, low:high])
            hopeful = sums * (1 + q_more[j] * x_more[i]) + error * q_left[j] * x_left[i] >= bar[j]
            pairs, sums = (j[hopeful], i[hopeful]), sums[hopeful]
    return np.append(seen_i, pairs[1] + first), np.append(seen_j, pairs[0])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its ``k`` nearest others that were found.

    ``vectors`` has (vec_id, embedding). A vec_id is one vector: of repeated ids the largest
    vector counts, and a query never finds its own id. Vectors that are NULL, zero, not finite
    or of another length than most take no part. Ties go to the smaller vec_id."""
    spark = vectors.sparkSession
    usable = (vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
              .groupBy("vec_id").agg(F.max("embedding").cast("array<double>").alias("embedding")))
    usable = pinned(usable)
    lengths = usable.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if lengths is None:
        return empty
    dims, total = lengths["dims"], lengths["count"]
    usable = usable.where(F.size("embedding") == dims)
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()
    sample = _matrix(sample["embedding"])
    centres = _fit_centres(sample, int(np.clip(total // LIST_SIZE, 1, MAX_LISTS)))
    probes = _lists_to_probe(sample, centres, k)
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dims, dims)))[0]
    shared = spark.sparkContext.broadcast((centres, rotation))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = _matrix(frame["embedding"])
                yield frame.assign(list=(x @ shared.value[0].T).argmax(axis=1), length=np.linalg.norm(x, axis=1))

    placed = pinned(usable.mapInPandas(assign, f"{VECTOR}, list int, length double"))
    lists = {r["list"]: r for r in placed.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).collect()}
    sizes = np.array([lists[i]["n"] if i in lists else 0 for i in range(len(centres))])
    longest = np.array([lists[i]["longest"] if i in lists else 0.0 for i in range(len(centres))])

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                promise = np.where(sizes > 0, (_matrix(frame["embedding"]) @ shared.value[0].T) * longest, -np.inf)
                order = np.argsort(-promise, axis=1, kind="stable")
                seen = np.cumsum(sizes[order], axis=1)
                # Look on until enough vectors were seen, however small the lists.
                wanted = (np.arange(len(sizes)) < probes) | (seen - sizes[order] <= k)
                wanted &= sizes[order] > 0
                yield pd.DataFrame({"vec_id": frame["vec_id"], "embedding": frame["embedding"],
                                    "lists": [o[w] for o, w in zip(order, wanted)]})

    # Turn 0 has a query's first list, turn 1 the next 4, turn 2 the next 16, and so on.
    queries = pinned(usable.where(is_query).mapInPandas(probe, f"{VECTOR}, lists array<int>")
                     .select("vec_id", "embedding", F.posexplode("lists").alias("place", "list"))
                     .withColumn("turn", F.floor(F.log(4.0, 3 * F.col("place") + 1.5)).cast("int")).drop("place"))
    visits: dict[int, dict[int, int]] = {}
    for r in queries.groupBy("turn", "list").count().collect():  # up to six turns for each list
        visits.setdefault(r["turn"], {})[r["list"]] = r["count"]

    def dealt(rows: DataFrame, parts: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its own parts, once for every part of the other side."""
        return (rows.join(F.broadcast(parts), "list")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")).cast("int"))
                .where(F.col(f"{other}_parts") > 0)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .drop("x_parts", "q_parts"))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(found) or not len(asked):
            return none
        x, q = _matrix(found["embedding"]), _matrix(asked["embedding"])
        x_ids, q_ids, bars = found["vec_id"].to_numpy(), asked["vec_id"].to_numpy(), asked["bar"].to_numpy()
        pieces = []
        for at in range(0, len(q), QUERY_ROWS):
            i, j = _scan(x, q[at:at + QUERY_ROWS], bars[at:at + QUERY_ROWS], shared.value[1], k)
            other = x_ids[i] != q_ids[j + at]
            i, j = i[other], j[other] + at
            pieces.append(pd.DataFrame({"query_id": q_ids[j], "vec_id": x_ids[i], "score": (x[i] * q[j]).sum(axis=1)})
                          .sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                          .groupby("query_id", sort=False).head(k))
        return pd.concat(pieces)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    nearest = empty
    for turn, asked in sorted(visits.items()):
        parts = spark.createDataFrame([(i, -(-int(sizes[i]) // PART_ROWS), -(-n // PART_ROWS)) for i, n in asked.items()],
                                      "list int, x_parts int, q_parts int")
        bars = (nearest.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bar")))
        ready = (queries.where(F.col("turn") == turn).join(bars, "vec_id", "left")
                 .select("vec_id", "embedding", "list", F.coalesce("bar", F.lit(float("-inf"))).alias("bar")))
        found = (dealt(placed.select("vec_id", "embedding", "list"), parts, "x", "q").groupBy("list", "x", "q")
                 .cogroup(dealt(ready, parts, "q", "x").groupBy("list", "x", "q"))
                 .applyInPandas(search, "query_id long, vec_id long, score double"))
        nearest = pinned(found.unionByName(nearest.drop("rank")).withColumn("rank", F.row_number().over(best))
                         .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
    return nearest


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The nearest others of every ``QUERY_EVERY``-th vector, by id."""
    return nearest_vectors(table(spark, base, "embeddings").select("vec_id", "embedding"),
                           F.col("vec_id") % QUERY_EVERY == 0)
