"""Scoring with published factor models.

A model version is a pair of factor tables, ``user_factors`` and
``movie_factors``, with one ``features`` vector per id. A score is the dot
product of a user's and a movie's vectors.

The movie side stays fixed as rating volume grows (the catalog is bounded), so
it is the side that gets broadcast, always behind a row-count check. User
vectors grow with the data and are never collected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Accumulator
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import dot

# Largest movie factor table broadcast in one piece; bigger catalogs are scored in
# blocks of this many movies, each block broadcast in turn.
MAX_BROADCAST_MOVIES = 500_000

# Largest join side broadcast by row count for small lookup tables.
MAX_BROADCAST_ROWS = 2_000_000

# Bounds computed at a time inside a task (users x groups of movies).
_BLOCK_CELLS = 16_000_000

# Fewest movies that the search puts into one group.
SHELF = 64

# Most movies in the smallest groups, which are scored as a whole.
LEAF = 32

# Most promising groups of a user that are looked through first.
FIRST_GROUPS = 4

# Candidates per user that a search collects before it merges them into the lists.
CANDIDATES = 16

# Blocks of the catalog that one task holds, some 50 bytes a movie with 8 components.
BLOCKS_AT_ONCE = 16

RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("model_version", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only when its row count is within ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def latest_version(registry: DataFrame) -> int | None:
    """The model_version with the latest published_at (ties to the larger version)."""
    row = registry.orderBy(F.desc("published_at"), F.desc("model_version")).select(
        "model_version").first()
    return None if row is None else int(row["model_version"])


def of_version(factors: DataFrame, version: int) -> DataFrame:
    return factors.where(F.col("model_version") == F.lit(version))


def version_intervals(registry: DataFrame) -> DataFrame:
    """(model_version, valid_from, valid_to): the version in force from its publication
    until the next one; valid_to is NULL for the latest. The registry is tiny."""
    nxt = Window.orderBy("published_at", "model_version")
    return registry.select(
        "model_version",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(nxt).alias("valid_to"),
    )


def attach_version_in_force(records: DataFrame, registry: DataFrame,
                            time_col: str = "logged_at") -> DataFrame:
    """Adds model_version: the version with the latest published_at not after ``time_col``,
    NULL when none is published yet. The registry is broadcast; at most one interval matches."""
    iv = F.broadcast(version_intervals(registry))
    t = F.col(time_col)
    cond = (t >= iv["valid_from"]) & (iv["valid_to"].isNull() | (t < iv["valid_to"]))
    return records.join(iv, cond, "left").drop("valid_from", "valid_to")


def predict_pairs(pairs: DataFrame, users: DataFrame, movies: DataFrame, rank: int | None = None,
                  models: int = 1) -> DataFrame:
    """``pairs`` plus prediction: the dot product of the pair's vectors, NULL when either
    side has no vector. ``users`` is (user_id, features), ``movies`` is (movie_id, features).

    With ``rank``, features hold the vectors of several ``models`` end to end, and prediction
    is an array of one value for each."""
    u = users.select("user_id", F.col("features").alias("_uf"))
    m = checked_broadcast(movies.select("movie_id", F.col("features").alias("_mf")),
                          MAX_BROADCAST_MOVIES)
    joined = pairs.join(u, "user_id", "left").join(m, "movie_id", "left")
    both = F.col("_uf").isNotNull() & F.col("_mf").isNotNull()
    if rank is None:
        pred = F.when(both, dot("_uf", "_mf"))
    else:
        pred = F.array(*[F.when(both, dot(F.slice("_uf", at, rank), F.slice("_mf", at, rank)))
                         for at in range(1, models * rank + 1, rank)])
    return joined.withColumn("prediction", pred).select(*pairs.columns, "prediction")


def _top_k_block(movie_ids: np.ndarray, movie_mat: np.ndarray, user_mat: np.ndarray,
                 k: int, decimals: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Top-k (positions, scores) per user row; ties broken by smaller movie id.

    ``movie_ids`` is sorted ascending, so among equal scores the earlier position wins.
    With ``decimals``, scores are rounded before they are compared."""
    scores = user_mat @ movie_mat.T
    if decimals is not None:
        scores = np.round(scores, decimals) + 0.0
    n = scores.shape[1]
    k = min(k, n)
    kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    above = scores > kth
    equal = scores == kth
    need = k - above.sum(axis=1, keepdims=True)
    chosen = above | (equal & (np.cumsum(equal, axis=1) <= need))
    pos = np.nonzero(chosen)[1].reshape(-1, k)
    picked = np.take_along_axis(scores, pos, axis=1)
    order = np.lexsort((movie_ids[pos], -picked), axis=-1)
    return np.take_along_axis(pos, order, axis=1), np.take_along_axis(picked, order, axis=1)


def _grouped(movie_ids: np.ndarray, movie_mat: np.ndarray) -> tuple:
    """The movies in groups of similar vectors: (ids, vectors, groups, leaves).

    Groups come from halving along the widest component, or the length if that varies more. There are about
    twice the square root of the movies, so that looking at the groups costs as little as scoring a few
    of them; each is halved further into leaves. Both levels are (starts, boxes, longest), where a box has
    the highest and then the lowest values of the vectors, and ``longest`` is their greatest length.
    Leaves start at movies, groups at leaves."""
    size = max(SHELF, int(len(movie_ids) ** 0.5) // 2)
    traits = np.column_stack([movie_mat, np.linalg.norm(movie_mat, axis=1)]).astype(np.float32)
    order, starts, coarse = np.arange(len(movie_ids)), np.array([0, len(movie_ids)]), None
    while True:
        sizes = np.diff(starts)
        if coarse is None and sizes.max() <= size:
            coarse = starts
        here = traits[order]
        low, high = (f.reduceat(here, starts[:-1]) for f in (np.minimum, np.maximum))
        if sizes.max() <= LEAF:
            break
        widest = np.repeat(np.argmax(high - low, axis=1), sizes)
        order = order[np.lexsort((here[np.arange(len(here)), widest], np.repeat(np.arange(len(sizes)), sizes)))]
        starts = np.unique(np.append(starts, starts[:-1] + sizes // 2))
    first = np.searchsorted(starts, coarse)
    groups = first, np.minimum.reduceat(low, first[:-1]), np.maximum.reduceat(high, first[:-1])
    return (movie_ids[order], movie_mat[order], *((at, np.hstack([hi[:, :-1], lo[:, :-1]]), hi[:, -1]) for at, lo, hi in (groups, (starts, low, high))))


def _keep_best(found: np.ndarray, best: np.ndarray, user: np.ndarray, movie: np.ndarray, score: np.ndarray) -> None:
    """Merges candidates, one (user, movie, score) each, into the users' lists ``found`` and ``best``."""
    k = found.shape[1]
    user = np.concatenate([np.repeat(np.arange(len(found)), k), user])
    movie, score = np.concatenate([found.reshape(-1), movie]), np.concatenate([best.reshape(-1), score])
    order = np.lexsort((movie, -score, user))
    starts = np.searchsorted(user[order], np.arange(len(found)))
    top = order[starts[:, None] + np.arange(k)]
    found[:], best[:] = movie[top], score[top]


def _top_k_search(grouped: tuple, user_mat: np.ndarray, found: np.ndarray, best: np.ndarray,
                  approximate: bool = False, decimals: int | None = None) -> int:
    """Brings each user's best movie ids ``found`` and their scores ``best`` up to date with the
    movies in ``grouped``; returns the number of pairs scored.

    No score exceeds what a group's enclosing values and greatest length allow. So only groups that can
    reach the user's k-th best score so far are looked into, and only such leaves of them scored. If ``approximate``,
    candidates are chosen in single precision and then scored exactly."""
    ids, vectors, groups, leaves = grouped
    starts = leaves[0][groups[0]]
    k, users = found.shape[1], user_mat.astype(np.float32 if approximate else np.float64)
    single = users.astype(np.float32)
    length = np.linalg.norm(single, axis=1)
    signed = np.hstack([np.maximum(single, 0), np.minimum(single, 0)])
    bound = np.minimum(groups[1] @ signed.T, groups[2][:, None] * length)
    # What rounding may add to a score or take from a bound.
    room = length * groups[2].max() * np.float32(1e-6 * user_mat.shape[1]) + (0 if decimals is None else 10.0 ** -decimals)

    # The best scores from a user's most promising groups set a first bar.
    turns, pairs = min(FIRST_GROUPS, len(bound)), 0
    first = np.argpartition(np.ascontiguousarray(bound.T), len(bound) - turns, axis=1)[:, -turns:]
    tops = np.full((len(users), turns, k), -np.inf, np.float32)
    by_group = np.argsort(first, axis=None, kind="stable")
    for on in np.split(by_group, np.flatnonzero(np.diff(first.reshape(-1)[by_group])) + 1):
        group = first.reshape(-1)[on[0]]
        here = slice(starts[group], starts[group + 1])
        if here.stop - here.start >= k:
            user, turn = np.divmod(on, turns)
            scores = single[user] @ vectors[here].astype(np.float32, copy=False).T
            tops[user, turn] = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k:]
            pairs += scores.size
    bar = np.maximum(best[:, -1], np.partition(tops.reshape(len(users), -1), (turns - 1) * k, axis=1)[:, (turns - 1) * k]) - 2 * room

    # All movies are equal to a user without any taste, who gets the smallest ids.
    even, smallest = np.flatnonzero(~user_mat.any(axis=1)), np.argsort(ids, kind="stable")[:k]
    bar[even] = np.inf
    held, size = [(np.repeat(even, len(smallest)), np.tile(smallest, len(even)), np.zeros(len(even) * len(smallest)))], len(even)
    for group, reachable in enumerate(bound):
        on = np.flatnonzero(~(reachable < bar))
        if len(on):
            here = slice(groups[0][group], groups[0][group + 1])
            for leaf, reached in enumerate(~(leaves[1][here] @ signed[on].T < bar[on]), here.start):
                user = on[reached]
                if len(user):
                    scores = users[user] @ vectors[leaves[0][leaf]:leaves[0][leaf + 1]].astype(users.dtype, copy=False).T
                    near, movie = np.divmod(np.flatnonzero(scores >= bar[user, None]), scores.shape[1])
                    held.append((user[near], movie + leaves[0][leaf], scores[near, movie]))
                    pairs, size = pairs + scores.size, size + len(near)
        if size > CANDIDATES * len(users) or (size and group == len(bound) - 1):
            user, movie, score = (np.concatenate(a) for a in zip(*held))
            if approximate:
                score = np.einsum("ij,ij->i", user_mat[user], vectors[movie].astype(np.float64))
            _keep_best(found, best, user, ids[movie], score if decimals is None else np.round(score, decimals) + 0.0)
            bar = np.maximum(bar, best[:, -1] - room)
            held, size = [], 0
    return pairs


def score_partitions(blocks: list[Broadcast], k: int, approximate: bool = False,
                     decimals: int | None = None, scored: Accumulator | None = None):
    """mapInPandas body: find each user's best movies in the broadcast ``blocks`` of the catalog.

    ``scored`` adds up the (user, movie) pairs that had to be scored."""

    def run(batches):
        catalog = [b.value for b in blocks]
        kk = min(k, sum(len(grouped[0]) for grouped in catalog))
        for pdf in batches:
            if pdf.empty or kk == 0:
                continue
            users = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            found = np.full((len(users), kk), np.iinfo(np.int64).max)
            best = np.full((len(users), kk), -np.inf)
            for grouped in catalog:
                at_a_time = max(1, _BLOCK_CELLS // max(SHELF, len(grouped[2][0])))
                for start in range(0, len(users), at_a_time):
                    here = slice(start, start + at_a_time)
                    pairs = _top_k_search(grouped, users[here], found[here], best[here], approximate, decimals)
                    if scored is not None:
                        scored.add(pairs)
            yield pd.DataFrame({
                "model_version": np.repeat(pdf["model_version"].to_numpy(), kk),
                "user_id": np.repeat(pdf["user_id"].to_numpy(), kk),
                "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), len(users)),
                "movie_id": found.reshape(-1),
                "score": best.reshape(-1),
            })

    return run


def load_movies(movies: DataFrame) -> list[Broadcast]:
    """The movies' vectors, grouped for the search and broadcast in blocks of at most about
    ``MAX_BROADCAST_MOVIES``, which are collected one at a time."""
    n_blocks = max(1, -(-movies.count() // MAX_BROADCAST_MOVIES))
    blocks = []
    for b in range(n_blocks):
        block = movies if n_blocks == 1 else movies.where(F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks)) == b)
        local = block.select(F.col("movie_id").cast("long"), "features").toArrow()
        if len(local):
            ids = local["movie_id"].to_numpy()
            vectors = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in local["features"].chunks])
            order = np.argsort(ids, kind="stable")
            blocks.append(movies.sparkSession.sparkContext.broadcast(_grouped(ids[order], vectors.reshape(len(ids), -1)[order])))
    return blocks


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the cluster's task slots before CPU-heavy per-row work."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def recommend_top_k(users: DataFrame, movies: DataFrame | list[Broadcast], k: int = 5,
                    approximate: bool = False, decimals: int | None = None,
                    scored: Accumulator | None = None) -> DataFrame:
    """(model_version, user_id, rank, movie_id, score): each user's k best movies of one version.

    ``users`` is (model_version, user_id, features) and ``movies`` is (movie_id, features) or what
    ``load_movies`` made of it, both of the same version. Rated movies are not excluded. The movie
    vectors are broadcast in groups of similar ones, and each task scores its users only against
    groups that can reach their lists. So the work is spread over the users' partitions and no
    user-movie pair table is ever materialised; ``scored`` counts the pairs that were scored.
    A task goes through ``BLOCKS_AT_ONCE`` blocks of the catalog; the lists of larger catalogs are
    merged per user. With ``approximate``, the best of each group of movies are picked in single
    precision and rescored exactly. With ``decimals``, exact scores are rounded before they are ranked."""
    blocks = movies if isinstance(movies, list) else load_movies(movies)
    user_rows = spread(users.select(F.col("model_version").cast("int"), "user_id", "features"))
    parts = [user_rows.mapInPandas(score_partitions(blocks[at:at + BLOCKS_AT_ONCE], k, approximate, decimals, scored),
                                   RECOMMENDATION_SCHEMA)
             for at in range(0, max(1, len(blocks)), BLOCKS_AT_ONCE)]
    if len(parts) == 1:
        return parts[0]
    best = Window.partitionBy("model_version", "user_id").orderBy(F.desc("score"), F.asc("movie_id"))
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best).cast("int"))
            .where(F.col("rank") <= k))


def attach_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Adds title from the catalog, NULL when the catalog lacks the movie; no row dropped."""
    titles = checked_broadcast(movies.select("movie_id", "title"), MAX_BROADCAST_MOVIES)
    return recs.join(titles, "movie_id", "left").select(*recs.columns, "title")
