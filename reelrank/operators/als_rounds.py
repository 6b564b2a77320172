"""Alternating least squares for several regularizations at once.

Separate fits of one rating table each deal the ratings out anew. Here they are dealt out once
and stay where they are, each user's ratings together. A round sends each part of the users the
vectors of the movies that they rated; the part solves its users and sends back the movies' sums,
from which the movies are solved. Every regularization has its own vectors, which travel
together, and the models after fewer rounds are those on the way.

The start is that of Spark's ``ALS`` and so are the rounds (movies first, then users; vectors
in single precision), so a model is the one that ``ALS`` fits, up to rounding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ratings that one part of the users holds at most, unless a single user has more.
PART_RATINGS = 16_000_000

# Ratings, times models, worked on at a time inside a part.
SLICE_RATINGS = 1_500_000

# Scored pairs, times models, handed on at a time.
SCORED_AT_ONCE = 2_000_000

# Rounds after which the vectors are checkpointed, which lets go of earlier shuffles.
CHECKPOINT_ROUNDS = 10


def _own(part: int) -> int:
    return part


def _packed(columns: list[str], parts: int):
    """mapInPandas body: rows as one record of arrays for each part, by the first column."""

    def run(batches):
        held, size = [], 0
        for pdf in batches:
            if len(pdf):
                held.append([np.stack(pdf[c]) if pdf[c].dtype == object else pdf[c].to_numpy() for c in columns])
            size += len(pdf)
            if size >= SLICE_RATINGS:
                yield from flush(held)
                held, size = [], 0
        yield from flush(held)

    def flush(held):
        if held:
            arrays = [np.concatenate(a) for a in zip(*held)]
            part = arrays[0] % parts
            for p in np.unique(part):
                yield pd.DataFrame({"part": [p], **{c: [a[part == p].tobytes()] for c, a in zip(columns, arrays)}})

    return run


def _deal(rows: DataFrame, parts: int) -> RDD:
    """(part, arrays) of ``rows``, whose first column decides the part."""
    columns = rows.columns
    packed = rows.mapInPandas(_packed(columns, parts), "part int, " + ", ".join(f"{c} binary" for c in columns))
    return packed.rdd.map(lambda r: (r[0], tuple(r[1:]))).partitionBy(parts, _own)


def _user_part(records):
    """One part's ratings by user, with the movies that it needs, grouped by the movies' part."""
    records = [(p, r) for p, r in records]
    user, movie, rating = (np.concatenate([np.frombuffer(r[i], t) for _, r in records] or [np.empty(0, t)])
                           for i, t in enumerate((np.int32, np.int32, np.float32)))
    order = np.argsort(user, kind="stable")
    ids, starts = np.unique(user[order], return_index=True)
    movies, place = np.unique(movie, return_inverse=True)
    yield ids, np.append(starts, len(user)), movies, place[order].astype(np.int32), rating[order]


def _solve(gram: np.ndarray, rhs: np.ndarray, n: np.ndarray, lams: np.ndarray) -> np.ndarray:
    """Vectors (id, model, rank) of (G + lam n I) x = b; ``gram`` holds upper triangles."""
    rank, penalty = rhs.shape[2], n[:, None] * lams
    if rank == 1:
        below = gram + penalty[:, :, None]
        return np.divide(rhs, below, out=np.zeros_like(rhs), where=below != 0).astype(np.float32)
    up = np.triu_indices(rank)
    a = np.zeros((*rhs.shape, rank))
    a[:, :, up[0], up[1]] = a[:, :, up[1], up[0]] = gram
    a += penalty[:, :, None, None] * np.eye(rank)
    return (np.linalg.pinv(a, rcond=1e-12, hermitian=True) @ rhs[..., None])[..., 0].astype(np.float32)


def _terms(vectors: np.ndarray, rating: np.ndarray) -> np.ndarray:
    """Each rating's share of the sums: products of the vector's components, then rating times vector."""
    i, j = np.triu_indices(vectors.shape[2])
    vectors = vectors.astype(np.float64)
    return np.concatenate([vectors[:, :, i] * vectors[:, :, j], vectors * rating[:, None, None]], axis=2)


def _slices(starts: np.ndarray, models: int):
    """Ranges of users whose ratings fit into memory for all models."""
    at = 0
    while at < len(starts) - 1:
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_RATINGS // models, side="right")) - 1)
        yield at, to
        at = to


def _find(ids: np.ndarray, vectors: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether there is a vector for each id ``wanted``, and the vectors (any for the others)."""
    if not len(ids):
        return np.zeros(len(wanted), bool), np.zeros((len(wanted), *vectors.shape[1:]), vectors.dtype)
    place = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return ids[place] == wanted, vectors[place]


def _joined(packed: list[tuple[bytes, bytes]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and their vectors from records of both."""
    ids, vectors = (np.frombuffer(b"".join(r[i] for r in packed), t) for i, t in enumerate((np.int32, np.float32)))
    order = np.argsort(ids)
    return ids[order], vectors.reshape(len(ids), width)[order]


@dataclass
class Rounds:
    """Ratings dealt out for alternating rounds; ``lams`` has one regularization for each model."""

    train: DataFrame
    lams: list[float]
    rank: int = 1
    vectors: tuple[RDD, ...] = ()

    def __post_init__(self) -> None:
        context = self.train.sparkSession.sparkContext
        n = self.train.count()
        self.parts = parts = max(context.defaultParallelism, -(-n // PART_RATINGS))
        rows = self.train.select(F.col("user"), F.col("item"), F.col("rating").cast("float").alias("rating"))
        self.users = _deal(rows, parts).mapPartitions(_user_part, True).persist(StorageLevel.MEMORY_AND_DISK)

        def needed(index, records):
            for _, _, movies, place, _ in records:
                n = np.bincount(place, minlength=len(movies))
                for m in range(parts):
                    yield m, (index, movies[movies % parts == m], n[movies % parts == m])

        def movie_part(records):
            asked = {p: (ids, n) for _, (p, ids, n) in records}
            ids = np.unique(np.concatenate([a[0] for a in asked.values()]))
            places = {p: np.searchsorted(ids, a[0]).astype(np.int32) for p, a in asked.items()}
            total = np.zeros(len(ids))
            for p, (_, n) in asked.items():
                total[places[p]] += n
            yield ids, total, places

        self.movies = (self.users.mapPartitionsWithIndex(needed).partitionBy(parts, _own)
                       .mapPartitions(movie_part, True).persist(StorageLevel.MEMORY_AND_DISK))

    def release(self) -> None:
        self.train.unpersist()
        self.users.unpersist()
        self.movies.unpersist()
        for vectors in self.vectors:
            vectors.unpersist()

    def _on_users(self, sent: list[RDD], first: bool = False, send: bool = True) -> RDD:
        """Solves the users from the movie vectors ``sent`` (``first``: takes the user vectors sent).

        Sends the movies their sums, or gives the users' vectors; several rounds' vectors make
        as many models each."""
        parts, rank, turns = self.parts, self.rank, len(sent)
        lams = np.tile(self.lams, turns)

        def run(index, records):
            records = iter(records)
            ids, starts, movies, place, rating = next(records)
            if first:
                given = np.zeros((len(ids), 1, rank), np.float32)
                for _, (_, (i, v)) in records:
                    given[np.searchsorted(ids, np.frombuffer(i, np.int32))] = np.frombuffer(v, np.float32).reshape(-1, 1, rank)
            else:
                vectors = np.zeros((len(movies), turns, len(lams) // turns, rank), np.float32)
                for turn, (_, (m, v)) in records:
                    vectors[movies % parts == m, turn] = v
                vectors = vectors.reshape(len(movies), len(lams), rank)
            sums = None
            for at, to in _slices(starts, len(lams)):
                here, n = slice(starts[at], starts[to]), np.diff(starts[at:to + 1])
                if first:
                    solved = given[at:to]
                else:
                    total = np.add.reduceat(_terms(vectors[place[here]], rating[here]), starts[at:to] - starts[at], axis=0)
                    solved = _solve(total[:, :, :-rank], total[:, :, -rank:], n, lams)
                if not send:
                    yield ids[at:to].tobytes(), solved.tobytes()
                    continue
                terms = _terms(np.repeat(solved, n, axis=0), rating[here])
                if sums is None:
                    sums = np.zeros((len(movies), *terms.shape[1:]))
                for i, j in np.ndindex(terms.shape[1:]):
                    sums[:, i, j] += np.bincount(place[here], terms[:, i, j], len(movies))
            if sums is not None:
                # The start has vectors of either sign, whose sums nearly cancel.
                sums = sums if first else sums.astype(np.float32)
                for m in range(parts):
                    yield m, (index, sums[movies % parts == m])

        return self._beside(self.users, sent).mapPartitionsWithIndex(run, not send)

    def _on_movies(self, sums: list[RDD], send: bool = True) -> RDD:
        """Solves the movies from their ``sums``; sends the users' parts the vectors, or gives them."""
        rank, turns, models = self.rank, len(sums), len(self.lams)
        lams = np.tile(self.lams, turns)

        def run(index, records):
            records = iter(records)
            ids, n, places = next(records)
            total = np.zeros((len(ids), turns, models, rank * (rank + 1) // 2 + rank))
            for turn, (_, (p, part)) in records:
                total[places[p], turn] += part
            total = total.reshape(len(ids), len(lams), total.shape[3])
            solved = _solve(total[:, :, :-rank], total[:, :, -rank:], n, lams)
            if not send:
                yield ids.tobytes(), solved.tobytes()
                return
            for p, place in places.items():
                yield p, (index, solved[place])

        return self._beside(self.movies, sums).mapPartitionsWithIndex(run, not send)

    def _beside(self, settled: RDD, sent: list[RDD]) -> RDD:
        """Each part's own record, then what was sent to it, with its place in ``sent``."""
        for turn, messages in enumerate(sent):
            settled = settled.union(messages.mapPartitions(lambda rows, turn=turn: ((turn, row) for row in rows), True))
        return settled

    def _table(self, packed: RDD, models: int) -> DataFrame:
        """(id, features): the vectors of all models, end to end."""
        width = models * self.rank

        def rows(batches):
            for batch in batches:
                for ids, vectors in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                    ids, values = np.frombuffer(ids, np.int32), np.frombuffer(vectors, np.float32)
                    ends = np.arange(0, len(values) + 1, width, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(ends, values)], ["id", "features"])

        table = self.train.sparkSession.createDataFrame(packed.map(lambda r: tuple(map(bytearray, r))), "ids binary, vectors binary")
        return table.mapInArrow(rows, "id int, features array<float>")

    def run(self, start: DataFrame, after: list[int]) -> tuple[DataFrame, DataFrame]:
        """Users and movies, each (id, features), from the user vectors ``start``.

        ``features`` has the vectors of all models end to end: for each number of rounds in
        ``after``, those of each regularization."""
        sent, turns = _deal(start.select("id", "features"), self.parts), {}
        for done in range(1, max(after) + 1):
            sums = self._on_users([sent], first=done == 1).partitionBy(self.parts, _own)
            sent = self._on_movies([sums]).partitionBy(self.parts, _own)
            turns[done] = sums, sent
            if done % CHECKPOINT_ROUNDS == 0 and done < max(after) and sent.context.getCheckpointDir():
                sent.checkpoint()
                sent.count()
            turns = {n: t for n, t in turns.items() if n in after}
        self.models = len(after) * len(self.lams)
        self.vectors = tuple(v.persist(StorageLevel.MEMORY_AND_DISK) for v in (
            self._on_users([turns[n][1] for n in after], send=False), self._on_movies([turns[n][0] for n in after], send=False)))
        return self._table(self.vectors[0], self.models), self._table(self.vectors[1], self.models)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` plus prediction: an array with the value of each model, NULL where the user or the
        movie has no vector.

        The first two columns are the user and the movie, and all columns are numbers without NULL.
        Pairs go to their user's part, which gets the vectors of all its movies once: far less
        than a vector for every pair."""
        parts, models, rank = self.parts, self.models, self.rank
        types = [{"int": np.int32, "bigint": np.int64, "float": np.float32, "double": np.float64}[t] for _, t in pairs.dtypes]
        dealt, (users, movies) = _deal(pairs, parts), self.vectors

        def ask(index, records):
            wanted = [np.unique(np.frombuffer(r[1], types[1])) for _, r in records]
            if wanted:
                wanted = np.unique(np.concatenate(wanted))
                for m in range(parts):
                    yield m, (index, wanted[wanted % parts == m])

        def give(records):
            records = list(records)
            held = [r for r in records if isinstance(r[0], bytes)]
            ids, vectors = _joined(held, models * rank)
            for _, (_, (p, wanted)) in records[len(held):]:
                found, theirs = _find(ids, vectors, wanted)
                yield p, (wanted[found].astype(np.int32).tobytes(), theirs[found].tobytes())

        def score(records):
            held, sent, known = [], [], None
            for turn, record in records:
                if isinstance(turn, bytes):
                    held.append((turn, record))
                elif turn == 0:
                    sent.append(record[1])
                else:
                    known = known or (_joined(held, models * rank), _joined(sent, models * rank))
                    columns = [np.frombuffer(c, t) for c, t in zip(record[1], types)]
                    step = max(1, SCORED_AT_ONCE // models)
                    for at in range(0, len(columns[0]), step):
                        here = [c[at:at + step] for c in columns]
                        (one, u), (other, m) = (_find(*side, ids) for side, ids in zip(known, here))
                        values = (u.astype(np.float64) * m).reshape(len(u), models, rank).sum(axis=2)
                        yield *(c.tobytes() for c in here), (one & other).tobytes(), values.tobytes()

        def rows(batches):
            for batch in batches:
                for *columns, both, values in zip(*(c.to_pylist() for c in batch.columns)):
                    both, values = np.frombuffer(both, bool), np.frombuffer(values, np.float64)
                    ends = np.arange(0, len(values) + 1, models, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.frombuffer(c, t)) for c, t in zip(columns, types)),
                         pa.ListArray.from_arrays(ends, pa.array(values, mask=np.repeat(~both, models)))], names)

        names = [*pairs.columns, "prediction"]
        asked = dealt.mapPartitionsWithIndex(ask).partitionBy(parts, _own)
        given = self._beside(movies, [asked]).mapPartitions(give).partitionBy(parts, _own)
        scored = self._beside(users, [given, dealt]).mapPartitions(score).map(lambda r: tuple(map(bytearray, r)))
        packed = pairs.sparkSession.createDataFrame(scored, ", ".join(f"c{i} binary" for i in range(len(names) + 1)))
        return packed.mapInArrow(rows, ", ".join(f"{c} {t}" for c, t in pairs.dtypes) + ", prediction array<double>")
