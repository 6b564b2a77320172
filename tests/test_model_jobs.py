"""The factor-model jobs agree with their plain-SQL statements."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.operators import factors
from reelrank.operators.factors import _top_k_block
from reelrank.plans import model_sql as sql
from reelrank.plans import slices, stream_jobs

from .conftest import dataset


def test_replayed_holdout_finds_the_time_split_once(spark, monkeypatch):
    found, find = [], slices.find_split_point
    monkeypatch.setattr(slices, "find_split_point", lambda *args: found.append(args) or find(*args))
    assert stream_jobs.serve_replayed_holdout(spark, dataset("sf0.001")).count() > 0
    assert len(found) == 1


def test_top_k_block_breaks_ties_by_movie_id():
    ids = np.array([3, 5, 8, 11, 20], dtype=np.int64)
    movies = np.array([[1.0], [2.0], [2.0], [0.0], [2.0]])
    users = np.array([[1.0], [0.0], [-1.0]])
    pos, score = _top_k_block(ids, movies, users, 3)
    assert ids[pos].tolist() == [[5, 8, 20], [3, 5, 8], [11, 3, 5]]
    assert score.tolist() == [[2.0, 2.0, 2.0], [0.0, 0.0, 0.0], [0.0, -1.0, -2.0]]


def test_top_k_block_with_fewer_movies_than_k():
    ids = np.array([7, 9], dtype=np.int64)
    pos, score = _top_k_block(ids, np.array([[1.0], [3.0]]), np.array([[1.0]]), 5)
    assert ids[pos].tolist() == [[9, 7]]


def test_search_by_length_finds_the_exact_lists_and_scores_few_pairs(spark, monkeypatch):
    # Made-up vectors: a few long movie vectors, many short ones, and ties.
    monkeypatch.setattr(factors, "SHELF", 50)
    rng = np.random.default_rng(2)
    movies = (rng.normal(size=(2000, 6)) * rng.pareto(3, size=(2000, 1))).round(1)
    users = np.vstack([rng.normal(size=(300, 6)).round(1), np.zeros((1, 6))])
    ids = np.sort(rng.permutation(10_000)[:2000])
    frames = [spark.createDataFrame([(i, v.tolist(), 1) for i, v in zip(keys, rows)], f"{name} long, features array<double>, model_version int")
              for keys, rows, name in ((range(301), users, "user_id"), (ids.tolist(), movies, "movie_id"))]
    scored = spark.sparkContext.accumulator(0)
    got = factors.recommend_top_k(*frames, 5, scored=scored).orderBy("user_id", "rank").collect()
    assert 0 < scored.value < 0.5 * 301 * 2000
    pos, score = _top_k_block(ids, movies, users, 5)
    assert [r["movie_id"] for r in got] == ids[pos].reshape(-1).tolist()
    assert np.allclose([r["score"] for r in got], score.reshape(-1))
    # In single precision only near-tied movies may change places, and as few pairs are scored.
    exact, near = scored.value, factors.recommend_top_k(*frames, 5, approximate=True, scored=scored).orderBy("user_id", "rank").collect()
    assert np.allclose([r["score"] for r in near], score.reshape(-1), atol=1e-5)
    assert exact < scored.value < 2.1 * exact


def _made_up_frames(spark, users, movies):
    return [spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], f"{name} long, features array<float>, model_version int")
            for rows, name in ((users, "user_id"), (movies, "movie_id"))]


def test_search_scores_few_pairs_when_all_vectors_have_the_same_length(spark):
    # Made-up vectors on the unit sphere: their length says nothing about who is worth scoring.
    rng = np.random.default_rng(4)
    movies, users = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (rng.normal(size=(20_000, 4)), rng.normal(size=(200, 4))))
    frames, scored = _made_up_frames(spark, users, movies), spark.sparkContext.accumulator(0)
    got = factors.recommend_top_k(*frames, 5, scored=scored).orderBy("user_id", "rank").collect()
    single = [v.astype(np.float32).astype(np.float64) for v in (movies, users)]
    pos, score = _top_k_block(np.arange(20_000), *single, 5)
    assert [r["movie_id"] for r in got] == pos.reshape(-1).tolist()
    assert np.allclose([r["score"] for r in got], score.reshape(-1))
    assert 0 < scored.value < 0.25 * 200 * 20_000


def test_lists_over_several_blocks_need_no_merge_until_a_task_has_too_many(spark, monkeypatch):
    rng = np.random.default_rng(5)  # Made-up whole numbers, so that many scores tie.
    frames = _made_up_frames(spark, rng.integers(-2, 3, (40, 3)) * 1.0, rng.integers(-2, 3, (600, 3)) * 1.0)
    one = sorted(map(tuple, factors.recommend_top_k(*frames, 5).collect()))
    monkeypatch.setattr(factors, "MAX_BROADCAST_MOVIES", 100)
    several = factors.recommend_top_k(*frames, 5)
    assert "Window" not in several._jdf.queryExecution().toString()
    assert sorted(map(tuple, several.collect())) == one
    monkeypatch.setattr(factors, "BLOCKS_AT_ONCE", 2)
    assert sorted(map(tuple, factors.recommend_top_k(*frames, 5).collect())) == one


def test_search_scores_few_of_many_unlike_movies():
    rng = np.random.default_rng(3)
    vectors, users = rng.uniform(-1, 1, (60_000, 8)), rng.uniform(-1, 1, (200, 8))
    vectors[30_000:30_050], users[7] = vectors[5], 0  # ties go to the smallest ids
    found, best = np.full((200, 5), np.iinfo(np.int64).max), np.full((200, 5), -np.inf)
    ids = np.arange(60_000) * 3
    pairs = factors._top_k_search(factors._grouped(ids, vectors), users, found, best)
    scores = np.einsum("ij,kj->ik", users, vectors)
    order = np.argsort(-scores.round(12), axis=1, kind="stable")[:, :5]
    assert (found == ids[order]).all() and np.allclose(best, np.take_along_axis(scores, order, axis=1))
    assert pairs < 0.05 * scores.size
