"""Resampling towards a target, against a plain Python version on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import resampling


def _plain(docs, target, max_words, buckets, percent, min_words, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                       for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]

    s = Counter(b for _, text in docs for b in features(text)[1])
    t = Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = {}
    for doc_id, text in docs:
        words, own = features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, len(words)]
    able = sorted((-r[2], doc_id) for doc_id, r in rows.items() if r[4] >= min_words)
    for rank, (_, doc_id) in enumerate(able[:len(able) * percent // 100], 1):
        rows[doc_id][3] = rank
    return {(doc_id, *r[:4]) for doc_id, r in rows.items()}


@pytest.mark.parametrize("max_words, batch", [(1, 1 << 18), (3, 64)])
def test_draw_equals_the_plain_version(spark, monkeypatch, max_words, batch):
    monkeypatch.setattr(resampling, "BATCH", batch)
    rng = random.Random(1)
    vocabulary = ["The", "river", "É", "é", "日本", "x1", "it's", "🙂", "a-b", "\x00", "[", "`", "~"] + [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 25, 90])))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "w1 " * 3000), (203, docs[0][1])]
    target = [" ".join(rng.choices(vocabulary[:40], k=50)) for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, rank string").repartition(5)
    weighed = resampling.weigh_documents(frame, spark.createDataFrame([(t,) for t in target], "text string"), max_words, 97)
    got = resampling.draw_documents(weighed, 30, 20, 7)
    assert got.columns == ["doc_id", "text", "importance", "score", "rank"]
    assert {(r["doc_id"], r["importance"]["n_features"], r["importance"]["weight"], r["score"], r["rank"])
            for r in got.collect()} == _plain(docs, target, max_words, 97, 30, 20, 7)


def test_features_with_one_key_keep_slots_of_their_own(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda feature: len(feature))
    features = [b"aa", b"bb", b"aa", b"c", b"bb", b"dd"]
    known = resampling.FeatureTable(10)
    slots = known.intern(features)
    assert len(set(slots.tolist())) == 4 and slots[0] == slots[2] and slots[1] == slots[4]
    assert known.count[slots].tolist() == [2, 2, 2, 1, 2, 1]
    assert np.array_equal(known.bucket[slots], [zlib.crc32(f) % 10 for f in features])


def test_empty_tables_draw_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw_documents(resampling.weigh_documents(none, none)).count() == 0
    some = spark.createDataFrame([(None, "word " * 30), (None, "word " * 30), (1, None)], "doc_id long, text string")
    drawn = resampling.draw_documents(resampling.weigh_documents(some, none), percent=50).collect()
    assert sorted(r["rank"] or 0 for r in drawn) == [0, 0, 1]
