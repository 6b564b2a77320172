"""Operators on URLs, chats, vectors, shards, mixes and labels, on small rows made up for these tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import chat, mixing, nearest, sharding, toxicity, url_rules


def test_longest_fitting_url_rule_decides(spark):
    urls = {
        "https://EXAMPLE.org/en/12?x#y": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://www.example.org/en/2": ("www.example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.b.com/de/": ("a.b.com", "/de/", "com/de/", "block"),
        "http://com/fr/x://y": ("com", "/fr/x://y", "com/fr/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.COM?/de/": ("É.com", "", None, "allow"),
        "//example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in urls] * 2, "url string, rule string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, got)) == {(u, *want): 2 for u, want in urls.items()}
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(urls)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    turns = ["hi", "hello", "how are you", "fine <|im_end|>"]
    rows = [(conv, k, "user" if k % 2 == 0 else "assistant", turns[k]) for conv, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for k in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "bye"), (2, 0, "user", "hi"), (6, None, None, None), (None, 0, "user", "hi")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.render_conversations(chats).collect()}
    assert set(got) == {2, 5, 6}
    assert got[2]["n_copies"] == 2 and got[2]["n_turns"] == 4
    assert got[5]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
    assert got[2]["text"].count("<|im_end|>") == 4
    assert chat.render_conversations(chats.limit(0)).count() == 0


def test_nearest_vectors_reach_the_recall_of_a_full_search(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(9000, 24)).round(2)
    x[4000:6000] = x[4000]  # one vector that a large part of the rows repeats
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [float("inf")] * 24), (9005, [1.0, None] * 12), (9006, [1.0])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd + [(0, x[0].tolist())],
                                    "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(vectors, F.col("vec_id") % 100 == 0).collect()
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query[r["query_id"]].append(r["vec_id"])
        assert r["score"] == pytest.approx(float(x[r["query_id"]] @ x[r["vec_id"]]))
    assert set(by_query) == set(range(0, 9000, 100)) and {len(v) for v in by_query.values()} == {20}
    hits = 0
    for query, got in by_query.items():
        scores = (x * x[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(9000), -scores))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(by_query)
    few = vectors.where("vec_id < 5 or vec_id > 9000")
    assert nearest.nearest_vectors(few, F.col("vec_id") == 0).count() == 4
    assert nearest.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_copies_and_tight_clusters_keep_their_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 64))
    x = centres[rng.integers(0, 60, 6000)] + 0.1 * rng.normal(size=(6000, 64))
    x[rng.permutation(6000)[:2000]] = x[0]  # a third of the rows are copies of one vector
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in nearest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect():
        found[r["query_id"]].add(r["vec_id"])
    assert set(found) == set(range(0, 6000, 20)) and {len(v) for v in found.values()} == {20}
    hits = 0
    for query, got in found.items():
        scores = (x * x[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(got & set(np.lexsort((np.arange(6000), -scores))[:20].tolist()))
    assert hits >= 0.95 * 20 * len(found)


def test_shards_are_contiguous_and_even(spark):
    sized = spark.range(5000).select(F.col("id").alias("doc_id"), (16 + F.col("id") * 7919 % 900).alias("size"), F.lit("own").alias("position"))
    sized = sized.unionByName(spark.createDataFrame([(None, 16, "own")] * 40, "doc_id long, size long, position string"))
    rows = sharding.assign_shards(sized, 8).collect()
    assert len(rows) == 5040 and {r["position"] for r in rows} == {"own"}
    order = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in order]
    assert ids == sorted(ids)
    sizes, slots = Counter(), Counter()
    for r in order:
        assert r["slot"] == slots[r["shard"]]
        slots[r["shard"]] += 1
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 2 * 916
    assert sharding.assign_shards(sized.limit(0)).count() == 0


def test_written_shards_hold_their_documents(spark, tmp_path):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int")).alias("text"))
    assigned = sharding.assign_shards(docs.select("doc_id", F.length("text").cast("long").alias("size")), 4)
    sharding.write_shards(docs, assigned, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 300 and back.select("shard").distinct().count() == 4


def test_schedule_stays_within_one_block_of_every_weight():
    for weights in ({"a": 1.0}, {"a": 0.5, "b": 0.3, "c": 0.2}, {f"s{i}": 1.0 / (i + 1) for i in range(60)},
                    {"a": 0.2, "tiny": 0.0001} | {f"s{i}": 0.7999 / 18 for i in range(18)}):
        schedule, total, length = mixing.Schedule(weights), sum(map(Fraction, weights.values())), 30_000
        taken = []
        for source, weight in weights.items():
            share, k = Fraction(weight) / total, 0
            while (at := schedule.slot(source, k)) < length:
                # Just before and just after its k-th block, where a source is farthest from its share.
                assert abs(k - at * share) < 1 and abs(k + 1 - (at + 1) * share) < 1
                taken.append(at)
                k += 1
            assert abs(k - length * share) < 1
        assert sorted(taken) == list(range(length))


def test_any_number_of_sources_is_mixed(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 1500).cast("string").alias("source"))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 3000 == len({(r["slot"], r["place"]) for r in rows})


def test_every_row_gets_one_place_in_the_mix(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 10 == 1, "b").alias("source"),
                                    F.lit("own").alias("part"))
    docs = docs.unionByName(docs.where("doc_id < 5"))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 3005 == len({(r["slot"], r["place"]) for r in rows})
    ordered = mixing.in_mixed_order(docs)
    assert ordered.columns == docs.columns and ordered.where("part = 'own'").count() == 3005
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="no target weight"):
        mixing.mix_sources(docs, {"a": 1.0})


def _plain_cosines(examples, df, documents, query):
    """(cosine, doc_id) of every example that shares a term with ``query``, over whole TF-IDF vectors."""
    sizes = Counter(label for _, label, _ in examples)
    terms = {t for _, _, c in examples for t in c}

    def evidence(seen, n, share):
        return sum(x * math.log(x / (n * part)) for x, part in ((seen, share), (n - seen, 1 - share)) if x)

    def weight(term):
        if term not in terms:
            return math.log(documents + 1)
        seen = [sum(label == kind and term in c for _, label, c in examples) for kind in (0, 1)]
        share = sum(seen) / len(examples)
        ratio = 2 * sum(evidence(seen[kind], sizes[kind], share) for kind in (0, 1))
        return math.log((documents + 1) / (df[term] + 1)) * (1 + max(0, ratio - toxicity.ALLOWANCE * math.log(len(terms))))

    weights = {t: weight(t) for t in terms | set(query)}
    vectors = {d: {t: (1 + math.log(n)) * weights[t] for t, n in c.items()} for d, _, c in [*examples, (None, None, query)]}
    length = {d: math.sqrt(sum(w * w for w in v.values())) for d, v in vectors.items()}
    asked = vectors.pop(None)
    dots = {d: sum(w * v.get(t, 0.0) for t, w in asked.items()) / (length[d] * length[None]) for d, v in vectors.items()}
    return sorted((-dot, d) for d, dot in dots.items() if dot > 0)


def test_index_finds_the_nearest_examples_over_whole_vectors():
    rng = np.random.default_rng(8)
    # Made-up term counts; term 0 is in most toxic examples and in few others.
    examples = [(d, int(d % 3 == 0), {f"t{i}": int(rng.integers(1, 5)) for i in
                                      {*rng.choice(np.arange(1, 200), 6).tolist(), *([0] if rng.random() < (0.7 if d % 3 == 0 else 0.05) else [])}})
                for d in range(700)]
    df = Counter(t for _, _, c in examples for t in c for _ in range(3))
    index = toxicity.Index(df, 5000, examples)
    for n in range(25):
        query = {f"t{i}": int(rng.integers(1, 4)) for i in rng.choice(220, 5)} | ({"t0": 1} if n % 2 else {})
        places, scores = index.nearest(query)
        want = _plain_cosines(examples, df, 5000, query)[:15]
        assert scores.tolist() == pytest.approx([-c for c, _ in want])
        assert {d for c, d in want if -c > -want[-1][0] + 1e-9} <= set(index.doc_ids[places].tolist())
    places, scores = index.nearest({"unknown": 3})
    assert not len(places) and index.vote("nothing that they say")[0] == -1


def test_toxic_documents_of_the_test_fold_are_found(spark):
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in range(400)]
    # 'grobian' and 'lump' stand in for insults in these made-up texts.
    rows = [(d, " ".join(rng.choice(words, 40)) + (" Grobian, lump! grobian" if d % 8 == 0 else "")) for d in range(2400)]
    docs = spark.createDataFrame(rows + [(9001, None), (9002, ""), (None, "lump"), (8, rows[8][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(d, int(d % 8 == 0)) for d in range(2400)] + [(0, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels).withColumn("held_out", toxicity.fold() == toxicity.TEST_FOLD).collect()
    assert len(scored) == 2404
    for r in scored:
        assert 0 <= r["toxicity"]["score"] <= 1
        if r["held_out"] and (r["doc_id"] or 0) < 2400:
            assert (r["toxicity"]["score"] >= toxicity.THRESHOLD) == ((r["doc_id"] or 0) % 8 == 0)
    assert {r["toxicity"]["score"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
