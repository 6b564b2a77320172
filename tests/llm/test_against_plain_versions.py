"""URL rules, shards, conversations and near-duplicate groups against plain Python, on random small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from reelrank.llm import chat, sharding, simhash, url_rules


def test_url_verdicts_equal_a_search_through_all_rules(spark):
    rng = random.Random(1)
    labels, paths = ["a", "b", "c", "org"], ["", "/", "/x", "/x/", "/x/y", "/xy"]
    rules = sorted({(".".join(rng.choices(labels, k=rng.randint(1, 3))), rng.choice(paths)) for _ in range(25)})
    rules = [(host, path, rng.choice(["allow", "block"])) for host, path in rules]
    urls = ["http://" + ".".join(rng.choices(labels + ["A"], k=rng.randint(1, 4))) + rng.choice(paths) + rng.choice(["", "z", "?q", "#f"])
            for _ in range(500)]

    def plain(url):
        host, path = re.match(r"http://([^/?#]*)([^?#]*)", url).groups()
        host = host.lower()
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
        return (best[0] + best[1], best[2]) if best else (None, "allow")

    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert Counter((r["url"], r["rule"], r["verdict"]) for r in got) == Counter((u, *plain(u)) for u in urls)


def test_shards_equal_cuts_through_the_running_total(spark):
    rng = random.Random(2)
    rows = [(doc_id, rng.choice([16, 20, 300, 5000])) for doc_id in rng.sample(range(10_000), 3000)]
    total, before, slots, want = sum(size for _, size in rows), 0, Counter(), {}
    for doc_id, size in sorted(rows):
        shard = min(6, int((before + size / 2) * 7 / total))
        want[doc_id] = (shard, slots[shard])
        slots[shard] += 1
        before += size
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, size long").repartition(5), 7).collect()
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in got} == want


def test_kept_conversations_are_those_that_begin_no_other(spark):
    rng = random.Random(3)
    chats = {conv: tuple((rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(rng.randint(1, 5))) for conv in range(400)}
    rows = [(conv, turn, role, text) for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    copies = defaultdict(list)
    for conv, turns in chats.items():
        copies[turns].append(conv)
    want = {min(convs): (len(convs), len(turns)) for turns, convs in copies.items()
            if not any(len(other) > len(turns) and other[:len(turns)] == turns for other in copies)}
    got = chat.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6))
    assert {r["conv_id"]: (r["n_copies"], r["n_turns"]) for r in got.collect()} == want


def test_every_document_gets_the_smallest_id_that_links_reach(spark, tmp_path):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(25)]
    rows = [(i, None if i % 40 == 7 else " ".join(w if rng.random() < 0.995 else "other" for w in rng.choice(texts).split(" "))) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    prints = {doc_id: simhash.fingerprint(text) % 2 ** 64 for doc_id, text in rows}
    smallest = {doc_id: doc_id for doc_id in prints}
    while True:
        after = {a: min(smallest[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if after == smallest:
            break
        smallest = after
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.group_near_duplicates(spark, str(tmp_path)).collect()}
    assert got == {d: (f"{prints[d]:016x}", smallest[d]) for d in prints} and len(set(smallest.values())) < 200
