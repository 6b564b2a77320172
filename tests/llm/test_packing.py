"""Packing into sequences of several sizes, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import tokenizers

from reelrank.llm import packing


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["the", "Of", " river", "straße", "日本", "🙂", "\n\n", "  ", "12,345", "don't", "<|endoftext|>", "\t", "é"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 40, 300, 1500]))) for _ in range(120)]
    return texts + ["", None, "word " * 30_000, "a" * 20_000, " " * 5_000, texts[0], texts[0]]


def test_ids_are_those_of_the_published_tokenizer():
    ranks = packing.read_ranks()
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in _texts():
        assert packing.encode(text, ranks).tolist() == [*known.encode(text or "", add_special_tokens=False).ids, packing.END]


def test_every_token_lies_in_one_full_sequence(spark):
    texts, ranks = _texts(), packing.read_ranks()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7)],
                                 "doc_id long, text string, window int").repartition(3)
    rows = packing.pack_documents(docs, step_tokens=8192).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["length"] == len(r["token_ids"]) > 0
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    assert set(by_doc) == {*range(len(texts)), None}
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
        ids = [t for r in pieces for t in r["token_ids"]]
        assert ids == packing.encode("no id" if doc_id is None else texts[doc_id], ranks).tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    steps = defaultdict(Counter)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces) + 1)]
        assert [r["offset"] for r in pieces] == ends[:-1]
        assert {r["window"] for r in pieces} == {ends[-1]} and ends[-1] in {1 << k for k in range(12)}
        steps[pieces[0]["window"]][pieces[0]["step"]] += 1
    for window, groups in steps.items():
        assert max(groups.values()) - min(groups.values()) <= 1 and max(groups.values()) * window <= max(8192, window)
    # Most texts stay whole, and most tokens are in the largest windows.
    assert sum(len(p) == 1 for p in by_doc.values()) > len(by_doc) / 2
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_checksums_are_those_of_the_written_ids(spark):
    ids = [[1, 2, 50256], [], [7]]
    frame = spark.createDataFrame([(i,) for i in ids], "ids array<int>").coalesce(1)
    got = [r[0] for r in frame.select(packing.ids_crc32("ids")).collect()]
    assert got == [zlib.crc32(b"".join(i.to_bytes(4, "little") for i in some)) for some in ids]


def test_gaps_are_filled_with_what_fits_best():
    packer = packing.Packer((64, 32))
    for length in (40, 24, 20, 30, 100):
        assert [w for w, _ in packer.add((length, [0] * length))] == [64] * (length // 64)
    assert [[p[2] for p in pieces] for _, pieces in packer.pack()] == [[40, 24], [36, 20, 8]]
    assert packer.tokens == 22
