"""Phrase mining against a plain count, on small texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelrank.llm import phrases


def _plain(rows, max_words, min_count, percent, top):
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        total, scored = sum(c for p, c in own.items() if " " not in p), []
        often = {tuple(p.split(" ")): c for p, c in own.items() if " " in p and c >= min_count}
        for words, a in often.items():
            if any(100 * c >= percent * a and any(w[i:i + len(words)] == words for i in range(len(w)))
                   for w, c in often.items() if len(w) > len(words)):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (own[" ".join(words[:k])] * own[" ".join(words[k:])]), k,
                                  own[" ".join(words[:k])], own[" ".join(words[k:])]) for k in range(1, len(words)))
            scored.append((-score, -a, " ".join(words).encode(), l, r))
        found += [(lang, k + 1, p.decode(), -a, l, r, total, -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("max_words, shards", [(3, 4), (4, 1), (2, 20)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, max_words, shards):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 300)
    rng = random.Random(max_words)
    words = ["New", "york", "city", "É", "é", "日本", "a", "b", "\x00", "\x1c", "the", "of", "🙂", "ﬁ"]
    rows = [(rng.choice(["en", "de", None, "und"]),
             "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", " ", ". ", "\n", ",", " \x0b"]) for _ in range(rng.choice([0, 3, 40]))))
            for _ in range(400)]
    rows += [("en", None), ("en", ""), ("en", "ab ab ab " * 400), ("xx", "x y")] + [("en", "one and the same text")] * 30
    docs = spark.createDataFrame([(*r, "own") for r in rows], "lang string, text string, phrase string").repartition(6)
    counts = phrases.count_phrases(docs, max_words, 10, shards, filter_power=12)
    got = phrases.score_phrases(counts, top=60).collect()
    assert sorted(map(tuple, got)) == _plain(rows, max_words, 10, 50, 60)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3 * 10 ** 12 + 7, 4 * 10 ** 12 + 1, 5 * 10 ** 12 + 3
    counts = spark.createDataFrame([("en", 0, "", 10 ** 14), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)],
                                   "lang string, size int, phrase string, n long")
    assert phrases.score_phrases(counts).collect()[0]["score"] == 10 ** 6 * a * a // (l * r)
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.score_phrases(phrases.count_phrases(empty, filter_power=12)).count() == 0
