"""Text operators against plain Python versions, on small rows made up for these tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm import line_dedup, pieces, quality_rules, simhash

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, signals string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

SHARED = "This footer stands under every page."
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h i j k",
    "again and again we say it " * 40,
    "ÉCOLE Straße ÀÉ\u00a0x\u2003y\x85z plain words # * | <b> $5 % & more of them here to count",
    f"first line\n{SHARED}\n\nlast line", f"other\n  {SHARED.upper()}\t\nmore", f"{SHARED}\n{SHARED}", SHARED,
    "same line of some length\nsame line of some length\nsame line of some length\nend",
    "word " * 3000 + "\n" + " ".join(map(str, range(5000))),
    "the quick brown fox jumps over the lazy dog and runs far away from here",
    "the quick brown fox jumps over the lazy dog and runs far away from here",
    "\x00 nul and 😀 emoji\r\nwindows line",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", None, "own") for i, t in enumerate(TEXTS)]
    rows += [rows[7], (None, TEXTS[8], None, None, 5, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_signals_match_a_plain_count(docs):
    got = quality_rules.with_signals(docs.select("text")).collect()
    for row in got:
        text, s = row["text"] or "", row["signals"]
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))
        assert s["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_cutoffs_are_the_strictest_with_a_proven_rejection_rate(spark):
    # 4,000 good documents per language; the share of symbols reaches 0.5 in 'xx' and stays near 0 in 'en'.
    holdout = spark.range(8000).select(
        F.when(F.col("id") % 2 == 0, "en").otherwise("xx").alias("stratum"), F.col("id").alias("text_hash"),
        F.when(F.col("id") % 2 == 0, 0.001).otherwise(F.col("id") / 16000).alias("symbol_share"),
        F.lit(0.0).alias("dup_line_share"), F.lit(0.0).alias("repeat_share")
    ).unionByName(spark.createDataFrame([("rare", -1, 0.0, 0.0, 0.0)],
                                        "stratum string, text_hash long, symbol_share double, dup_line_share double, repeat_share double"))
    got = {r["stratum"]: r for r in quality_rules.safe_cutoffs(holdout).collect()}
    assert set(got) == {"en", "xx"}, "a stratum with one label proves nothing"
    assert got["en"]["max_symbol_share"] == quality_rules.CUTOFFS[-1]

    def proven(n, k, rate, doubt):
        p, below = (1 - rate) ** n, 0.0
        for i in range(k + 1):
            below += p
            p *= (n - i) / (i + 1) * rate / (1 - rate)
        return below <= doubt

    rate, doubt = quality_rules.MAX_FALSE_REJECTION / 3, (1 - quality_rules.CONFIDENCE) / 6
    safe = [c for c in quality_rules.CUTOFFS
            if proven(4000, sum(i / 16000 > c for i in range(1, 8000, 2)), rate, doubt)]
    assert got["xx"]["max_symbol_share"] == min(safe)


def test_quality_rules_keep_columns_and_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1), (None, 1), (4, None)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert Counter(r["doc_id"] for r in rows) == {4: 1, 6: 1, 7: 2, 13: 1, 14: 1}
    assert {r["signals"] for r in rows} == {"own"}
    assert quality_rules.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def expected_lines(rows):
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == (-1 if doc is None else doc)]
        found.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("batches", [1, 6])
def test_shared_lines_stay_in_the_last_document_only(docs, batches):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = line_dedup.drop_shared_lines(docs, batches).select("doc_id", "text", "n_lines", "n_dropped")
    assert rows_of(got) == expected_lines(rows)
    cleaned = line_dedup.clean_documents(docs.withColumn("n_lines", F.lit("own")))
    assert {r["n_lines"] for r in cleaned.collect()} == {"own"} and cleaned.columns == [*docs.columns, "n_lines"]
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version():
    for text in TEXTS:
        assert simhash.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(7)
    near = [int(v) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False))
            for v in rng.integers(0, 2 ** 64, 200, dtype=np.uint64) for _ in range(6)]
    values = np.unique(np.array(near + [0, 2 ** 64 - 1], dtype=np.uint64))
    for x in (values, values[:1], values[:0]):
        close = {(i, j) for i in range(len(x)) for j in range(i, len(x)) if (x[i] ^ x[j]).item().bit_count() <= 4}
        for equal in (0, 12):
            got = {tuple(sorted(p)) for i, j in simhash.close_pairs(x, 4, equal) for p in zip(i.tolist(), j.tolist())}
            assert got <= close
            assert got >= {(i, j) for i, j in close if int(x[i] ^ x[j]) >> 64 - equal == 0}


def test_every_close_pair_is_linked(spark):
    rng = np.random.default_rng(11)
    pairs = [(int(v), int(v) ^ sum(1 << int(b) for b in rng.choice(64, 4, replace=False)))
             for v in rng.integers(0, 2 ** 64, 500, dtype=np.uint64)]
    signed = [[v - (v >> 63 << 64) for v in pair] for pair in pairs]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for pair in signed for v in pair], "fp long"))
    assert {frozenset(r) for r in links.collect()} == set(map(frozenset, signed))


def test_near_duplicates_form_components_and_leave_one(spark, docs):
    chain = [sum(1 << b for b in range(4 * k)) for k in range(16)]  # each 4 bits from the next
    links = simhash.link_fingerprints(spark.createDataFrame([(c - (c >> 63 << 64),) for c in chain], "fp long"))
    roots = simhash.component_roots(links).collect()
    assert len(roots) == 15 and len({r["root"] for r in roots}) == 1
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    fps = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (fps[i] ^ fps[j]).bit_count() <= 4) for i in range(len(rows))]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_token_ids_are_the_model_s_own_and_decode_to_the_text(docs):
    codec = pieces.Codec(pieces.read_model())
    for giant in (10 ** 9, 500):  # nothing cut; everything longer than 500 characters cut
        coded = pieces.decode_ids(pieces.encode_texts(docs, giant_chars=giant)).collect()
        assert len(coded) == docs.count()
        for row in coded:
            assert row["token_ids"] == codec.whole.encode(row["text"] or "")
            assert row["decoded"] == (row["text"] or "")


@pytest.mark.parametrize("chunk", [1, 7, 90])
def test_scan_over_chunks_gives_the_ids_of_the_whole(chunk):
    # Made-up text without word ends to cut at, and with runs that pieces can divide in many ways.
    codec = pieces.Codec(pieces.read_model())
    rng = np.random.default_rng(chunk)
    parts = ["a", "    ", "the", " ", "\n", "é", "世界", "😀", "aaaa", "ing", "==", "ooo", "▁", "0", "12"]
    for text in ["".join(rng.choice(parts, 200)), "a" * 300, " " * 90, "世" * 50, "x"]:
        spaced = (" " + text).replace("▁", " ")
        steps = [codec.transfer(spaced, at, min(len(spaced), at + chunk)) for at in range(0, len(spaced), chunk)]
        steps[-1] = [(a, b) for a, b in steps[-1] if b[0] == len(spaced)]
        ends = pieces.cuts(steps)
        got = [i for a, b in zip(ends, ends[1:]) for i in codec.part.encode(spaced[a:b])]
        assert got == codec.whole.encode(text) == codec.encode(text)


def test_columns_of_any_name_come_through_unchanged(spark):
    names = ["_row", "_doc", "_text_hash", "text_hash", "id", "given", "lost", "kept", "signals", "position", "token_ids"]
    texts = ["some words of a text that is long enough to be kept here", "a line that three documents share\nown one", None, ""]
    texts += [f"a line that three documents share\nand number {i} with words of its own to tell it apart" for i in range(4)]
    docs = spark.createDataFrame([(i, t, "en", *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    for changed in (quality_rules.keep_good(docs, labels), line_dedup.clean_documents(docs), simhash.keep_one_of_each(docs),
                    pieces.encode_texts(docs), pieces.encode_texts(docs, giant_chars=20, order="doc_id")):
        rows = changed.collect()
        assert rows and changed.columns == docs.columns
        assert all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names if n != "token_ids")


def test_texts_with_very_many_shared_lines(spark):
    # Made-up lines; all but the first of each text are shared.
    lines = [f"shared line number {i} of a very long text" for i in range(100_000)]
    docs = spark.createDataFrame([(i, "\n".join([f"text {i}", *lines])) for i in range(3)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert [got[i]["text"] for i in range(2)] == ["text 0", "text 1"] and got[2]["text"].endswith(lines[-1])
    assert [got[i]["n_dropped"] for i in range(3)] == [100_000, 100_000, 0]
