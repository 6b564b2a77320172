"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

Two fixed base rules reject very short and very repetitive texts. Beyond them, each
signal (symbols per character, repeated lines, repeated passages) may reject a
document only above a cutoff learned per stratum (by default per language) from
labelled holdout documents:

- For every cutoff of a fixed grid, count the good holdout documents it would reject.
- A cutoff is safe when the exact binomial upper bound on its false rejection rate
  stays within the signal's share of the risk. Cutoffs are tested from the most
  lenient to the strictest and stop at the first failure, so testing many costs
  nothing; the confidence is divided by the number of strata and signals tested.
- The strictest safe cutoff applies. The shares add up, so with the stated confidence
  no stratum loses more than ``max_false_rejection`` of its good documents. A stratum
  with too few labels to show this gets no cutoff and keeps what the base rules keep.

Copies of one text are a single holdout document, since repeats are no new evidence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import SPACE_CHARS, SPACE_CLASS, boxed, let, new_folder, pinned, table, unboxed, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SIGNALS = ("symbol_share", "dup_line_share", "repeat_share")
# Candidate cutoffs, most lenient first: each is a fifth below the one before.
CUTOFFS = tuple(round(0.8 ** k, 6) for k in range(1, 26))
MAX_FALSE_REJECTION = 0.03
CONFIDENCE = 0.95


def _repeat_words(tokens: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        at = let(placed, lambda s: F.transform(
            F.filter(F.transform(s, lambda e, j: F.struct(
                e["i"].alias("i"),
                (F.get(s, j - 1)["h"].eqNullSafe(e["h"]) | F.get(s, j + 1)["h"].eqNullSafe(e["h"])).alias("twice"))),
                lambda e: e["twice"]), lambda e: e["i"]))
        return F.aggregate(
            F.sort_array(at), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"])

    def hashed(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    windows = let(F.transform(tokens, lambda w: F.xxhash64(w)), hashed)
    return F.when(F.size(tokens) < WINDOW, F.lit(0)).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))))


def with_signals(docs: DataFrame) -> DataFrame:
    """``docs`` plus one struct column ``signals`` with counts, shares and ``base_failed``.

    A NULL text counts as empty: no words, so the base rules reject it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")

    def measured(tokens: Column) -> Column:
        return F.struct(F.size(tokens).cast("long").alias("n_words"),
                        _repeat_words(tokens).cast("long").alias("n_repeat_words"))

    def shares(w: Column, line: Column, chars: Column, symbols: Column) -> Column:
        n_words, repeated = w["n_words"], w["n_repeat_words"]
        return F.struct(
            n_words.alias("n_words"), chars.alias("word_chars"), symbols.alias("n_symbols"),
            line["dup"].alias("n_dup_lines"), repeated.alias("n_repeat_words"),
            ((n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)).alias("base_failed"),
            (symbols / F.greatest(chars, F.lit(1))).alias("symbol_share"),
            (line["dup"] / F.greatest(line["n"], F.lit(1))).alias("dup_line_share"),
            (repeated / F.greatest(n_words, F.lit(1))).alias("repeat_share"))

    counted = let(lines, lambda a: F.struct(
        F.size(a).cast("long").alias("n"), (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("dup")))
    word_chars = F.char_length(F.regexp_replace(text, f"[{SPACE_CLASS}]+", "")).cast("long")
    symbols = F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    parts = F.struct(let(words(F.col("text")), measured).alias("w"), counted.alias("l"),
                     word_chars.alias("c"), symbols.alias("s"))
    return docs.withColumn("signals", let(parts, lambda p: shares(p["w"], p["l"], p["c"], p["s"])))


def _allowed_rejections(n: Column, rate: float, doubt: Column) -> Column:
    """The most rejections among ``n`` good documents that still prove a rate within ``rate``:
    the largest k with P(X <= k) <= ``doubt`` for X binomial(n, rate); -1 if there is none."""
    odds = rate / (1 - rate)
    start = F.struct((n * math.log1p(-rate)).alias("log_p"), F.lit(0.0).alias("below"), F.lit(-1).cast("long").alias("k"))

    def step(acc: Column, k: Column) -> Column:
        log_p = F.when(k == 0, acc["log_p"]).otherwise(acc["log_p"] + F.log((n - k + 1) / F.greatest(k, F.lit(1)) * odds))
        below = acc["below"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), below.alias("below"),
                        F.when(below <= doubt, k).otherwise(acc["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * rate).cast("long")), start, step, lambda a: a["k"])


def safe_cutoffs(holdout: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                 confidence: float = CONFIDENCE) -> DataFrame:
    """One row per stratum that any cutoff is safe for, with a column per signal (NULL: no cutoff).

    ``holdout`` has one row per good labelled document that passed the base rules:
    ``stratum`` and the signal columns. A stratum needs some hundred such documents to
    get a row, so the result is at least that many times smaller than the labels."""
    rate = max_false_rejection / len(SIGNALS)
    fewest = math.ceil(math.log(1 - confidence) / math.log1p(-rate))
    sizes = holdout.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)
    tested = sizes.agg(F.count(F.lit(1)).alias("strata"))
    grid = F.array(*[F.lit(c) for c in CUTOFFS])
    # Rejections per cutoff, summed map-side: one row per stratum, signal and cutoff.
    rejected = (holdout.select("stratum", F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in SIGNALS])).alias("s"))
        .select("stratum", "s.signal", F.explode(F.transform(grid, lambda c: F.struct(
            c.alias("cutoff"), (F.col("s.value") > c).cast("long").alias("hit")))).alias("t"))
        .groupBy("stratum", "signal", "t.cutoff").agg(F.sum("t.hit").alias("rejected")))
    limits = (sizes.join(F.broadcast(tested))
              .withColumn("doubt", (1 - confidence) / (F.col("strata") * len(SIGNALS)))
              .withColumn("allowed", _allowed_rejections(F.col("n"), rate, F.col("doubt"))))
    # Stricter cutoffs reject more, so the strictest safe one is where the sequence of tests stops.
    return (rejected.join(limits, "stratum").where(F.col("rejected") <= F.col("allowed"))
            .groupBy("stratum").agg(*[F.min(F.when(F.col("signal") == s, F.col("cutoff"))).alias(f"max_{s}")
                                      for s in SIGNALS]))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Cutoffs from all labelled rows of ``measured`` (doc_id, text_hash, ``stratum``, signals).

    Labels other than quality 1, and repeated labels of one document, add nothing."""
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    holdout = (measured.where(~F.col("signals.base_failed"))
               .select("doc_id", "text_hash", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"),
                       *[F.col(f"signals.{s}").alias(s) for s in SIGNALS])
               .join(good, "doc_id", "left_semi")
               .groupBy("stratum", "text_hash").agg(*[F.max(s).alias(s) for s in SIGNALS]))
    return pinned(safe_cutoffs(holdout))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` plus ``kept``: the base rules hold and no signal exceeds its cutoff."""
    limits = F.broadcast(cutoffs.withColumnRenamed("stratum", "_stratum"))
    above = [F.coalesce(F.col(f"signals.{s}") > F.col(f"max_{s}"), F.lit(False)) for s in SIGNALS]
    bad = above[0]
    for one in above[1:]:
        bad = bad | one
    return (measured.join(limits, F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"), "left")
            .withColumn("kept", ~F.col("signals.base_failed") & ~bad)
            .drop("_stratum", *[f"max_{s}" for s in SIGNALS]))


def _measure(docs: DataFrame) -> DataFrame:
    return with_signals(docs).select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), "signals")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass; columns unchanged, repeated rows each judged alike.

    The rows are written once with their signals, as measuring them costs far more than reading them."""
    path = new_folder(docs.sparkSession, "measured")
    rows = boxed(docs, "doc_id", "lang", "text", without=("text",))
    with_signals(rows).withColumn("text_hash", F.xxhash64("text")).write.option("compression", "zstd").parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    cutoffs = learn_cutoffs(measured, labels)
    return unboxed(judge(measured, cutoffs).where("kept"), docs.columns, text=F.col("text"))


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its signals, whether the base rules reject it, and the verdict."""
    measured = pinned(_measure(table(spark, base, "documents")))
    cutoffs = learn_cutoffs(measured, table(spark, base, "labels"))
    return judge(measured, cutoffs).select(
        "doc_id", *[F.col(f"signals.{c}").alias(c) for c in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")],
        "kept", *[F.col(f"signals.{s}").alias(s) for s in SIGNALS])
