"""Removal of lines that many documents share, with a levelled index of line hashes.

The index holds sorted runs, each a Parquet folder in the shared checkpoint folder:
per line key its hash, the number of documents holding it and the largest doc_id
among them. Documents arrive in batches, largest doc_ids first. Each batch
merge-anti-joins the runs to leave out keys that are already settled (known from
enough larger documents, so that nothing later can change their fate) and adds what
remains as a new run. When a level is full, its runs are merged into one run of the
next level, so a batch meets only a few runs however many came before.

A line's key is the line stripped of white space at both ends, with A-Z lower-cased.
Keys of ``MIN_CHARS`` code points or more that ``MIN_DOCS`` documents hold keep their
lines only in the largest doc_id. Keys are compared by 96 bits of hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import SPACE_CHARS, ascii_lower, boxed, let, new_folder, table, unboxed

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
RUNS_PER_LEVEL = 2
KEY = ["h", "h2"]


def line_keys(text: Column) -> Column:
    """Each \\n-separated line's key hashes, in order; NULL for lines too short to count."""

    def hashed(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACE_CHARS))
        key = ascii_lower(bare)
        return F.when(F.char_length(bare) >= MIN_CHARS,
                      F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("h2")))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), hashed)


class LineIndex:
    """Levelled sorted runs of (h, h2, n_docs, last_doc) in a folder of its own."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.min_docs, self.runs_per_level = spark, min_docs, runs_per_level
        self.folder = new_folder(spark, "line-index")
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.folder}/run-{self._written}"
        self._written += 1
        rows.sortWithinPartitions(*KEY).write.parquet(path)
        return path

    def entries(self) -> DataFrame | None:
        """One row per key over all runs, or None while there is no run."""
        paths = [p for level in self.levels for p in level]
        return self._merged(paths) if paths else None

    def _merged(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.parquet(*paths).groupBy(*KEY)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def settled(self) -> DataFrame | None:
        """Keys held by enough documents, with the largest doc_id holding each."""
        known = self.entries()
        return None if known is None else known.where(F.col("n_docs") >= self.min_docs)

    def add(self, batch: DataFrame) -> None:
        """Adds ``batch`` (h, h2, doc_id), whose doc_ids must all be below those added before."""
        # A document counts once for a key, also when its row is repeated. Counting comes before
        # the join, so that a line in very many documents meets the runs as a single row.
        rows = (batch.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one")).groupBy(*KEY)
                .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")))
        known = self.settled()
        if known is not None:
            rows = rows.join(known.select(*KEY), KEY, "left_anti")
        self.levels[0].append(self._write(rows))
        level = 0
        while len(self.levels[level]) > self.runs_per_level:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._merged(self.levels[level])))
            self.levels[level] = []
            level += 1


def _without(lines: Column, lost: Column) -> Column:
    """``lines`` but for those at the rising positions ``lost``, put together from the stretches between them."""

    def stretches(every: Column, at: Column) -> Column:
        def stretch(i: Column) -> Column:
            start = F.coalesce(F.get(at, i - 1) + 1, F.lit(0))
            return F.slice(every, start + 1, F.coalesce(F.get(at, i), F.size(every)) - start)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(at)), stretch))

    return let(lines, lambda every: let(lost, lambda at: stretches(every, at)))


def drop_shared_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``
    (which replace columns of these names).

    A NULL or empty text is one empty line. Rows with one doc_id are one document; rows
    without a doc_id together are one that comes before all others. Other columns stay."""
    spark = docs.sparkSession
    # Hashed before the lines are unfolded, or each line would hash its whole text. There is always
    # a line; "outer" keeps Spark from testing for one, which would work out the keys twice.
    keyed = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), line_keys(F.col("text")).alias("keys"))
             .select("doc_id", "text_hash", F.posexplode_outer("keys").alias("at", "k")))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    number = F.lit(0)
    for cut in sorted(set(cuts)):
        number = number + F.when(F.col("doc_id") > cut, 1).otherwise(0)
    entries_at = new_folder(spark, "line-entries")
    (keyed.where("k is not null").select("k.h", "k.h2", "doc_id", "text_hash", "at", number.alias("batch"))
     .write.partitionBy("batch").parquet(entries_at))
    entries = spark.read.schema("h long, h2 int, doc_id long, text_hash long, at int, batch int").parquet(entries_at)
    index = LineIndex(spark)
    for one in range(len(set(cuts)), -1, -1):
        index.add(entries.where(F.col("batch") == one).select(*KEY, "doc_id"))
    # Written first: a join with a plain table can be broadcast, or split where one line is very common.
    shared_at = f"{index.folder}/shared"
    index.settled().write.parquet(shared_at)
    shared = spark.read.parquet(shared_at)
    lost = (entries.join(shared, KEY).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
            .groupBy(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash"))
            .agg(F.sort_array(F.collect_set("at")).alias("lost")))
    rows = boxed(docs, "doc_id", "text", without=("text",)).withColumn("text_hash", F.xxhash64("text"))
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    kept = F.when(F.col("lost").isNull(), F.coalesce(F.col("text"), F.lit(""))).otherwise(F.array_join(_without(lines, F.col("lost")), "\n"))
    joined = rows.join(lost, F.col("doc_id").eqNullSafe(F.col("lost_id")) & (F.col("text_hash") == F.col("lost_hash")), "left")
    return unboxed(joined, docs.columns, text=kept, n_lines=F.size(lines).cast("long"),
                   n_dropped=F.coalesce(F.size("lost"), F.lit(0)).cast("long"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without shared lines, its columns unchanged but for ``text`` and its length ``n_chars``.

    A document that consisted of shared lines only stays, with an empty text."""
    cleaned = drop_shared_lines(boxed(docs, "doc_id", "text", without=("text",)))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = (F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("_row.n_chars"))
                          .cast(docs.schema["n_chars"].dataType))
    return unboxed(cleaned, docs.columns, **new)


def dedupe_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its lines before, the lines dropped and the SHA-256 of what is left."""
    return (drop_shared_lines(table(spark, base, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
