"""Serving rating requests: model lists for known users, the popular list for the rest.

Each micro-batch is answered with ordinary DataFrame operations inside
``foreachBatch``:

1. decode the records, once; malformed ones go to the quarantine;
2. read the registry once, so that a batch sees one state of it, and attach the model
   version in force at each record's ``logged_at`` (a newly published version is used
   without a restart);
3. score the batch's distinct (version, user) pairs against that version's
   movie vectors - each version's movie vectors are loaded and broadcast once,
   and the vectors of its known users hash-partitioned by user and persisted once, then
   reused by every batch until a batch no longer needs them;
4. join the lists back to the requests, so repeated requests are all answered,
   and give every other valid request the popular list.

Users who were given a vector after the version was published (``folded_users`` in the
store) are read anew in every batch, so they get model answers from the next batch on.

Answers are written to ``batch_id=<n>`` folders with overwrite, so a retried
batch replaces its own output instead of duplicating it. Progress lives in the
checkpoint folder, so a restarted query resumes after its last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import factors, popularity
from ..plans.slices import time_split
from ..sources import tables
from . import requests as rq

ANSWER_COLUMNS = ["topic", "shard", "seq", "user_id", "model_version", "rank", "movie_id",
                  "score", "source"]
_LIST = "array<struct<rank:int,movie_id:bigint,score:double>>"


@dataclass
class ServingInputs:
    """Side inputs of the serving stream: published versions, known users, popular lists and vectors.

    ``store`` has the vectors and the registry. Known users and the popular list come from the
    training slice of ``base``, or from ``train`` if the caller has that slice already, and are
    loaded again whenever a version is published; with ``popular_path`` the list is read from that
    table. With ``by_version`` both are those published with each version (see
    ``publish_jobs.publish_version``), so a record that is read late is still answered as its
    version would have."""

    spark: SparkSession
    base: str
    k: int = 5
    store: str | None = None
    by_version: bool = False
    popular_path: str | None = None
    train: DataFrame | None = None
    users: DataFrame | None = None
    popular: list[Row] = field(default_factory=list)
    versions: list[Row] | None = None
    _blocks: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.store = self.store or self.base

    def refresh(self) -> None:
        """Read the registry, and the side inputs again if versions were published since."""
        rows = (tables.model_versions(self.spark, self.store)
                .select("model_version", F.unix_micros("published_at").alias("micros")).collect())
        published, before = {r["model_version"] for r in rows}, {r["model_version"] for r in self.versions or ()}
        first, self.versions = self.versions is None, rows
        if self.by_version or (published == before and not first):
            return
        self.release()
        train = self.train if self.train is not None else time_split(self.spark, self.base).train
        self.users = rq.training_users(train).repartition(
            self.spark.sparkContext.defaultParallelism, "user_id").persist(StorageLevel.MEMORY_AND_DISK)
        popular = (self.spark.read.parquet(self.popular_path) if self.popular_path else
                   popularity.popular_titles(train, tables.movies(self.spark, self.base), self.k))
        self.popular = sorted(popular.collect(), key=lambda r: r["rank"])

    def registry(self) -> DataFrame:
        """(model_version, published_at) as last read."""
        rows = self.spark.createDataFrame([tuple(r) for r in self.versions or ()], "model_version int, micros long")
        return rows.select("model_version", F.timestamp_micros("micros").alias("published_at"))

    def user_vectors(self, version: int) -> DataFrame:
        """(user_id, features) of everyone whom ``version`` can serve.

        Known users' vectors are hash-partitioned by user_id and persisted on first use: each
        batch then shuffles only its own requests to meet them."""
        key = (version, "users")
        if key not in self._blocks:
            known = (tables.of_published(self.spark, self.store, "known_users", version).select("user_id")
                     if self.by_version else self.users)
            vectors = factors.of_version(tables.user_factors(self.spark, self.store), version)
            parts = self.spark.sparkContext.defaultParallelism
            self._blocks[key] = (vectors.select("user_id", "features").join(known, "user_id", "left_semi")
                                 .repartition(parts, "user_id").persist(StorageLevel.MEMORY_AND_DISK))
        vectors = self._blocks[key]
        folded = tables.of_published(self.spark, self.store, "folded_users", version)
        return vectors if folded is None else vectors.unionByName(folded.select("user_id", "features"))

    def movie_blocks(self, version: int) -> list[Broadcast]:
        """Broadcast movie vectors of ``version``, loaded on first use only."""
        key = (version, "movies")
        if key not in self._blocks:
            self._blocks[key] = factors.load_movies(factors.of_version(tables.movie_factors(self.spark, self.store), version))
        return self._blocks[key]

    def popular_list(self, versions: list[int]) -> Column:
        """The popular list as an array; with ``by_version``, that of the row's model_version."""
        if not self.by_version:
            return rq.popular_entries(self.popular, ("rank", "movie_id", "score"))
        lists = F.lit(None).cast(_LIST)
        for version in versions:
            key = (version, "popular")
            if key not in self._blocks:
                self._blocks[key] = sorted(tables.of_published(self.spark, self.store, "popular_lists", version).collect(),
                                           key=lambda r: r["rank"])
            lists = F.when(F.col("model_version") == version,
                           rq.popular_entries(self._blocks[key], ("rank", "movie_id", "score"))).otherwise(lists)
        return lists

    def keep_only(self, versions: set[int]) -> None:
        """Let go of the vectors of all other versions; a late request loads them again."""
        for key in [k for k in self._blocks if k[0] not in versions]:
            block = self._blocks.pop(key)
            if isinstance(block, DataFrame):
                block.unpersist()
            elif key[1] == "movies":
                for part in block:
                    part.unpersist()

    def release(self) -> None:
        self.keep_only(set())
        if self.users is not None:
            self.users.unpersist()


def serving_inputs(spark: SparkSession, base: str, k: int = 5, **options) -> ServingInputs:
    """Side inputs from the tables under ``base``: training users (persisted once) and
    the popular list (k rows). ``options`` are those of ``ServingInputs``."""
    inputs = ServingInputs(spark, base, k, **options)
    inputs.refresh()
    return inputs


def _recommend(inputs: ServingInputs, asked: DataFrame, versions: list[int]) -> DataFrame:
    """(model_version, user_id, own): the model's list for each pair that it can serve."""
    out = inputs.spark.createDataFrame([], factors.RECOMMENDATION_SCHEMA)
    for v in versions:
        # A user given a vector later may since have become a known user as well.
        users = (asked.where(F.col("model_version") == v).select("user_id").join(inputs.user_vectors(v), "user_id")
                 .dropDuplicates(["user_id"]).select(F.lit(v).cast("int").alias("model_version"), "user_id", "features"))
        recs = factors.recommend_top_k(users, inputs.movie_blocks(v), inputs.k)
        out = out.unionByName(recs)
    return out.groupBy("model_version", "user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "movie_id", "score"))).cast(_LIST).alias("own"))


def answer(records: DataFrame, inputs: ServingInputs, held: list | None = None) -> DataFrame:
    """The answers to a batch of log records; see the module notes.

    The requests are used twice, so they are persisted for the batch and appended to ``held``
    for the caller to release. With ``inputs.by_version``, records from before the first
    version get no answer, and popular answers name the version whose list they are."""
    held = [] if held is None else held
    inputs.refresh()
    reqs = factors.attach_version_in_force(rq.valid_requests(records), inputs.registry(), "logged_at")
    if inputs.by_version:
        reqs = reqs.where("model_version is not null")
    reqs = reqs.select("topic", "shard", "seq", "user_id", F.col("model_version").cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    held.append(reqs)
    asked = reqs.where("model_version is not null").select("model_version", "user_id").distinct()
    versions = sorted(r["model_version"] for r in reqs.select("model_version").distinct().collect()
                      if r["model_version"] is not None)
    if versions:
        inputs.keep_only(set(versions))
    listed = reqs.join(_recommend(inputs, asked, versions), ["model_version", "user_id"], "left")
    of_model = F.col("own").isNotNull()
    return (listed.withColumn("source", F.when(of_model, "model").otherwise("popular"))
            .withColumn("model_version", F.when(of_model | F.lit(inputs.by_version), F.col("model_version")))
            .select("*", F.explode(F.coalesce("own", inputs.popular_list(versions))).alias("entry"))
            .withColumns({c: F.col(f"entry.{c}") for c in ("rank", "movie_id", "score")}).select(*ANSWER_COLUMNS))


def _batch_writer(inputs: ServingInputs, out_path: str, quarantine_path: str | None,
                  model_only: bool, on_batch=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = rq.decode_to_keep(batch).persist(StorageLevel.MEMORY_AND_DISK)
        held = [batch]
        try:
            result = answer(batch, inputs, held)
            if model_only:
                result = result.where("source = 'model'").drop("source")
            target = f"{out_path}/batch_id={batch_id}"
            result.write.mode("overwrite").parquet(target)
            if on_batch is not None:
                on_batch(batch.sparkSession.read.parquet(target), batch_id)
            if quarantine_path:
                rq.malformed_records(batch).write.mode("overwrite").parquet(
                    f"{quarantine_path}/batch_id={batch_id}")
        finally:
            for df in held:
                df.unpersist()

    return write


def _trigger(writer, trigger: str | None):
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_serving(stream: DataFrame, inputs: ServingInputs, out_path: str, checkpoint: str,
                  quarantine_path: str | None = None, trigger: str | None = "5 seconds",
                  model_only: bool = False, on_batch=None) -> StreamingQuery:
    """Answer every valid request of ``stream`` in micro-batches (default every 5 s).

    ``trigger=None`` processes what is available now and stops. ``on_batch(answers,
    batch_id)`` is called after each batch's answers are written, to feed another sink
    from the written rows, e.g. ``lambda df, _: tables.write_jdbc(df, url, table)``
    (at least once: a retried batch calls it again)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(inputs, out_path, quarantine_path, model_only, on_batch))
    return _trigger(writer, trigger).start()


def read_answers(spark: SparkSession, out_path: str) -> DataFrame:
    """All answers written so far, across batches and restarts."""
    return spark.read.parquet(out_path).drop("batch_id")


def run_to_parquet(stream: DataFrame, out_path: str, checkpoint: str,
                   trigger: str | None = None) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder (exactly once through the file sink)."""
    writer = (stream.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger).start()
