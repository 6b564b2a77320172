"""What was known just before a moment: totals over a key's earlier rows.

The rows of most users and movies fit into a window each. A window over all rows of a busy key
would put its whole history into one task, so such rows are folded per second first. A second is
then preceded by the earlier days, folded to one row each, and by the earlier seconds of its own
day. No window holds more than ``MAX_HISTORY`` rows, the 86,400 seconds of a busy key's day, or one
row for each of its days, however many ratings there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from .factors import MAX_BROADCAST_MOVIES, checked_broadcast
from ..functions.columns import genre_list

# Most rows of one user or movie that a window takes whole.
MAX_HISTORY = 1_000_000


def busy(rows: DataFrame, key: str) -> list:
    """The values of ``key`` with more than ``MAX_HISTORY`` rows.

    Rows are counted by hash first, and by value only where a hash has that many."""
    part = F.pmod(F.xxhash64(key), F.lit(4096))
    full = [r[0] for r in rows.groupBy(part).count().where(F.col("count") > MAX_HISTORY).collect()]
    if not full:
        return []
    counts = rows.where(part.isin(full)).groupBy(key).count()
    return [r[0] for r in counts.where(F.col("count") > MAX_HISTORY).collect()]


def before(rows: DataFrame, keys: list[str], sums: dict[str, Column] | None = None,
           largest: dict[str, Column] | None = None) -> DataFrame:
    """For every key and ts in ``rows``: the sums and largest values, by name, over the key's rows
    with a smaller ts; NULL where there are none."""
    sums, largest = sums or {}, largest or {}

    def folded(over=None) -> list[Column]:
        found = [(n, F.sum(n)) for n in sums] + [(n, F.max(n)) for n in largest]
        return [(c.over(over) if over else c).alias(n) for n, c in found]

    second = rows.select(*keys, "ts", *[c.alias(n) for n, c in {**sums, **largest}.items()]).groupBy(*keys, "ts").agg(*folded())
    second = second.withColumn("_day", F.floor(F.col("ts") / 86400))
    day = second.groupBy(*keys, "_day").agg(*folded())
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = day.select(*keys, "_day", *folded(earlier.partitionBy(*keys).orderBy("_day")))
    seconds = second.select(*keys, "_day", "ts", *folded(earlier.partitionBy(*keys, "_day").orderBy("ts")))
    for n in (*sums, *largest):
        days = days.withColumnRenamed(n, f"_{n}")
    return seconds.join(days, [*keys, "_day"]).select(
        *keys, "ts", *[F.coalesce(F.col(n) + F.col(f"_{n}"), n, f"_{n}").alias(n) for n in sums],
        *[F.greatest(n, f"_{n}").alias(n) for n in largest])


def _past(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)


def _with_movie_history(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``ratings`` with genres, and movie_n and movie_sum over the movie's earlier ratings."""
    one, stars = F.lit(1), F.col("rating")
    many = busy(ratings, "movie_id")
    is_busy = F.col("movie_id").isin(many)
    rows = ratings.where(~is_busy).join(checked_broadcast(movies, MAX_BROADCAST_MOVIES), "movie_id", "left")
    found = rows.withColumns({"movie_n": F.count(one).over(_past("movie_id")), "movie_sum": F.sum(stars).over(_past("movie_id"))})
    if many:
        rows = ratings.where(is_busy)
        seen = before(rows, ["movie_id"], {"movie_n": one, "movie_sum": stars})
        found = found.unionByName(rows.join(checked_broadcast(movies.where(is_busy)), "movie_id", "left").join(seen, ["movie_id", "ts"]))
    return found


def _with_user_history(rows: DataFrame) -> DataFrame:
    """``rows`` with user_n, user_sum, previous_rating and genre_mean. They are dealt out by user
    once, which serves every window here."""
    one, stars = F.lit(1), F.col("rating")
    known = rows.repartition("user_id").withColumns({
        "user_n": F.count(one).over(_past("user_id")), "user_sum": F.sum(stars).over(_past("user_id")),
        "previous_rating": F.max(F.struct("ts", "rating")).over(_past("user_id", "movie_id"))["rating"]})
    tagged = known.withColumn("genre", F.explode_outer(genre_list("genres"))).drop("genres")
    taste = F.when(F.col("genre").isNotNull(), F.avg(stars).over(_past("user_id", "genre")))
    return (tagged.withColumn("taste", taste).groupBy(*[c for c in tagged.columns if c != "genre"])
            .agg(F.avg("taste").alias("genre_mean")))


def _with_busy_user_history(rows: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """As ``_with_user_history``, for users with any number of ratings; ``ratings`` are theirs."""
    one, stars = F.lit(1), F.col("rating")
    users = before(ratings, ["user_id"], {"user_n": one, "user_sum": stars})
    pairs = before(ratings, ["user_id", "movie_id"], largest={"previous": F.struct("ts", "rating")})
    genres = movies.select("movie_id", F.explode(genre_list("genres")).alias("genre"))
    tagged = ratings.join(checked_broadcast(genres, MAX_BROADCAST_MOVIES), "movie_id")
    tastes = before(tagged, ["user_id", "genre"], {"n": one, "total": stars}).where("n > 0")
    moments = ["user_id", "movie_id", "ts"]
    taste = (tagged.select(*moments, "genre").distinct().join(tastes, ["user_id", "genre", "ts"])
             .groupBy(*moments).agg(F.avg(F.col("total") / F.col("n")).alias("genre_mean")))
    return (rows.drop("genres").join(users, ["user_id", "ts"]).join(pairs, moments).join(taste, moments, "left")
            .withColumn("previous_rating", F.col("previous.rating")).drop("previous"))


def ranking_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``ratings`` (user_id, movie_id, rating, ts; no row twice) with what earlier ones tell:
    user_n, user_mean, movie_n, movie_mean, previous_rating and genre_mean.

    Rows of the same second don't see each other. genre_mean is the plain mean, over those of the
    movie's genres that the user has rated before, of the user's mean rating in each."""
    movies = movies.groupBy("movie_id").agg(F.array_join(F.collect_set("genres"), "|").alias("genres"))
    rows = _with_movie_history(ratings, movies)
    many = busy(ratings, "user_id")
    is_busy = F.col("user_id").isin(many)
    found = _with_user_history(rows.where(~is_busy))
    if many:
        found = found.unionByName(_with_busy_user_history(rows.where(is_busy), ratings.where(is_busy), movies))
    return found.select("user_id", "movie_id", "rating", "ts",
                        F.coalesce("user_n", F.lit(0)).cast("bigint").alias("user_n"),
                        F.try_divide("user_sum", "user_n").alias("user_mean"),
                        F.coalesce("movie_n", F.lit(0)).cast("bigint").alias("movie_n"),
                        F.try_divide("movie_sum", "movie_n").alias("movie_mean"), "previous_rating", "genre_mean")
