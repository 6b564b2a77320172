"""Exact time-ordered split of ratings without a global sort.

Ratings are ordered by ``(ts, user_id, movie_id, rating)``. The first
``floor(N * fraction)`` rows form the training slice and the rest the test
slice. Sorting the whole table and cutting it with ``limit`` would funnel
every row through one partition, so instead the row at the cut position is
found by distributed selection: a few aggregation passes, each returning a
histogram of at most a few thousand buckets, narrow the key column by column.
Each slice is then a plain filter on that key, which keeps the input's
partitioning and pushes down to the scan.

Rows equal in all four columns are interchangeable. When the cut falls inside
such a group of copies, the exact number of copies for each side is emitted
from ``spark.range``, so even a group holding a third of all rows is split
across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import equal_key, less_than_key

ORDER = ["ts", "user_id", "movie_id", "rating"]

# Histogram buckets per selection pass; each pass returns at most this many rows.
# A day holds 86,400 seconds, so one pass resolves the second within a day.
BUCKETS = 1 << 17


# Above this many timestamps 2**32 and beyond fall into one bucket per power of two.
_TS_DAY_LIMIT = 2**32


@dataclass(frozen=True)
class SplitPoint:
    """Where the ordered ratings are cut.

    ``n_rows`` usable rows; ``n_first`` of them come first. ``key`` is the key of
    the row at 0-based position ``n_first`` (None when the cut is at either end);
    ``n_before`` rows sort strictly before it, ``n_equal`` rows equal it, and
    ``n_equal_first`` of those copies belong to the first part.
    """

    n_rows: int
    n_first: int
    key: tuple | None
    n_before: int
    n_equal: int

    @property
    def n_equal_first(self) -> int:
        return self.n_first - self.n_before


def _day_bucket(ts):
    """Monotone map of ts to a bounded bucket id: days for ordinary epoch seconds,
    one bucket per power of two for negative or very large values."""
    log2 = F.floor(F.log2(F.abs(ts).cast("double")))
    return (
        F.when(ts < 0, -2 - log2)
        .when(ts < _TS_DAY_LIMIT, F.floor(ts / 86400))
        .otherwise(F.lit(_TS_DAY_LIMIT // 86400 + 1) + log2 - 32)
        .cast("bigint")
    )


def _day_bucket_range(b: int) -> tuple[int, int]:
    """Inclusive ts range of a bucket produced by ``_day_bucket``."""
    if b <= -2:
        k = -2 - b
        return -(2 ** (k + 1)) + 1, -(2**k)
    if b < _TS_DAY_LIMIT // 86400 + 1:
        return b * 86400, min(b * 86400 + 86399, _TS_DAY_LIMIT - 1)
    k = b - (_TS_DAY_LIMIT // 86400 + 1) + 32
    return 2**k, min(2 ** (k + 1) - 1, 2**63 - 1)


def _histogram(df: DataFrame, bucket) -> list[tuple]:
    """(bucket, count) pairs of ``df``, sorted by bucket. The pass returns a bounded
    number of rows, so they are sorted after collection rather than by a distributed
    sort (which would add a sampling job)."""
    rows = df.groupBy(bucket.alias("b")).count().collect()
    return sorted((r["b"], r["count"]) for r in rows)


def _pick(hist: list[tuple], rank: int) -> tuple:
    """From sorted (bucket, count) pairs, the bucket holding 0-based ``rank``."""
    before = 0
    for bucket, count in hist:
        if rank < before + count:
            return bucket, rank - before, count
        before += count
    raise ValueError("rank beyond histogram")


def _select_integer(df: DataFrame, col: str, rank: int, lo: int, hi: int) -> tuple[int, int, int]:
    """Value of integer column ``col`` at 0-based ``rank`` among rows of ``df`` with lo <= col <= hi.

    Returns (value, rank among rows equal to value, count of rows equal to value)."""
    c = F.col(col)
    while True:
        width = -(-(hi - lo + 1) // BUCKETS)
        part = df.where((c >= F.lit(lo)) & (c <= F.lit(hi)))
        if width == 1:
            return _pick(_histogram(part, c), rank)
        bucket = F.floor((c.cast("decimal(20,0)") - F.lit(lo)) / F.lit(width)).cast("bigint")
        b, rank, _ = _pick(_histogram(part, bucket), rank)
        lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)


def _select_double(df: DataFrame, col: str, rank: int) -> tuple[float, int, int]:
    """Value of double column ``col`` at 0-based ``rank`` among the rows of ``df``."""
    c = F.col(col)
    lo, hi = None, None
    while True:
        part = df
        if lo is not None:
            part = df.where((c >= F.lit(lo)) & (c <= F.lit(hi)))
        distinct = part.groupBy(c.alias("v")).count().orderBy("v").limit(BUCKETS + 1).collect()
        if len(distinct) <= BUCKETS:
            value, rank, count = _pick([(r["v"], r["count"]) for r in distinct], rank)
            return value, rank, count
        stats = part.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
        lo, hi = stats["lo"], stats["hi"]
        width = (hi - lo) / BUCKETS
        bucket = F.least(F.floor((c - F.lit(lo)) / F.lit(width)), F.lit(BUCKETS - 1)).cast("int")
        b, rank, _ = _pick(_histogram(part, bucket), rank)
        new_lo = lo + b * width
        new_hi = hi if b == BUCKETS - 1 else math.nextafter(lo + (b + 1) * width, -math.inf)
        lo, hi = new_lo, new_hi


def find_split_point(usable: DataFrame, fraction: float, from_end: bool = False) -> SplitPoint:
    """Locate the cut after the first ``floor(N * fraction)`` rows, or before the
    last ``floor(N * fraction)`` rows when ``from_end`` is set.

    ``usable`` holds rating rows with non-NULL ts, user_id, movie_id and rating.
    The first pass counts rows per day, which also yields N."""
    hist = _histogram(usable, _day_bucket(F.col("ts")))
    n = sum(c for _, c in hist)
    share = math.floor(n * float(fraction))
    n_first = n - share if from_end else share
    n_first = max(0, min(n_first, n))
    if n_first == n or n == 0:
        return SplitPoint(n, n_first, None, n_first, 0)
    day, rank, _ = _pick(hist, n_first)
    lo, hi = _day_bucket_range(day)
    ts, rank, _ = _select_integer(usable, "ts", rank, lo, hi)
    rows = usable.where(F.col("ts") == F.lit(ts))
    stats = rows.agg(F.min("user_id").alias("lo"), F.max("user_id").alias("hi")).first()
    user, rank, _ = _select_integer(rows, "user_id", rank, stats["lo"], stats["hi"])
    rows = rows.where(F.col("user_id") == F.lit(user))
    stats = rows.agg(F.min("movie_id").alias("lo"), F.max("movie_id").alias("hi")).first()
    movie, rank, _ = _select_integer(rows, "movie_id", rank, stats["lo"], stats["hi"])
    rows = rows.where(F.col("movie_id") == F.lit(movie))
    rating, rank, count = _select_double(rows, "rating", rank)
    return SplitPoint(n, n_first, (ts, user, movie, rating), n_first - rank, count)


def _copies(usable: DataFrame, key: tuple, n: int, label: str | None = None) -> DataFrame:
    """``n`` copies of the row ``key``, spread over tasks by ``spark.range``."""
    spark = usable.sparkSession
    parts = max(1, min(spark.sparkContext.defaultParallelism, -(-n // 1_000_000)))
    rows = spark.range(0, n, 1, parts).select(
        *[F.lit(v).cast(usable.schema[c].dataType).alias(c) for c, v in zip(ORDER, key)]
    )
    rows = rows.select(*usable.columns)
    return rows if label is None else rows.withColumn("slice", F.lit(label))


def first_rows(usable: DataFrame, point: SplitPoint) -> DataFrame:
    """Rows before the cut (the training slice)."""
    if point.key is None:
        return usable if point.n_first == point.n_rows and point.n_rows > 0 else usable.limit(0)
    before = usable.where(less_than_key(ORDER, point.key))
    k = point.n_equal_first
    if k == 0:
        return before
    if k == point.n_equal:
        return usable.where(less_than_key(ORDER, point.key) | equal_key(ORDER, point.key))
    return before.unionByName(_copies(usable, point.key, k))


def rest_rows(usable: DataFrame, point: SplitPoint) -> DataFrame:
    """Rows at and after the cut (the test slice)."""
    if point.key is None:
        return usable.limit(0) if point.n_first == point.n_rows else usable
    before_or_equal = less_than_key(ORDER, point.key) | equal_key(ORDER, point.key)
    after = usable.where(~before_or_equal)
    k = point.n_equal - point.n_equal_first
    if k == 0:
        return after
    if k == point.n_equal:
        return usable.where(~less_than_key(ORDER, point.key))
    return after.unionByName(_copies(usable, point.key, k))


def label_rows(usable: DataFrame, point: SplitPoint, first: str = "train",
               rest: str = "test") -> DataFrame:
    """Every usable row with column ``slice`` naming its side of the cut."""
    if point.key is None:
        side = first if point.n_first == point.n_rows else rest
        return usable.withColumn("slice", F.lit(side))
    lt = less_than_key(ORDER, point.key)
    eq = equal_key(ORDER, point.key)
    k = point.n_equal_first
    if k in (0, point.n_equal):
        eq_side = first if k == point.n_equal else rest
        return usable.withColumn(
            "slice", F.when(lt, first).when(eq, eq_side).otherwise(rest))
    others = usable.where(~eq).withColumn("slice", F.when(lt, first).otherwise(rest))
    return (others.unionByName(_copies(usable, point.key, k, first))
            .unionByName(_copies(usable, point.key, point.n_equal - k, rest)))


@dataclass
class Split:
    """Training and test slices of the usable ratings, cut by time."""

    point: SplitPoint
    train: DataFrame
    test: DataFrame
    labelled: DataFrame


def split_by_time(usable: DataFrame, fraction: float = 0.6) -> Split:
    """Earliest ``floor(N * fraction)`` rows as training, the rest as test."""
    point = find_split_point(usable, fraction=fraction)
    return Split(point, first_rows(usable, point), rest_rows(usable, point),
                 label_rows(usable, point))


def newest_share(usable: DataFrame, fraction: float = 0.4) -> DataFrame:
    """The newest ``floor(N * fraction)`` rows, counted from the end of the time order."""
    point = find_split_point(usable, fraction, from_end=True)
    return rest_rows(usable, point)


def legacy_split(usable: DataFrame, fraction: float = 0.0001) -> DataFrame:
    """The legacy split: the earliest ``floor(N * fraction)`` rows as training,
    and the very same rows again as the test slice."""
    point = find_split_point(usable, fraction=fraction)
    chosen = first_rows(usable, point).select("user_id", "movie_id", "rating")
    return (chosen.withColumn("slice", F.lit("train"))
            .unionByName(chosen.withColumn("slice", F.lit("test"))))
