"""Reading and publishing the ratings tables.

Tables live as Parquet folders or files under a base path, one per name
(``ratings``, ``movies``, ``tags``, ``links``, ``rating_messages``,
``user_factors``, ``movie_factors``, ``model_versions``), or in a database of the catalog,
named ``catalog:db`` in place of a path. Every reader takes the base as an argument; nothing
here knows where data lives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_number, usable_rating
from ..session import storage_root


CATALOG = "catalog:"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: a ``name.parquet`` file or folder if there is
    one on the base's file system, else ``name``."""
    candidate = f"{base.rstrip('/')}/{name}.parquet"
    return candidate if exists(SparkSession.active(), candidate) else f"{base.rstrip('/')}/{name}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` under the folder ``base``; ``catalog:db`` as ``base`` reads it from the catalog."""
    if base.startswith(CATALOG):
        return scan_table(spark, f"{base.removeprefix(CATALOG)}.{name}")
    return spark.read.parquet(table_path(base, name))


def ratings(spark: SparkSession, base: str, since: int | None = None, until: int | None = None) -> DataFrame:
    """All ratings, or those with ``since`` <= ts <= ``until``.

    Of a table stored by month (see ``write_by_month``), only the files of those months are read."""
    found = read_table(spark, base, "ratings")
    by_month = "month" in found.columns
    if since is not None:
        found = found.where(F.col("ts") >= since)
        found = found.where(F.col("month") >= month_number(F.lit(since))) if by_month else found
    if until is not None:
        found = found.where(F.col("ts") <= until)
        found = found.where(F.col("month") <= month_number(F.lit(until))) if by_month else found
    return found.select("user_id", "movie_id", "rating", "ts")


def usable_ratings(spark: SparkSession, base: str, since: int | None = None, until: int | None = None) -> DataFrame:
    """Rating rows with movie, rating and ts present; repeats kept, no range check."""
    return ratings(spark, base, since, until).where(usable_rating())


def movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movies").select("movie_id", "title", "genres")


def model_versions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_versions")


def user_factors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_factors").select("model_version", "user_id", "features")


def movie_factors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_factors").select("model_version", "movie_id", "features")


def of_published(spark: SparkSession, store: str, name: str, version: int) -> DataFrame | None:
    """The rows of ``version`` in table ``name`` of the serving store as they are now; None if it has none."""
    path = f"{store.rstrip('/')}/{name}/model_version={version}"
    return spark.read.parquet(path) if exists(spark, path) else None


def fresh_path(spark: SparkSession, name: str) -> str:
    """Where a job puts table ``name`` when its caller names no path: a folder of its own
    under the shared storage folder."""
    return f"{storage_root(spark)}/tables/{name}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_by_month(ratings: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``ratings``, one subfolder per month of ts.

    Rows are in time order within each file, so that readers of a shorter stretch skip most of a
    month too. A busy month, or a second that holds many equal rows, is spread over several files."""
    dated = ratings.withColumns({"month": month_number("ts"), "_tie": F.monotonically_increasing_id()})
    (dated.repartitionByRange("month", "ts", "_tie").sortWithinPartitions("month", "ts").drop("_tie")
     .write.mode("overwrite").partitionBy("month").parquet(path))


def publish_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace catalog table ``name`` with ``df`` without a moment in which readers miss it.

    The rows go to a folder of their own under ``path`` (by default the shared storage folder).
    The catalog then points to that folder in a single step: queries that have begun go on
    reading the earlier folder, later ones read the new one, and columns may change. Earlier
    folders stay until the caller removes them. A name that is taken by a table made in another
    way raises an error."""
    spark = df.sparkSession
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}" if path else fresh_path(spark, name)
    df.write.parquet(folder)
    point_to(spark, name, folder)


def point_to(spark: SparkSession, name: str, folder: str) -> None:
    """Let catalog table ``name`` be the Parquet files in ``folder`` from now on."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of catalog table ``name`` (names are case-insensitive)."""
    return spark.table(name)


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` beside catalog tables."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append") -> None:
    """Write ``df`` to a relational table in one distributed write (each task opens one connection)."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})
