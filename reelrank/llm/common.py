"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import storage_root

# The six ASCII white-space characters that separate words: space and 0x09 to 0x0D.
SPACE_CHARS = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base``, on any path Spark can read."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own, not yet made, in the folder that all executors share."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def pinned(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder: computed once, safe against lost executors."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{storage_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


class Shared:
    """A broadcast value with its classes, so executors need no installed copy of this package."""

    def __init__(self, spark: SparkSession, value: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def __getstate__(self) -> dict:
        return {"_pickled": self._pickled}

    @functools.cached_property
    def value(self) -> object:
        return cloudpickle.loads(self._pickled.value)


def boxed(df: DataFrame, *columns: str, without: tuple[str, ...] = ()) -> DataFrame:
    """``columns`` of ``df``, plus all its columns but ``without`` as one struct ``_row``.

    Work on the result cannot touch the columns that ``df`` brought along, whatever their names."""
    rest = [c for c in df.columns if c not in without] or df.columns[:1]  # a struct needs a field
    return df.select(*columns, F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_row"))


def unboxed(df: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """What ``boxed`` put away, as ``columns`` in their order; those named in ``new`` get new values,
    and new names come last."""
    return df.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in columns],
                     *[value.alias(c) for c, value in new.items() if c not in columns])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Column expressions have no local names; inside a lambda a repeated expression
    would be computed again for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; plain ASCII text takes the faster built-in."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def words(text: Column) -> Column:
    """The maximal runs of characters other than white space; none for NULL."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return (F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, f"[{SPACE_CLASS}]+")))
