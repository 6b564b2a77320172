"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and works the same on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set Java's String.trim removes from either end
# of a field (Spark's trim removes spaces only).
_CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Ratings that are valid stars: 0.5 to 5.0 in half steps.
VALID_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Trim characters at or below U+0020 from both ends, as Java's ``trim``."""
    return F.btrim(col_or_name(c), F.lit(_CONTROL_AND_SPACE))


def to_long(c: Column | str) -> Column:
    """Type trimmed text as a 64-bit integer (optional sign, ASCII digits), NULL when it
    is anything else or out of range."""
    return col_or_name(c).try_cast("bigint")


def to_strict_long(c: Column | str) -> Column:
    """Type text as a 64-bit integer only when it is exactly an optional sign and ASCII
    digits, with nothing around them."""
    c = col_or_name(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """Type text as a double the way a JVM number parser does; NULL on failure."""
    return col_or_name(c).try_cast("double")


def to_finite_decimal(c: Column | str) -> Column:
    """Type text as a double only when it is a plain finite decimal number."""
    c = col_or_name(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def usable_rating() -> Column:
    """A rating row that can be ordered and trained on: no NULL among movie, rating, ts."""
    return F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("ts").isNotNull()


def month_number(ts: Column | str) -> Column:
    """The UTC calendar month of epoch seconds as a number like 202403, which never falls as ts
    rises: 0 for times up to 1970's first second, 999999 for those that are no epoch seconds."""
    ts = col_or_name(ts)
    date = F.date_from_unix_date(F.floor(ts / 86400).cast("int"))
    return (F.when(ts <= 0, 0).when(ts >= F.lit(10**10), 999999)
            .otherwise(F.year(date) * 100 + F.month(date)).cast("int"))


def genre_list(genres: Column | str) -> Column:
    """The distinct genres named between the bars of ``genres``, in lower case; none for '(no genres)'."""
    names = F.transform(F.split(col_or_name(genres), r"[|]"), lambda g: F.lower(trim_control(g)))
    return F.array_distinct(F.filter(names, lambda g: ~g.isin("", "(no genres)")))


def format_rating(c: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, with a digit after the point.

    Spark's double-to-string cast prints the shortest round-trip form, switching to
    scientific notation outside [1e-3, 1e7); those are rewritten as plain decimals.
    """
    c = col_or_name(c)
    text = c.cast("string")
    plain = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"0+$", "")
    plain = F.regexp_replace(plain, r"[.]$", ".0")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays, computed in double precision."""
    a, b = col_or_name(a), col_or_name(b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def is_zero_vector(c: Column | str) -> Column:
    return F.forall(col_or_name(c), lambda x: x == 0)


def less_than_key(cols: list[str], key: tuple) -> Column:
    """Lexicographic ``(cols) < key`` as plain comparisons, so filters can push down."""
    cond = F.lit(False)
    for i in reversed(range(len(cols))):
        c, v = F.col(cols[i]), F.lit(key[i])
        cond = (c < v) | ((c == v) & cond)
    return cond


def equal_key(cols: list[str], key: tuple) -> Column:
    cond = F.lit(True)
    for c, v in zip(cols, key):
        cond = cond & (F.col(c) == F.lit(v))
    return cond
