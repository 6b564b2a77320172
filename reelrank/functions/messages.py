"""Rating messages: ``user|movie|rating`` text, encoded and decoded with column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import format_rating, to_finite_decimal, to_strict_long


def encode_value(user: Column, movie: Column, rating: Column) -> Column:
    """``user|movie|rating``; NULL when any field is NULL, so fields never shift."""
    text = F.concat_ws("|", user.cast("string"), movie.cast("string"), format_rating(rating))
    return F.when(user.isNotNull() & movie.isNotNull() & rating.isNotNull(), text)


def parse_value(value: Column) -> Column:
    """Struct (user_id, movie_id, rating) decoded from ``user|movie|rating``.

    The text splits on a literal pipe into exactly three fields which, trimmed of
    spaces, must be a 64-bit user id, a 64-bit movie id and a finite decimal number;
    otherwise every field is NULL. Values are not range-checked."""
    parts = F.split(value, "[|]", -1)
    user = to_strict_long(F.trim(F.try_element_at(parts, F.lit(1))))
    movie = to_strict_long(F.trim(F.try_element_at(parts, F.lit(2))))
    rating = to_finite_decimal(F.trim(F.try_element_at(parts, F.lit(3))))
    finite = rating.isNotNull() & ~F.isnan(rating) & (F.abs(rating) != F.lit(float("inf")))
    ok = value.isNotNull() & (F.size(parts) == 3) & user.isNotNull() & movie.isNotNull() & finite
    return F.when(ok, F.struct(user.alias("user_id"), movie.alias("movie_id"),
                               rating.alias("rating")))
