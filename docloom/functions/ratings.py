"""Rating validation for indexing and statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

MIN_RATING = 0.0
MAX_RATING = 10.0


def to_index_rating(value: Column) -> Column:
    """Cast a number or numeric string to the index's 32-bit float type. Return null if the result is not finite."""
    float_value = value.try_cast("float")
    return when(F.abs(float_value) < float("inf"), float_value)


def is_unindexable(rating: Column) -> Column:
    """Return true for a non-null rating that cannot be stored in the index."""
    return rating.isNotNull() & to_index_rating(rating).isNull()


def valid_rating_or_null(rating: Column) -> Column:
    """Return the rating if it is within the valid range, otherwise null."""
    return when(rating.between(MIN_RATING, MAX_RATING), rating)
