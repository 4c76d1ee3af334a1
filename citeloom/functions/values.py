"""Column helpers for raw values: null handling, ID parsing, set operations and numeric checks."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind an expensive ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def is_present(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    text = to_column(text)
    return text.isNotNull() & (text != "")


def text_or_null(text: ColumnOrName) -> Column:
    text = to_column(text)
    return F.when(text != "", text)


def null_if_zero(number: ColumnOrName) -> Column:
    """Replace 0 with null, for sources that encode missing values as 0."""
    number = to_column(number)
    return F.when(number != 0, number)


def or_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def or_zero(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def or_empty(array: ColumnOrName) -> Column:
    return F.coalesce(array, F.array())


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN (which Spark orders above infinity). Null input returns null."""
    return F.abs(number) < float("inf")


def finite_or_zero(number: ColumnOrName) -> Column:
    return F.when(is_finite(number), to_column(number)).otherwise(0.0)


def normalise_doi(doi: ColumnOrName) -> Column:
    """Lowercase a DOI for comparison; return null if it is null or empty."""
    return F.lower(text_or_null(doi))


def parse_catalog_id(text: ColumnOrName) -> Column:
    """Parse a catalog ID of 1 to 18 digits, ignoring surrounding spaces; return null if it is invalid."""
    text = to_column(text)
    return F.when(text.rlike(r"\A *[0-9]{1,18} *\z"), text.try_cast("bigint"))


def length_or_zero(collection: ColumnOrName) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return F.greatest(F.size(collection), F.lit(0))


def sorted_set(array: ColumnOrName) -> Column:
    """Return the distinct non-null elements in ascending order. A null array is treated as empty."""
    return F.sort_array(F.array_except(or_empty(array), F.array(F.lit(None))))


def sorted_set_agg(value: ColumnOrName) -> Column:
    """Aggregate a group's distinct non-null values into an array, in ascending order."""
    return F.sort_array(F.collect_set(value))


def flatten_arrays(arrays: Column) -> Column:
    """Flatten an array of arrays, treating null as empty at both levels."""
    return or_empty(F.flatten(F.array_compact(arrays)))


def jaccard(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two arrays; null if both are null or empty."""
    return set_jaccard(F.array_distinct(or_empty(a)), F.array_distinct(or_empty(b)))


def set_jaccard(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of non-null, deduplicated arrays at less than half the cost of `jaccard`."""
    intersection_size = F.size(F.array_intersect(a, b))
    return F.try_divide(intersection_size, F.size(a) + F.size(b) - intersection_size)
