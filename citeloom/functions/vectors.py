"""Arithmetic on dense vectors stored as ``array<double>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.values import ColumnOrName, to_column, is_finite, let, or_false

DIMENSIONS = 16

# Unrolling longer dot products would make the generated method too large for the JVM to JIT-compile.
MAX_UNROLLED_DIMENSIONS = 16


def is_valid_vector(vector: ColumnOrName, dimensions: int = DIMENSIONS) -> Column:
    """Check whether the vector has the expected length and only finite elements. Never returns null."""
    return or_false((F.size(vector) == dimensions) & F.forall(vector, is_finite))


def valid_vector_or_null(vector: ColumnOrName, dimensions: int = DIMENSIONS) -> Column:
    return F.when(is_valid_vector(vector, dimensions), to_column(vector))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: ColumnOrName, b: ColumnOrName, dimensions: int | None = None) -> Column:
    """Compute the dot product. If ``dimensions`` is given and small, unroll the sum so Spark can use codegen."""
    if dimensions and dimensions <= MAX_UNROLLED_DIMENSIONS:
        return sum(F.get(a, i) * F.get(b, i) for i in range(dimensions))
    return _array_sum(F.zip_with(a, b, lambda x, y: x * y))


def norm(vector: ColumnOrName) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def unit(vector: ColumnOrName) -> Column:
    """L2-normalise a vector; return null for a null or zero vector."""
    return let(
        norm(vector),
        lambda magnitude: F.when(
            magnitude > 0, F.transform(vector, lambda x: x / magnitude)
        ),
    )


def cosine(
    a: ColumnOrName,
    b: ColumnOrName,
    if_null: float | None = None,
    if_zero: float | None = None,
) -> Column:
    """Compute cosine similarity, falling back to ``if_null`` for a null vector and ``if_zero`` for a zero vector."""
    a, b = to_column(a), to_column(b)
    similarity = F.coalesce(F.try_divide(dot(a, b), norm(a) * norm(b)), F.lit(if_zero))
    return F.when(a.isNull() | b.isNull(), F.lit(if_null)).otherwise(similarity)


def add(a: ColumnOrName, b: ColumnOrName) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def euclidean_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return norm(F.zip_with(a, b, lambda x, y: x - y))


def blend(a: ColumnOrName, b: ColumnOrName, weight_a: float, weight_b: float) -> Column:
    """Compute the weighted sum of two vectors. If one is null, return the other unweighted."""
    return F.coalesce(F.zip_with(a, b, lambda x, y: weight_a * x + weight_b * y), a, b)


def weighted_mean_agg(vector: str, weight: str, dimensions: int = DIMENSIONS) -> Column:
    """Aggregate a group's vectors into their weighted mean, using one running sum per dimension."""
    mean_exprs = (
        f"sum({vector}[{i}] * {weight}) / sum({weight})" for i in range(dimensions)
    )
    return F.expr(f"array({', '.join(mean_exprs)})")


def to_dense(entries: ColumnOrName, dimensions: int) -> Column:
    """Convert a sparse ``array<struct<index,value>>`` to a dense vector. Indexes must be 0-based, unique and ascending."""
    zero = F.lit(0.0)

    def zero_pad(vector: Column, length: Column) -> Column:
        return F.concat(vector, F.array_repeat(zero, length - F.size(vector)))

    return F.aggregate(
        entries,
        F.array().cast("array<double>"),
        lambda vector, entry: F.concat(
            zero_pad(vector, entry["index"]), F.array(entry["value"])
        ),
        lambda vector: zero_pad(vector, F.lit(dimensions)),
    )
