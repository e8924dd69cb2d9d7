"""Column expressions for embedding vectors.

A dense vector is an `array<float>`. A sparse vector is a struct of its non-zero `indices` and
their `values`, which is several times smaller for lexical models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DENSE_TYPE = "array<float>"
SPARSE_TYPE = "struct<indices: array<int>, values: array<float>>"

# Compare scores at this precision so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 9


def is_sparse(df: DataFrame, column: str = "embedding") -> bool:
    """Return whether a column contains sparse vectors."""
    return isinstance(df.schema[column].dataType, StructType)


def get_vector_dimension(df: DataFrame, column: str = "embedding") -> int:
    """Return the dimension of a non-null dense vector column from its first row, or 1 if empty."""
    first_row = df.select(F.array_size(column)).first()
    return first_row[0] if first_row else 1


def estimate_vector_bytes(df: DataFrame, column: str = "embedding") -> Column:
    """Estimate the size in bytes of each row's dense or sparse vector."""
    if is_sparse(df, column):
        indices = F.col(f"{column}.indices")
        return F.octet_length(indices.cast("string")) + F.array_size(indices) * 8
    return F.array_size(column) * 4


def is_nonzero_vector(vector: Column | str) -> Column:
    """Return whether a dense vector is non-zero, as cosine similarity requires; null if null."""
    return F.exists(vector, lambda value: value != 0)


def is_searchable(df: DataFrame, column: str = "embedding") -> Column:
    """Return a predicate for rows whose dense or sparse vector is neither null nor all zero."""
    return is_nonzero_vector(f"{column}.values" if is_sparse(df, column) else column)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two dense vectors in double precision."""
    return _array_sum(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two dense vectors; null if either is null or all zero."""
    return F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def l2_normalize(vector: Column | str) -> Column:
    """Scale a non-zero dense vector to unit length in double precision."""
    norms = F.array_repeat(F.sqrt(dot(vector, vector)), F.array_size(vector))
    return F.zip_with(vector, norms, lambda value, norm: value / norm)


def aggregate_per_dimension(agg_func: str, column: str, dimension: int) -> Column:
    """Apply a SQL aggregate such as 'avg' to each dimension of a dense vector column."""
    return F.expr(
        f"array({', '.join(f'{agg_func}({column}[{i}])' for i in range(dimension))})"
    )


def format_sparse_indices(sparse_vector: Column) -> Column:
    """Format a sparse vector's ascending non-zero indices as a comma-separated string."""
    return F.array_join(sparse_vector["indices"].cast("array<string>"), ",")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
