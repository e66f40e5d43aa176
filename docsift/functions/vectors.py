"""Vector column expressions: validity checks and widening to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSION = 64


def as_double_vector(vec: Column) -> Column:
    """Widen a float array to double; float values convert exactly."""
    return vec.cast("array<double>")


def vector_problem(vec: Column, dimension: int = DIMENSION) -> Column:
    """Why a vector cannot be searched, or null when it can.

    The checks run in order: ``no_vector`` (null or empty), ``wrong_dimension``,
    ``not_finite`` (a NaN or infinite component) and ``zero_vector``.
    """
    d = vec.cast("array<double>")
    not_finite = F.exists(d, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))) | x.isNull())
    all_zero = F.forall(d, lambda x: x == 0.0)
    return (F.when(vec.isNull() | (F.size(vec) == 0), F.lit("no_vector"))
            .when(F.size(vec) != dimension, F.lit("wrong_dimension"))
            .when(not_finite, F.lit("not_finite"))
            .when(all_zero, F.lit("zero_vector")))


def is_valid_vector(vec: Column, dimension: int = DIMENSION) -> Column:
    """True when the vector has ``dimension`` finite components, not all zero."""
    return F.coalesce(vector_problem(vec, dimension).isNull(), F.lit(False))
