"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, derived: list[str] | None = None) -> DataFrame:
    """Pass every row through unchanged, so filters above cannot be pushed below.

    Catalyst pushes a filter on a derived column below the projection that
    computes it and inlines the derivation into the filter condition; a
    filter is evaluated without common-subexpression elimination, so an
    expensive derivation (a JSON parse, a regex split) would then run once
    per reference in the condition and again in the projection. Re-emitting
    the columns through a one-element generator keeps the derivation in one
    projection, evaluated once per row.

    ``derived`` names the columns to re-emit (all columns by default). The
    other columns pass through unchanged, so a partitioning on them (for
    example a key the rows were shuffled by) is still known downstream.
    """
    derived = list(df.columns) if derived is None else derived
    passed = [c for c in df.columns if c not in derived]
    out = df.select(*[F.col(f"`{c}`") for c in passed],
                    F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in derived]))))
    return out.select(*[F.col(f"`{c}`") for c in df.columns])
