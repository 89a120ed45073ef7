"""Attaching one-row results (global statistics) to every row of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row frame (e.g. a global aggregate) to every row.

    The right side is capped at one row and broadcast, so this is a map-side
    projection, never a pairing of two data sets.
    """
    return df.crossJoin(F.broadcast(one_row.limit(1)))
