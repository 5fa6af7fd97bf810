"""Text measures that follow the source database's width rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def declared_length(col: str | Column) -> Column:
    """Length in Unicode characters after dropping trailing spaces.

    A fixed-width text type pads with spaces, so trailing spaces never count
    against the width; tabs and leading blanks do.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(F.rtrim(c))


def too_long(col: str | Column, width: int) -> Column:
    """True when the value is longer than ``width``; NULL values never are."""
    return F.coalesce(declared_length(col) > F.lit(width), F.lit(False))
