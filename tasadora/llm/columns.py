"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text, without empty ones."""
    return F.array_remove(F.split(text, GAP), "")


def id_as_text(name: str) -> Column:
    """An id for pandas, which would turn whole numbers beside NULLs into floating point."""
    return F.col(name).cast("string")


def same(a: Column, b: Column) -> Column:
    """Equality that also holds between two NULLs."""
    return a.eqNullSafe(b)
