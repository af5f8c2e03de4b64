"""Steps whose results later expressions read as stored values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(**columns: Column) -> Column:
    """A generator of exactly one row with these columns, for use in a select.

    Catalyst copies a projected expression into every place that names it; a
    generator is a step it does not merge, so each expression runs once per row.
    """
    return F.inline_outer(F.array(F.struct(*[value.alias(name) for name, value in columns.items()])))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """The rows with further columns that are computed once."""
    return df.select("*", one_row(**columns))
