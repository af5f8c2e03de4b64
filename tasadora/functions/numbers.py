"""Reading numbers out of text columns.

Two conventions exist.  History files hold decimal text such as ``3.0`` or
``70.75``, read as a decimal and truncated toward zero.  Portal pages hold
display text such as ``$ 1.250`` or ``45,5 m²``, read by concatenating every
ASCII digit, so the second gives 455.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
#: Plain decimal text. A cast alone would also take ``3d``, ``4f`` or ``Infinity``.
DECIMAL = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def decimal_to_int(col: Column) -> Column:
    """Decimal text to int, truncated toward zero; unreadable or out of range is NULL."""
    as_double = F.when(col.rlike(DECIMAL), col.try_cast("double"))
    in_range = (as_double > -2147483649.0) & (as_double < 2147483648.0)
    return F.when(in_range, as_double.try_cast("int"))


def decimal_to_float(col: Column) -> Column:
    """Decimal text to float; unreadable is NULL."""
    value = F.when(col.rlike(DECIMAL), col.try_cast("float"))
    return F.when(F.abs(value) < float("inf"), value)


def digits(col: Column) -> Column:
    """All ASCII digits of a text, in order."""
    return F.regexp_replace(col, "[^0-9]", "")


def digits_to_int(col: Column) -> Column:
    """The int the ASCII digits of a text form; no digits, NULL or overflow give 0."""
    return F.coalesce(F.nullif(digits(col), F.lit("")).try_cast("int"), F.lit(0))


def digits_overflow(col: Column) -> Column:
    """True when a text holds digits that do not fit an int (a failed read on portals 0 and 1)."""
    d = F.nullif(digits(col), F.lit(""))
    return F.coalesce(d.isNotNull() & d.try_cast("int").isNull(), F.lit(False))


def truncate_to_int(col: Column) -> Column:
    """A double truncated toward zero to int, saturating at the int range."""
    clipped = F.least(F.greatest(col, F.lit(-2147483648.0)), F.lit(2147483647.0))
    # greatest and least skip NULL, so a missing value must be kept out explicitly.
    return F.when(col.isNotNull() & ~F.isnan(col), clipped.cast("int"))
