"""Rules that read areas and room counts out of listing titles and descriptions.

Each rule takes one lower-cased text column and returns the number it finds as
digit text, or NULL.  A value is filled from the title first and the
description second; a NULL from the title lets the description try.

The default rules keep the loader's historic behaviour, including branches
that never fire: a labelled area ('superficie total: 80') gives NULL, and
'baños: 2', 'ambientes: 4' and 'dormitorios: 2' are never read.  The
repaired rules read those labelled numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels that announce a total area.
AREA_LABELS = ["superficie total:", "sup. total:"]


def _extract(text: Column, pattern: str) -> Column:
    # An array names the match once; nullif would run the expression twice.
    return F.get(F.filter(F.array(F.regexp_extract(text, pattern, 1)), lambda found: found != ""), 0)


def _has_area_label(text: Column) -> Column:
    return text.contains(AREA_LABELS[0]) | text.contains(AREA_LABELS[1])


def surface(text: Column) -> Column:
    """First number followed by optional space and 'm'; NULL when an area label is present."""
    return F.when(~_has_area_label(text), _extract(text, r"(\d+)\s*m\s*2?"))


def surface_repaired(text: Column) -> Column:
    """The labelled area number, else the first number followed by 'm'."""
    return F.coalesce(_extract(text, r"(?:superficie total|sup\. total):\s*(\d+)"),
                      _extract(text, r"(\d+)\s*m"))


def bathrooms(text: Column) -> Column:
    """'N baño' or 'N baños' with one space."""
    return _extract(text, r"(\d+) baños?")


def bathrooms_repaired(text: Column) -> Column:
    """'N baño(s)', else 'baños: N', else 1 for 'baño completo'."""
    return F.coalesce(_extract(text, r"(\d+) baños?"),
                      _extract(text, r"baños:\s*(\d+)"),
                      F.when(text.contains("baño completo"), F.lit("1")))


def rooms(text: Column) -> Column:
    """1 when the text says 'mono', else 'N amb' with exactly one space."""
    return F.when(text.contains("mono"), F.lit("1")).otherwise(_extract(text, r"(\d+) amb"))


def rooms_repaired(text: Column) -> Column:
    """As :func:`rooms`, then 'ambientes: N'."""
    return F.coalesce(rooms(text), _extract(text, r"ambientes:\s*(\d+)"))


def bedrooms(text: Column) -> Column:
    """'N dormitorio' or 'N dormitorios' with one space."""
    return _extract(text, r"(\d+) dormitorios?")


def bedrooms_repaired(text: Column) -> Column:
    """As :func:`bedrooms`, then 'dormitorios: N'."""
    return F.coalesce(bedrooms(text), _extract(text, r"dormitorios:\s*(\d+)"))


def bedrooms_from_rooms(room_count: Column) -> Column:
    """The larger of rooms - 1 and 1; NULL rooms give NULL."""
    return F.when(room_count.isNotNull(), F.greatest(room_count, F.lit(2)) - 1)


def fill_text(stored: Column, rule, texts: list[Column]) -> Column:
    """The stored text when present, else the first text the rule reads a number from."""
    return F.when(stored.isNull(), F.coalesce(*[rule(t) for t in texts])).otherwise(stored)
