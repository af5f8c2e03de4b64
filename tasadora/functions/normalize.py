"""Mapping free texts of portals and users to the stored codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-cased texts read as US dollars; anything else is pesos.
USD_WORDS = ["USD", "U$S", "DOLARES", "DÓLARES"]
# Lower-cased texts read as a sale; anything else is a rent.
SALE_WORDS = ["venta", "sale"]
# Upper-cased property types kept as they are; anything else is a flat.
KEPT_TYPES = ["CASA", "PH"]


def currency_code(col: Column) -> Column:
    """USD for the dollar spellings (any case), else ARS, NULL included."""
    return F.when(F.upper(col).isin(USD_WORDS), F.lit("USD")).otherwise(F.lit("ARS"))


def operation_code(col: Column) -> Column:
    """SALE for 'venta' or 'sale' (any case), else RENT, NULL included."""
    return F.when(F.lower(col).isin(SALE_WORDS), F.lit("SALE")).otherwise(F.lit("RENT"))


def operation_spanish(code: Column) -> Column:
    """The Spanish word of an operation code: venta or alquiler."""
    return F.when(code == "SALE", F.lit("venta")).otherwise(F.lit("alquiler"))


def property_type_code(col: Column) -> Column:
    """CASA or PH when the upper-cased text is exactly that, else DEPARTAMENTO."""
    upper = F.upper(col)
    return F.when(upper.isin(KEPT_TYPES), upper).otherwise(F.lit("DEPARTAMENTO"))


def request_operation(col: Column) -> Column:
    """The listings operation a search asks for: 'venta' SALE, 'alquiler' RENT, else NULL.

    Unlike :func:`operation_code` there are no synonyms and no default, so
    'sale' or ' venta' select nothing.
    """
    lower = F.lower(col)
    return (F.when(lower == "venta", F.lit("SALE"))
            .when(lower == "alquiler", F.lit("RENT")))


def capitalized(col: Column) -> Column:
    """Lower case with the first letter upper-cased: PH gives Ph."""
    lower = F.lower(col)
    return F.concat(F.upper(F.substring(lower, 1, 1)), F.substring(lower, 2, 1 << 30))
