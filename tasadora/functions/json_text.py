"""Checks of JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The parser's own extensions of JSON that stored texts must not use.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value other than null; repeated keys are allowed.

    The parser stops at the end of a value, so text after it goes unseen.  Such
    text cannot end an array and an object alike: the value is read within both.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT)["v"]
    return F.coalesce((F.size(listed) == 1) & named.isNotNull(), F.lit(False))
