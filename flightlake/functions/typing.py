"""Text-to-type rules of the Silver contract.

Wire values are text.  Text is trimmed and a blank becomes NULL.  An int
field accepts an optional sign, digits and an optional fraction made only of
zeros ("0800" is 800, "5.00" is 5); anything else ("5.7", "n/a", "NaN",
"1e2", "1,204") types to NULL, as does a value outside the int range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: sign, digits, optional all-zero fraction.
INT_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"
# Plain or grouped digits, a fraction and an exponent.
SPELLED_INT_PATTERN = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_INT_PART = r"^([+-]?[0-9]+)"


def typed_text(col: Column | str, upper: bool = False) -> Column:
    """Trimmed text with blanks as NULL; optionally upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    if upper:
        t = F.upper(t)
    return F.when(t != "", t)


def typed_int(col: Column | str) -> Column:
    """The contract's int typing; NULL when the text is not a whole number."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(INT_PATTERN),
                  F.regexp_extract(t, _INT_PART, 1).try_cast("int"))


def typed_spelled_int(col: Column | str) -> Column:
    """A wider int typing: groups of three digits and exponents count too, if the value is whole ("1,204", "1e2", "5.00")."""
    t = F.trim(F.col(col) if isinstance(col, str) else col)
    value = F.regexp_replace(t, ",", "").try_cast("decimal(38,18)")
    spelled = F.when(t.rlike(SPELLED_INT_PATTERN) & (value == F.floor(value)), value.try_cast("int"))
    return F.coalesce(typed_int(col), spelled)  # both agree on plain numbers, which need no decimals


def fails_int_typing(col: Column | str) -> Column:
    """True for non-empty text that the int rule rejects (a retyped value); blanks alone are rejected."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "") & typed_int(c).isNull()
