"""Missing-value markers and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the upstream catalog uses for "missing".  The lower-case "na" is not one
# of them: it is kept as text.
NULL_MARKERS = ("NA", "N/A", "NULL", "NaN", "nan", "")

# Unicode white space (the White_Space property), written out so that every engine reads
# the same class: tab, line feed, vertical tab, form feed, carriage return, space, next
# line, no-break space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def markers_to_null(c: Column | str, markers=NULL_MARKERS) -> Column:
    """NULL when the value is one of the missing-value markers, else the value unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*markers), F.lit(None)).otherwise(c)


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` strips spaces only)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")
