"""Text normalisation and fixed-format labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space: spaces, tabs, line breaks, form feeds.
_OUTER_SPACE = r"^\s+|\s+$"


def strip_outer_space(c: Column) -> Column:
    """Remove outer white space; ``trim`` alone keeps tabs and line breaks."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def two_places(c: Column) -> Column:
    """A number written with exactly two decimals, rounded half away from zero;
    NULL stays NULL (``format_string`` alone would print a cut-off ``nu``).

    The value is first rounded to 10 places, so binary noise on a decimal tie
    (a mean of cent prices that is exactly x.xx5) cannot flip the rounding."""
    return F.when(c.isNotNull(), F.format_string("%.2f", F.round(F.round(c, 10), 2)))


def two_places_or_na(c: Column) -> Column:
    return F.coalesce(two_places(c), F.lit("N/A"))
