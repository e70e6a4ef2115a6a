"""Column expressions for cleaning text from the raw feeds.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal (optional sign, digits with a '.') or a plain whole number,
# with surrounding white space and one trailing '%' allowed.
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))%?\s*$"


def snake_case(c: Column) -> Column:
    """'Shots on Goal' -> 'shots_on_goal', 'Passes %' -> 'passes'.

    Lower-case, every run of characters outside a-z and 0-9 becomes one
    underscore, and leading or trailing underscores are dropped.
    """
    collapsed = F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_")
    return F.regexp_replace(collapsed, r"^_+|_+$", "")


def parse_number(c: Column) -> Column:
    """Numeric value of a statistic text, or null.

    The text is trimmed and one trailing '%' dropped ('82%' is 82).  Text
    with a '.' must be a plain decimal, anything else a plain integer;
    'NaN', '1e3', '' and null give null.  One anchored pattern does the
    trimming, the '%' and the check, so each value is scanned once: text
    that does not match gives '', which is no number.
    """
    return F.regexp_extract(c, NUMBER_TEXT, 1).try_cast("double")


def parse_kickoff(c: Column) -> Column:
    """ISO date-time with a '+HH:MM', '+HHMM' or 'Z' offset, as a UTC timestamp.

    Any other text ('TBA', a date cut short) or null gives null.
    """
    colon = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    compact = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXX"))
    well_formed = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})$")
    return F.when(well_formed, F.coalesce(colon, compact))


def blank_to_null(c: Column) -> Column:
    """Null for null or empty text, else the text unchanged."""
    return F.when(c.isNotNull() & (c != ""), c)
