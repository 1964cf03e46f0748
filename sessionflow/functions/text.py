"""Text rules used by the data-quality checks and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One line of at least one character; a single final line break is allowed
# (Java regex: '.' stops at line breaks, '$' may sit before a final one).
SINGLE_LINE_PATTERN = r"^.{1,}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_line(c) -> Column:
    """True when the text is one line of at least one character."""
    return _col(c).rlike(SINGLE_LINE_PATTERN)


def length_outside(c, low: int | None, high: int | None) -> Column:
    """True when the character length lies outside [low, high]; null stays null."""
    n = F.length(_col(c))
    cond = F.lit(False)
    if low is not None:
        cond = cond | (n < low)
    if high is not None:
        cond = cond | (n > high)
    return cond


def country_list(countries) -> Column:
    """Sorted (binary order), comma-joined set of countries; '' when empty.

    Commas inside names are not escaped.
    """
    return F.array_join(F.array_sort(_col(countries)), ",")
