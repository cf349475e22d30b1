"""Parsing the application date, which arrives in several text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Y-M-D with a 4-digit year and 1- or 2-digit month and day, optionally followed by T and a
# clock time with optional fraction and zone.  The date is the one written: no zone shift.
FECHA_PATTERN = (r"^(\d{4}-\d{1,2}-\d{1,2})"
                 r"(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z")


def parse_fecha(text: Column) -> Column:
    """The calendar date written in ``text``, or null when it names none (e.g. 2024-02-30)."""
    ymd = F.regexp_extract(text, FECHA_PATTERN, 1)
    # Spark's own date cast reads y-m-d with unpadded fields and returns null for impossible
    # dates, without the cost of a pattern formatter.
    return F.when(ymd != "", ymd.try_cast("date"))
