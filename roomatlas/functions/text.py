"""Text normalisation shared by lookups and validations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a role before it is classified.
ROLE_WHITESPACE = " \t\r\n"


def ci_key(text: Column) -> Column:
    """Comparison key equal for texts that differ only in letter case or trailing spaces.

    This is the source database's default text equality; keys made with it join with a plain
    hash equi-join.
    """
    return F.lower(F.rtrim(text))


def role_is(rol: Column, role: str) -> Column:
    """True when ``rol`` equals ``role`` ignoring letter case and trailing spaces."""
    return ci_key(rol) == F.lit(role.lower())


def integer_ref(text: Column) -> Column:
    """An identifier written as an integer, surrounding white space ignored; else null."""
    digits = F.regexp_extract(text, r"^\s*([+-]?\d+)\s*\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def digits_as_long(text: Column) -> Column:
    """An identity number read as an integer when it is all digits; else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))

