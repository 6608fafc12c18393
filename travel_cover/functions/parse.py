"""Strict parsers for typed-in request fields.

A field parses only in its one accepted form; everything else is null, so the
caller can tell "absent" from "unparseable" by comparing with the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(c: Column) -> Column:
    """yyyy-MM-dd only; impossible calendar days are null."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def whole_number(c: Column) -> Column:
    """An optionally signed whole number that fits a 32-bit int."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def plain_amount(c: Column) -> Column:
    """Optional sign, digits, at most two decimal places, no separators,
    within decimal(10,2)."""
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"), c.try_cast("decimal(10,2)"))
