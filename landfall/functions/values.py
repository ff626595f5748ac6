"""Cleaning functions for numeric and string values."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ages above the threshold are birth years and are subtracted from the snapshot year. Valid age bounds are inclusive.
BIRTH_YEAR_THRESHOLD = 500
SNAPSHOT_YEAR = 2015
YOUNGEST, OLDEST = 18, 100


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark treats NaN as larger than any number; this library uses null for missing values."""
    return F.when(~F.isnan(value), value)


def null_outside(value: Column, low: float, high: float) -> Column:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    return F.when(value.between(low, high), value)


def is_birth_year(age: Column) -> Column:
    return nan_to_null(age) > BIRTH_YEAR_THRESHOLD


def repair_birth_year(age: Column, year: int = SNAPSHOT_YEAR) -> Column:
    """Convert a birth year entered in the age field to the age in ``year``."""
    return F.when(is_birth_year(age), year - age).otherwise(age)


def plausible_age(age: Column) -> Column:
    """Return the corrected age, or null if it is outside the valid range."""
    return null_outside(repair_birth_year(age), YOUNGEST, OLDEST)


def strip_substring(text: Column, substring: str) -> Column:
    """Remove every occurrence of ``substring``. An empty result is not converted to null."""
    return F.replace(text, F.lit(substring), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
