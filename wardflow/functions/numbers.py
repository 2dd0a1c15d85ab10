"""Parsing and cleaning of manually entered numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, rint, when

# A cast alone would also accept '98F', '72d', 'NaN' and hexadecimal forms.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def nan_as_null(number: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def parse_numeric(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding whitespace; return null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def round_to_hundredths(number: Column) -> Column:
    """Round to two decimal places as NumPy does: scale the double, then round half to even."""
    return rint(number * 100) / 100
