"""Conversions to the units used in the feature tables.

The source unit is inferred from the item's dictionary label. The unit entered at the bedside is ignored
because it is often wrong.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from wardflow.functions.numbers import nan_as_null, round_to_hundredths

KG_PER_POUND = 0.453592
CM_PER_INCH = 2.54


def _contains_ignore_case(text: Column, pattern: str) -> Column:
    return text.rlike(f"(?i){pattern}")


def temperature_celsius(value: Column, label: Column) -> Column:
    """Convert a temperature to Celsius. A label containing 'f' indicates Fahrenheit."""
    return round_to_hundredths(
        when(_contains_ignore_case(label, "f"), (value - 32) * 5 / 9).otherwise(value)
    )


def weight_kg(value: Column, label: Column) -> Column:
    """Convert a weight to kilograms. A label containing 'lbs' indicates pounds."""
    return round_to_hundredths(
        value * when(_contains_ignore_case(label, "lbs"), KG_PER_POUND).otherwise(1.0)
    )


def height_cm(value: Column, label: Column) -> Column:
    """Convert a height to centimetres. A label without 'cm' indicates inches."""
    return round_to_hundredths(
        value * when(_contains_ignore_case(label, "cm"), 1.0).otherwise(CM_PER_INCH)
    )


def capillary_refill_flag(text: Column) -> Column:
    """Encode capillary refill as 1 for abnormal, 0 for normal and null otherwise."""
    return when(_contains_ignore_case(text, "abnormal"), 1.0).when(
        _contains_ignore_case(text, "normal"), 0.0
    )


def los_hours(days: Column) -> Column:
    """Convert a length of stay from days to hours."""
    return nan_as_null(days) * 24
