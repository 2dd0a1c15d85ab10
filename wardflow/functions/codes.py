"""Column expressions for identifiers, billing codes and drug names."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, nullif, trim


def record_id(
    patient: Column | str = "patient_id", admission: Column | str = "admission_id"
) -> Column:
    """Build the single-column admission key `<patient>_<admission>`; null if either ID is null."""
    return concat(patient, lit("_"), admission)


def code_as_string(code: Column) -> Column:
    """Cast a code to string so that leading zeros are significant and readers do not treat it as numeric."""
    return code.cast("string")


def _trim_to_null(text: Column | str) -> Column:
    return nullif(trim(text), lit(""))


def versioned_code(
    version: Column | str = "icd_version", code: Column | str = "icd_code"
) -> Column:
    """Return `<version>:<code>`, since a code is ambiguous without its version; null if either is missing."""
    return concat(version, lit(":"), _trim_to_null(code))


def drug_name(drug: Column | str = "drug") -> Column:
    """Return the trimmed, lowercase drug name, or null if it is blank."""
    return lower(_trim_to_null(drug))
