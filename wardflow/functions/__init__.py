"""Column expressions: pure `Column -> Column` functions composed from Spark built-ins."""
