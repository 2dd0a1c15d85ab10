"""Read raw hospital record tables by name from Parquet or a CSV export."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, from_json

from wardflow.features import MappingFile
from wardflow.sources.csv import scan_csv
from wardflow.sources.files import HadoopPath
from wardflow.sources.parquet import scan_parquet, sink_parquet
from wardflow.sources.schemas import SCHEMAS, get_column_types
from wardflow.sources.standard_items import standard_choices, build_standard_dictionary

# Relative path of each table in a CSV export, without the file extension.
RECORD_FILES = {
    "patients": "hosp/patients",
    "admissions": "hosp/admissions",
    "diagnosis_codes": "hosp/diagnoses_icd",
    "procedure_codes": "hosp/procedures_icd",
    "prescriptions": "hosp/prescriptions",
    "icu_stays": "icu/icustays",
    "chart_events": "icu/chartevents",
    "chart_items": "chart_items",
}
NOTE_FILES = {"discharge_notes": "note/discharge"}
LEGACY_FILES = {
    "legacy_patients": "PATIENTS",
    "legacy_admissions": "ADMISSIONS",
    "legacy_notes": "NOTEEVENTS",
}

# Tables extracted with all their columns, including those not declared in the schema.
_PASSTHROUGH_TABLES = ("diagnosis_codes", "procedure_codes", "prescriptions")

# Columns that an export may omit because no downstream table depends on them.
_OPTIONAL_COLUMNS = {
    "patients": ("anchor_year",),
    "admissions": ("admission_type", "insurance"),
    "icu_stays": ("first_careunit", "last_careunit"),
    "chart_events": ("caregiver_id", "storetime", "valueuom"),
    "discharge_notes": ("note_id", "note_type", "note_seq", "storetime"),
    "legacy_admissions": ("admission_type", "diagnosis"),
    "legacy_notes": ("storetime", "description"),
}


class ParquetRecords:
    """Raw tables stored as `<data_dir>/<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    def read(self, table: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return scan_parquet(self.spark, self.path(table), SCHEMAS[table])

    def path(self, table: str) -> str:
        """Return the path of the table's file or directory."""
        return f"{self.folder}/{table}.parquet"


class CsvRecords:
    """Raw tables exported as CSV.

    `paths` maps each table to a file or directory; the `.csv` or `.csv.gz` extension is optional. If an
    export has no `row_id`, one is generated from line order. If it has no item dictionary, the standard
    one is used. `single_line` lists the tables with no multiline fields: only their files can be
    split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        single_line: Collection[str] = (),
    ):
        self.spark = spark
        self.paths = dict(paths)
        self.single_line = single_line

    def read(self, table: str) -> DataFrame:
        """Read a raw table with its declared schema. Passthrough tables also keep extra columns as strings."""
        path = self.path(table)
        column_types = get_column_types(table)
        if table == "chart_items":
            return (
                read_mapping(self.spark, MappingFile(path))
                if path
                else build_standard_dictionary(self.spark)
            )
        return scan_csv(
            self.spark,
            path,
            column_types,
            multiline=table not in self.single_line,
            optional=_OPTIONAL_COLUMNS.get(table, ()),
            keep_extra=table in _PASSTHROUGH_TABLES,
            order="row_id" if "row_id" in column_types else None,
        )

    def path(self, table: str) -> str | None:
        """Return the path of the table's file or directory, or None for a missing item dictionary."""
        for path in (
            f"{self.paths[table]}{extension}" for extension in (".csv", ".csv.gz", "")
        ):
            if HadoopPath(self.spark, path).exists():
                return path
        return None if table == "chart_items" else path

    def land(self, output_dir: str) -> ParquetRecords:
        """Convert every table to Parquet in a new directory so that downstream jobs skip CSV parsing."""
        parquet_records = ParquetRecords(self.spark, output_dir)
        for table in self.paths:
            sink_parquet(self.read(table), parquet_records.path(table))
        return parquet_records


Records = ParquetRecords | CsvRecords


def get_source_paths(
    data_dir: str, relative_paths: Mapping[str, str]
) -> dict[str, str]:
    """Resolve each table's relative path against `data_dir`."""
    return {table: f"{data_dir}/{path}" for table, path in relative_paths.items()}


def read_mapping(spark: SparkSession, mapping: MappingFile) -> DataFrame:
    """Read an item dictionary from CSV, parsing `choices` as JSON and defaulting to the standard labels."""
    column_types = get_column_types("chart_items")
    headers = {
        name: mapping.headers.get(name, name).strip().lower() for name in column_types
    }
    csv_types = {
        headers[name]: dtype
        for name, dtype in (column_types | {"choices": "string"}).items()
    }
    items_df = scan_csv(
        spark, mapping.path, csv_types, multiline=True, optional=[headers["choices"]]
    ).toDF(*column_types)
    if mapping.variables:
        items_df = items_df.replace(dict(mapping.variables), subset="variable")
    parsed_choices = from_json("choices", column_types["choices"], {"mode": "FAILFAST"})
    return items_df.withColumn(
        "choices", coalesce(parsed_choices, standard_choices(items_df["variable"]))
    )
