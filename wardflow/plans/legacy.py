"""Legacy record system transformations: progress notes, demographics and in-hospital mortality per admission."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    when,
)

from wardflow.functions.codes import record_id
from wardflow.functions.labels import age_capped, hospital_mortality, sex_flag
from wardflow.functions.text import clean_text
from wardflow.keys import ADMISSION_KEY, ADMISSION_DAY_KEY, ID_COLUMN_RENAMES
from wardflow.operators.counts import filter_funnel
from wardflow.operators.dedup import dedup_keep_first, keep_top_ranked_rows
from wardflow.operators.documents import concat_notes
from wardflow.operators.selection import (
    filter_category,
    filter_required_key,
    filter_unflagged,
    project_rename,
)
from wardflow.plans.stays import join_admission_patient

# Note categories included in a document, in concatenation order. The trailing space in "Physician " is intentional.
NOTE_CATEGORIES = ("Physician ", "Nursing", "Nursing/other")

# Notes that match on these columns are treated as duplicates.
NOTE_DEDUP_KEYS = [*ADMISSION_DAY_KEY, "record_time"]


def progress_notes(notes: DataFrame) -> DataFrame:
    """Select the raw note columns needed to build documents and standardize their names."""
    renames = ID_COLUMN_RENAMES | {
        "chartdate": "record_date",
        "charttime": "record_time",
    }
    return project_rename(
        notes,
        renames | {name: name for name in ("row_id", "category", "iserror", "text")},
    )


def filter_usable_notes(notes: DataFrame) -> DataFrame:
    """Deduplicate notes by lowest `row_id`, then keep physician and nursing notes with no error flag.

    Deduplication runs first, so a flagged note can displace a valid note filed after it. The text of
    flagged notes and notes in other categories is set to null before deduplication.
    """
    keyed_notes = filter_required_key(
        progress_notes(notes), "admission_id", "record_date"
    )
    text = when(
        isnull("iserror") & keyed_notes["category"].isin(*NOTE_CATEGORIES),
        keyed_notes["text"],
    )
    deduplicated = dedup_keep_first(
        keyed_notes.withColumn("text", text), NOTE_DEDUP_KEYS, "row_id"
    )
    return filter_category(
        filter_unflagged(deduplicated, "iserror"), "category", NOTE_CATEGORIES
    )


def compute_note_funnel(notes: DataFrame) -> DataFrame:
    """Count the notes remaining after each cleaning step, without reading the text column."""
    notes_with_flags = progress_notes(notes).withColumns(
        {
            "unflagged": isnull("iserror"),
            "wanted": col("category").isin(*NOTE_CATEGORIES),
        }
    )
    groups = notes_with_flags.groupBy(*NOTE_DEDUP_KEYS).agg(
        count("*").alias("filings"),
        min_by("unflagged", "row_id").alias("unflagged"),
        min_by("wanted", "row_id").alias("wanted"),
    )
    steps = {
        "loaded": lit(True),
        "deduplicated": lit(True),
        "unflagged": groups["unflagged"],
        "category": groups["wanted"],
        "has_admission": isnotnull("admission_id"),
    }
    return filter_funnel(groups, steps, weights={"loaded": groups["filings"]})


def _concat_daily_notes(usable_notes: DataFrame) -> DataFrame:
    return concat_notes(
        usable_notes,
        ADMISSION_DAY_KEY,
        "category",
        NOTE_CATEGORIES,
        "text",
        "record_time",
    )


def build_first_day_documents(notes: DataFrame) -> DataFrame:
    """Build one cleaned document per admission from the first day that has a usable note.

    Filtering to that day first avoids concatenating and cleaning the text of later days.
    """
    documents = _concat_daily_notes(
        keep_top_ranked_rows(filter_usable_notes(notes), ADMISSION_KEY, "record_date")
    )
    return documents.select(
        *ADMISSION_DAY_KEY, clean_text(documents["text"]).alias("text")
    )


def build_daily_documents(notes: DataFrame) -> DataFrame:
    """Build one readable, uncleaned document per admission and note date, numbered by `day_no`.

    The window runs on the keys only, to avoid shuffling all of a long admission's text into one task.
    """
    usable_notes = filter_usable_notes(notes)
    day_no = row_number().over(
        Window.partitionBy(*ADMISSION_KEY).orderBy("record_date")
    )
    numbered_days = (
        usable_notes.select(*ADMISSION_DAY_KEY).distinct().withColumn("day_no", day_no)
    )
    return numbered_days.join(_concat_daily_notes(usable_notes), ADMISSION_DAY_KEY)


def build_admission_demographics(
    admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute age, sex and in-hospital mortality per admission, keeping the first of any duplicate admissions."""
    admissions = dedup_keep_first(admissions, list(ID_COLUMN_RENAMES), "row_id").drop(
        "row_id"
    )
    joined = join_admission_patient(admissions, patients.drop("row_id").distinct())
    died_in_hospital = hospital_mortality(
        joined["death_date"],
        joined["death_time"],
        joined["admission_time"],
        joined["discharge_time"],
    )
    return joined.select(
        *ADMISSION_KEY,
        "admission_time",
        "discharge_time",
        "death_time",
        "death_date",
        sex_flag(joined["gender"]).alias("sex"),
        "birth_date",
        died_in_hospital.alias("in_hospital_outcome"),
        age_capped(joined["admission_time"], joined["birth_date"]).alias("age"),
    )


def join_demographics_notes(demographics: DataFrame, documents: DataFrame) -> DataFrame:
    """Inner join demographics to first-day documents on the admission key to form the training table."""
    return demographics.join(documents, ADMISSION_KEY).select(
        record_id().alias("record_id"), "*"
    )


def build_labelled_notes(
    notes: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Build the legacy training table directly from the three raw tables."""
    return join_demographics_notes(
        build_admission_demographics(admissions, patients),
        build_first_day_documents(notes),
    )
