"""Five-stage pipeline from raw documents to packed training sequences, materialized to Parquet between stages.

Every stage takes (spark, docs, sf_dir), and all but the last preserve the schema of `docs`. Nulls, empty texts,
duplicate rows and empty tables are handled as documented by each stage's operator in `wardflow.llm`. Extra
columns are passed through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from wardflow.llm.jobs import (
    get_pseudonym_key,
    read_table,
    build_default_mix,
    pack_default_sequences,
)
from wardflow.llm.near_duplicates import drop_near_duplicates
from wardflow.llm.pseudonyms import pseudonymize
from wardflow.llm.quality_rules import apply_rules
from wardflow.sources.scratch import materialize, release


def _with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `required_cols` and nest the full row in a `row` struct to avoid collisions with operator columns."""
    return docs.select(*required_cols, struct("*").alias("row"))


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty texts."""
    return (
        apply_rules(_with_row_struct(docs, "doc_id", "text"))
        .filter("kept")
        .select("row.*")
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per connected component of near-duplicates (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize personal data in every row and recompute `n_chars` for modified texts."""
    pseudonymized_df = pseudonymize(
        _with_row_struct(docs, "text"), get_pseudonym_key(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("if(n_replaced > 0, length(text), row.n_chars)")
        )
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, returning each zero to three times."""
    return build_default_mix(docs).documents().select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's words into training sequences, keeping copies of the same text in separate sequences."""
    return pack_default_sequences(docs)


STAGES = [
    ("quality_rules", keep_clean),
    ("near_duplicates", keep_originals),
    ("personal_data", hide_personal_data),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the sequence placement of each document chunk.

    Each stage's output is released once the next is written, so scratch space holds at most two copies of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
