"""Operators that sort notes and concatenate them into documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from wardflow.operators.dedup import sort_key
from wardflow.operators.ordered import sort_records

# Header line for each category's block in a document.
BLOCK_HEADER = "Notes of type `{category}`:"


def sort_by_priority(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    priority: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Sort notes by key, then by their category's position in `priority`, then by time.

    Adds the 1-based position as the `priority` column. Unlisted categories get null and sort last.
    """
    position = nullif(
        array_position(lit(list(priority)), col(category_col)), lit(0)
    ).cast("int")
    return sort_records(
        df.withColumn("priority", position), [*keys, "priority", time_col]
    )


def concat_notes(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    priority: Sequence[str],
    text_col: str,
    time_col: str,
) -> DataFrame:
    """Concatenate notes into one `text` document per key, with the number of source notes as `note_count`.

    Each category in `priority` that has notes produces a block: a header, then one text per line, sorted by
    time with nulls last. Each group must be collected in memory to form a single output value, so keys
    should have daily granularity or finer.
    """
    note = struct(expr(sort_key(time_col)), coalesce(text_col, lit("")).alias("text"))

    def build_block(category: str) -> Column:
        texts = sort_array(collect_list(when(col(category_col) == category, note)))[
            "text"
        ]
        header = lit(BLOCK_HEADER.format(category=category.strip()))
        return when(size(texts) > 0, concat_ws("\n", header, texts))

    document = concat_ws("\n", *map(build_block, priority))
    return df.groupBy(*keys).agg(count("*").alias("note_count"), document.alias("text"))
