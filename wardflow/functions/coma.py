"""Glasgow Coma Scale (GCS) expressions. Each of the three components is charted as both a label and a number."""

import json
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    element_at,
    from_json,
    lit,
    when,
)

from wardflow.functions.numbers import finite_or_null, parse_numeric


def gcs_component(
    label: Column, numeric_value: Column, one_hot: bool = False
) -> Column:
    """Return a GCS component's numeric source value, or its raw text label if `one_hot` is set."""
    return when(label != "", label) if one_hot else finite_or_null(numeric_value)


def choices_literal(scores: Mapping[str, int | None]) -> Column:
    """Convert a label-to-score mapping to a literal column matching the item dictionary's choices schema."""
    choices = [{"text": label, "score": score} for label, score in scores.items()]
    return from_json(lit(json.dumps(choices)), "array<struct<text:string,score:int>>")


def label_to_score(label: Column, choices: Column) -> Column:
    """Return the score of the first exact match in `choices`, falling back to parsing `label` as a number.

    `choices` is an `array<struct<text, score>>`, as in the item dictionary.
    """
    position = array_position(choices["text"], label).cast("int")
    matched_score = element_at(choices["score"], position).cast("double")
    return when(position > 0, matched_score).otherwise(parse_numeric(label))


def gcs_total(*scores: Column) -> Column:
    """Sum the GCS component scores. Null components count as 0, so the total is never null."""
    return reduce(operator.add, (coalesce(score, lit(0.0)) for score in scores))
