"""URL filtering with explicit rules and a tree of path templates learned per host.

Each path is normalized to a *shape* by replacing numbers and identifiers with placeholders. The tree is built from
per-shape label counts, one segment at a time. A branch keeps its literal segment only if its labels differ
significantly from its siblings'. Other branches and their subtrees are merged into `*`, pooling their label
counts. Only the final join reads the pages again, and it can split a skewed host across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from wardflow.operators.joins import splittable_join
from wardflow.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches a UUID, or 12 or more hexadecimal digits that are not purely numeric.
_IDENTIFIER_PATTERN = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?![0-9]++\b)[0-9a-f]{12,}+)\b"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring path templates."""

    # A template is blocked if its smoothed fraction of good pages is below this threshold.
    min_purity: float = 0.5
    # Pseudocount that smooths each template toward its host's rate, and each host toward the global rate.
    smoothing: float = 5.0
    # Minimum absolute z-score against its siblings for a branch to remain unmerged.
    min_z: float = 2.58
    # Maximum tree depth. The last level treats the remainder of a deeper path as one segment.
    levels: int = 6


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block each row's `url`, learning templates from rows whose `label` is 1 (good) or 0 (bad).

    Returns `page_id`, `host`, `path`, the longest matching `rule` if any, the `verdict`, and the `template` with
    its `purity`. Rules override templates, and block rules take precedence over allow rules of equal length.

    A null URL or one without `://` gets an empty host and path. Rows with any other label are treated as
    unlabelled, and with no labels every template is allowed. Duplicate rows and null IDs are classified and
    counted like any other row. Other columns are ignored, and empty input returns no rows.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id",
        "label",
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ).withColumn(
        "shape",
        regexp_replace(
            regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
        ),
    )
    scored_df = splittable_join(
        urls_df.drop("label"),
        learn_templates(urls_df, settings),
        ["host", "shape"],
        "left",
    )
    template_verdict = when(col("purity") < settings.min_purity, "block").otherwise(
        "allow"
    )
    return scored_df.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def learn_templates(urls_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the learned `template` and `purity` for each `host` and `shape`."""
    counts_df = urls_df.groupBy("host", "shape").agg(
        count_if(col("label").isin(0, 1)).alias("labelled"),
        count_if(col("label") == 1).alias("good"),
    )
    # Paths start with a slash, so the segment at level `n` has index `n`.
    segments = split("shape", "/", settings.levels + 1)
    shapes_df = materialize(counts_df.withColumn("template", lit("")))
    depth, num_labelled, num_good = shapes_df.agg(
        F.max(size(segments)), F.sum("labelled"), F.sum("good")
    ).first()
    for level in range(1, depth or 0):
        shapes_df = materialize(
            _extend_templates(
                shapes_df.withColumn("segment", get(segments, level)), settings.min_z
            )
        )

    def smooth_purity(prior: Column) -> Column:
        return (col("good") + settings.smoothing * prior) / (
            col("labelled") + settings.smoothing
        )

    global_prior = lit(num_good / num_labelled if num_labelled else 1.0)
    host_priors_df = _aggregate_label_counts(shapes_df, "host").select(
        "host", smooth_purity(global_prior).alias("prior")
    )
    templates_df = splittable_join(
        _aggregate_label_counts(shapes_df, "host", "template"), host_priors_df, ["host"]
    )
    purities_df = templates_df.select(
        "host", "template", smooth_purity(col("prior")).alias("purity")
    )
    return materialize(
        splittable_join(
            shapes_df.select("host", "shape", "template"),
            purities_df,
            ["host", "template"],
        )
    )


def _aggregate_label_counts(shapes_df: DataFrame, *keys: str) -> DataFrame:
    return shapes_df.groupBy(*keys).agg(
        F.sum("labelled").alias("labelled"), F.sum("good").alias("good")
    )


def _extend_templates(shapes_df: DataFrame, min_z: float) -> DataFrame:
    """Append each shape's next `segment` to its template, or `*` if that branch is merged with its siblings."""
    node_keys = ["host", "template"]
    branches_df = _aggregate_label_counts(
        shapes_df.filter("segment IS NOT NULL"), *node_keys, "segment"
    )
    parents_df = branches_df.groupBy(*node_keys).agg(
        count("*").alias("children"),
        F.sum("labelled").alias("all_labelled"),
        F.sum("good").alias("all_good"),
    )
    # Two-proportion z-test of a branch against its siblings, in squared form to avoid division by zero.
    pooled_rate = try_divide("all_good", "all_labelled")
    variance = (
        col("labelled")
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - try_divide("labelled", "all_labelled"))
    )
    is_significant = (variance > 0) & (
        (col("good") - col("labelled") * pooled_rate) ** 2 >= min_z**2 * variance
    )
    unmerged_df = splittable_join(branches_df, parents_df, node_keys).filter(
        is_significant | (col("children") == 1)
    )
    names_df = unmerged_df.select(
        *node_keys, "segment", replace("segment", lit("*"), lit("%2A")).alias("name")
    )
    next_segment = when(isnotnull("segment"), coalesce("name", lit("*")))
    joined_df = splittable_join(shapes_df, names_df, [*node_keys, "segment"], "left")
    return joined_df.withColumn(
        "template", concat_ws("/", "template", next_segment)
    ).drop("segment", "name")


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dot_prefixed_host = concat(lit("."), "host")
    matches = [
        when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
