"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, SIGCOMM 1989).

Each source is a queue of documents in pseudorandom order, repeated as needed to meet its target. A document's
virtual finish time is its queue's cumulative word count, including that document, divided by the source's target.
Sorting by finish time interleaves the queues, so every prefix of the mix has the target proportions.

The text is scanned once to compute sizes and is excluded from the queueing shuffles. Running totals over `n` rows
are computed in about `sqrt(n)` blocks, so no single task sorts an entire source or the entire mix. The list of
sources is also sorted across tasks, since there may be as many sources as there are web hosts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    md5,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from wardflow.llm.frames import hash_uniform, add_duplicate_index, word_count
from wardflow.operators.joins import splittable_join
from wardflow.sources.scratch import materialize


@dataclass(frozen=True)
class Mix:
    """A weighted mix of `docs`. `queues` has one row per document; `schedule` has one row per use, in mix order."""

    docs: DataFrame
    queues: DataFrame
    schedule: DataFrame

    def account(self) -> DataFrame:
        """Report usage per input row.

        Returns `doc_id`, `size`, the source's `source_size` and `target`, `taken` (words sampled) and `source`.
        """
        use_counts = self.schedule.groupBy("content", "repeat").count()
        sampled_words = (coalesce("count", lit(0)) * col("size")).alias("taken")
        usage = self.queues.join(use_counts, ["content", "repeat"], "left")
        return usage.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def documents(self) -> DataFrame:
        """Return one row per use, with its starting word offset (`position`) and the full input `row` as a struct."""
        rows = self.docs.select(
            _content_key().alias("content"), struct("*").alias("row")
        ).dropDuplicates(["content"])
        return self.schedule.join(rows, "content").select("position", "row")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to the sources round-robin, in code point order with null last."""
    partitioned = (
        docs.select("source")
        .distinct()
        .withColumn("queue", _queue_key())
        .repartitionByRange("queue")
    )
    sources = materialize(
        partitioned.withColumns({"block": spark_partition_id(), "size": lit(1)})
    )
    ranked = _add_block_running_total(sources, [], ["queue"]).join(
        broadcast(_compute_block_offsets(sources, [])), "block"
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        expr(f"int((before + within - 1) % {len(weights)})"),
    )
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_uses: int = 3,
    seed: int = 0,
) -> Mix:
    """Mix documents (`doc_id`, `text`, `source`) up to a budget of `share` times their total word count.

    `weights` maps each `source` to a `weight`. A source's target is its weighted share of the budget, capped at
    `max_uses` times its size; any shortfall is redistributed to the other sources. The word count sampled from a
    source differs from its target by less than one of its documents, and the total never exceeds the budget. The
    result depends only on the input rows and the seed.

    Null sources and ids are treated as ordinary values. Rows with no words and sources without a positive, finite
    weight are never sampled. Duplicate rows are queued individually, and ties in finish time are broken by source
    sort order. Other columns do not affect the mix, and empty input produces an empty mix.
    """
    metadata = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        _content_key().alias("content"),
    )
    doc_sizes = materialize(
        add_duplicate_index(metadata, "repeat").withColumn("queue", _queue_key())
    )
    sources = materialize(_summarize_sources(doc_sizes, weights))
    n_rows, n_words = (
        total or 0 for total in sources.agg(F.sum("rows"), F.sum("source_size")).first()
    )
    targets = _allocate_targets(sources, share * n_words, max_uses)

    shuffled = splittable_join(doc_sizes, targets, ["queue"]).withColumn(
        "turn", hash_uniform(lit(seed), "content", "repeat")
    )
    shuffled = shuffled.withColumn("block", floor(col("turn") * sqrt("rows"))).drop(
        "rows"
    )
    with_totals = _add_block_running_total(
        shuffled, ["queue"], ["turn", "content", "repeat"]
    )
    with_offsets = with_totals.join(
        _compute_block_offsets(shuffled, ["queue"]), ["queue", "block"]
    )
    queues = materialize(
        with_offsets.withColumn("served", expr("before + within")).drop(
            "before", "within", "turn"
        )
    )
    return Mix(
        docs,
        queues,
        _build_schedule(
            queues, share * n_words, max_uses, math.isqrt(n_rows * max_uses) + 1
        ),
    )


def _content_key() -> Column:
    """Return a fingerprint of `doc_id`, `source` and `text`. Exact duplicates share the same key."""
    identity = struct("doc_id", "source", xxhash64("text").alias("text"))
    return unhex(md5(to_json(identity)))


def _queue_key() -> Column:
    """Return a non-null join key for `source`. The key for a null source sorts last."""
    return coalesce(concat(lit(":"), "source"), lit("none"))


def _summarize_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return `rows`, `source_size` and `weight` per queue. `weight` is null unless it is positive and finite."""
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        _queue_key().alias("queue")
    )
    sources = doc_sizes.groupBy("queue").agg(
        count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    return sources.join(
        valid_weights.agg(F.max("weight").cast("double").alias("weight")),
        "queue",
        "left",
    )


def _allocate_targets(sources: DataFrame, budget: float, max_uses: int) -> DataFrame:
    """Allocate the budget by water-filling: each source gets the same words per unit weight, up to its capacity.

    Each iteration redistributes the remaining budget among unsaturated sources, until no more become saturated.
    This is Newton's method, so it converges quickly. Weights are summed as decimals to make the sum order-independent.
    """
    weight = col("weight")
    capacity = col("source_size") * max_uses
    level, prev_saturated = 0.0, None
    while True:
        saturated = capacity <= level * weight
        n_saturated, allocated, remaining_weight = sources.agg(
            count_if(saturated),
            F.sum(when(saturated, capacity)),
            F.sum(when(~saturated, weight).cast("decimal(38, 18)")),
        ).first()
        if n_saturated == prev_saturated or not remaining_weight:
            target = least(capacity, zeroifnull(level * weight))
            return sources.select(
                "queue", "rows", "source_size", target.alias("target")
            )
        level = max(level, (budget - (allocated or 0)) / float(remaining_weight))
        prev_saturated = n_saturated


def _build_schedule(
    queues: DataFrame, budget: float, max_uses: int, n_blocks: int
) -> DataFrame:
    """Range-sort document uses by finish time and truncate at the budget. Each queue stops once it meets its target."""
    uses = queues.filter("size > 0").withColumn(
        "use", explode(sequence(lit(0), lit(max_uses - 1)))
    )
    uses = uses.withColumn("served", expr("use * source_size + served")).filter(
        "served - size < target"
    )
    with_finish = uses.withColumn("finish", expr("served / target"))
    with_finish = with_finish.withColumn(
        "block", floor(least("finish", lit(1.0)) * n_blocks)
    )
    ordered = _add_block_running_total(
        with_finish.repartitionByRange("block"), [], ["finish", "queue", "served"]
    )
    with_offsets = ordered.join(
        broadcast(_compute_block_offsets(with_finish, [])), "block"
    )
    position = expr("before + within - size").alias("position")
    within_budget = with_offsets.filter(expr("before + within") <= budget)
    return within_budget.select(
        position, "finish", "doc_id", "source", "size", "use", "content", "repeat"
    )


def _add_block_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("within", F.sum("size").over(window))


def _compute_block_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = df.groupBy(*keys, "block").agg(F.sum("size").alias("words"))
    offset = F.sum("words").over(Window.partitionBy(*keys).orderBy("block")) - col(
        "words"
    )
    return totals.select(*keys, "block", offset.alias("before"))
