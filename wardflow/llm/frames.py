"""DataFrame utilities shared by the corpus operators."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    count,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    xxhash64,
    zeroifnull,
)

from wardflow.operators.joins import splittable_join
from wardflow.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum row count for broadcasting a DataFrame with only a few id columns.
BROADCAST_ROWS = 1_000_000

# Each Bloom filter block is eight 64-bit words. The false positive rate is about 1% at _BLOCK_KEYS keys per block;
# above _MAX_BLOCK_KEYS, most non-matching keys pass the filter.
_BLOCK_WORDS = 8
_BLOCK_KEYS = 48
_MAX_BLOCK_KEYS = 160

_HASH_RANGE = 1 << 52
_REPEATS_PER_ROW = 1 << 16


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `keys`, so the result is independent of partitioning."""
    fraction = (2 * max_rows + 32) / max(df.count(), 1)
    return (
        df.filter(hash_uniform(*keys) < fraction)
        .orderBy(hash_uniform(*keys))
        .limit(max_rows)
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized key set if it is small enough, to avoid shuffling the other side of a join.

    Larger sets are deduplicated before the shuffle so that duplicate rows cannot create a hot key.
    """
    return broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys.distinct()


def sparse_join(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    how: Literal["left", "left_semi", "left_anti"],
) -> DataFrame:
    """Join a wide `df` to a narrow, materialized set of `keys` when most rows have no match.

    Small key sets are broadcast. For larger ones, a Bloom filter of at most `BROADCAST_ROWS` blocks is broadcast,
    and only rows that pass it are shuffled for the exact join. Sets that would saturate the filter are joined
    without it. All strategies return the same result, provided the join key has the same type on both sides.
    """
    n_keys = keys.count()
    if n_keys <= BROADCAST_ROWS:
        return df.join(broadcast(keys), key, how)
    right_df = keys if how == "left" else keys.select(key).distinct()
    if n_keys > BROADCAST_ROWS * _MAX_BLOCK_KEYS:
        return splittable_join(df, right_df, [key], how)
    candidates, unmatched = _split_by_bloom_filter(
        df, keys, key, min(n_keys // _BLOCK_KEYS + 1, BROADCAST_ROWS)
    )
    joined = splittable_join(candidates, right_df, [key], how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches. Each key sets one bit per word of its block."""
    block = pmod(xxhash64(key), lit(n_blocks)).alias("_block")
    masks = {
        f"_word{i}": expr(
            f"shiftleft(1L, int(shiftright(xxhash64({key}, 0), {6 * i}) & 63))"
        )
        for i in range(_BLOCK_WORDS)
    }
    bloom_filter = materialize(
        keys.groupBy(block).agg(
            *(bit_or(mask).alias(word) for word, mask in masks.items())
        )
    )
    probed = df.select("*", block).join(broadcast(bloom_filter), "_block", "left")
    might_match = least(
        *(zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return probed.filter(might_match).drop("_block", *masks), probed.filter(
        ~might_match
    ).drop("_block", *masks)


def add_duplicate_index(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index column `name` that distinguishes duplicate rows. Rows are counted before the shuffle."""
    counts = df.groupBy(*df.columns).agg((count("*") - 1).alias("_last"))
    chunks = counts.withColumn(
        "_first", expr(f"explode(sequence(0L, _last, {_REPEATS_PER_ROW}L))")
    )
    duplicate_index = expr(
        f"explode(sequence(_first, least(_first + {_REPEATS_PER_ROW - 1}, _last)))"
    )
    return chunks.select(*df.columns, duplicate_index.alias(name))
