"""Joins whose skewed partitions can always be split by adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from wardflow.operators.frames import quoted


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, tolerating heavily skewed join keys in `left`.

    AQE splits a skewed partition only if the join has its own shuffles and no downstream operator relies
    on them. A `distinct` before a plain join, or a window on finer keys after it, silently leaves the
    whole key in one task. Also joining on a hash of the first key does not change the result, but gives the
    join a partitioning that no other operator can reuse. A small side is still broadcast as usual.
    """
    # An ID must hash to the same value whether it is stored as int or bigint.
    is_numeric = isinstance(left.schema[keys[0]].dataType, NumericType)
    key_hash = expr(
        f"hash(try_cast({quoted(keys[0])} AS {'bigint' if is_numeric else 'string'}))"
    )
    left = left.withColumn("_checksum", key_hash)
    right = right.withColumn("_checksum", key_hash)
    return left.join(right, [*keys, "_checksum"], how).drop("_checksum")
