"""Best-fit-decreasing packing of documents into training sequences, under conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", ICML
2024). The chunks are hash-partitioned into shards of bounded size, regardless of source or cluster, and each shard
is packed independently. A shard is a representative sample of the chunks, so sharding only costs the unused
capacity in its last few sequences.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wardflow.llm.frames import add_duplicate_index
from wardflow.sources.scratch import materialize

_CHUNK_COLUMNS = ["cluster", "source", "doc_id", "size", "repeat", "start"]


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    max_sources: int = 4,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Pack rows of `doc_id`, `size` in tokens, `source` and duplicate `cluster` into sequences of `capacity` tokens.

    No sequence holds two chunks from the same cluster, or chunks from more than `max_sources` sources. Returns one
    row per chunk, mapping `length` tokens from `start` in the document to `offset` in `sequence_id`. Every token is
    packed exactly once, and the result is deterministic because ties are broken by row values.

    Duplicate rows are all packed, and numbered by `repeat`. A null source or id is treated as a regular value, and
    a null cluster conflicts with nothing. A row whose size is null or not positive yields one chunk of length 0
    with a null `sequence_id`. Other columns are ignored, and empty input returns no rows.
    """
    if min(capacity, max_sources, shard_pieces) < 1:
        raise ValueError(
            "The capacity, the number of sources and the shard size must be positive"
        )
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    indexed_docs = materialize(
        add_duplicate_index(docs.select("doc_id", size, "source", "cluster"), "repeat")
    )
    chunks = indexed_docs.withColumn(
        "start", expr(f"explode(sequence(0L, greatest(size - 1, 0L), {capacity}L))")
    )
    chunks = chunks.withColumn("length", least(expr("size - start"), lit(capacity)))
    num_shards = max(1, math.ceil(chunks.count() / shard_pieces))
    chunks = chunks.withColumn(
        "shard", pmod(xxhash64(*_CHUNK_COLUMNS), lit(num_shards))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in _CHUNK_COLUMNS),
            ]
        )
        columns = (shard[name].to_pylist() for name in ("length", "source", "cluster"))
        bin_ids, offsets = zip(*best_fit(*columns, capacity, max_sources), strict=True)
        shard_id = shard["shard"][0].as_py()
        sequence_ids = pa.array(
            [
                None if bin_id is None else shard_id + bin_id * num_shards
                for bin_id in bin_ids
            ],
            pa.int64(),
        )
        return shard.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets, pa.int64())
        )

    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    packed = chunks.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.select(
        "doc_id",
        "repeat",
        "start",
        "length",
        "sequence_id",
        "offset",
        "source",
        "cluster",
    )


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_sources: int,
) -> Iterator[tuple[int | None, int | None]]:
    """Yield each chunk's bin id and offset, choosing the tightest compatible bin and the oldest on ties.

    Open bins are sorted by remaining capacity, as (remaining, bin id, source bitmap, cluster bitmap).
    """
    source_bits = {source: 1 << i for i, source in enumerate(dict.fromkeys(sources))}
    shared_clusters = [
        cluster
        for cluster, count in Counter(clusters).items()
        if count > 1 and cluster is not None
    ]
    cluster_bits = {cluster: 1 << i for i, cluster in enumerate(shared_clusters)}
    open_bins, num_bins = [], 0
    # Defer reinserting bins that took a chunk of the current cluster, so a long run of duplicates never rescans them.
    deferred_bins, current_cluster_bit = [], 0
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        if not length:
            yield None, None
            continue
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        if not cluster_bit & current_cluster_bit:
            while deferred_bins:
                insort(open_bins, deferred_bins.pop())
        current_cluster_bit = cluster_bit
        for i in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, source_bitmap, cluster_bitmap = open_bins[i]
            if (
                not cluster_bitmap & cluster_bit
                and (source_bitmap | source_bit).bit_count() <= max_sources
            ):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            source_bitmap = 0
            cluster_bitmap = 0
            num_bins += 1
        if remaining > length:
            deferred_bins.append(
                (
                    remaining - length,
                    bin_id,
                    source_bitmap | source_bit,
                    cluster_bitmap | cluster_bit,
                )
            )
        yield bin_id, capacity - remaining
