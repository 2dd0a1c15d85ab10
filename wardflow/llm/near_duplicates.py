"""Near-duplicate clustering using a multi-index Hamming join over b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative gets bucket keys from `Similarity`, so any two within the Hamming radius share a bucket.
3. Every member of a bucket is compared with the bucket's most central member, its leader. This alone finds
   nearly all the edges needed to connect a group of duplicates of any size.
4. Bucket members still outside the leader's connected component are compared with all other members, in tiles
   of bounded size. Pairs that are already in the same component are skipped.

The result is exactly the connected components of all verified pairs within the radius, though most pairs are
never generated. Only candidate texts are read again, to verify each edge against the full shingle sets.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from wardflow.llm.components import find_connected_components
from wardflow.llm.frames import broadcast_if_small, sparse_join
from wardflow.llm.signatures import (
    Similarity,
    symmetric_difference_lower_bound,
    parities,
)
from wardflow.llm.words import (
    SLICE_BYTES,
    as_binary,
    as_matrix,
    encode_utf8,
    lengths_to_offsets,
    get_run_indices,
    concat_ranges,
    slice_by_weight,
    iter_text_slices,
    estimate_text_bytes,
)
from wardflow.operators.joins import splittable_join
from wardflow.sources.scratch import materialize

TILE_SIDE = 1024

_PAIRS_PER_BATCH = 1 << 15
_SKETCH_COLUMNS = ["doc_id", "n_shingles", "signature", "parity"]
_PAIR_SCHEMA = "low long, high long"


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row of `doc_id` and `text`.

    A component is identified by its smallest id, and that document is kept. A null text or one without words has
    no shingles and matches nothing; a text shorter than a shingle counts as one shingle. Rows that share an id
    are one document, which can match through any of its texts. A row with a null id matches nothing and is kept.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = (
        "doc_id long, n_shingles long, signature binary, parity binary, digest binary"
    )
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema)
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_sketches.groupBy("digest", *_SKETCH_COLUMNS[1:]).agg(
        F.min("doc_id").alias("doc_id")
    )
    shingle_sets = materialize(
        representatives.withColumn("set_id", monotonically_increasing_id())
    )

    members = materialize(_build_buckets(shingle_sets, similarity))
    leader_edges = _verify_candidates(
        _find_leader_candidates(members, shingle_sets, similarity), texts, similarity
    )
    components = find_connected_components(leader_edges)
    remaining_edges = _verify_candidates(
        _find_remaining_candidates(
            members, shingle_sets, components, similarity, tile_side
        ),
        texts,
        similarity,
    )

    exact_duplicates = splittable_join(
        valid_sketches, shingle_sets.selectExpr("digest", "doc_id AS low"), ["digest"]
    )
    component_edges = components.selectExpr("component_id AS low", "doc_id AS high")
    all_edges = (
        component_edges.union(remaining_edges)
        .union(exact_duplicates.select("low", "doc_id"))
        .filter("low != high")
    )
    components = broadcast_if_small(find_connected_components(materialize(all_edges)))
    joined = splittable_join(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    )
    labelled = joined.withColumn("component_id", coalesce("component_id", "doc_id"))
    return labelled.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component, breaking id ties by the greatest JSON encoding."""
    id_counts = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = sparse_join(rows, affected_ids, "doc_id", "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        duplicate_rows = sparse_join(rows, duplicate_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            duplicate_rows.groupBy("doc_id").agg(max_by("row", to_json("row")))
        )
    return deduplicated.select("row.*")


def _build_buckets(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `key`, `set_id`, `leader` and `size` for the non-leader members of each distinct bucket of two or more.

    Keys are range-partitioned, so a skewed bucket is spread over many tasks. Buckets with identical members are
    deduplicated, keeping the one with the lowest slot.
    """
    keys = shingle_sets.select("set_id", "signature").mapInArrow(
        partial(_compute_bucket_keys, similarity), "key long, set_id long"
    )
    sorted_keys = keys.repartitionByRange("key", "set_id").sortWithinPartitions("key")
    shared_keys = sorted_keys.mapInArrow(
        _drop_singleton_keys, "key long, set_id long, mates long"
    )
    members = materialize(
        shared_keys.withColumn(
            "mates", F.sum("mates").over(Window.partitionBy("set_id"))
        )
    )
    buckets = members.groupBy("key").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("set_id")).alias("fingerprint"),
        max_by(
            "set_id", expr("shiftleft(mates, 20) + pmod(hash(set_id), 1048576)")
        ).alias("leader"),
    )
    first_slot_key = min_by("key", col("key") % len(similarity.slots)).alias("key")
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("fingerprint", "size", "leader")
        .agg(first_slot_key)
    )
    return (
        members.join(distinct_buckets, "key")
        .filter("set_id != leader")
        .select("key", "set_id", "leader", "size")
    )


def _find_leader_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    sketches = shingle_sets.select("set_id", struct(*_SKETCH_COLUMNS).alias("sketch"))
    pairs = (
        members.select("leader", "set_id")
        .distinct()
        .join(sketches.toDF("set_id", "right"), "set_id")
    )
    sketch_pairs = pairs.join(sketches.toDF("leader", "left"), "leader").select(
        "left", "right"
    )
    return sketch_pairs.mapInArrow(partial(_screen_pairs, similarity), _PAIR_SCHEMA)


def _find_remaining_candidates(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    similarity: Similarity,
    tile_side: int,
) -> DataFrame:
    """Find candidate pairs that share a bucket but are not yet in the same component.

    Each bucket is split into a grid of tiles. Its rows partition the members outside the leader's component
    (`outsider`), and its columns partition all members.
    """
    labelled_sets = shingle_sets.select("set_id", "doc_id").join(
        broadcast_if_small(components), "doc_id", "left"
    )
    set_components = labelled_sets.selectExpr(
        "set_id", "coalesce(component_id, doc_id) AS class"
    )
    labelled_members = (
        members.filter("size > 2")
        .join(set_components, "set_id")
        .join(set_components.toDF("leader", "main_class"), "leader")
    )
    labelled_members = materialize(
        labelled_members.selectExpr(
            "key", "set_id", "size", "class", "class != main_class AS outsider"
        )
    )
    mixed_buckets = (
        labelled_members.filter("outsider")
        .groupBy("key")
        .agg(ceil(count("*") / tile_side).alias("rows"))
    )
    assigned = splittable_join(labelled_members, mixed_buckets, ["key"]).withColumn(
        "columns", ceil(col("size") / tile_side)
    )
    assigned = assigned.join(
        shingle_sets.select("set_id", *_SKETCH_COLUMNS), "set_id"
    ).withColumns(
        {
            "own_row": expr("if(outsider, pmod(hash(set_id), rows), NULL)"),
            "own_column": expr("pmod(xxhash64(set_id), columns)"),
        }
    )
    replicated = assigned.withColumn("row", expr("explode(sequence(0, rows - 1))"))
    tile_columns = expr(
        "explode(if(row = own_row, sequence(0, columns - 1), array(own_column)))"
    )
    side_flags = expr("row <=> own_row AS on_left"), expr(
        "column = own_column AS on_right"
    )
    tiles = (
        replicated.withColumn("column", tile_columns)
        .repartition("key", "row", "column")
        .groupBy("key", "row", "column")
    )
    tile_members = tiles.agg(
        collect_list(struct(*_SKETCH_COLUMNS, "class", "outsider", *side_flags)).alias(
            "members"
        )
    )
    return tile_members.mapInArrow(partial(_screen_tiles, similarity), _PAIR_SCHEMA)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize the candidate pairs whose full shingle sets meet the similarity threshold."""
    candidates = materialize(candidates)
    candidate_texts = sparse_join(
        texts,
        candidates.selectExpr("explode(array(low, high)) AS doc_id"),
        "doc_id",
        "left_semi",
    )
    pairs = splittable_join(candidates, candidate_texts.toDF("high", "right"), ["high"])
    pairs = splittable_join(pairs, candidate_texts.toDF("low", "left"), ["low"])
    return materialize(
        pairs.mapInArrow(partial(_verify_pair_batches, similarity), _PAIR_SCHEMA)
    )


def _compute_sketches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            shingles, sizes = similarity.shingles(texts)
            digests = [
                hashlib.sha256(doc_shingles).digest()[:16]
                for doc_shingles in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            ]
            sketches = as_binary(similarity.signatures(shingles, sizes)), as_binary(
                parities(shingles, sizes)
            )
            yield pa.record_batch(
                [batch["doc_id"][rows], sizes, *sketches, digests],
                [*_SKETCH_COLUMNS, "digest"],
            )


def _compute_bucket_keys(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = similarity.keys(as_matrix(batch["signature"], np.uint16))
        yield pa.record_batch(
            {
                "key": keys.ravel(),
                "set_id": np.repeat(batch["set_id"].to_numpy(), keys.shape[1]),
            }
        )


def _drop_singleton_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop keys that occur once in a sorted batch, except the first and last, which may recur in other batches."""
    for batch in batches:
        run_starts = np.flatnonzero(
            np.diff(batch["key"].to_numpy(), prepend=-1, append=-1)
        )
        collision_counts = np.repeat(np.diff(run_starts) - 1, np.diff(run_starts))
        keep_mask = collision_counts > 0
        keep_mask[[0, -1]] = True
        yield batch.append_column("mates", pa.array(collision_counts)).filter(keep_mask)


class _Sketches:
    """A struct column of sketches, unpacked into NumPy arrays."""

    def __init__(self, column: pa.StructArray):
        self.doc_ids = column.field("doc_id").to_numpy()
        self.sizes = column.field("n_shingles").to_numpy()
        self.signatures = as_matrix(column.field("signature"), np.uint16)
        self.parities = as_matrix(column.field("parity"), np.uint64)

    def screen(
        self, similarity: Similarity, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs within the Hamming radius, pruning those that cannot meet the similarity threshold."""
        differences = symmetric_difference_lower_bound(
            self.parities[left], self.parities[right]
        )
        differences = np.maximum(
            differences, np.abs(self.sizes[left] - self.sizes[right])
        )
        may_match = similarity.reached(
            differences, self.sizes[left] + self.sizes[right]
        )
        left, right = left[may_match], right[may_match]
        in_radius = similarity.within_radius(
            self.signatures[left], self.signatures[right]
        )
        return left[in_radius], right[in_radius]

    def pairs(self, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"low": self.doc_ids[left], "high": self.doc_ids[right]})


def _screen_pairs(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = _Sketches(pa.concat_arrays([batch["left"], batch["right"]]))
        rows = np.arange(len(batch))
        yield sketches.pairs(*sketches.screen(similarity, rows, rows + len(batch)))


def _screen_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, tile_ids = batch["members"].flatten(), get_run_indices(
            batch["members"].value_lengths().to_numpy()
        )
        sketches = _Sketches(members)
        slots = batch["key"].to_numpy()[tile_ids] % len(similarity.slots)
        component_ids, outside_leader_component, on_left, on_right = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("class", "outsider", "on_left", "on_right")
        )
        left_rows = np.flatnonzero(on_left)
        right_rows = np.flatnonzero(on_right)
        tile_widths = np.bincount(tile_ids[right_rows], minlength=len(batch))
        right_offsets = lengths_to_offsets(tile_widths)[tile_ids[left_rows]]
        pair_counts = tile_widths[tile_ids[left_rows]]
        for chunk in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
            left = np.repeat(left_rows[chunk], pair_counts[chunk])
            right = right_rows[concat_ranges(right_offsets[chunk], pair_counts[chunk])]
            # A pair with both members outside the leader's component appears in both orders, so keep only one.
            keep_mask = ~outside_leader_component[right] | (
                component_ids[left] < component_ids[right]
            )
            left, right = sketches.screen(similarity, left[keep_mask], right[keep_mask])
            is_first_slot = (
                similarity.first_shared_slot(
                    sketches.signatures[left], sketches.signatures[right]
                )
                == slots[left]
            )
            if is_first_slot.any():
                yield sketches.pairs(left[is_first_slot], right[is_first_slot])


def _verify_pair_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_weight(
            estimate_text_bytes(batch["left"]) + estimate_text_bytes(batch["right"]),
            SLICE_BYTES,
        ):
            pairs = batch[rows]
            shingles, sizes = similarity.shingles(
                encode_utf8(pairs["left"]) + encode_utf8(pairs["right"])
            )
            shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            differences = [
                len(np.setxor1d(shingle_sets[i], shingle_sets[i + len(pairs)], True))
                for i in range(len(pairs))
            ]
            is_match = similarity.reached(
                np.array(differences), sizes.reshape(2, -1).sum(axis=0)
            )
            yield pairs.select(["low", "high"]).filter(
                is_match & (sizes[: len(pairs)] > 0)
            )
